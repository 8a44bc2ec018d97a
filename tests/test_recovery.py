"""Tests for backfilling missed runs, repairing the raw store and replaying quarantined documents.

All documents, including the deliberately corrupted ones, are synthetic.
"""

import json
from dataclasses import replace
from datetime import date, timedelta
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from draftlens.operators.documents import MALFORMED_SCHEMA
from draftlens.plans import (
    catch_up,
    ingest,
    maintenance,
    migration,
    recovery,
    refresh,
    repair,
)
from draftlens.plans.workspace import Workspace
from draftlens.sources.tables import Feeds, read_table
from tests.builders import (
    MISSING,
    MONDAY,
    RUN_TIME,
    document,
    feeds,
    file_rows,
    frame,
    info,
    rows_of,
    champion_documents,
)

TODAY = date(2026, 3, 2)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
RENAMES = {"gameDuration": "gameLength"}


def test_catch_up_matches_sequential_runs_after_interruption(
    spark, league_dir, tmp_path, stopping_at
):
    all_feeds = Feeds.read(spark, league_dir)
    ledger = read_table(spark, league_dir, "processed_ledger")
    sequential, batched = (
        migration.seed_state(Workspace(spark, str(tmp_path / name)), ledger=ledger)
        for name in "ab"
    )
    expected = []
    for run_time in (RUN_TIME - 2 * DAY, RUN_TIME - DAY, RUN_TIME):
        as_of_feeds = replace(
            all_feeds,
            match_history=all_feeds.match_history.filter(col("game_start") < run_time),
            match_documents=all_feeds.match_documents.filter(
                col("fetched_at") < run_time
            ),
        )
        status_df = ingest.get_candidate_statuses(
            ingest.run(as_of_feeds, sequential, run_time), sequential, run_time
        )
        expected += [
            (run_time.date(), *row) for row in rows_of(status_df.drop("run_date"))
        ]

    with stopping_at(batched.ledger, "add_new"):
        catch_up.run(all_feeds, batched, TODAY - 2 * DAY, TODAY)
    assert rows_of(catch_up.run(all_feeds, batched, TODAY - 2 * DAY, TODAY)) == expected
    assert (
        catch_up.run(all_feeds, batched, TODAY - 2 * DAY, TODAY)
        .filter("status = 'saved'")
        .isEmpty()
    )
    for store in ("raw_store", "ledger", "identity_cache"):
        assert rows_of(getattr(batched, store).read()) == rows_of(
            getattr(sequential, store).read()
        )


def test_catch_up_window_excludes_run_time_and_includes_lookback_start(
    spark, workspace
):
    """The matches start exactly at the March 1 run time, and their responses arrive exactly at the March 2 run time."""
    status_df = catch_up.run(
        feeds(spark, {"A": "a", "B": None}), workspace, TODAY - DAY, TODAY + 7 * DAY
    )
    statuses = rows_of(
        status_df.withColumn("day", F.day("run_date")), "match_id", "day", "status"
    )
    assert statuses[:3] == [
        ("A", 2, "skipped"),
        ("A", 3, "saved"),
        ("A", 4, "already_processed"),
    ]
    assert statuses[7:] == [("B", day, "skipped") for day in range(2, 9)]
    with pytest.raises(ValueError, match="before the first"):
        catch_up.run(feeds(spark, {}), workspace, TODAY, TODAY - DAY)


def test_repair_prefers_service_over_warehouse_and_records_lost_matches(
    spark, workspace
):
    stored = {"fine": document("fine"), "cut": "{", "unlisted": None}
    files = [
        (f"raw/{TODAY}/matches/{name}.json", str(TODAY), MONDAY, payload)
        for name, payload in stored.items()
    ]
    workspace.raw_store.add_files(frame(spark, "match_files", files))
    workspace.ledger.add(
        frame(spark, "processed_ledger", zip(["fine", "cut", 'go/"ne', "lost"]))
    )
    latest = document("cut", gameDuration=901)
    remake = json.dumps(info(gameDuration=60))
    responses = [
        ("cut", document("cut"), MONDAY),
        ("cut", latest, MONDAY + HOUR),
        ("cut", "{", RUN_TIME),
    ]
    responses += [
        ("lost", document("another id"), MONDAY),
        ("unlisted", document("unlisted"), MONDAY),
    ]
    loads = [(name, remake, RUN_TIME) for name in ("cut", 'go/"ne')] + [
        ("lost", remake + ', "more": 1', MONDAY)
    ]
    sources = frame(spark, "match_documents", responses), frame(
        spark, "raw_matches", loads
    )

    def hash_payload(payload: str) -> str:
        return sha256(payload.encode()).hexdigest()

    assert rows_of(repair.run(*sources, workspace, RUN_TIME).drop("source_time")) == [
        ("cut", "only_malformed", "service", hash_payload(latest), 10),
        ('go/"ne', "no_file", "warehouse", hash_payload(remake), 0),
        ("lost", "no_file", "lost", None, None),
        (
            "unlisted",
            "only_malformed",
            "service",
            hash_payload(document("unlisted")),
            10,
        ),
    ]
    repaired = rows_of(workspace.all_documents(), "file_path", "payload")
    assert len(dict(repaired)) == 6
    assert {(path, payload) for path, *_, payload in files} < set(repaired)
    assert ("unlisted",) in rows_of(workspace.ledger.read())

    assert rows_of(repair.run(*sources, workspace, RUN_TIME), "match_id", "issue") == [
        ("lost", "no_file")
    ]
    assert rows_of(workspace.lost_matches.read()) == [("lost", "no_file")]
    assert rows_of(workspace.all_documents(), "file_path", "payload") == repaired


def test_retired_match_is_not_flagged_for_repair(spark, workspace):
    workspace.raw_store.add(
        frame(spark, "match_documents", [("A", document("A")), ("B", "{")]), MONDAY
    )
    workspace.raw_store.add(
        frame(spark, "match_documents", [("C", document("C"))]), RUN_TIME
    )
    maintenance.run(workspace, str(TODAY))
    assert rows_of(repair.find_damaged_matches(workspace), "match_id") == [("B",)]


def test_field_rename_returns_only_valid_documents_and_preserves_other_values(spark):
    renamed = document(
        gameDuration=MISSING, gameLength=1500, notes={"gameLength": "é"}, exact="@"
    )
    renamed = renamed.replace('"@"', "0.1000000000000000000001")
    quarantined = {
        "missing": renamed,
        "null": document(gameDuration=None, gameLength="950"),
        "present": document(gameDuration="long", gameLength=1500),
        "other case": document(gameDuration=MISSING, gamelength=1500),
        "still bad": document(participants=[7], gameDuration=MISSING, gameLength=1500),
    }
    rows = [
        (name, "run", "bad_duration", payload) for name, payload in quarantined.items()
    ]
    rows += [
        ("cut", "run", "not_object", renamed[:-9]),
        ("no info", "run", "no_info", '{"info": ["gameLength"]}'),
    ]
    repaired_df = recovery.repair_documents(
        frame(spark, MALFORMED_SCHEMA, rows), RENAMES
    )
    payloads = dict(rows_of(repaired_df, "file_path", "payload"))
    assert {
        name: json.loads(payload)["info"]["gameDuration"]
        for name, payload in payloads.items()
    } == {
        "missing": 1500,
        "null": "950",
    }
    assert "0.1000000000000000000001" in payloads["missing"]
    assert json.loads(payloads["missing"])["info"]["notes"] == {"gameLength": "é"}


def test_replay_republishes_repaired_runs_once_after_interruption(
    spark, workspace, stopping_at
):
    renamed = champion_documents("Ash", 6, 10, gameDuration=MISSING, gameLength=1500)
    rows = file_rows([*renamed, "{"], "2026-02-04") + file_rows(
        [renamed[0], "{"], "2026-02-05"
    )
    rows += file_rows(champion_documents("Birch", 1, 1), "2026-02-06") + file_rows(
        renamed, "debug"
    )
    workspace.raw_store.add_files(frame(spark, "match_files", rows))
    refresh.backfill(workspace.all_documents(), workspace, RUN_TIME)

    with stopping_at(workspace.quarantine, "write"):
        recovery.replay_quarantine(RENAMES, workspace, RUN_TIME)
    replay_result = recovery.replay_quarantine(RENAMES, workspace, RUN_TIME)
    expected_error = "1 of 2 documents failed to parse"
    assert rows_of(replay_result.runs) == [
        ("2026-02-04", 10, 1, None),
        ("2026-02-05", 1, 1, expected_error),
    ]
    top = json.loads(
        Path(workspace.past_reports.path, "2026-02-04/top_champions.json").read_text()
    )
    assert [(record["champion"], record["win_rate"]) for record in top["TOP"]] == [
        ("Ash", 0.6)
    ]
    assert rows_of(workspace.failed_runs.read()) == [("2026-02-05", expected_error)]
    assert rows_of(workspace.quarantine.read(), "reason") == [("not_object",)] * 2
    assert rows_of(workspace.raw_store.as_files(), "payload") == sorted(
        row[3:] for row in rows
    )
    assert recovery.replay_quarantine(RENAMES, workspace, RUN_TIME).files == []
    assert workspace.recovered.read().count() == 11
