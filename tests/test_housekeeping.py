"""Tests for run retention and player erasure. All players and documents, including malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, replace

from draftlens.operators import erasure as erasing
from draftlens.plans import erasure, ingest, maintenance
from draftlens.plans.workspace import Workspace
from draftlens.sources.storage import Location
from tests.builders import (
    RUN_TIME,
    document,
    feeds,
    file_rows,
    frame,
    participant,
    rows_of,
)

CUTOFF = "2026-02-16"


def test_only_dated_runs_before_cutoff_expire_except_latest():
    run_folders = [
        "2026-02-15",
        "2026-02-16",
        "2026-00-99",
        "2026-1-1",
        "0debug",
        "2026-02-17",
    ]
    assert maintenance.find_expired_runs(run_folders, CUTOFF) == [
        "2026-00-99",
        "2026-02-15",
    ]
    assert maintenance.find_expired_runs(
        ["2026-01-01", "2026-01-02", "debug"], CUTOFF
    ) == ["2026-01-01"]


def test_interrupted_maintenance_does_not_lose_or_duplicate_rows(
    spark, workspace, stopping_at
):
    expired_rows = file_rows(
        [document("A"), document("A"), "{", document("Nobody", [])], "2026-02-01"
    )
    for i, recent_row in enumerate(file_rows([document("B"), None], "2026-02-20")):
        workspace.raw_store.add_files(
            frame(spark, "match_files", [*expired_rows[i::2], recent_row])
        )
        workspace.ledger.add(frame(spark, "processed_ledger", [("AB"[i],)]))
        workspace.identity_cache.add_imported(
            frame(spark, "identity_cache", [(f"s{i}", "p")])
        )
    retired = {("archive", "2026-02-01", 20), ("quarantine", "2026-02-01", 1)}
    retained = {("raw", "2026-02-20", 2), ("ledger", "", 2), ("cache", "", 2)}

    def get_inventory() -> set:
        return set(
            rows_of(
                maintenance.build_inventory(workspace), "store", "run_folder", "entries"
            )
        )

    # Allow each attempt one more manifest write than the steps it has to repeat.
    for max_manifest_writes in (2, 3, 3, 4, 2, 2):
        with stopping_at(Location, "write_bytes", max_manifest_writes):
            maintenance.run(Workspace(spark, workspace.root.path), CUTOFF)
        inventory = get_inventory()
        assert (
            inventory - retired == retained | {("raw", "2026-02-01", 4)}
            or inventory == retained | retired
        )
    assert maintenance.run(workspace, CUTOFF)["merged_appends"] == {
        "raw": 0,
        "ledger": 0,
        "cache": 2,
    }
    assert get_inventory() == retained | retired
    rerun_result = maintenance.run(workspace, CUTOFF)
    assert (
        rerun_result["retired_runs"],
        sum(rerun_result["merged_appends"].values()),
    ) == ([], 0)
    assert len(workspace.raw_store.read().inputFiles()) == 1

    selection = ingest.run(feeds(spark, {"A": "again", "C": "c"}), workspace, RUN_TIME)
    statuses = rows_of(
        ingest.get_candidate_statuses(selection, workspace, RUN_TIME),
        "match_id",
        "status",
    )
    assert statuses == [("A", "already_processed"), ("C", "saved")]


def document_with_players(match_id: str, *puuids: str) -> str:
    players = [
        participant(
            puuid=puuid, summonerId=f"id of {puuid}", summonerName=None, extra=[{}]
        )
        for puuid in puuids
    ]
    match_doc = json.loads(document(match_id, players, gameId=2**70))
    match_doc["metadata"]["participants"] = puuids
    return json.dumps(match_doc, indent=2)


def dump_parquet_contents(workspace: Workspace) -> str:
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(workspace.root.path).rglob("*.parquet")
        ]
    )


def test_erasure_removes_identifiers_from_all_files_after_interruption(
    spark, workspace, stopping_at, caplog
):
    payloads = [
        document_with_players("A", "gone", "stays", "gone"),
        document_with_players("B", "gonE"),
        '{"puuid": "xlost-too',
        "{go",
        None,
    ]
    for rows in (file_rows(payloads)[:2], file_rows(payloads)[2:]):
        workspace.raw_store.add_files(frame(spark, "match_files", rows))
    for cache_rows in ([("s1", "gone"), ("s2", "stays")], [("s3", "lost-too")]):
        workspace.identity_cache.add_imported(
            frame(spark, "identity_cache", cache_rows)
        )
    reopened = Workspace(spark, workspace.root.path)
    maintenance.run(reopened)
    puuids_df = frame(
        spark,
        "puuid string",
        zip(["gone", "gone", "lost-too", "", None, "never']\\seen"]),
    )

    with stopping_at(Location, "move_to", 2):
        erasure.run(puuids_df, reopened)
    with caplog.at_level("INFO", "draftlens"):
        assert erasure.run(puuids_df, reopened).counts["cache"]["deleted"] == 4
    assert not any(
        puuid in text
        for puuid in ("gone", "lost-too")
        for text in (dump_parquet_contents(reopened), caplog.text)
    )
    redacted, *other_payloads = (
        payload
        for _, payload in rows_of(reopened.raw_store.as_files(), "file_path", "payload")
    )
    expected = json.loads(payloads[0])
    expected["metadata"]["participants"] = [None, "stays", None]
    expected["info"]["participants"][::2] = [participant(extra=[{}])] * 2
    assert (json.loads(redacted), other_payloads) == (
        expected,
        [payloads[1], None, "{go", None],
    )
    assert rows_of(reopened.identity_cache.read(), "summoner_id") == [("s2",)]
    assert not any(
        count
        for counts in erasure.run(puuids_df, reopened).counts.values()
        for count in counts.values()
    )


def test_erasure_aborts_without_overwriting_if_statistics_would_change(
    spark, workspace, monkeypatch
):
    workspace.raw_store.add_files(
        frame(spark, "match_files", file_rows([document_with_players("A", "gone")]))
    )
    before = dump_parquet_contents(workspace)
    monkeypatch.setattr(
        erasing, "erased_payload", lambda: replace("payload", lit("Ash"), lit("Birch"))
    )
    with pytest.raises(erasure.StatisticsChangedError):
        erasure.run(frame(spark, "puuid string", [("gone",)]), workspace)
    assert dump_parquet_contents(workspace) == before
