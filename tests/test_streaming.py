"""Tests for streaming jobs with out-of-order input and a crash between writing a batch and committing it.

All payloads, valid or malformed, are synthetic.
"""

import dataclasses
import json
import os
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from draftlens.operators.documents import MALFORMED_SCHEMA
from draftlens.sources.storage import Location
from draftlens.sources.tables import SCHEMAS, read_stream
from draftlens.sources.versioned import LogTable
from draftlens.streaming import ingestion, queries, statistics
from tests.builders import (
    MONDAY,
    RUN_TIME,
    arrow_table,
    document,
    file_rows,
    frame,
    info,
    participant,
    rows_of,
    champion_documents,
    write_tables,
)
from tests.comparison import fetch


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Return a runner that feeds input batches to a job and yields the result after each one.

    The second batch crashes before its commit and is retried, so it is written twice. Each batch's files have a
    modification time 30 days before the previous batch's, to simulate late-arriving files.
    """

    def run(build_job, tables, batches):
        table_names = tables.split()
        for batch_index, batch in enumerate(batches):
            for name, rows in zip(
                table_names, batch if len(table_names) > 1 else [batch], strict=True
            ):
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(SCHEMAS[name], rows),
                    tmp_path / f"{name}/{batch_index}.parquet",
                )
                mtime = (RUN_TIME - timedelta(days=30 * batch_index)).timestamp()
                os.utime(tmp_path / f"{name}/{batch_index}.parquet", (mtime, mtime))
            streams = (
                read_stream(spark, str(tmp_path / name), name) for name in table_names
            )
            job = build_job(*streams, Location(spark, str(tmp_path / "job")))
            if batch_index == 1:
                failing_job = dataclasses.replace(
                    job, store=partial(store_and_crash, job)
                )
                with pytest.raises(
                    StreamingQueryException, match="crashed before the commit"
                ):
                    failing_job.start(availableNow=True).awaitTermination()
            job.start(availableNow=True).awaitTermination()
            yield job.result()

    return run


def store_and_crash(job, batch, batch_id):
    job.store(batch, batch_id)
    raise InterruptedError("crashed before the commit")


def test_new_matches_are_ingested_exactly_once(run_with_crash, workspace):
    batches = [
        [("A", None), ("B", "b")],
        [("A", "a"), ("A", "a"), ("B", "again")],
        [("A", "again"), ("C", None)],
    ]
    responses = [[(*row, RUN_TIME) for row in batch] for batch in batches]
    run_times = iter(RUN_TIME + timedelta(days=day) for day in range(9))
    build_job = partial(
        ingestion.new_matches, workspace=workspace, now=lambda: next(run_times)
    )
    *_, stored_df = run_with_crash(build_job, "match_documents", responses)
    assert rows_of(stored_df, "match_id", "payload") == [("A", "a"), ("B", "b")]
    assert rows_of(workspace.ledger.read()) == [("A",), ("B",)]


def test_replay_ingests_one_payload_per_unprocessed_match(spark, league_dir):
    candidates_sql = """
        SELECT match_id, list(sha256(payload)) AS digests FROM match_documents
        WHERE payload IS NOT NULL AND match_id NOT IN (SELECT match_id FROM processed_ledger) GROUP BY ALL"""
    digests = {
        row["match_id"]: row["digests"] for row in fetch(league_dir, candidates_sql)
    }
    ingested_rows = queries.stream_new_matches(spark, league_dir).collect()
    assert sorted(row.match_id for row in ingested_rows) == sorted(digests)
    assert all(
        row.payload_sha256 in digests[row.match_id] and row.stored_copies == 1
        for row in ingested_rows
    )


def test_champion_stats_use_latest_version_of_each_match(run_with_crash):
    oldest, older, newest, other_match, malformed = file_rows(
        [
            *(
                document("A", [participant(name)])
                for name in ("Oldest", "Older", "Newest")
            ),
            *champion_documents("Ash", 1, 1),
            "{}",
        ]
    )
    results = run_with_crash(
        statistics.champion_stats,
        "match_files",
        [[older], [newest, other_match, malformed], [oldest]],
    )
    expected_final = [("Ash", 1, 0.5), ("Newest", 1, 0.5)]
    actual = [
        rows_of(result, "champion_name", "games_played", "pick_rate")
        for result in results
    ]
    assert actual == [[("Older", 1, 1.0)], expected_final, expected_final]


def test_files_are_parsed_once_and_state_store_excludes_payloads(spark, tmp_path):
    data_dir = write_tables(tmp_path, match_files=file_rows([document(), "{}", None]))
    stream_df = read_stream(spark, f"{data_dir}/match_files.parquet", "match_files")
    query = statistics.champion_stats(
        stream_df, Location(spark, str(tmp_path / "job"))
    ).start(availableNow=True)
    query.awaitTermination()
    assert query.recentProgress[0].numInputRows == 3
    assert query.recentProgress[0].stateOperators[0].numRowsTotal == 1
    assert (
        "payload"
        not in spark.read.load(
            str(tmp_path / "job/checkpoint"), "statestore"
        ).schema.simpleString()
    )


def test_retry_completes_batch_interrupted_before_ledger_update(
    spark, workspace, stopping_at
):
    batch = frame(spark, "match_documents", [("A", "a", RUN_TIME)])
    job = ingestion.new_matches(batch, workspace.root, workspace, lambda: RUN_TIME)
    with stopping_at(workspace.ledger, "add_new"):
        job.store(batch, 0)
    job.store(batch, 0)
    assert (
        rows_of(job.result(), "match_id")
        == rows_of(workspace.ledger.read())
        == [("A",)]
    )


def test_leaderboard_advances_to_latest_patch_and_never_reverts(run_with_crash):
    old_patch = file_rows(champion_documents("Ash", 5, 10))
    new_patch = file_rows(champion_documents("Birch", 4, 5, gameVersion="21.10.1"))
    results = run_with_crash(
        statistics.leaderboard,
        "match_files",
        [old_patch, new_patch, new_patch + old_patch],
    )
    actual = [rows_of(result, "champion", "games", "pick_rate") for result in results]
    assert actual == [[("Ash", 10, 1.0)], [], [("Birch", 10, 2.0)]]


def test_pick_counts_once_in_each_of_four_sliding_windows(run_with_crash):
    won, lost = file_rows(champion_documents("Ash", 1, 2))
    *_, windows_df = run_with_crash(
        statistics.sliding_picks, "match_files", [[won, won], [won, lost], [lost]]
    )
    assert rows_of(windows_df, "picks", "wins", "win_rate") == [(2, 1, 0.5)] * 4


def test_late_match_merges_two_sessions(run_with_crash):
    def make_history_rows(*entries):
        return [
            ("p", match_id, None, MONDAY + timedelta(hours=hours))
            for match_id, hours in entries
        ]

    batches = [
        make_history_rows(("early", -9), ("A", 0), ("B", 4), ("A", 5)),
        make_history_rows(("C", 7.001)),
        make_history_rows(("bridge", 2)),
    ]
    results = run_with_crash(ingestion.player_sessions, "match_history", batches)
    actual = [
        [match_count for _, match_count in rows_of(result, "first_start", "matches")]
        for result in results
    ]
    assert actual == [[1, 1, 2], [1, 1, 2, 1], [1, 3, 1]]


def test_relisted_match_can_reenter_five_most_recent(run_with_crash):
    def make_history_rows(*entries):
        return [
            ("p", f"M{number}", 420, MONDAY + timedelta(hours=hours))
            for number, hours in entries
        ]

    batches = [
        make_history_rows((0, 0), (1, 1)),
        make_history_rows(*((number, number) for number in range(2, 7))),
        make_history_rows((0, 9), (6, 0)),
    ]
    *_, recent_df = run_with_crash(ingestion.recent_matches, "match_history", batches)
    assert [match_id for _, match_id in rows_of(recent_df, "recency", "match_id")] == [
        "M0",
        "M6",
        "M5",
        "M4",
        "M3",
    ]


def test_starting_job_preserves_spark_session_config(spark, run_with_crash):
    original_conf = spark.conf.getAll
    (hourly_df,) = run_with_crash(
        ingestion.malformed_monitor, "match_documents", [[("A", None, RUN_TIME)]]
    )
    assert rows_of(hourly_df.drop("hour_start")) == [(1, 1, 0, None, False)]
    assert spark.conf.getAll == original_conf


def test_fetch_within_six_hours_is_on_time_regardless_of_arrival_order(run_with_crash):
    cutoff = RUN_TIME - timedelta(days=7)

    def make_history_rows(*match_ids):
        return [("p", match_id, 420, cutoff) for match_id in match_ids]

    def make_response(match_id, delay_seconds, payload="x"):
        return match_id, payload, cutoff + timedelta(seconds=delay_seconds)

    excluded_rows = [
        ("p", "too old", 420, cutoff - timedelta(seconds=1)),
        ("p", "unranked", 450, cutoff),
    ]
    batches = [
        (
            make_history_rows("border", "failed") + excluded_rows,
            [make_response("over", 21_601), make_response("border", 50_000)],
        ),
        (
            make_history_rows("over", "early"),
            [make_response("border", 21_600.9), make_response("failed", 1, None)],
        ),
        (
            [("q", "over", 420, RUN_TIME)],
            [make_response("early", -0.5), make_response("unranked", 1)],
        ),
    ]
    build_job = partial(ingestion.fetch_backlog, run_time=RUN_TIME)
    *_, backlog_df = run_with_crash(build_job, "match_history match_documents", batches)
    assert rows_of(backlog_df, "match_id", "wait_seconds", "status") == [
        ("border", 21_600, "on_time"),
        ("early", -1, "on_time"),
        ("failed", None, "waiting"),
        ("over", 21_601, "late"),
    ]


def test_mart_requires_twenty_rows_per_group_and_counts_distinct_matches(
    run_with_crash,
):
    def make_raw_rows(champion, match_numbers):
        return [
            (f"M{n}", json.dumps(info([participant(champion, win=n < 5)])), MONDAY)
            for n in match_numbers
        ]

    batches = [
        make_raw_rows("Ash", range(12)),
        make_raw_rows("Ash", range(8, 16)),
        make_raw_rows("Birch", range(16, 25)),
    ]
    results = run_with_crash(statistics.mart, "raw_matches", batches)
    actual = [
        rows_of(result, "champion_name", "games_played", "win_rate", "pick_rate")
        for result in results
    ]
    assert actual == [[], [("Ash", 20, 0.25, 0.625)], [("Ash", 20, 0.25, 0.4)]]


def test_remake_supersedes_previously_updated_match(run_with_crash, spark, tmp_path):
    versions = [
        document("A", [participant("First")]),
        document("A", [participant("Second")]),
        document("A", [None]),
    ]
    first, second, malformed, remake = file_rows(
        [*versions, document("A", gameDuration=60)]
    )
    results = run_with_crash(
        statistics.champion_stats,
        "match_files",
        [[first], [second, malformed], [second], [remake]],
    )
    assert [rows_of(result, "champion_name", "games_played") for result in results] == [
        [("First", 1)],
        [("Second", 1)],
        [("Second", 1)],
        [],
    ]
    quarantine = LogTable(
        Location(spark, str(tmp_path / "job/quarantine")), MALFORMED_SCHEMA
    )
    assert rows_of(quarantine.read(), "reason") == [("bad_participant",)]
