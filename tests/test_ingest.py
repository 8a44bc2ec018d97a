"""Tests for player and match selection, ingestion, and the weekly and daily pipelines.

All payloads, valid or malformed, are synthetic.
"""

import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from draftlens import Settings
from draftlens.operators import history, ladder
from draftlens.plans import daily, ingest, refresh, weekly
from tests.builders import RUN_TIME, arrow_table, document, feeds, files, frame, rows_of

TODAY = date(2026, 3, 2)
TOMORROW = date(2026, 3, 3)


def test_tier_pagination_stops_at_first_partial_or_missing_page(spark):
    page_sizes = {
        "short": {0: 2, 1: 2, 2: 1, 3: 2},
        "gap": {1: 2, 3: 2},
        "headless": {2: 2},
        "untracked": {1: 1},
    }
    rows = [
        (tier, page, pos)
        for tier, pages in page_sizes.items()
        for page, size in pages.items()
        for pos in range(size)
    ]
    settings = Settings(tiers=("short", "gap", "headless"), page_size=2)
    entries_df = ladder.assemble_pages(frame(spark, "ladder_pages", rows), settings)
    assert rows_of(entries_df.groupBy("tier", "page").count()) == [
        ("gap", 1, 2),
        ("short", 1, 2),
        ("short", 2, 1),
    ]


def test_puuid_resolution_prefers_entry_then_cache_then_directory(spark):
    ids = [
        ("a", "own-2"),
        ("a", "own-1"),
        ("a", None),
        ("b", ""),
        ("c", None),
        ("d", None),
        ("", "e"),
        ("", None),
    ]
    entries_df = frame(
        spark,
        "ladder_pages",
        [("CHALLENGER", 1, pos, None, *pair) for pos, pair in enumerate(ids)],
    )
    cache_df = frame(
        spark,
        "identity_cache",
        [("a", "cached"), ("b", "cached"), ("c", ""), ("unlisted", "cached")],
    )
    directory_df = frame(
        spark,
        "player_directory",
        [("b", "asked"), ("c", "asked-2"), ("c", "asked-1"), ("d", "")],
    )
    assert rows_of(
        ladder.resolve_identities(entries_df, cache_df, directory_df),
        "player_key",
        "puuid",
        "origin",
    ) == [
        ("a", "own-1", "inline"),
        ("b", "cached", "cache"),
        ("c", "asked-1", "lookup"),
        ("d", None, "unresolved"),
        ("e", "e", "inline"),
    ]


def test_recent_matches_applies_queue_filter_lookback_and_limit(spark):
    cutoff = RUN_TIME - timedelta(days=7)
    rows = [
        ("a", "on the cutoff", 420, cutoff),
        ("a", "too old", 420, cutoff - timedelta(microseconds=1)),
        ("a", "other queue", 440, RUN_TIME),
        ("a", "undated", 420, None),
        *[
            ("b", "relisted", 420, RUN_TIME + timedelta(hours=hours))
            for hours in (-9, 1, 1)
        ],
        *[("b", f"tied {i}", 420, RUN_TIME) for i in (1, 2)],
        ("untracked", "any", 420, RUN_TIME),
    ]
    history_df = frame(spark, "match_history", rows)
    players_df = frame(spark, "puuid string", [("a",), ("b",)])
    recent_df = history.recent_matches(
        history_df, players_df, RUN_TIME, Settings(matches_per_player=2)
    )
    expected = [("a", 1, "on the cutoff"), ("b", 1, "relisted"), ("b", 2, "tied 2")]
    assert rows_of(recent_df, "puuid", "recency", "match_id") == expected


def test_rerun_preserves_stored_matches_and_retries_skipped_matches(spark, workspace):
    ingest.run(feeds(spark, {"A": "first", "B": None}), workspace, RUN_TIME)
    selection = ingest.run(
        feeds(spark, {"A": "changed", "B": "late", "C": None}), workspace, RUN_TIME
    )
    statuses = [("A", "already_processed"), ("B", "saved"), ("C", "skipped")]
    assert (
        rows_of(
            ingest.get_candidate_statuses(selection, workspace, RUN_TIME),
            "match_id",
            "status",
        )
        == statuses
    )
    assert rows_of(workspace.raw_store.read(), "match_id", "payload") == [
        ("A", "first"),
        ("B", "late"),
    ]
    assert rows_of(workspace.ledger.read()) == [("A",), ("B",)]
    assert rows_of(selection.identities, "puuid", "origin") == [
        ("p-A", "cache"),
        ("p-B", "cache"),
        ("p-C", "lookup"),
    ]


def test_interrupted_run_is_completed_by_next_day_run(spark, workspace):
    ingest.land_matches(feeds(spark, {"A": "a"}), workspace, RUN_TIME)
    assert workspace.ledger.read().isEmpty()
    ingest.run(
        feeds(spark, {"A": "a", "B": "b"}), workspace, RUN_TIME + timedelta(days=1)
    )
    assert rows_of(workspace.raw_store.read(), "match_id", "run_date") == [
        ("A", TODAY),
        ("B", TOMORROW),
    ]
    assert rows_of(workspace.ledger.read()) == [("A",), ("B",)]


def test_uncommitted_files_from_killed_job_are_not_published(spark, workspace):
    # A job that is killed after a task has finished, but before it commits, leaves that task's files here.
    task_dir = "_temporary/0/task_202603020600_0001_m_000000"
    for folder in (
        f"raw/{task_dir}/run_date={TODAY}",
        f"state/processed_ledger/{task_dir}",
    ):
        Path(workspace.root.path, folder).mkdir(parents=True)
        uncommitted_table = arrow_table("match_id string, payload string", [("A", "a")])
        pq.write_table(
            uncommitted_table, Path(workspace.root.path, folder, "part-0.parquet")
        )
    ingest.run(feeds(spark, {"A": "a"}), workspace, RUN_TIME)
    assert (
        rows_of(workspace.raw_store.read(), "match_id")
        == rows_of(workspace.ledger.read())
        == [("A",)]
    )


def test_weekly_run_reports_on_new_matches_or_falls_back_to_latest_run(
    spark, workspace
):
    responses = {match_id: document(match_id) for match_id in "ABC"}
    ingest.run(feeds(spark, {"A": responses["A"]}), workspace, RUN_TIME)

    counts = weekly.run(
        feeds(spark, responses | {"D": None}), workspace, RUN_TIME
    ).counts
    assert (
        counts["ingest"]["documents_saved"],
        counts["transform"]["total_matches"],
    ) == (2, 2)
    assert rows_of(workspace.dead_letters(TODAY).read()) == [("no_document", "D", 1)]

    counts = weekly.run(
        feeds(spark, responses),
        workspace,
        RUN_TIME,
        archive=files(spark, ["older, unread"]),
    ).counts
    assert (counts["ingest"]["ids_new"], counts["transform"]["total_matches"]) == (0, 3)


def test_dry_run_needs_no_feeds_and_does_not_modify_state(spark, workspace):
    result = weekly.run(
        None, workspace, RUN_TIME, archive=files(spark, [document()]), dry_run=True
    )
    assert len(result.files) == 3
    assert [folder.name for folder in workspace.root.glob("*")] == [
        "quarantine",
        "reports",
    ]


@pytest.mark.parametrize(
    ("response", "landed"), [("not a document", [("A",)]), (None, [])]
)
def test_weekly_run_rejects_unusable_batch_but_keeps_ingested_matches(
    spark, workspace, response, landed
):
    with pytest.raises(refresh.BatchRejectedError):
        weekly.run(
            feeds(spark, {"A": response}),
            workspace,
            RUN_TIME,
            archive=files(spark, [document()]),
        )
    assert rows_of(workspace.ledger.read()) == landed
    assert not workspace.reports.exists()


def test_retry_after_ingestion_suggests_dry_run_which_publishes(spark, workspace):
    source_feeds = feeds(spark, {"A": document("A"), "B": None})
    ingest.run(source_feeds, workspace, RUN_TIME)
    with pytest.raises(
        refresh.BatchRejectedError,
        match="none of the 1 new matches has a document.*--dry-run",
    ):
        weekly.run(source_feeds, workspace, RUN_TIME)
    assert (
        weekly.run(None, workspace, RUN_TIME, dry_run=True).counts["transform"][
            "total_matches"
        ]
        == 1
    )


def test_daily_tasks_are_idempotent(spark, workspace):
    source_feeds = feeds(spark, {"A": document("A")})
    archive_df = files(spark, [document("A"), document("B")])
    with pytest.raises(FileNotFoundError, match="transform task"):
        daily.output_task(workspace, RUN_TIME)

    assert [daily.ingest_task(source_feeds, workspace, RUN_TIME) for _ in range(2)] == [
        {"files": 1}
    ] * 2
    first, second = (
        daily.transform_task(workspace, RUN_TIME, archive_df) for _ in range(2)
    )
    assert first == second
    assert (first["files"], first["patch"], first["total_matches"]) == (3, "21.9", 2)
    for _ in range(2):
        assert len(daily.output_task(workspace, RUN_TIME)) == 3
        assert (
            json.loads(Path(workspace.reports.path, "meta_summary.json").read_text())[
                "total_matches"
            ]
            == 2
        )
