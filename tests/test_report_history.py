"""Tests for per-patch reports, empty-role warnings, mart history and the backtest, with hand-computed results.

All matches and the one corrupted payload are synthetic.
"""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from draftlens import Settings
from draftlens.analytics import backtest
from draftlens.plans import patch_reports, refresh
from draftlens.plans.mart_history import AS_OF_FUNCTION, MartHistory
from draftlens.sources.versioned import SnapshotTable
from tests.builders import (
    MONDAY,
    RUN_TIME,
    document,
    fact_row,
    facts,
    file_rows,
    files,
    frame,
    info,
    participant,
    rows_of,
    champion_documents,
)


def test_writes_indented_reports_for_requested_patches_and_preserves_others(
    spark, workspace, caplog
):
    payloads = [
        *champion_documents('Ash "é"', 6, 10, gameVersion="21.8"),
        *champion_documents("Birch", 1, 3),
        document("remake", gameDuration=9),
    ]
    counts = patch_reports.run(
        files(spark, payloads), ["21.8", "21.80"], workspace, RUN_TIME
    ).counts
    assert (counts["transform"]["removed_rows"], counts["output"]["reports"]) == (10, 6)
    assert "TOP is empty: no champion has enough games on patch 21.80" in caplog.text
    assert (
        "TOP is empty: no champion has enough games on patch 21.8\n" not in caplog.text
    )

    patch_reports.run(files(spark, payloads), ["21.9"], workspace, RUN_TIME)
    folder = Path(workspace.patch_reports.path)
    contents = {
        f"{path.parent.name}/{path.stem}": path.read_text(encoding="utf-8")
        for path in folder.glob("*/*.json")
    }
    reports = {name: json.loads(text) for name, text in contents.items()}
    assert all(
        contents[name] == json.dumps(reports[name], indent=2, ensure_ascii=False) + "\n"
        for name in contents
    )
    expected = {
        "win_rate": 0.6,
        "pick_rate": 1.0,
        "avg_kda": 4.0,
        "games": 10,
        "champion": 'Ash "é"',
    }
    assert reports["21.8/top_champions"]["TOP"] == [expected]
    assert not any(
        (
            *reports["21.9/champions_by_role"].values(),
            *reports["21.80/top_champions"].values(),
        )
    )
    summaries = (
        reports[f"{patch}/meta_summary"] for patch in ("21.8", "21.80", "21.9")
    )
    totals = [
        (meta["patch"], meta["total_matches"], meta["total_champions_tracked"])
        for meta in summaries
    ]
    assert totals == [("21.8", 13, 1), ("21.80", 13, 0), ("21.9", 13, 1)]


def test_patch_reports_enforce_quality_gate_without_requiring_numeric_patch(
    spark, workspace
):
    with pytest.raises(refresh.BatchRejectedError, match="1 of 2 documents"):
        patch_reports.run(
            files(spark, [document(), "{"]), ["21.9"], workspace, RUN_TIME
        )
    with pytest.raises(ValueError, match="can't name a folder"):
        patch_reports.run(
            files(spark, [document()]), ["../reports"], workspace, RUN_TIME
        )
    assert not workspace.patch_reports.exists()
    output = patch_reports.run(
        files(spark, champion_documents("Ash", 5, 10, gameVersion="22")),
        ["22"],
        workspace,
        RUN_TIME,
    )
    assert output.counts["output"]["empty_roles"] == {
        "22": ["JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
    }


def test_warns_when_new_patch_empties_role_populated_in_last_published_run(
    spark, workspace, caplog
):
    new_patch = champion_documents("Ash", 1, 2, gameVersion="21.10")
    runs = [
        champion_documents("Ash", 5, 10),
        [*champion_documents("Ash", 1, 1), "{"],
        [document(gameDuration=9)],
        new_patch,
        new_patch,
    ]
    rows = [
        row
        for day, payloads in enumerate(runs, start=1)
        for row in file_rows(payloads, f"2026-02-0{day}")
    ]
    refresh.backfill(frame(spark, "match_files", rows), workspace, RUN_TIME)
    assert rows_of(
        workspace.role_warnings.read()
        .filter("team_position = 'TOP'")
        .drop("team_position")
    ) == [
        ("2026-02-01", True, "21.9", 0, 10, 1, None, None),
        ("2026-02-02", False, "21.9", 0, 1, 0, 1, None),
        ("2026-02-03", False, None, 10, 0, 0, 1, None),
        ("2026-02-04", True, "21.10", 0, 2, 0, 1, "emptied"),
        ("2026-02-05", True, "21.10", 0, 2, 0, 0, "empty"),
    ]
    assert "Run 2026-02-04, patch 21.10: TOP is emptied" in caplog.text


def loads(spark, *rows: tuple):
    """Build a `raw_matches` DataFrame from (days after Monday, match ID, champion, win flag) tuples."""
    return frame(
        spark,
        "raw_matches",
        [
            (
                match_id,
                json.dumps(info([participant(champion, win=won)])),
                MONDAY + timedelta(days=day),
            )
            for day, match_id, champion, won in rows
        ],
    )


def test_incremental_mart_history_matches_single_merge(spark, workspace, stopping_at):
    daily_batches = [
        [(0, "A", None, True), (0.99, "B", None, False)],
        [(1, "A", "Reloaded", True)],
        [(2, "C", "Other", True)],
        [(2, "C", "Other", True), (2.5, "D", "Late", True)],
        [(4, "A", None, True)],
    ]
    history = MartHistory(workspace, Settings(mart_min_games=2))
    for batch_index, rows in enumerate(daily_batches):
        if batch_index == 2:
            with stopping_at(SnapshotTable, "write", 3):
                history.merge(loads(spark, *rows))
        history.merge(loads(spark, *rows))
    expected = [
        (None, 1, date(2026, 1, 19), date(2026, 1, 21), 2, 0.5, 0.5),
        (None, 2, date(2026, 1, 21), date(2026, 1, 23), 2, 0.5, 0.25),
        (None, 3, date(2026, 1, 23), None, 3, 0.6667, 0.375),
    ]
    columns = (
        "champion_name",
        "version",
        "valid_from",
        "valid_to",
        "games_played",
        "win_rate",
        "pick_rate",
    )
    assert rows_of(history.read(), *columns) == expected

    history.merge(loads(spark, *{row for rows in daily_batches for row in rows}))
    assert rows_of(history.read(), *columns) == expected
    history.register()
    as_of = [
        spark.sql(f"SELECT pick_rate FROM {AS_OF_FUNCTION}(DATE '2026-01-{day}')")
        for day in (18, 20, 21, 30)
    ]
    assert list(map(rows_of, as_of)) == [[], [(0.5,)], [(0.25,)], [(0.375,)]]


def test_low_min_games_selects_small_sample_champion_whose_win_rate_regresses(spark):
    results = [
        (0, "21.9", "Lucky", [True]),
        (0, "21.9", "Solid", [True, True, False]),
        (0, "21.8", "Outdated", [True] * 5),
        (1, "21.8", "Lucky", [False, False]),
        (1, "21.9", "Lucky", [True, False]),
        (3, "21.9", "Never followed", [True] * 3),
    ]
    rows = [
        fact_row(
            0,
            champion_name=champion,
            patch=patch,
            win=won,
            game_start=MONDAY + timedelta(weeks=week),
        )
        for week, patch, champion, outcomes in results
        for won in outcomes
    ]
    backtest_df = backtest.follow_top_champions(
        facts(spark, rows), [1, 3, 4], Settings(top_n=1, roles=("TOP",))
    )
    assert rows_of(backtest_df) == [
        (1, "TOP", 1, 1, 1.0, 4, 0.25),
        (3, "TOP", 1, 3, 2 / 3, 0, None),
        (4, "TOP", 0, 0, None, 0, None),
    ]
