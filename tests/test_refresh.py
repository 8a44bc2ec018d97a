"""Tests for publishing the three reports. The corrupted payloads are synthetic."""

import json
from pathlib import Path

import pytest

from draftlens.operators.queries import nest_by_role
from draftlens.plans import queries, refresh
from draftlens.plans.workspace import Workspace
from draftlens.portable_sql import expand_references
from draftlens.settings import ROLES, Settings
from draftlens.sources import match_files
from draftlens.sources.storage import Location
from tests.builders import (
    RUN_TIME,
    document,
    file_rows,
    files,
    frame,
    rows_of,
    champion_documents,
)
from tests.comparison import fetch

BATCH = [
    *champion_documents("Ash", 1, 16),
    *champion_documents("Birch", 7, 12),
    *champion_documents("Cedar", 5, 10),
    *champion_documents("Rare", 9, 9),
    *champion_documents("Old", 10, 10, gameVersion="9.24.1"),
    "{broken",
]


def published(folder: Location) -> dict[str, dict]:
    return {
        path.name: json.loads(path.read_text())
        for path in Path(folder.path).glob("[!.]*")
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh.run(
        files(spark, champion_documents("Replaced", 5, 10)), workspace, RUN_TIME
    )
    refresh.run(files(spark, BATCH), workspace, RUN_TIME)
    return workspace


def test_output_folder_contains_only_the_three_reports(refreshed):
    assert set(published(refreshed.reports)) == {
        "meta_summary.json",
        "top_champions.json",
        "champions_by_role.json",
    }


def test_summary(refreshed):
    assert list(published(refreshed.reports)["meta_summary.json"].items()) == [
        ("patch", "21.9"),
        ("region", "EUW"),
        ("tiers", ["CHALLENGER", "GRANDMASTER"]),
        ("total_matches", 57),
        ("total_champions_tracked", 4),
        ("last_updated", "2026-03-02T06:00:00Z"),
    ]


def test_top_champions(refreshed):
    top = published(refreshed.reports)["top_champions.json"]
    assert [(role, len(records)) for role, records in top.items()] == list(
        zip(ROLES, [2, 0, 0, 0, 0], strict=True)
    )
    expected = {
        "win_rate": 0.583,
        "pick_rate": 0.255,
        "avg_kda": 4.0,
        "games": 12,
        "champion": "Birch",
    }
    assert list(top["TOP"][0].items()) == list(expected.items())


def test_champions_by_role(refreshed):
    by_role = published(refreshed.reports)["champions_by_role.json"]
    assert tuple(by_role) == ROLES
    assert [record["champion"] for record in by_role["TOP"]] == [
        "Birch",
        "Cedar",
        "Ash",
    ]
    extra_fields = {"team_position": "TOP", "patch": "21.9", "wins": 1}
    expected = extra_fields | {
        "win_rate": 0.062,
        "pick_rate": 0.34,
        "avg_kda": 4.0,
        "games": 16,
        "champion": "Ash",
    }
    assert list(by_role["TOP"][-1].items()) == list(expected.items())


@pytest.mark.parametrize(
    "query",
    [
        queries.write_meta_summary,
        queries.write_top_champions,
        queries.write_champions_by_role,
        nest_by_role,
    ],
)
def test_report_json_matches_sql_results(spark, league_dir, query):
    def fetch_by_role(statement: str, exclude: str) -> dict:
        template = f"SELECT * EXCLUDE ({exclude}) FROM ${{{statement}}} WHERE team_position = '%s' ORDER BY rank"
        return {
            role: fetch(league_dir, expand_references(template % role))
            for role in ROLES
        }

    expected = {
        "meta_summary": lambda: fetch(
            league_dir, expand_references("FROM ${meta_summary}")
        )[0],
        "top_champions": lambda: fetch_by_role(
            "top_champions_per_role", exclude="team_position, rank"
        ),
        "champions_by_role": lambda: fetch_by_role("champions_by_role", exclude="rank"),
    }
    report_rows = rows_of(query(spark, league_dir))
    assert report_rows
    for report_name, report_json in report_rows:
        assert json.loads(report_json) == expected[report_name]()


@pytest.mark.parametrize(
    ("payloads", "complaint"),
    [
        ([document()] * 17 + ["<html>", None], "2 of 19 documents failed to parse"),
        ([], "no valid participant row"),
        ([document(gameDuration=300)], "no valid participant row"),
        ([document(gameVersion="22")], "no match has a numeric patch"),
    ],
)
def test_rejected_batch_preserves_previous_reports(
    spark, refreshed, payloads, complaint
):
    previous_reports = published(refreshed.reports)
    with pytest.raises(refresh.BatchRejectedError, match=complaint):
        refresh.run(files(spark, payloads), refreshed, RUN_TIME)
    assert published(refreshed.reports) == previous_reports


def test_malformed_documents_are_quarantined_even_if_their_batch_is_rejected(
    spark, workspace
):
    with pytest.raises(refresh.BatchRejectedError):
        refresh.run(files(spark, [document(), "{}"]), workspace, RUN_TIME)
    assert rows_of(workspace.quarantine.read()) == [
        ("raw/2026-02-25/matches/0001.json", "2026-02-25", "no_info", "{}")
    ]
    assert not workspace.reports.exists()


def test_backfill_validates_each_run_independently(spark, workspace):
    rows = (
        file_rows(BATCH, "2026-02-01")
        + file_rows([document(), ""], "2026-02-02")
        + file_rows(BATCH, "debug")
    )
    refresh.backfill(
        frame(spark, "match_files", rows + file_rows([document()], "2026-02-03")),
        workspace,
        RUN_TIME,
    )
    assert [folder.name for folder in workspace.past_reports.glob("*")] == [
        "2026-02-01",
        "2026-02-03",
    ]
    assert published(workspace.past_reports / "2026-02-03")["top_champions.json"] == {
        role: [] for role in ROLES
    }
    assert rows_of(workspace.failed_runs.read()) == [
        ("2026-02-02", "1 of 2 documents failed to parse")
    ]


def test_replay_reads_only_latest_dated_folder_and_counts_empty_files(
    spark, workspace, tmp_path
):
    root = Location(spark, str(tmp_path / "a collector"))
    rows = file_rows([*champion_documents("Ash", 5, 20), None, ""], "2099-13-45")
    rows += [
        row
        for folder in ("2026-02-25", "debug", "2100-01-01_copy")
        for row in file_rows(["broken"], folder)
    ]
    match_files.write_files(frame(spark, "match_files", rows), root)
    counts = refresh.replay_latest_folder(root, workspace, RUN_TIME).counts["transform"]
    assert (counts["files"], counts["malformed"], counts["total_matches"]) == (
        22,
        2,
        20,
    )
    empty_files = [(f"raw/2099-13-45/matches/00{index}.json",) for index in (20, 21)]
    assert rows_of(workspace.quarantine.read(), "file_path") == empty_files
    assert not (workspace.root / "state").exists()


def test_replay_fails_without_a_dated_folder(spark, workspace, tmp_path):
    (tmp_path / "raw/debug").mkdir(parents=True)
    with pytest.raises(match_files.NoRunFolderError):
        refresh.replay_latest_folder(
            Location(spark, str(tmp_path)), workspace, RUN_TIME
        )


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "raw/2026-02-25/matches/folder.json").mkdir(parents=True)
    for name, text in {
        "A.json": "a",
        "_B.json": "b",
        ".é :%.json": "c",
        "empty.json": "",
        "notes.txt": "d",
    }.items():
        (tmp_path / "raw/2026-02-25/matches" / name).write_text(text)
    files_df = match_files.read_latest_folder(Location(spark, str(tmp_path)))
    assert rows_of(files_df, "payload") == [("",), ("a",), ("b",), ("c",)]


def test_refresh_reports_empty_roles_on_new_patch_and_supports_patch_override(
    spark, workspace, caplog
):
    files_df = files(
        spark,
        [
            *champion_documents("Ash", 5, 10),
            document("new", gameVersion="21.10.1"),
            document(gameDuration=60),
        ],
    )
    counts = refresh.run(files_df, workspace, RUN_TIME).counts["transform"]
    assert (counts["patch"], counts["empty_roles"], counts["removed_rows"]) == (
        "21.10",
        list(ROLES),
        10,
    )
    assert "The list for TOP is empty" in caplog.text

    counts = refresh.run(
        files_df, workspace, RUN_TIME, Settings(patch="21.9", indent_reports=True)
    ).counts["transform"]
    reports = published(workspace.reports)
    assert counts["empty_roles"] == list(ROLES[1:])
    assert [
        reports["meta_summary.json"][key]
        for key in ("patch", "total_champions_tracked")
    ] == ["21.9", 1]
    assert [
        reports[f"{name}.json"]["TOP"][0]["games"]
        for name in ("top_champions", "champions_by_role")
    ] == [10, 10]
    assert (
        Path(workspace.reports.path, "meta_summary.json")
        .read_text()
        .startswith('{\n  "patch"')
    )

    with pytest.raises(refresh.BatchRejectedError, match="no match has patch 1.1"):
        refresh.run(files_df, workspace, RUN_TIME, Settings(patch="1.1"))
