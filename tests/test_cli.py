"""The command line, from a first run to moving the results to another workspace. All input is made up."""

import json

import pyarrow.parquet as pq
import pytest

from draftlens import cli
from tests.builders import document, feed_rows, file_rows, write_tables


@pytest.fixture
def command(spark, capsys):
    def run(*args, **options) -> dict:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([*args, *flags, "--run-time=2026-03-02T06:00"]) == 0
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def folders(tmp_path) -> dict:
    responses = {match_id: document(match_id) for match_id in "AB"}
    tables = write_tables(
        tmp_path / "tables",
        match_files=file_rows([document("Old")]),
        **feed_rows(responses),
    )
    return {"tables": tables, "workspace": tmp_path / "workspace"}


def test_weekly_run_and_migration_to_another_workspace(command, folders, tmp_path):
    settings = '{"min_games": 2, "top_n": 1}'
    counts = command("weekly", settings=settings, **folders)
    assert (counts["ingest"]["documents_saved"], counts["output"]) == (
        2,
        {"reports": 3},
    )
    top_champions = json.loads(
        (folders["workspace"] / "reports/top_champions.json").read_text()
    )
    assert [record["champion"] for record in top_champions["TOP"]] == ["Top100"]

    export_dir = tmp_path / "exported"
    target = tmp_path / "moved"
    command("export", workspace=folders["workspace"], files=export_dir)
    assert command("import-files", files=export_dir, workspace=target) == {
        "cached_ids": 2,
        "processed_ids": 2,
    }
    assert (
        command("replay", files=export_dir, workspace=target, settings=settings)[
            "transform"
        ]
        == counts["transform"]
    )
    assert command("compact", files=export_dir, tables=tmp_path / "archive") == {
        "documents": 2
    }
    assert command("facts", tables=tmp_path / "archive", workspace=target) == {
        "fact_rows": 20
    }
    output_path = command("analyze", only="side_advantage", workspace=target)[
        "side_advantage"
    ]
    assert pq.read_table(output_path)["team_100_wins"].to_pylist() == [2]


def test_full_store_jobs(command, folders):
    assert command("import-tables", **folders) == {"cached_ids": 0, "processed_ids": 0}
    assert command("stream", "new-matches", **folders) == {"rows": 2}
    assert command("daily", "ingest", **folders) == {"files": 2}
    assert command("daily", "transform", **folders)["total_matches"] == 3
    assert len(command("daily", "output", **folders)["published"]) == 3
    assert command("backfill", **folders) == {"reports": 6, "failed_runs": {}}
    assert command("season", since="2026-03-01", **folders) == {"groups": 10}
    assert command("warehouse", settings='{"mart_min_games": 3}', **folders) == {
        "mart_rows": 10
    }


def test_workspace_repair_and_maintenance_jobs(command, folders, tmp_path):
    workspace = folders["workspace"]
    assert command("catch-up", first="2026-03-02", last="2026-03-03", **folders) == {
        "saved": 2,
        "skipped": 2,
    }
    assert command("patches", only="21.9", **folders)["output"]["reports"] == 3
    assert command(
        "replay-quarantine", "--renamed", "gameDuration", "gameLength", **folders
    ) == {"runs": []}
    assert command("repair", **folders) == {}
    assert command("history", **folders) == {"versions": 0, "closed": 0}
    assert command("migrate", workspace=workspace) == {
        "merged_appends": {"raw": 0, "ledger": 0, "cache": 0}
    }
    assert (
        command("maintain", cutoff="2026-04-01", workspace=workspace)["retired_runs"]
        == []
    )
    (tmp_path / "puuids.txt").write_text("TOP-100\np-A\n")
    erasure_counts = command(
        "erase", puuids=tmp_path / "puuids.txt", workspace=workspace
    )
    assert (erasure_counts["raw"]["redacted"], erasure_counts["cache"]["deleted"]) == (
        2,
        1,
    )


def test_runs_named_query(command, folders):
    assert command("query", "current_patch", tables=folders["tables"]) == {
        "first_rows": [{"patch": "21.9"}]
    }


def test_rejected_batch_returns_nonzero_exit_code(spark, tmp_path, caplog):
    tables = write_tables(
        tmp_path / "tables", match_files=file_rows(["not a document"])
    )
    assert (
        cli.main(
            [
                "weekly",
                "--dry-run",
                f"--tables={tables}",
                f"--workspace={tmp_path / 'workspace'}",
            ]
        )
        == 1
    )
    assert "1 of 1 documents failed to parse" in caplog.text


def test_patch_option_selects_report_patch(command, tmp_path):
    rows = file_rows([document("A"), document("B", gameVersion="21.8")])
    folders = {
        "tables": write_tables(tmp_path / "tables", match_files=rows),
        "workspace": tmp_path / "workspace",
    }
    assert (
        command("weekly", "--dry-run", patch="21.8", **folders)["transform"]["patch"]
        == "21.8"
    )


def test_lists_available_queries(capsys):
    assert cli.main(["list"]) == 0
    assert "top_champions_per_role" in json.loads(capsys.readouterr().out)
