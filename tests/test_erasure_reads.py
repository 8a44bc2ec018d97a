"""Test how many rows an erasure reads. All players and documents, including the corrupted ones, are synthetic."""

from draftlens.plans import erasure
from draftlens.plans.workspace import Workspace
from tests.builders import file_rows, frame, rows_of
from tests.counters import count_rows_read
from tests.test_housekeeping import dump_parquet_contents, document_with_players


def test_scans_store_once_and_rereads_only_affected_files(spark, workspace):
    affected = file_rows(
        [document_with_players("A", "gone"), document_with_players("B", "stays")],
        "2026-02-01",
    )
    unaffected = file_rows(
        [document_with_players(f"C{i}", "stays") for i in range(50)], "2026-02-02"
    )
    workspace.raw_store.add_files(frame(spark, "match_files", affected + unaffected))
    puuids_df = frame(spark, "puuid string", [("gone",)])
    n_scanned = len(affected + unaffected)
    n_rewritten = len(affected)
    n_reread = len(affected)
    assert (
        count_rows_read(spark, lambda: erasure.run(puuids_df, workspace))
        == n_scanned + n_rewritten + n_reread
    )
    assert "gone" not in dump_parquet_contents(workspace)


def test_erases_and_counts_edge_case_rows_in_paths_with_special_characters(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path / "my störe"))
    texts = [
        document_with_players("A", "gone", None, ""),
        document_with_players("A", "gone"),
        document_with_players("B"),
        '{"gone',
        "",
        None,
    ]
    for run_folder in ("2026-02-01", "a run: 100% é"):
        workspace.raw_store.add_files(
            frame(spark, "match_files", file_rows(texts, run_folder))
        )
    result = erasure.run(
        frame(spark, "puuid string", zip(["gone", "gone", "", None])), workspace
    )
    assert result.counts == {
        "raw": {"redacted": 4, "emptied": 2, "files_rewritten": 2},
        "cache": {"deleted": 0, "files_rewritten": 0},
    }
    assert "gone" not in dump_parquet_contents(workspace)
    stored_payloads = [
        text
        for _, text in rows_of(workspace.raw_store.as_files(), "file_path", "payload")
    ]
    assert stored_payloads[2:6] == stored_payloads[8:] == [texts[2], None, "", None]
