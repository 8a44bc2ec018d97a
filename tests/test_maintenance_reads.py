"""Tests for which data maintenance rereads after a restart. All documents, including malformed ones, are synthetic."""

from draftlens.plans import maintenance
from draftlens.plans.workspace import Workspace
from tests.builders import document, file_rows, frame, rows_of
from tests.counters import count_rows_read

CUTOFF = "2026-02-16"
OLD = "2026-02-01"
NEW = "2026-02-20"
OLD_FILES = file_rows(
    [
        "{",
        None,
        "",
        document("A"),
        document("A"),
        document("Nobody", []),
        document("Late"),
    ],
    OLD,
)


def workspace_interrupted_after_archiving(spark, workspace: Workspace) -> Workspace:
    workspace.raw_store.add_files(
        frame(spark, "match_files", OLD_FILES[:-1] + file_rows([document("B")], NEW))
    )
    maintenance.archive_runs(workspace, CUTOFF)
    return Workspace(spark, workspace.root.path)


def entries(workspace: Workspace) -> dict[str, int]:
    return dict(rows_of(maintenance.build_inventory(workspace), "store", "entries"))


def test_restart_does_not_reread_archived_runs(spark, workspace):
    restarted = workspace_interrupted_after_archiving(spark, workspace)
    assert count_rows_read(spark, lambda: maintenance.run(restarted, CUTOFF)) == 0
    assert entries(restarted) == {"archive": 20, "quarantine": 3, "raw": 1}


def test_run_modified_after_interruption_is_rearchived_without_duplicates(
    spark, workspace
):
    restarted = workspace_interrupted_after_archiving(spark, workspace)
    restarted.raw_store.add_files(frame(spark, "match_files", OLD_FILES))
    maintenance.archive_runs(restarted, CUTOFF)
    assert restarted.archive.read().count() == 30

    restarted.recovered.add_missing(
        frame(
            spark, restarted.recovered.schema, [(OLD_FILES[0][0], document("M"), OLD)]
        )
    )
    maintenance.archive_runs(restarted, CUTOFF)
    assert restarted.archive.read().count() == 40

    restarted.archive.drop([OLD])
    maintenance.run(restarted, CUTOFF)
    assert entries(restarted) == {"archive": 40, "quarantine": 3, "raw": 1}
