"""The daily refresh as three scheduler tasks. They share only persisted data, and each can be retried independently.

Unlike the weekly run, the daily refresh reports on the entire raw store.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from draftlens.functions import clock
from draftlens.operators.stats import STATS_SCHEMA
from draftlens.plans import ingest, refresh
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import Location
from draftlens.sources.tables import Feeds
from draftlens.sources.versioned import SnapshotTable


def ingest_task(
    feeds: Feeds,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> dict:
    """Ingest new matches and update the cache and ledger. Returns the file count for the run date."""
    ingest.run(feeds, workspace, run_time, settings)
    return {"files": workspace.raw_store.read(clock.run_date(run_time)).count()}


def transform_task(
    workspace: Workspace,
    run_time: datetime,
    archive: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> dict:
    """Validate the raw store and `archive`, stage their statistics, and return their counts and current patch."""
    transformed = refresh.transform(
        workspace.all_documents(archive), workspace.quarantine, settings=settings
    )
    counts = transformed.require_passing()
    stats_table, handoff_table = _staging_tables(workspace, run_time)
    # Write the handoff table last as the commit marker: statistics are staged only once it has the same version.
    version = handoff_table.next_version()
    stats_table.write(transformed.champion_stats, version)
    handoff_table.write(transformed.verdicts, version)
    return counts


def output_task(
    workspace: Workspace, run_time: datetime, settings: Settings = DEFAULTS
) -> list[Location]:
    """Publish the three reports from what the same date's transform task staged, without reading a document."""
    stats_table, handoff_table = _staging_tables(workspace, run_time)
    if not handoff_table.versions():
        raise FileNotFoundError(
            f"No statistics are staged for {clock.run_date(run_time)}; run the transform task."
        )
    staged = refresh.TransformResult(
        stats_table.read(before=handoff_table.next_version()), handoff_table.read()
    )
    return refresh.publish(staged, workspace.reports, run_time, settings=settings)


def _staging_tables(
    workspace: Workspace, run_time: datetime
) -> tuple[SnapshotTable, SnapshotTable]:
    folder = workspace.root / f"staging/{clock.run_date(run_time)}"
    stats_table = SnapshotTable(folder / "champion_stats", STATS_SCHEMA)
    return stats_table, SnapshotTable(
        folder / "handoff", refresh.VALIDATION_RESULT_SCHEMA
    )
