"""Weekly job: ingest new matches, then build reports from that batch only."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from draftlens.functions import clock
from draftlens.plans import ingest, refresh
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import match_files
from draftlens.sources.tables import Feeds, spread

logger = logging.getLogger(__name__)


def run(
    feeds: Feeds | None,
    workspace: Workspace,
    run_time: datetime,
    archive: DataFrame | None = None,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
) -> refresh.RefreshResult:
    """Ingest, transform and publish. If the batch is rejected, landed data and existing reports are retained.

    Args:
        feeds: Input data fetched by the collectors. Not required for a dry run.
        workspace: Workspace that holds the pipeline state and published reports.
        run_time: Determines the lookback window, run date and report timestamp.
        archive: A `match_files` table of documents landed outside the workspace.
        dry_run: Skip ingestion and republish the latest dated run.
        settings: Scope and thresholds.
    """
    if dry_run:
        batch = read_latest_batch(workspace, archive)
        counts = {}
    else:
        batch, ingest_counts = ingest_batch(
            feeds, workspace, run_time, archive, settings
        )
        counts = {"ingest": ingest_counts}
        logger.info("ingest: %s", ingest_counts)
        if ingest_counts["ids_new"] and not ingest_counts["documents_saved"]:
            raise refresh.BatchRejectedError(
                f"no data: none of the {ingest_counts['ids_new']} new matches has a document. If an earlier attempt "
                "landed this run's matches and then stopped, publish them with --dry-run."
            )
    refresh_result = refresh.run(batch, workspace, run_time, settings)
    for stage, stage_counts in refresh_result.counts.items():
        logger.info("%s: %s", stage, stage_counts)
    return refresh.RefreshResult(
        {**counts, **refresh_result.counts}, refresh_result.files
    )


def ingest_batch(
    feeds: Feeds,
    workspace: Workspace,
    run_time: datetime,
    archive: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, dict[str, int]]:
    """Run ingestion and return the saved documents and counts. Fall back to the latest batch if no IDs are new."""
    run_date = clock.run_date(run_time)
    is_first_run_of_day = run_date not in workspace.raw_store.run_dates()
    selection = ingest.run(feeds, workspace, run_time, settings)
    counts = ingest.finalize_run(selection, feeds, workspace, run_time, settings)
    if counts["ids_new"] == 0:
        return read_latest_batch(workspace, archive), counts
    batch = workspace.raw_store.as_files(run_date)
    if not is_first_run_of_day:
        new_ids = selection.candidates.filter("NOT processed").select(
            col("match_id").alias("stored_id")
        )
        batch = batch.join(new_ids, "stored_id", "left_semi")
    return batch, counts


def read_latest_batch(workspace: Workspace, archive: DataFrame | None) -> DataFrame:
    """Read the latest dated run's documents from the workspace, the archive or both."""
    latest_stored = max(workspace.raw_store.run_dates(), default=None)
    latest_archived = (
        None if archive is None else match_files.latest_dated_folder(archive)
    )
    latest_folder = max(str(latest_stored or ""), latest_archived or "")
    if not latest_folder:
        raise match_files.NoRunFolderError
    if latest_folder != latest_archived:
        return workspace.raw_store.as_files(latest_stored)
    batch = spread(archive.filter(col("run_folder") == latest_folder))
    if latest_folder == str(latest_stored):
        batch = batch.unionByName(
            workspace.raw_store.as_files(latest_stored), allowMissingColumns=True
        )
    return batch
