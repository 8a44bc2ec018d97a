"""Recover from an upstream schema change by repairing quarantined documents and republishing the affected reports."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from draftlens.functions import json_edits
from draftlens.operators import documents
from draftlens.plans import refresh
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import match_files
from draftlens.sources.storage import Location, empty_frame, materialize_table

_RUNS_SCHEMA = (
    "run_folder string, recovered bigint, still_malformed bigint, failure string"
)


@dataclass(frozen=True)
class ReplayResult:
    """The result of a quarantine replay.

    Attributes:
        runs: (run_folder, recovered, still_malformed, failure) for each run with at least one recovered document.
        files: The republished reports. A run with a `failure` still fails validation and publishes none.
    """

    runs: DataFrame
    files: list[Location]


def replay_quarantine(
    field_mapping: Mapping[str, str],
    workspace: Workspace,
    run_time: datetime,
    archive: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> ReplayResult:
    """Repair quarantined documents from dated runs and rebuild the reports of runs with recovered documents.

    `field_mapping` maps the expected name of an `info` field to its new upstream name. Original files are not
    modified; repaired copies are stored separately and take their place in jobs that read all documents.
    The quarantine is updated last, so an interrupted replay reruns in full and rerunning a completed one is a no-op.
    """
    quarantined = workspace.quarantine.read()
    group_cols = ["run_folder"]
    repaired = materialize_table(
        repair_documents(quarantined.filter(match_files.is_dated()), field_mapping)
    )
    run_folders = sorted(
        name for (name,) in repaired.select(group_cols).distinct().collect()
    )
    if not run_folders:
        return ReplayResult(empty_frame(workspace.spark, _RUNS_SCHEMA), [])
    workspace.recovered.add_missing(repaired, run_folders)
    is_affected = col("run_folder").isin(run_folders)
    transformed = refresh.transform(
        workspace.all_documents(archive).filter(is_affected), None, group_cols, settings
    )
    published = refresh.publish(
        transformed, workspace.past_reports, run_time, group_cols, settings
    )
    failures = transformed.verdicts.filter("failure IS NOT NULL").select(
        *group_cols, "failure"
    )
    workspace.failed_runs.write(
        workspace.failed_runs.read().filter(~is_affected).union(failures)
    )
    workspace.quarantine.write(
        quarantined.join(repaired, ["file_path", "run_folder"], "left_anti")
    )
    recovered_counts = (
        workspace.recovered.read(run_folders)
        .groupBy(group_cols)
        .agg(count("*").alias("recovered"))
    )
    validation_results = transformed.verdicts.selectExpr(
        *group_cols, "malformed AS still_malformed", "failure"
    )
    return ReplayResult(
        recovered_counts.join(validation_results, group_cols), published
    )


def repair_documents(
    malformed: DataFrame, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Apply `field_mapping` and return (file_path, run_folder, payload) for the documents that become well-formed."""
    payload = when(col("reason") != "not_object", col("payload"))
    renamed = malformed.withColumn(
        "payload", json_edits.rename_info_fields(payload, dict(field_mapping))
    ).drop("reason")
    return (
        documents.parse_documents(renamed)
        .filter("reason IS NULL")
        .select("file_path", "run_folder", "payload")
    )
