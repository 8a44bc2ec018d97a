"""Build and publish the three reports from raw match documents, subject to data quality checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from draftlens.operators import documents, reports, stats
from draftlens.plans.screening import screening
from draftlens.plans.workspace import Workspace
from draftlens.quality.reports import role_warnings
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import match_files, report_files
from draftlens.sources.storage import Location, materialize
from draftlens.sources.versioned import SnapshotTable

logger = logging.getLogger(__name__)

VALIDATION_RESULT_SCHEMA = (
    "files bigint, malformed bigint, valid_rows bigint, patch string, total_matches bigint, "
    "total_champions_tracked bigint, empty_roles array<string>, removed_rows bigint, failure string"
)
_SUMMARY_COLUMNS = (
    "files",
    "malformed",
    "valid_rows",
    "patch",
    "total_matches",
    "total_champions_tracked",
    "empty_roles",
)
_PARSED_ROWS_SQL = (
    "sum(size(participants)) FILTER (WHERE reason IS NULL) AS parsed_rows"
)
_FAILURE_REASON_SQL = """
    CASE WHEN NOT passed THEN format_string('%d of %d documents failed to parse', malformed, files)
         WHEN valid_rows IS NULL THEN 'no data: there is no valid participant row'
         WHEN patch IS NULL THEN 'no data: no match has ' || needed_patch
    END AS failure"""


class BatchRejectedError(ValueError):
    """Raised when a batch has too many malformed documents or no usable data. Nothing is published."""


@dataclass(frozen=True)
class TransformResult:
    """The output of the transform step, consumed by the publish step.

    Attributes:
        champion_stats: Unrounded statistics for every batch.
        verdicts: Validation results, one row per batch: counts, current patch and `failure` (null if it passed).
    """

    champion_stats: DataFrame
    verdicts: DataFrame

    def verdict(self) -> dict:
        """Return a single batch's counts and reported patch. Raises `BatchRejectedError` if it failed validation."""
        result = self.verdicts.first().asDict()
        if failure := result.pop("failure"):
            raise BatchRejectedError(failure)
        return result

    def require_passing(self) -> dict:
        """Return the result of `verdict`, logging a warning for each role with an empty champion list."""
        result = self.verdict()
        warn_empty_roles(result["empty_roles"], result["patch"])
        return result


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: the counts of each stage that ran, and the published files."""

    counts: dict[str, dict]
    files: list[Location]


def warn_empty_roles(roles: Sequence[str], patch: str) -> None:
    """Log a warning for each of `roles` that it has no eligible champions."""
    for role in roles:
        logger.warning(
            "The list for %s is empty: no champion has enough games on patch %s",
            role,
            patch,
        )


def transform(
    files: DataFrame,
    quarantine: SnapshotTable | None,
    group_cols: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    needs_patch: bool = True,
) -> TransformResult:
    """Validate and aggregate documents, with one batch per `group_cols` group or a single batch if none are given.

    Malformed documents are written to `quarantine`, if provided. With `needs_patch`, a batch fails unless it has a
    match on the configured patch, or on any numeric patch when none is configured.
    """
    required_patch = (
        "a numeric patch" if settings.patch is None else f"patch {settings.patch}"
    )
    with screening(
        documents.parse_documents(files), quarantine and quarantine.write
    ) as parsed:
        valid_rows = documents.filter_valid_rows(
            documents.flatten(parsed.filter("reason IS NULL")), settings
        )
        aggregates = materialize(stats.tally(valid_rows, group_cols, overall=True))
        # Each batch aggregates to one row per pick and patch. Co-locate these rows to avoid downstream shuffles.
        aggregates = (
            aggregates.repartition(*group_cols)
            if group_cols
            else aggregates.coalesce(1)
        )
        checks = documents.check_malformed_ratio(
            parsed, group_cols, settings, _PARSED_ROWS_SQL
        )
        overview = stats.build_overview(aggregates, group_cols, settings)
        results = materialize(
            _validate_batches(
                checks, overview, group_cols, required_patch if needs_patch else None
            )
        )
    return TransformResult(stats.champion_stats(aggregates, group_cols), results)


def publish(
    transformed: TransformResult,
    output_dir: Location,
    run_time: datetime,
    group_cols: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> list[Location]:
    """Overwrite the three reports for each batch that passed validation, and return their locations."""
    valid_batches = transformed.verdicts.filter("failure IS NULL")
    report_texts = reports.render(
        transformed.champion_stats, valid_batches, run_time, group_cols, settings
    )
    return report_files.publish_reports(report_texts, output_dir, group_cols)


def run(
    files: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> RefreshResult:
    """Publish the reports for one batch, or raise `BatchRejectedError` and leave the existing reports in place."""
    transformed = transform(files, workspace.quarantine, settings=settings)
    counts = transformed.require_passing()
    published = publish(transformed, workspace.reports, run_time, settings=settings)
    return RefreshResult(
        {"transform": counts, "output": {"reports": len(published)}}, published
    )


def replay_latest_folder(
    root: Location,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> RefreshResult:
    """Republish reports from a collector's latest dated folder without modifying ingestion state or source files."""
    return run(match_files.read_latest_folder(root), workspace, run_time, settings)


def publish_without_validation(
    files: DataFrame,
    report: str,
    output_dir: Location,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> list[Location]:
    """Overwrite one report using the well-formed documents, regardless of the malformed ratio."""
    valid_rows = documents.valid_rows(files, settings=settings)
    if report == reports.SUMMARY:
        overview = stats.build_overview(
            stats.tally(valid_rows, overall=True), settings=settings
        )
        report_texts = reports.render_summary(overview, run_time, settings=settings)
    else:
        report_texts = reports.render_lists(
            stats.champion_stats(stats.tally(valid_rows)), [report], settings
        )
    return report_files.publish_reports(report_texts, output_dir)


def backfill(
    files: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> list[Location]:
    """Rebuild the reports for all dated run folders in one pass, treating each folder as an independent batch.

    A run that fails validation publishes nothing and is recorded in `workspace.failed_runs`; other runs continue.
    Empty role lists are logged, and `workspace.role_warnings` compares each run's lists with the previous run's.
    """
    group_cols = ["run_folder"]
    transformed = transform(
        files.filter(match_files.is_dated()), workspace.quarantine, group_cols, settings
    )
    workspace.failed_runs.write(
        transformed.verdicts.filter("failure IS NOT NULL").select(
            *group_cols, "failure"
        )
    )
    workspace.role_warnings.write(
        role_warnings(transformed.champion_stats, transformed.verdicts, settings)
    )
    for row in workspace.role_warnings.read().filter("warning IS NOT NULL").collect():
        logger.warning(
            "Run %s, patch %s: %s is %s",
            row.run_folder,
            row.patch,
            row.team_position,
            row.warning,
        )
    return publish(transformed, workspace.past_reports, run_time, group_cols, settings)


def _validate_batches(
    checks: DataFrame,
    overview: DataFrame,
    group_cols: Sequence[str],
    required_patch: str | None,
) -> DataFrame:
    """Validate each batch from its malformed-ratio check and its overview row (absent if it has no valid rows)."""
    batch_metrics = checks.unionByName(overview, allowMissingColumns=True)
    merged = batch_metrics.groupBy(*group_cols).agg(
        *(
            expr(f"max({name}) AS {name}")
            for name in (*_SUMMARY_COLUMNS, "parsed_rows", "passed")
        ),
        lit(required_patch).cast("string").alias("needed_patch"),
    )
    removed_rows_sql = (
        "zeroifnull(parsed_rows) - zeroifnull(valid_rows) AS removed_rows"
    )
    return merged.selectExpr(
        *group_cols, *_SUMMARY_COLUMNS, removed_rows_sql, _FAILURE_REASON_SQL
    )
