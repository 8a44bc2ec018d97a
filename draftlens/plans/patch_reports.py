"""A report archive with one folder per patch, so a new patch doesn't overwrite the previous patch's reports."""

import logging
import re
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from draftlens.functions.patches import release_order
from draftlens.operators import reports, stats
from draftlens.plans import refresh
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import report_files

logger = logging.getLogger(__name__)

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_COUNT_COLUMNS = ("files", "malformed", "valid_rows", "removed_rows", "total_matches")


def run(
    files: DataFrame,
    patches: Iterable[str] | None,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> refresh.RefreshResult:
    """Overwrite the three reports in `workspace.patch_reports/<patch>` for `patches`, or all numeric patches if None.

    Documents are parsed once for all patches, and other patches' reports are unchanged. A patch with too few games, or
    none, gets empty lists and a warning for each. A batch that fails the quality gate or has no valid rows raises
    `BatchRejectedError`, and a patch that is not a valid folder name raises ValueError. In both cases nothing is
    published.
    """
    settings = replace(settings, patch=None, indent_reports=True)
    requested_patches = None if patches is None else sorted(set(patches))
    if invalid_patches := [
        patch
        for patch in requested_patches or ()
        if not _FOLDER_NAME_PATTERN.fullmatch(patch)
    ]:
        raise ValueError(f"These patches can't name a folder: {invalid_patches}")
    transformed = refresh.transform(
        files, workspace.quarantine, settings=settings, needs_patch=False
    )
    validation_result = transformed.verdict()
    champion_stats = transformed.champion_stats
    overviews = _build_overviews(champion_stats, requested_patches, settings)
    empty_roles = {
        row.patch: row.empty_roles for row in overviews.orderBy("patch").collect()
    }
    for patch, roles in empty_roles.items():
        refresh.warn_empty_roles(roles, patch)
    counts = {name: validation_result[name] for name in _COUNT_COLUMNS}
    logger.info("transform: %s", counts)

    group_keys = ["report_patch"]
    report_patch = col("patch").alias("report_patch")
    summaries = overviews.select(
        "*",
        report_patch,
        lit(validation_result["total_matches"]).cast("bigint").alias("total_matches"),
    )
    rendered = reports.render(
        champion_stats.select("*", report_patch),
        summaries,
        run_time,
        group_keys,
        settings,
        col("report_patch"),
    )
    published = report_files.publish_reports(
        rendered, workspace.patch_reports, group_keys
    )
    output = {"reports": len(published), "empty_roles": empty_roles}
    return refresh.RefreshResult({"transform": counts, "output": output}, published)


def _build_overviews(
    champion_stats: DataFrame, requested_patches: list[str] | None, settings: Settings
) -> DataFrame:
    """Return one overview row per patch to publish, including requested patches with no games."""
    if requested_patches is None:
        return stats.build_patch_overviews(
            champion_stats.filter(release_order(col("patch")).isNotNull()),
            settings=settings,
        )
    placeholders = champion_stats.sparkSession.range(1).select(
        explode(lit(requested_patches).cast("array<string>")).alias("patch")
    )
    patch_stats = champion_stats.filter(col("patch").isin(requested_patches))
    return stats.build_patch_overviews(
        patch_stats.unionByName(placeholders, allowMissingColumns=True),
        settings=settings,
    )
