"""Erase players from the stored documents and the identity cache without changing any champion statistic.

Every Parquet file that references one of the players, active or superseded, is rewritten in place, so the stores retain
no earlier version. An interrupted erasure is safe to rerun. Downstream tables derived from the documents, such as the
fact tables and the latest quarantine, must be rebuilt and their old versions expired.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from draftlens.operators import erasure
from draftlens.operators.erasure import Players
from draftlens.operators.skew import broadcast_if_small
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import rewriting
from draftlens.sources.appends import AppendTable
from draftlens.sources.rewriting import ROW_LOCATION_COLUMNS
from draftlens.sources.storage import STAGING_PREFIX, materialize
from draftlens.sources.tables import spread

logger = logging.getLogger(__name__)


class StatisticsChangedError(RuntimeError):
    """Raised when an erasure would change the champion statistics. The store is left unmodified."""


@dataclass(frozen=True)
class ErasureResult:
    """The outcome of an erasure.

    Attributes:
        counts: Change counts per store, including superseded copies. Contains no player identifiers.
        actions: (file_path, action) of the imported files in the raw store that were `redacted` or `emptied`.
    """

    counts: dict[str, dict[str, int]]
    actions: DataFrame


def run(
    puuids: DataFrame, workspace: Workspace, settings: Settings = DEFAULTS
) -> ErasureResult:
    """Erase the players in the `puuid` column from the raw, recovered and retired malformed stores, and the cache."""
    players = Players.of(puuids)
    stores = {
        "recovered": workspace.recovered,
        "retired_malformed": workspace.retired_malformed,
    }
    stores = {"raw": workspace.raw_store.table} | {
        name: table for name, table in stores.items() if table.location.exists()
    }
    results = {
        name: _erase_documents(table, players, settings)
        for name, table in stores.items()
    }
    counts = {name: store_counts for name, (store_counts, _) in results.items()}
    # Erase from the cache last: the player list may be derived from it and would be needed again on a retry.
    counts["cache"] = _erase_pairs(workspace.identity_cache.table, players)
    for table in (*stores.values(), workspace.identity_cache.table):
        for folder in table.location.glob(f"{STAGING_PREFIX}*"):
            logger.warning(
                "A killed job left %s behind, which may name erased players; remove it.",
                folder,
            )
    logger.info("erased: %s", counts)
    return ErasureResult(
        counts,
        results["raw"][1]
        .filter("file_path IS NOT NULL")
        .select("file_path", "action")
        .distinct(),
    )


def _erase_documents(
    table: AppendTable, players: Players, settings: Settings
) -> tuple[dict[str, int], DataFrame]:
    stored = rewriting.read_physical_rows(table)
    keys = [*ROW_LOCATION_COLUMNS, "file_path"]
    inspected = materialize(erasure.inspect_documents(spread(stored), players, keys))
    affected_rows = materialize(
        erasure.find_affected_documents(inspected, players, keys)
    )
    files, affected_count, emptied_count = _summarize_affected_files(
        affected_rows, "count_if(action = 'emptied')"
    )
    counts = {"redacted": affected_count - emptied_count, "emptied": emptied_count}
    if not affected_count:
        return counts | {"files_rewritten": 0}, affected_rows
    in_affected_file = col("stored_in").isin(files)
    with_actions = stored.filter(in_affected_file).join(
        broadcast_if_small(affected_rows.drop("file_path"), affected_count),
        list(ROW_LOCATION_COLUMNS),
        "left",
    )

    def check_statistics_unchanged(rewritten: DataFrame) -> None:
        if not erasure.diff_statistics(
            inspected.filter(in_affected_file), rewritten, settings
        ).isEmpty():
            raise StatisticsChangedError(
                f"Erasure would change the champion statistics of {table.location}."
            )

    rows = with_actions.withColumn("payload", erasure.erased_payload()).select(
        stored.columns
    )
    return (
        counts
        | {
            "files_rewritten": rewriting.replace_files(
                table, files, rows, check_statistics_unchanged
            )
        },
        affected_rows,
    )


def _erase_pairs(table: AppendTable, players: Players) -> dict[str, int]:
    stored = rewriting.read_physical_rows(table)
    rows_to_delete = materialize(
        players.among(stored.select(*ROW_LOCATION_COLUMNS, "puuid")).drop("puuid")
    )
    files, deleted_count = _summarize_affected_files(rows_to_delete)
    if not deleted_count:
        return {"deleted": 0, "files_rewritten": 0}
    file_rows = stored.filter(col("stored_in").isin(files))
    retained_rows = file_rows.join(
        broadcast_if_small(rows_to_delete, deleted_count),
        list(ROW_LOCATION_COLUMNS),
        "left_anti",
    )
    return {
        "deleted": deleted_count,
        "files_rewritten": rewriting.replace_files(table, files, retained_rows),
    }


def _summarize_affected_files(affected_rows: DataFrame, *extra_aggregates: str) -> Row:
    """Return the Parquet files containing `affected_rows`, the row count, and any extra SQL aggregates."""
    return affected_rows.selectExpr(
        "sort_array(collect_set(stored_in))", "count(*)", *extra_aggregates
    ).first()
