"""Maintenance for the append-only stores: archive expired runs in a reduced form and compact small appends.

Each step is atomic and idempotent, so a job interrupted at any point is safe to rerun.
Data dropped from a store is no longer read. `superseded` lists its folders for the storage retention policy.
"""

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    sha2,
    substring,
)

from draftlens.operators import documents
from draftlens.plans import ingest
from draftlens.plans.screening import screening
from draftlens.plans.workspace import Workspace
from draftlens.sources import match_files
from draftlens.sources.appends import MAX_APPENDS
from draftlens.sources.storage import Location


def run(workspace: Workspace, cutoff: str | None = None) -> dict:
    """Archive and drop the runs before `cutoff` (YYYY-MM-DD), compact the remaining data, and return a summary."""
    archived_runs = [] if cutoff is None else archive_runs(workspace, cutoff)
    workspace.raw_store.table.drop(archived_runs)
    return {
        "retired_runs": archived_runs,
        "merged_appends": compact_appends(workspace, 1),
        "superseded": superseded(workspace),
    }


def find_expired_runs(run_folders: Sequence[str], cutoff: str) -> list[str]:
    """Return the dated runs before `cutoff`. The latest run never expires, since a dry run replays it."""
    dated_runs = sorted(filter(match_files.is_dated_name, run_folders))
    return [name for name in dated_runs[:-1] if name < cutoff]


def archive_runs(workspace: Workspace, cutoff: str) -> list[str]:
    """Archive the expired runs and return their names. They are not removed from the raw store.

    Valid documents are flattened to participant rows, and malformed ones are stored intact. Runs that an earlier
    attempt fully archived are not read again.
    """
    # Update the ledger first: an archived match that is missing from it would be fetched again.
    ingest.record(workspace)
    if expired_runs := find_expired_runs(workspace.raw_store.run_folders(), cutoff):
        pending_runs = [
            name
            for name, marker in _get_archive_markers(workspace, expired_runs).items()
            if not marker.exists()
        ]
        stored = workspace.raw_store.as_files(*expired_runs).filter(
            col("run_folder").isin(pending_runs)
        )
        parsed = documents.parse_documents(workspace.as_mended(stored))
        with screening(
            parsed,
            lambda files: workspace.retired_malformed.add_missing(files, pending_runs),
        ) as validated:
            participants = documents.flatten(validated.filter("reason IS NULL"))
            workspace.archive.add_missing(
                participants.select(*documents.FLAT_COLUMNS, "run_folder"), pending_runs
            )
        for marker in _get_archive_markers(workspace, pending_runs).values():
            marker.create()
    return expired_runs


def compact_appends(
    workspace: Workspace, max_appends: int = MAX_APPENDS
) -> dict[str, int]:
    """Compact each run, the ledger and the cache to at most `max_appends` appends. Returns the number merged per store.

    This also migrates stores with a legacy layout by adding a manifest and bucketing the ledger.
    """
    stores = {
        "raw": workspace.raw_store,
        "ledger": workspace.ledger,
        "cache": workspace.identity_cache,
    }
    return {name: store.compact(max_appends) for name, store in stores.items()}


def superseded(workspace: Workspace) -> list[Location]:
    """List the folders that the raw store, the ledger and the cache no longer read."""
    stores = (workspace.raw_store, workspace.ledger, workspace.identity_cache)
    return [folder for store in stores for folder in store.table.superseded()]


def build_inventory(workspace: Workspace) -> DataFrame:
    """Return the row count (`entries`) per store and run, with a `checksum` independent of row order and file layout."""

    def hash_rows(store: str, df: DataFrame, *columns: str) -> DataFrame:
        run_folder = col("run_folder") if "run_folder" in df.columns else lit("")
        text = concat_ws("|", *(col(name).cast("string") for name in columns))
        return df.select(
            lit(store).alias("store"),
            run_folder.alias("run_folder"),
            _checksum(text).alias("digest"),
        )

    digests = (
        hash_rows(
            "raw",
            workspace.raw_store.table.read().withColumnRenamed(
                "run_date", "run_folder"
            ),
            "payload",
        ),
        hash_rows("archive", workspace.archive.read(), *documents.FLAT_COLUMNS),
        hash_rows("quarantine", workspace.retired_malformed.read(), "payload"),
        hash_rows("ledger", workspace.ledger.table.read(), "match_id"),
        hash_rows("cache", workspace.identity_cache.read(), "summoner_id", "puuid"),
    )
    # Beyond about two billion rows, the sum wraps around instead of raising an overflow error.
    checksum = expr(f"bigint(sum(CAST(digest AS DECIMAL(28))) % {1 << 63}) AS checksum")
    return (
        reduce(DataFrame.union, digests)
        .groupBy("store", "run_folder")
        .agg(count("*").alias("entries"), checksum)
    )


def _get_archive_markers(
    workspace: Workspace, run_folders: Sequence[str]
) -> dict[str, Location]:
    """Return the location of the empty folder that marks each run as fully archived.

    Its name includes a hash of the run's input and output appends, so adding or removing one invalidates the marker.
    """
    tables = (
        workspace.raw_store.table,
        workspace.recovered,
        workspace.archive,
        workspace.retired_malformed,
    )
    digests = {name: sha256() for name in run_folders}
    for table in tables:
        for append in table.manifest().of(digests):
            digests[append.partition].update(f"{append.path} {append.size}\n".encode())
    return {
        name: workspace.root / f"archive/receipts/{name}-{digest.hexdigest()}"
        for name, digest in digests.items()
    }


def _checksum(text: Column) -> Column:
    return conv(substring(sha2(text, 256), 1, 8), 16, 10).cast("bigint")
