"""Migrate a standalone collector's JSON state and its many small match files into a workspace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from draftlens.plans.workspace import Workspace
from draftlens.sources import match_files, state_files
from draftlens.sources.storage import (
    Location,
    append_parquet,
    read_parquet,
    materialize_table,
)


def seed_state(
    workspace: Workspace,
    cache: DataFrame | None = None,
    ledger: DataFrame | None = None,
) -> Workspace:
    """Add existing cache and ledger tables, each with one row per id, to the workspace's state."""
    if cache is not None:
        workspace.identity_cache.add_imported(cache)
    if ledger is not None:
        workspace.ledger.add(ledger)
    return workspace


def import_caches(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge JSON cache files into the stored cache and return it with audit columns. Existing entries take precedence.

    `origin` is `table` for an existing entry and `file` for an imported one, `files` counts the files containing the
    id, and `conflict` is true if the table and files together map the id to more than one puuid.
    """
    caches = _quarantine_unreadable(
        state_files.parse_caches(files), state_files.CACHE, workspace
    )
    incoming = materialize_table(state_files.aggregate_cache_entries(caches))
    existing = workspace.identity_cache.read()
    workspace.identity_cache.add_imported(
        incoming.selectExpr("summoner_id", "least_puuid AS puuid")
    )
    return _with_origin(
        workspace.identity_cache.read(), existing, incoming, "summoner_id"
    ).selectExpr(
        "summoner_id",
        "puuid",
        "origin",
        "files",
        "coalesce(least_puuid != puuid OR greatest_puuid != puuid, false) AS conflict",
    )


def import_ledgers(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge JSON ledger files into the stored ledger, and return it with each id's `origin` and number of `files`."""
    ledgers = _quarantine_unreadable(
        state_files.parse_ledgers(files), state_files.LEDGER, workspace
    )
    incoming = materialize_table(state_files.aggregate_ledger_ids(ledgers))
    existing = workspace.ledger.read()
    workspace.ledger.add(incoming)
    return _with_origin(workspace.ledger.read(), existing, incoming, "match_id")


def compact_files(
    root: Location, table: Location, run_folders: Sequence[str] | None = None
) -> DataFrame:
    """Copy the non-empty files of run folders, byte for byte, into a table partitioned by run folder, and return it.

    Files already in the table are skipped without being opened, and the source is not modified. `run_folders` defaults
    to all dated folders.
    """
    run_folders = (
        match_files.list_dated_folders(root)
        if run_folders is None
        else list(run_folders)
    )
    existing = read_parquet(table, match_files.SCHEMA, partitioned=True).filter(
        col("run_folder").isin(run_folders)
    )
    source_files = match_files.list_files(root, run_folders).filter("size > 0")
    new_files = match_files.read_files(
        root, source_files.join(existing, "file_path", "left_anti")
    )
    # Rebalancing gives a small run one file and splits a large run over as many tasks as it needs.
    append_parquet(new_files.hint("rebalance", "run_folder"), table, "run_folder")
    return read_parquet(table, match_files.SCHEMA, partitioned=True)


def _quarantine_unreadable(
    parsed: DataFrame, kind: str, workspace: Workspace
) -> DataFrame:
    """Quarantine the unreadable state files and return the readable ones."""
    quarantine = workspace.unreadable_state(kind)
    quarantine.write(state_files.unreadable(parsed))
    return state_files.exclude_files(parsed, quarantine.read())


def _with_origin(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame, join_key: str
) -> DataFrame:
    existing_keys = existing.selectExpr(join_key, "'table' AS origin")
    return (
        merged.join(existing_keys, join_key, "left")
        .join(incoming, join_key, "left")
        .fillna({"origin": "file", "files": 0})
    )
