"""Warehouse jobs: load the raw table, build the SQL models over it, and rebuild the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators import documents, facts, warehouse
from draftlens.plans.screening import screening
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import Location, read_parquet

RAW_TABLE = "raw_matches"
STAGING_VIEW = "stg_matches"
MART_TABLE = "fct_champion_stats"


def bootstrap_raw_table(raw_matches: DataFrame, workspace: Workspace) -> None:
    """Initialize the workspace's raw table with the latest loads from an append-only table. No-op if it exists."""
    if not workspace.raw_table.versions():
        workspace.raw_table.write(warehouse.get_latest_loads(raw_matches))


def load_raw_table(
    files: DataFrame, workspace: Workspace, run_time: datetime
) -> DataFrame:
    """Upsert well-formed match files into the raw table by match id. Only new and changed matches are written.

    Returns each written match's id and its `action` (`inserted` or `updated`).
    """
    table = workspace.raw_table
    existing = table.read()
    files_with_ids = documents.parse_documents(files).select(
        *files.columns, "match_id", "reason"
    )
    with screening(files_with_ids, workspace.quarantine.write) as parsed:
        path = table.write(
            warehouse.get_pending_upserts(
                files, parsed.filter("reason IS NULL"), existing, run_time
            )
        )
    existing_ids = existing.selectExpr("match_id", "'updated' AS action")
    return (
        read_parquet(path, "match_id string")
        .join(existing_ids, "match_id", "left")
        .fillna("inserted", "action")
    )


def create_staging_view(
    spark: SparkSession,
    source: str = RAW_TABLE,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Create the staging view over the catalog table `source` in `database` (the current database by default).

    If `source` is temporary, the view must also be temporary and does not belong to any database.
    """
    view_name = _qualify_name(STAGING_VIEW, database)
    modifier = ""
    if spark.catalog.getTable(source).isTemporary:
        view_name, modifier = STAGING_VIEW, "TEMPORARY"
    elif database is None:
        # A temporary view from an earlier call would shadow a permanent view with the same name.
        spark.catalog.dropTempView(STAGING_VIEW)
    spark.sql(
        f"CREATE OR REPLACE {modifier} VIEW {view_name} AS {warehouse.staging_sql(source, settings)}"
    )
    return spark.table(view_name)


def build_models(
    workspace: Workspace,
    source: str = RAW_TABLE,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Create the staging view and rebuild the mart table in `database` or the current one, and return the table.

    The new mart is written to a separate directory before the table location is switched, so readers see no downtime.
    If a table with that name exists but is not owned by this workspace, raises FileExistsError without modifying it.
    """
    spark = workspace.spark
    table = _qualify_name(MART_TABLE, database)
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if table_exists := spark.catalog.tableExists(table):
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        if (
            Location(spark, metadata.get("Location", ".")).parent.absolute
            != workspace.mart.location.absolute
        ):
            raise FileExistsError(
                f"{table} belongs to another workspace; drop it or name another database."
            )
    staged = create_staging_view(spark, source, settings, database)
    location = workspace.mart.write(
        warehouse.with_sort_position(warehouse.mart(staged, settings))
    )
    if table_exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location.sql_literal}")
        spark.catalog.refreshTable(table)
    else:
        register_table(table, warehouse.MART_SCHEMA, location)
    return spark.table(table)


def reset_database(database: str, workspace: Workspace) -> None:
    """Create a sandbox database if needed and drop the raw and mart tables registered by a previous run."""
    workspace.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {(workspace.root / database).sql_literal}"
    )
    for table in (RAW_TABLE, MART_TABLE):
        workspace.spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")


def register_table(name: str, schema: str, location: Location) -> None:
    """Register existing Parquet files as an external table. Dropping the table does not delete the files."""
    location.spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {location.sql_literal}"
    )


def build_facts(
    files: DataFrame, workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the participant fact table from match files, and return it."""
    with screening(
        documents.parse_documents(files, documents.DETAIL_COLUMNS),
        workspace.quarantine.write,
    ) as parsed:
        workspace.facts.write(
            facts.fact_rows(parsed.filter("reason IS NULL"), settings)
        )
    return workspace.facts.read()


def _qualify_name(name: str, database: str | None) -> str:
    return name if database is None else f"{database}.{name}"
