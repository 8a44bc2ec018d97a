"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs its job in a scratch workspace seeded from the input tables, then reads back and returns the stored or
published output. The input directory is never modified, so these queries are a safe way to test a real run.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from draftlens.functions import clock
from draftlens.operators import documents, ladder, metrics, reports
from draftlens.operators import queries as steps
from draftlens.operators.erasure import audit_player_identifiers
from draftlens.operators.inputs import read_identities
from draftlens.operators.warehouse import describe_loads
from draftlens.plans import (
    catch_up,
    daily,
    erasure,
    ingest,
    maintenance,
    migration,
    patch_reports,
    recovery,
    refresh,
    repair,
    season,
    warehouse,
    weekly,
)
from draftlens.plans.mart_history import MartHistory
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULT_RUN_TIME
from draftlens.sources import match_files, report_files, state_files
from draftlens.sources.storage import Location
from draftlens.sources.tables import SCHEMAS, Feeds, read_for_parsing, read_table

# Queries build their models in this database to isolate them from real workspaces.
SANDBOX_DATABASE = "draftlens_rehearsal"


def weekly_meta_refresh(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Run the weekly pipeline end to end and return the contents of the three reports for the newly landed matches."""
    feeds = Feeds.read(spark, data_dir)
    archive = read_table(spark, data_dir, "match_files")
    result = weekly.run(
        feeds, _seeded_workspace(spark, data_dir), run_time, archive, dry_run
    )
    return _read_report_contents(spark, result.files)


def daily_staged_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the three daily tasks in order and return the published report contents, covering the entire raw store."""
    workspace = _seeded_workspace(spark, data_dir)
    daily.ingest_task(Feeds.read(spark, data_dir), workspace, run_time)
    daily.transform_task(
        workspace, run_time, read_table(spark, data_dir, "match_files")
    )
    return _read_report_contents(spark, daily.output_task(workspace, run_time))


def ingest_new_matches(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run ingestion once and return the status of each candidate match."""
    workspace = _seeded_workspace(spark, data_dir)
    return ingest.get_candidate_statuses(
        ingest.run(Feeds.read(spark, data_dir), workspace, run_time),
        workspace,
        run_time,
    )


def ingest_increment(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return an ingestion run's output batch: the files it saved, or the latest run's files if no id was new."""
    feeds = Feeds.read(spark, data_dir)
    archive = read_table(spark, data_dir, "match_files")
    batch, _ = weekly.ingest_batch(
        feeds, _seeded_workspace(spark, data_dir), run_time, archive
    )
    return batch.select("file_path", "run_folder", "payload")


def write_raw_partition(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run only the landing step of ingestion and return the raw store."""
    workspace = _seeded_workspace(spark, data_dir)
    ingest.land_matches(Feeds.read(spark, data_dir), workspace, run_time)
    return workspace.raw_store.read()


def update_processed_ledger(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run ingestion and return the updated ledger."""
    workspace = _seeded_workspace(spark, data_dir)
    ingest.run(Feeds.read(spark, data_dir), workspace, run_time)
    return workspace.ledger.read()


def fetch_list_from_ledger(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the fetch list as a real run does, joining candidates to the bucketed ledger to avoid a ledger shuffle."""
    workspace = migration.seed_state(
        Workspace.scratch(spark), ledger=read_table(spark, data_dir, "processed_ledger")
    )
    return workspace.ledger.unprocessed(
        steps.distinct_match_ids(spark, data_dir, run_time)
    )


def backfill_missed_ingests(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    start_date: date | None = None,
) -> DataFrame:
    """Backfill daily runs missed in an outage (the last five by default) and return each run's candidate statuses."""
    end_time = clock.to_utc(run_time)
    workspace = _seeded_workspace(spark, data_dir)
    start_date = start_date or clock.lookback_start(end_time, days=4).date()
    return catch_up.run(
        Feeds.read(spark, data_dir),
        workspace,
        start_date,
        end_time.date(),
        end_time.time(),
    )


def repair_raw_store(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Restore matches with no well-formed file from the service or the warehouse, and return each match's outcome."""
    workspace = migration.seed_state(
        Workspace.scratch(spark), ledger=read_table(spark, data_dir, "processed_ledger")
    )
    responses = read_table(spark, data_dir, "match_documents")
    raw_matches = read_table(spark, data_dir, "raw_matches")
    return repair.run(
        responses,
        raw_matches,
        workspace,
        run_time,
        read_table(spark, data_dir, "match_files"),
    )


def maintain_stores(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-02-16", num_batches: int = 3
) -> DataFrame:
    """Archive old runs and compact all appends, simulating a restart midway, and return each store's inventory."""
    workspace = Workspace.scratch(spark)

    def read_batch(table_name: str, batch_id: int) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return df.filter(pmod(xxhash64(df.columns[0]), lit(num_batches)) == batch_id)

    for i in range(num_batches):
        workspace.raw_store.add_files(read_batch("match_files", i))
        migration.seed_state(
            workspace,
            read_batch("identity_cache", i),
            read_batch("processed_ledger", i),
        )
    maintenance.archive_runs(workspace, cutoff)
    restarted_workspace = Workspace(spark, workspace.root.path)
    maintenance.run(restarted_workspace, cutoff)
    return maintenance.build_inventory(restarted_workspace)


def erase_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase cached players who are not on the ladder and audit the player identifiers left in each stored file."""
    cache = read_table(spark, data_dir, "identity_cache")
    workspace = migration.seed_state(Workspace.scratch(spark), cache)
    workspace.raw_store.add_files(read_table(spark, data_dir, "match_files"))
    tracked_players = ladder.tracked_players(read_identities(spark, data_dir))
    result = erasure.run(
        cache.select("puuid").distinct().join(tracked_players, "puuid", "left_anti"),
        workspace,
    )
    audit = audit_player_identifiers(workspace.raw_store.as_files()).join(
        result.actions, "file_path", "left"
    )
    return audit.fillna("kept", "action").select(
        "file_path", "action", "players", "listed_players", "fields"
    )


def resume_stopped_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Simulate an ingestion run interrupted before its ledger update, then restart it and rerun it once more.

    Returns the number of ledger entries and raw store copies for each match id.
    """
    feeds = Feeds.read(spark, data_dir)
    workspace = _seeded_workspace(spark, data_dir)
    initial_ledger = workspace.ledger.read()
    ingest.land_matches(feeds, workspace, run_time)
    restarted_workspace = Workspace(spark, workspace.root.path)
    ingest.run(feeds, restarted_workspace, run_time)
    ingest.run(feeds, restarted_workspace, run_time)
    occurrences = (
        initial_ledger.selectExpr("match_id", "'earlier' AS place")
        .union(restarted_workspace.ledger.read().selectExpr("match_id", "'ledger'"))
        .union(
            restarted_workspace.raw_store.read(clock.run_date(run_time)).selectExpr(
                "match_id", "'store'"
            )
        )
    )
    return occurrences.groupBy("match_id").agg(
        expr("if(any(place = 'earlier'), 'earlier', 'this_run') AS origin"),
        expr("count_if(place = 'ledger') AS ledger_entries"),
        expr("count_if(place = 'store') AS stored_copies"),
    )


def update_identity_cache(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Add the ladder's identity lookups to the identity cache and return the updated cache."""
    cache = Workspace.scratch(spark).identity_cache
    cache.add_imported(read_table(spark, data_dir, "identity_cache"))
    entries = ladder.assemble_pages(read_table(spark, data_dir, "ladder_pages"))
    identities = ladder.resolve_identities(
        entries, cache.resolved(), read_table(spark, data_dir, "player_directory")
    )
    cache.add_looked_up(ladder.get_pairs_to_cache(identities), run_time)
    return cache.read().selectExpr(
        "summoner_id", "puuid", "added_at IS NOT NULL AS added"
    )


def ingest_dead_letters(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write an ingestion run's skipped records to the dead-letter table for the run date, and return them."""
    feeds = Feeds.read(spark, data_dir)
    selection, statuses = _preview_run(spark, data_dir, feeds, run_time)
    table = Workspace.scratch(spark).dead_letters(clock.run_date(run_time))
    table.write(
        metrics.dead_letters(
            selection.entries, selection.identities, feeds.match_history, statuses
        )
    )
    return table.read()


def ingest_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute an ingestion run's counts, from ladder entries to saved documents, without landing any data."""
    selection, statuses = _preview_run(
        spark, data_dir, Feeds.read(spark, data_dir), run_time
    )
    return metrics.ingest_metrics(selection.entries, selection.identities, statuses)


def import_identity_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' JSON cache files into the identity cache and return the result."""
    workspace = migration.seed_state(
        Workspace.scratch(spark), cache=read_table(spark, data_dir, "identity_cache")
    )
    return migration.import_caches(
        read_table(spark, data_dir, "state_files"), workspace
    )


def import_processed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' JSON ledger files into the ledger, export it back to JSON, and return it."""
    workspace = migration.seed_state(
        Workspace.scratch(spark), ledger=read_table(spark, data_dir, "processed_ledger")
    )
    merged = migration.import_ledgers(
        read_table(spark, data_dir, "state_files"), workspace
    )
    state_files.export_ledger(workspace.ledger.read(), workspace.root / "exports")
    return merged


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed match files and return them with their rejection reasons."""
    quarantine = Workspace.scratch(spark).quarantine
    quarantine.write(
        documents.malformed(
            documents.parse_documents(read_for_parsing(spark, data_dir))
        )
    )
    return quarantine.read().drop("payload")


def refresh_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish the three reports from all match files, subject to data quality checks, and return their contents."""
    return _read_report_contents(
        spark,
        refresh.run(
            read_for_parsing(spark, data_dir), Workspace.scratch(spark), run_time
        ).files,
    )


def backfill_run_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rebuild each past run's reports from its own run folder and return their contents."""
    published = refresh.backfill(
        read_for_parsing(spark, data_dir), Workspace.scratch(spark), run_time
    )
    report_texts = report_files.read(spark, published).withColumnRenamed(
        "folder", "run_folder"
    )
    return reports.parse_contents(report_texts, ["run_folder"])


def publish_patch_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    patches: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the three reports for each numeric patch, one folder per patch, and return their contents."""
    published = patch_reports.run(
        read_for_parsing(spark, data_dir), patches, Workspace.scratch(spark), run_time
    ).files
    report_texts = report_files.read(spark, published).withColumnRenamed(
        "folder", "report_patch"
    )
    return reports.parse_contents(report_texts, ["report_patch"])


def replay_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replay the quarantine with `gameLength` renamed to `gameDuration` and return the affected runs' new reports."""
    workspace = Workspace.scratch(spark)
    files = read_table(spark, data_dir, "match_files")
    dated_files = read_for_parsing(spark, data_dir).filter(match_files.is_dated())
    workspace.quarantine.write(
        documents.malformed(documents.parse_documents(dated_files))
    )
    result = recovery.replay_quarantine(
        {"gameDuration": "gameLength"}, workspace, run_time, files
    )
    report_texts = report_files.read(spark, result.files).withColumnRenamed(
        "folder", "run_folder"
    )
    failed_runs = result.runs.filter("failure IS NOT NULL")
    failure_rows = failed_runs.selectExpr(
        "run_folder", "'failed' AS report", "'ALL' AS team_position", "0 AS rank"
    )
    rows = reports.parse_contents(report_texts, ["run_folder"]).unionByName(
        failure_rows, allowMissingColumns=True
    )
    return rows.join(result.runs.drop("failure"), "run_folder")


def write_top_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of a newly published `top_champions.json`."""
    return _publish(spark, data_dir, reports.TOP_CHAMPIONS, DEFAULT_RUN_TIME)


def write_champions_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of a newly published `champions_by_role.json`."""
    return _publish(spark, data_dir, reports.CHAMPIONS_BY_ROLE, DEFAULT_RUN_TIME)


def write_meta_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """The text of a newly published `meta_summary.json`."""
    return _publish(spark, data_dir, reports.SUMMARY, run_time)


def top_champions_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two champions by win rate for each role on the current patch, as published."""
    return reports.top_champions(write_top_champions(spark, data_dir))


def champions_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible champions for each role on the current patch, ranked by win rate, as published."""
    return reports.parse_list_records(
        write_champions_by_role(spark, data_dir)
    ).selectExpr(
        "team_position",
        "rank",
        "champion",
        "patch",
        "games",
        "wins",
        "win_rate",
        "pick_rate",
        "avg_kda",
    )


def meta_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the published single-row refresh summary: patch, scope, totals and timestamp."""
    return reports.parse_summary_records(
        write_meta_summary(spark, data_dir, run_time)
    ).drop("report")


def upsert_champion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest run into the earlier runs' season totals, twice to simulate a retry, and return the totals."""
    files = read_for_parsing(spark, data_dir)
    is_latest = col("run_folder").eqNullSafe(
        match_files.latest_dated_folder(read_table(spark, data_dir, "match_files"))
    )
    totals = season.SeasonTotals(Workspace.scratch(spark))
    totals.merge(files.filter(~is_latest))
    previous_totals = totals.read()
    totals.merge(files.filter(is_latest))
    totals.merge(files.filter(is_latest))
    return season.diff_totals(previous_totals, totals.read())


def match_player_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the participant fact table from all match files and return it."""
    return warehouse.build_facts(
        read_for_parsing(spark, data_dir), Workspace.scratch(spark)
    ).drop("first_seat")


def scan_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table in `data_dir` as a temporary view and read it through the catalog."""
    read_for_parsing(spark, data_dir, "raw_matches").createOrReplaceTempView(
        warehouse.RAW_TABLE
    )
    return spark.table(warehouse.RAW_TABLE)


def stage_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: raw JSON parsed into typed participant rows, excluding remakes and missing roles."""
    scan_raw_table(spark, data_dir)
    return warehouse.create_staging_view(spark)


def build_warehouse_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and the mart table in the database `draftlens_rehearsal`, and return the mart."""
    workspace = Workspace.scratch(spark)
    raw_table = f"{SANDBOX_DATABASE}.{warehouse.RAW_TABLE}"
    warehouse.reset_database(SANDBOX_DATABASE, workspace)
    warehouse.register_table(
        raw_table,
        SCHEMAS["raw_matches"],
        Location(spark, data_dir) / "raw_matches.parquet",
    )
    return warehouse.build_models(workspace, raw_table, database=SANDBOX_DATABASE)


def materialize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both models, then compare the staging and mart game counts for each patch in SQL."""
    build_warehouse_models(spark, data_dir)
    staging = f"{SANDBOX_DATABASE}.{warehouse.STAGING_VIEW}"
    mart = f"{SANDBOX_DATABASE}.{warehouse.MART_TABLE}"
    return spark.sql(f"""
        SELECT patch, staged_games, coalesce(mart_games, 0) AS mart_games
        FROM (SELECT patch, count(*) AS staged_games FROM {staging} GROUP BY patch)
        LEFT JOIN (SELECT patch, sum(games_played) AS mart_games FROM {mart} GROUP BY patch) USING (patch)
    """)


def load_raw_match_table(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert all match files into the raw table and return its matches with the load action applied to each."""
    workspace = Workspace.scratch(spark)
    warehouse.bootstrap_raw_table(read_table(spark, data_dir, "raw_matches"), workspace)
    actions = warehouse.load_raw_table(
        read_for_parsing(spark, data_dir), workspace, run_time
    )
    return (
        describe_loads(workspace.raw_table.read())
        .join(actions, "match_id", "left")
        .selectExpr(
            "match_id",
            "coalesce(action, 'kept') AS action",
            "loaded_at",
            "game_version",
            "participant_count",
        )
    )


def snapshot_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest load day into the mart history, twice to simulate a retry, and return all row versions."""
    load_day = clock.utc_day("loaded_at")
    raw_matches = read_for_parsing(spark, data_dir, "raw_matches")
    latest_load_day = (
        read_table(spark, data_dir, "raw_matches").agg(F.max(load_day)).first()[0]
    )
    history = MartHistory(Workspace.scratch(spark))
    history.merge(raw_matches.filter(load_day < lit(latest_load_day)))
    history.merge(raw_matches)
    history.merge(raw_matches)
    history.register()
    return history.read()


def _seeded_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    cache = read_table(spark, data_dir, "identity_cache")
    ledger = read_table(spark, data_dir, "processed_ledger")
    return migration.seed_state(Workspace.scratch(spark), cache, ledger)


def _preview_run(
    spark: SparkSession, data_dir: str, feeds: Feeds, run_time: datetime
) -> tuple[ingest.Selection, DataFrame]:
    """Return a run's selection and each candidate's expected status without landing any data."""
    cache = read_table(spark, data_dir, "identity_cache")
    ledger = read_table(spark, data_dir, "processed_ledger")
    selection = ingest.preview_selection(feeds, cache, ledger, run_time)
    available_ids = (
        feeds.match_documents.filter("payload IS NOT NULL")
        .select("match_id")
        .distinct()
    )
    return selection, selection.statuses(available_ids)


def _publish(
    spark: SparkSession, data_dir: str, report: str, run_time: datetime
) -> DataFrame:
    files = read_for_parsing(spark, data_dir)
    published = refresh.publish_without_validation(
        files, report, Workspace.scratch(spark).reports, run_time
    )
    return report_files.read(spark, published).drop("folder")


def _read_report_contents(
    spark: SparkSession, locations: Sequence[Location]
) -> DataFrame:
    return reports.parse_contents(report_files.read(spark, locations))
