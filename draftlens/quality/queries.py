"""Data quality audits exposed as named queries over a directory of landed tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators import history, ladder
from draftlens.operators import queries as steps
from draftlens.operators.documents import parse_documents, parse_well_formed_matches
from draftlens.operators.inputs import read_identities
from draftlens.operators.warehouse import stage_participants
from draftlens.plans import ingest, refresh
from draftlens.quality import documents, drift, ingestion, reports, warehouse
from draftlens.settings import DEFAULT_RUN_TIME
from draftlens.sources.match_files import is_dated
from draftlens.sources.tables import Feeds, read_for_parsing, read_table


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in each dated run's documents to help diagnose quality gate failures."""
    return drift.detect_schema_drift(
        read_for_parsing(spark, data_dir).filter(is_dated())
    )


def empty_role_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty or newly emptied role leaderboards in each dated run, with the run's count of filtered-out rows."""
    runs = refresh.transform(
        read_for_parsing(spark, data_dir).filter(is_dated()), None, ["run_folder"]
    )
    return reports.role_warnings(runs.champion_stats, runs.verdicts)


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed matches that don't have ten distinct players, two full teams and one winner."""
    return documents.find_integrity_issues(
        parse_well_formed_matches(
            read_for_parsing(spark, data_dir), ["puuid", "team_id"]
        )
    )


def match_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches with conflicting results."""
    return documents.find_conflicting_duplicates(
        parse_well_formed_matches(read_for_parsing(spark, data_dir))
    )


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's latency from match end to landing in the store."""
    return documents.landing_freshness(
        parse_well_formed_matches(read_for_parsing(spark, data_dir))
    )


def audit_ledger_against_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that are inconsistent between the ledger and the dated run folders, or that need refetching."""
    parsed = parse_documents(read_for_parsing(spark, data_dir).filter(is_dated()))
    return ingestion.find_ledger_issues(
        parsed, read_table(spark, data_dir, "processed_ledger")
    )


def history_cap_coverage(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute coverage of the week's top-tier matches for each per-player cap from 1 to 20."""
    recent_matches = history.recent_ranked(
        read_table(spark, data_dir, "match_history"), run_time
    )
    players = ladder.tracked_players(read_identities(spark, data_dir))
    return ingestion.compute_cap_coverage(
        recent_matches, players, read_table(spark, data_dir, "processed_ledger")
    )


def fetch_request_budget(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate the game API requests a run needs and how long they take under the rate limits."""
    cache = read_table(spark, data_dir, "identity_cache")
    ledger = read_table(spark, data_dir, "processed_ledger")
    selection = ingest.preview_selection(
        Feeds.read(spark, data_dir), cache, ledger, run_time
    )
    return ingestion.estimate_request_budget(
        selection.entries, selection.identities, selection.candidates
    )


def warehouse_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, uniqueness, accepted-value and range tests on the raw table, staging model and mart."""
    staged = stage_participants(read_for_parsing(spark, data_dir, "raw_matches"))
    return warehouse.run_model_tests(read_table(spark, data_dir, "raw_matches"), staged)


def reconcile_mart_and_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse mart with the statistics computed from the match files."""
    return warehouse.reconcile(
        steps.champion_stats(spark, data_dir),
        steps.champion_stats_mart(spark, data_dir),
    )
