"""Named queries that replay a directory's tables through each streaming job and return the final result.

Each replay runs three micro-batches, stopping and restarting from the checkpoint after the first.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from draftlens.plans.migration import seed_state
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULT_RUN_TIME
from draftlens.sources.storage import scratch_folder
from draftlens.sources.tables import read_table
from draftlens.streaming import ingestion, statistics
from draftlens.streaming.job import StreamJob
from draftlens.streaming.replay import replay


def stream_new_matches(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the matches ingested from the document stream, with the count and hash of their stored payloads."""
    workspace = seed_state(
        Workspace.scratch(spark), ledger=read_table(spark, data_dir, "processed_ledger")
    )
    build_job = partial(
        ingestion.new_matches, workspace=workspace, now=lambda: run_time
    )
    stored_df = _replay(build_job, read_table(spark, data_dir, "match_documents"))
    return stored_df.groupBy("match_id", "run_date").agg(
        count("*").alias("stored_copies"),
        F.min(sha2("payload", 256)).alias("payload_sha256"),
    )


def stream_malformed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of fetched documents, with an alert when more than 10% are malformed."""
    return _replay(
        ingestion.malformed_monitor, read_table(spark, data_dir, "match_documents")
    )


def stream_fetch_backlog(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the past week's ranked matches with their fetch status: on time, late or waiting."""
    history_df = read_table(spark, data_dir, "match_history")
    responses_df = read_table(spark, data_dir, "match_documents")
    return _replay(
        partial(ingestion.fetch_backlog, run_time=run_time), history_df, responses_df
    )


def stream_recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's five latest ranked matches from out-of-order match history."""
    return _replay(
        ingestion.recent_matches, read_table(spark, data_dir, "match_history")
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's sessions: consecutive matches that start at most two hours apart."""
    return _replay(
        ingestion.player_sessions, read_table(spark, data_dir, "match_history")
    )


def stream_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion statistics from streamed match files, deduplicated by match."""
    return _replay(
        statistics.champion_stats, read_table(spark, data_dir, "match_files")
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published leaderboard of the top two champions per role."""
    return _replay(statistics.leaderboard, read_table(spark, data_dir, "match_files"))


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse mart, refreshed incrementally from rows appended to the raw table."""
    return _replay(statistics.mart, read_table(spark, data_dir, "raw_matches"))


def stream_sliding_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's picks and wins in 24-hour windows that slide every six hours."""
    return _replay(statistics.sliding_picks, read_table(spark, data_dir, "match_files"))


def _replay(build_job: Callable[..., StreamJob], *tables: DataFrame) -> DataFrame:
    return replay(build_job, tables, scratch_folder(tables[0].sparkSession, "stream"))
