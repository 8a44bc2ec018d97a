"""Select the matches to fetch and the document to keep for each."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from draftlens.functions.clock import to_utc, lookback_start, to_micros
from draftlens.functions.rounding import floor_div
from draftlens.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    prefilter_by_keys,
)
from draftlens.settings import DEFAULTS, Settings


def filter_ranked(history: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter the history to the tracked queue."""
    return history.filter(col("queue_id") == settings.queue_id)


def recent_ranked(
    history: DataFrame, run_time: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the history to the tracked queue from the start of the lookback window, with no upper bound."""
    return filter_ranked(history, settings).filter(
        col("game_start") >= lookback_start(run_time, settings.lookback_days)
    )


def filter_by_players(history: DataFrame, players: DataFrame) -> DataFrame:
    """Filter the history to the given players."""
    return skew_aware_join(history, players, ["puuid"], "left_semi")


def newest_per_player(
    history: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each player's latest `limit` distinct matches per `by` group, with a 1-based `recency` rank.

    Spark applies the limit in every task before shuffling by player, so even a heavily skewed player id shuffles only
    a few rows per task.
    """
    player_matches = history.groupBy(*by, "puuid", "match_id").agg(
        F.max("game_start").alias("game_start")
    )
    recency_window = Window.partitionBy(*by, "puuid").orderBy(
        desc("game_start"), desc("match_id")
    )
    return player_matches.withColumn(
        "recency", row_number().over(recency_window)
    ).filter(col("recency") <= limit)


def recent_matches(
    history: DataFrame,
    players: DataFrame,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the players' latest ranked matches in the lookback window. Limiting per player first avoids join skew."""
    latest_matches = newest_per_player(
        recent_ranked(history, run_time, settings), settings.matches_per_player
    )
    return latest_matches.join(players, "puuid", "left_semi")


def get_recent_matches_by_day(
    history: DataFrame,
    players: DataFrame,
    first_run: datetime,
    num_days: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `recent_matches` for `num_days` daily runs, each limited to matches that started before its `run_time`.

    Each row is exploded only to the runs whose lookback window covers it, so the cost is not quadratic in `num_days`.
    """
    first_run = to_utc(first_run)
    day_micros = to_micros(timedelta(days=1))
    last_run = first_run + timedelta(days=num_days - 1)
    first_run_micros = unix_micros(lit(first_run))
    in_range = recent_ranked(history, first_run, settings).filter(
        col("game_start") < last_run
    )
    prev_run_index = floor_div(unix_micros("game_start") - first_run_micros, day_micros)
    by_run = in_range.withColumn(
        "run",
        explode(sequence(prev_run_index, prev_run_index + settings.lookback_days)),
    )
    with_run_time = by_run.withColumn(
        "run_time", timestamp_micros(first_run_micros + col("run") * day_micros)
    )
    eligible = with_run_time.filter(
        col("run").between(0, num_days - 1) & (col("game_start") < col("run_time"))
    )
    return newest_per_player(eligible, settings.matches_per_player, ["run_time"]).join(
        players, "puuid", "left_semi"
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match, with the number of players listing it (`listed_by`) and its latest `game_start`."""
    return matches.groupBy("match_id").agg(
        count("*").alias("listed_by"), F.max("game_start").alias("game_start")
    )


def mark_processed(matches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a `processed` flag for matches in the ledger. The ledger grows without bound, so it is never broadcast."""
    processed_ids = ledger.select("match_id", lit(True).alias("processed"))
    return matches.join(processed_ids, "match_id", "left").fillna(False, "processed")


def get_earliest_responses(
    documents: DataFrame, requested: DataFrame, requested_count: int | None = None
) -> DataFrame:
    """Join each `requested` match to the `fetched_at` and `payload` of its earliest successful response.

    Ties are broken by payload. `requested` must be distinct and materialized, and `requested_count` is an upper bound
    on its row count, if known.

    Responses for other matches are filtered out during the scan, and retries are pre-aggregated before the shuffle, so
    the cost scales with the requested matches rather than the whole feed.
    """
    requested_count = requested.count() if requested_count is None else requested_count
    successful = prefilter_by_keys(
        documents.filter("payload IS NOT NULL"), requested, "match_id", requested_count
    )
    earliest = successful.groupBy("match_id").agg(
        F.min(struct("fetched_at", "payload")).alias("first")
    )
    return earliest.select("match_id", "first.*").join(
        broadcast_if_small(requested, requested_count), "match_id"
    )


def get_earliest_payloads(
    documents: DataFrame, requested: DataFrame, requested_count: int | None = None
) -> DataFrame:
    """Return (match_id, payload) from `get_earliest_responses`."""
    return get_earliest_responses(
        documents, requested.select("match_id"), requested_count
    ).drop("fetched_at")


def with_status(candidates: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add each candidate's `status`: `already_processed`, `saved` or `skipped`.

    `fetched` has one row per match with an available payload. Its other columns are populated for saved matches only.
    """
    joined = candidates.join(
        fetched.withColumn("_available", lit(True)), "match_id", "left"
    )
    status = expr(
        "CASE WHEN processed THEN 'already_processed' WHEN _available THEN 'saved' ELSE 'skipped' END"
    )
    extra_cols = (
        when(status == "saved", col(name)).alias(name)
        for name in fetched.columns
        if name != "match_id"
    )
    return joined.select("match_id", status.alias("status"), *extra_cols)
