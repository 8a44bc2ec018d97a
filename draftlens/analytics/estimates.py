"""Approximations that trade a stated error for less memory or compute: sketches, sampling and the bootstrap."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    date_add,
    expr,
    get_json_object,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    size,
    spark_partition_id,
    xxhash64,
)

from draftlens.functions import rates
from draftlens.functions.clock import utc_day
from draftlens.functions.ids import short_digest
from draftlens.operators import documents, stats
from draftlens.session import runs_in_tasks
from draftlens.settings import DEFAULTS, Settings

DAILY_REACH_SCHEMA = (
    "queue_id int, day date, history_rows bigint, players binary, matches binary"
)

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILE_PROBABILITIES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The count error of a frequent-items sketch is at most this factor * rows / tracked items.
_SKETCH_ERROR_FACTOR = 3.5
# Per-task sketches are merged into this many intermediate sketches before the final merge.
_SKETCH_BRANCHES = 256


def estimate_champion_players(df: DataFrame) -> DataFrame:
    """Return exact game counts and approximate distinct player counts per champion and patch."""
    approx_players = hll_sketch_estimate(hll_sketch_agg("puuid", _HLL_BITS))
    return df.groupBy("champion_name", "patch").agg(
        count("*").alias("games"), approx_players.alias("approx_players")
    )


def daily_reach(history: DataFrame) -> DataFrame:
    """Build a bounded-size summary per queue and day: the row count and HLL sketches of players and matches."""
    valid_history = history.filter("queue_id IS NOT NULL AND game_start IS NOT NULL")
    return valid_history.groupBy("queue_id", utc_day("game_start").alias("day")).agg(
        count("*").alias("history_rows"),
        hll_sketch_agg(xxhash64("puuid"), _HLL_BITS).alias("players"),
        hll_sketch_agg(xxhash64("match_id"), _HLL_BITS).alias("matches"),
    )


def estimate_rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct players and matches per queue over the trailing `days`, using only the daily summaries."""
    windows = summaries.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
    merged = windows.groupBy("queue_id", date_add("day", "age").alias("day")).agg(
        expr("sum(history_rows) FILTER (WHERE age = 0) AS history_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}_{days}d")
            for name in ("players", "matches")
        ),
    )
    return merged.filter("history_rows IS NOT NULL")


def stat_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate quantiles of single-game KDA, gold per minute and minions per minute for each role and patch."""
    group_keys = ["patch", "team_position"]
    metrics = {
        "kda": rates.kda("kills", "deaths", "assists"),
        "gold_per_minute": rates.per_minute("gold", "game_duration"),
        "minions_per_minute": rates.per_minute("minions", "game_duration"),
    }
    values = (
        facts.withColumns(metrics)
        .unpivot(group_keys, list(metrics), "metric", "value")
        .filter("value IS NOT NULL")
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILE_PROBABILITIES.values()), _QUANTILE_ACCURACY
    )
    aggregated = values.groupBy(*group_keys, "metric").agg(
        count("*").alias("n"), quantiles.alias("quantiles")
    )
    quantile_exprs = (
        f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILE_PROBABILITIES)
    )
    return aggregated.selectExpr(*group_keys, "metric", "n", *quantile_exprs)


def find_frequent_lineups(
    teams: DataFrame, inverse_support: int = 5_000, team_size: int = 5
) -> DataFrame:
    """Find full lineups with approximate support of at least 1 / `inverse_support`, using a frequent-items sketch.

    There are no false negatives, and counts are overestimated by at most half the threshold. Each task builds one
    fixed-size sketch and the sketches are merged in two levels, so the lineups themselves are never shuffled.
    """
    max_tracked = int(2 * _SKETCH_ERROR_FACTOR * inverse_support)
    branch = spark_partition_id() % _SKETCH_BRANCHES
    full_teams = teams.filter(size("champions") == team_size).withColumn(
        "branch", branch
    )
    partial_sketches = full_teams.groupBy("branch").agg(
        count("*").alias("teams"),
        expr(
            f"approx_top_k_accumulate(array_join(champions, '|'), {max_tracked}) AS sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows, since there would be no sketch to estimate from.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("teams").alias("total_teams"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    estimates = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (lineup, approx_teams)"
    return merged.selectExpr(estimates, "total_teams").filter(
        f"approx_teams * {inverse_support} >= total_teams"
    )


def compute_sampled_stats(
    files: DataFrame, sample_modulus: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute champion statistics on 1 / `sample_modulus` of the matches, sampled deterministically by id hash.

    Only the match id is parsed from documents outside the sample.
    """
    digest = short_digest(get_json_object("payload", "$.metadata.matchId"))
    sampled = files.filter(conv(digest, 16, 10).cast("bigint") % sample_modulus == 0)
    return stats.champion_stats(
        stats.tally(documents.valid_rows(sampled, settings=settings))
    ).selectExpr(
        *stats.STATS_KEY,
        "games_played AS sample_games",
        f"games_played * {sample_modulus} AS estimated_games",
        "win_rate",
        "pick_rate",
        "avg_kda",
    )


def kda_intervals(
    facts: DataFrame, resamples: int = 500, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the KDA of each champion, role and patch with enough games.

    A resample is fully described by the count of each (takedowns, deaths) pair. Games are therefore aggregated into a
    histogram, which levels off at a few thousand bins regardless of input size, and resampled with multinomial draws.
    The seed is derived from the group key, so the result does not depend on partitioning.
    """
    bin_counts = facts.groupBy(
        *stats.STATS_KEY, expr("kills + assists AS takedowns"), "deaths"
    ).count()
    num_partitions = facts.sparkSession.sparkContext.defaultParallelism
    histograms = (
        bin_counts.repartition(num_partitions, *stats.STATS_KEY)
        .groupBy(*stats.STATS_KEY)
        .agg(
            F.sum("count").alias("games"),
            rates.kda(
                expr("sum(count * takedowns)"), expr("sum(count * deaths)"), lit(0)
            ).alias("avg_kda"),
            expr(
                "sort_array(collect_list(array(takedowns, deaths, count))) AS histogram"
            ),
        )
        .filter(col("games") >= settings.min_games)
        .withColumn("seed", shiftrightunsigned(xxhash64(*stats.STATS_KEY), 1))
    )
    schema = (
        histograms.drop("histogram", "seed")
        .schema.add("kda_low", "double")
        .add("kda_high", "double")
    )
    return histograms.mapInArrow(partial(_bootstrap_batches, resamples), schema)


@runs_in_tasks
def _bootstrap_batches(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kda_samples = np.empty((batch.num_rows, resamples))
        for i, (seed, histogram) in enumerate(
            zip(batch["seed"].to_pylist(), batch["histogram"], strict=True)
        ):
            takedowns, deaths, counts = (
                histogram.values.flatten().to_numpy().reshape(-1, 3).T
            )
            draws = np.random.default_rng(seed).multinomial(
                counts.sum(), counts / counts.sum(), resamples
            )
            kda_samples[i] = draws @ takedowns / np.maximum(draws @ deaths, 1)
        low, high = np.quantile(
            kda_samples, [0.025, 0.975], axis=1, method="inverted_cdf"
        )
        yield batch.drop_columns(["histogram", "seed"]).append_column(
            "kda_low", low
        ).append_column("kda_high", high)
