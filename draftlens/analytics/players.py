"""Player behavior and performance statistics.

All hidden accounts share one id, a hot key that can account for a large share of rows. To avoid skew, nothing here
sorts or collects all of a player's games in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from draftlens.functions import rates
from draftlens.operators import stats
from draftlens.operators.distributions import cumulative_counts
from draftlens.operators.facts import player_games
from draftlens.operators.skew import HotKeys
from draftlens.sources.storage import materialize

_PLAY_ORDER = ("game_start", "match_id")

# Merges a player's segment summaries in order. Streak lengths are positive for wins and negative for losses.
_MERGE_STREAKS_SQL = """
    aggregate(stretches, named_struct('current', 0L, 'best', 0L, 'worst', 0L), (so_far, next) -> transform(
        array(next.first + if(sign(so_far.current) = sign(next.first), so_far.current, 0)),
        joined -> named_struct(
            'current', if(next.streaks = 1, joined, next.last),
            'best', greatest(so_far.best, next.best, joined),
            'worst', least(so_far.worst, next.worst, joined)))[0])"""


def champion_pools(facts: DataFrame) -> DataFrame:
    """Return each player's games, results, champion pool size, and main champion and role (ties broken by name)."""
    picks = player_games(facts).groupBy("puuid", *stats.PICK_KEY).agg(*stats.totals())
    with_game_counts = picks.repartition("puuid").withColumns(
        {
            f"{name}_games": F.sum("games_played").over(
                Window.partitionBy("puuid", name)
            )
            for name in stats.PICK_KEY
        }
    )
    players = with_game_counts.groupBy("puuid").agg(
        *stats.sums(*stats.TOTAL_COLUMNS),
        expr("bigint(size(collect_set(champion_name))) AS champions"),
        expr(
            "min_by(champion_name, (-champion_name_games, champion_name)) AS main_champion"
        ),
        expr(
            "min_by(team_position, (-team_position_games, team_position)) AS main_role"
        ),
        expr("max(champion_name_games) AS main_champion_games"),
    )
    return players.select(
        "puuid",
        col("games_played").alias("games"),
        "champions",
        rates.win_rate("wins", "games_played").alias("win_rate"),
        stats.total_kda().alias("avg_kda"),
        "main_champion",
        "main_role",
        expr("main_champion_games / games_played AS main_champion_share"),
    )


def experience_curve(
    facts: DataFrame, steps: Sequence[int] = (0, 1, 2, 5, 10, 20)
) -> DataFrame:
    """Bucket each champion's results by the player's prior games on it; `steps` are the ascending lower bounds.

    Only a player's earliest games on a champion need ordering, up to the first game of the last bucket, and Spark
    applies that limit in each task before the shuffle. All games are therefore counted in the last bucket, and the
    early ones are then reassigned to their own buckets. Players are counted by their first game in each bucket.
    """
    games = player_games(facts.filter("game_start IS NOT NULL"))
    last_bucket = steps[-1]
    game_number = row_number().over(
        Window.partitionBy("puuid", "champion_name").orderBy(*_PLAY_ORDER)
    )
    prior_games = col("number") - 1
    bucket = coalesce(
        *(when(prior_games >= step, step) for step in reversed(steps))
    ).alias("step")
    early_totals = (
        games.withColumn("number", game_number)
        .filter(col("number") <= last_bucket + 1)
        .groupBy("champion_name", bucket)
        .agg(*stats.totals(), count_if(prior_games.isin(*steps)).alias("openers"))
    )
    adjustments = early_totals.selectExpr(
        "*",
        f"stack(2, step, 1, openers, {last_bucket}, -1, 0L) AS (from_games, sign, players)",
    )
    champion_totals = games.groupBy("champion_name").agg(*stats.totals())
    baseline = champion_totals.selectExpr(
        "*", f"{last_bucket} AS from_games", "1 AS sign"
    )
    curve = (
        adjustments.unionByName(baseline, allowMissingColumns=True)
        .groupBy("champion_name", "from_games")
        .agg(
            *(expr(f"sum(sign * {name}) AS {name}") for name in stats.TOTAL_COLUMNS),
            *stats.sums("players"),
        )
    )
    return curve.filter("games_played > 0").select(
        "champion_name",
        "from_games",
        col("games_played").alias("games"),
        "players",
        rates.win_rate("wins", "games_played").alias("win_rate"),
        stats.total_kda().alias("avg_kda"),
    )


def streaks(facts: DataFrame) -> DataFrame:
    """Return each player's longest win streak, longest loss streak and current streak (negative for losses).

    Range partitioning splits the ordered games evenly, so a hot key spans several segments. Each segment is reduced
    to its first, last and longest streaks, and only those summaries are merged per player.
    """
    games = player_games(facts.filter("game_start IS NOT NULL")).select(
        "puuid", *_PLAY_ORDER, "win"
    )
    partitioned = games.repartitionByRange("puuid", *_PLAY_ORDER).withColumn(
        "stretch", spark_partition_id()
    )
    segment_window = Window.partitionBy("puuid", "stretch").orderBy(*_PLAY_ORDER)
    is_streak_start = ~lag("win").over(segment_window).eqNullSafe(col("win"))
    streak_lengths = (
        partitioned.withColumn("turned", is_streak_start)
        .withColumn("streak", count_if("turned").over(segment_window))
        .groupBy("puuid", "stretch", "streak")
        .agg(expr("sum(if(win, 1, -1)) AS length"))
    )
    segments = streak_lengths.groupBy("puuid", "stretch").agg(
        expr("sum(abs(length)) AS games"),
        expr(
            """struct(stretch, count(*) AS streaks, min_by(length, streak) AS first, max_by(length, streak) AS last,
                         max(length) AS best, min(length) AS worst) AS summary"""
        ),
    )
    sorted_summaries = sort_array(collect_list("summary")).alias("stretches")
    players = segments.groupBy("puuid").agg(*stats.sums("games"), sorted_summaries)
    return players.withColumn("form", expr(_MERGE_STREAKS_SQL)).selectExpr(
        "puuid",
        "games",
        "form.best AS longest_win_streak",
        "-form.worst AS longest_loss_streak",
        "form.current AS current_streak",
    )


def performance_percentiles(facts: DataFrame) -> DataFrame:
    """Return each performance with its exact percentile ranks (share at or below it) within its role and patch."""
    group_keys = ["patch", "team_position"]
    percentile_cols = {"kda": "kda_percentile", "gold_per_minute": "gold_percentile"}
    performances = materialize(
        facts.select(
            "match_id",
            "slot",
            *group_keys,
            rates.kda("kills", "deaths", "assists").alias("kda"),
            rates.per_minute("gold", "game_duration").alias("gold_per_minute"),
        )
    )
    values = performances.unpivot(group_keys, list(percentile_cols), "metric", "value")
    ranks = cumulative_counts(values, [*group_keys, "metric"], "value")
    with_percentiles = performances
    for metric, percentile_col in percentile_cols.items():
        percentiles = ranks.filter(col("metric") == metric).selectExpr(
            *group_keys,
            f"value AS {metric}",
            f"at_or_below / total AS {percentile_col}",
        )
        with_percentiles = HotKeys.find(performances, [*group_keys, metric]).join(
            with_percentiles, percentiles, "left"
        )
    return with_percentiles.select(
        "match_id", "slot", *percentile_cols, *percentile_cols.values()
    )
