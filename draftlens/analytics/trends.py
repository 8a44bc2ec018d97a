"""Champion trends by day, week and patch.

Each function aggregates the facts first, so its window functions run over one row per champion, role and period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    isnotnull,
    lag,
    struct,
    unix_date,
)

from draftlens.functions import rates
from draftlens.functions.clock import utc_day, utc_week
from draftlens.functions.patches import release_order
from draftlens.operators import ranking, stats
from draftlens.operators.stats import PICK_KEY
from draftlens.settings import DEFAULTS, Settings


def patch_shift(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute patch-over-patch win and pick rate changes, with a z-score, for picks meeting `min_games` on both."""
    release = release_order(col("patch"))
    per_patch = stats.attach_match_counts(stats.tally(facts)).filter(
        release.isNotNull()
    )
    numbered = per_patch.withColumn(
        "release", dense_rank().over(Window.orderBy(release))
    )
    patch_metrics = struct("release", "patch", "games_played", "wins", "matches")
    with_previous = (
        numbered.filter(col("games_played") >= settings.min_games)
        .withColumn(
            "previous",
            lag(patch_metrics).over(Window.partitionBy(*PICK_KEY).orderBy("release")),
        )
        .filter("previous.release = release - 1")
    )
    current_cols = ("wins", "games_played")
    previous_cols = ("previous.wins", "previous.games_played")
    previous_pick_rate = rates.pick_rate("previous.games_played", "previous.matches")
    return with_previous.select(
        *stats.STATS_KEY,
        col("previous.patch").alias("previous_patch"),
        col("games_played").alias("games"),
        col("previous.games_played").alias("previous_games"),
        (rates.win_rate(*current_cols) - rates.win_rate(*previous_cols)).alias(
            "win_rate_change"
        ),
        (rates.pick_rate("games_played", "matches") - previous_pick_rate).alias(
            "pick_rate_change"
        ),
        rates.two_proportion_z_score(*map(col, current_cols + previous_cols)).alias(
            "z_score"
        ),
    )


def weekly_moves(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each role's weekly leaderboard, with the week-over-week rank change."""
    eligible = facts.filter(
        isnotnull("game_start") & col("team_position").isin(*settings.roles)
    )
    weekly = eligible.groupBy(
        utc_week("game_start").alias("week_start"), "team_position", "champion_name"
    ).agg(
        count("*").alias("games"),
        rates.win_rate(count_if("win"), count("*")).alias("win_rate"),
    )
    ranked = ranking.rank_by_win_rate(
        weekly.filter(col("games") >= settings.min_games), ["week_start"]
    )
    previous_week_window = (
        Window.partitionBy(*PICK_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return ranked.withColumn(
        "previous_rank", F.max("rank").over(previous_week_window)
    ).selectExpr("*", "previous_rank - rank AS places_gained")


def rolling_trend(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compute win rate, pick rate and KDA over the trailing `days`, for each pick and each day it was played."""
    dated = facts.filter("game_start IS NOT NULL").withColumn(
        "day", utc_day("game_start")
    )
    # Each match starts on exactly one day, so daily match counts are additive like the other totals.
    rolling_window = (
        Window.partitionBy(*PICK_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = stats.tally(dated, period="day").select(
        *PICK_KEY,
        "day",
        col("games_played").alias("games"),
        *(
            F.sum(name).over(rolling_window).alias(name)
            for name in (*stats.TOTAL_COLUMNS, "matches")
        ),
    )
    return stats.attach_match_counts(rolling_totals, period="day").select(
        *PICK_KEY,
        "day",
        "games",
        col("games_played").alias(f"games_{days}d"),
        rates.win_rate("wins", "games_played").alias(f"win_rate_{days}d"),
        rates.pick_rate("games_played", "matches").alias(f"pick_rate_{days}d"),
        stats.total_kda().alias(f"avg_kda_{days}d"),
    )
