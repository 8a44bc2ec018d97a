"""Backtest the published rankings by evaluating each week's top champions on the following week."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, zeroifnull

from draftlens.functions import rates
from draftlens.functions.clock import utc_week
from draftlens.operators import ranking, stats
from draftlens.operators.stats import PICK_KEY, STATS_KEY
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize

MIN_GAMES_THRESHOLDS = (1, 5, 10, 20, 50, 100)


def follow_top_champions(
    facts: DataFrame,
    minimums: Sequence[int] = MIN_GAMES_THRESHOLDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top champions' pooled win rates in the ranking week and the next, per min-games threshold and role.

    Each ranking uses only that week's games on its latest patch; the following week includes all patches. Weeks with
    no games in the following week are excluded. The gap between the two rates measures the selection bias at each
    threshold. Facts are aggregated once and reused for all thresholds.
    """
    dated_facts = facts.filter("game_start IS NOT NULL")
    weekly = materialize(
        dated_facts.groupBy(utc_week("game_start").alias("week"), *STATS_KEY).agg(
            *stats.totals()
        )
    )
    next_week = weekly.groupBy(date_sub("week", 7).alias("week"), *PICK_KEY).agg(
        F.sum("games_played").alias("next_games"), F.sum("wins").alias("next_wins")
    )
    candidates = weekly.join(next_week, "week", "left_semi").withColumn(
        "win_rate", rates.win_rate("wins", "games_played")
    )
    min_games = explode(lit(sorted(set(minimums)))).alias("min_games")
    latest_patch_stats = ranking.eligible(
        candidates, by=["week"], settings=replace(settings, min_games=0, patch=None)
    )
    eligible = latest_patch_stats.select("*", min_games).filter(
        "games_played >= min_games"
    )
    top_picks = ranking.rank_by_win_rate(eligible, ["week", "min_games"]).filter(
        col("rank") <= settings.top_n
    )
    role = explode(lit(list(settings.roles))).alias("team_position")
    placeholders = facts.sparkSession.range(1).select(min_games).select("*", role)
    results = top_picks.join(next_week, ["week", *PICK_KEY], "left").unionByName(
        placeholders, allowMissingColumns=True
    )
    return results.groupBy("min_games", "team_position").agg(
        count("rank").alias("picks"),
        zeroifnull(F.sum("games_played")).alias("games"),
        rates.win_rate(F.sum("wins"), F.sum("games_played")).alias("win_rate"),
        zeroifnull(F.sum("next_games")).alias("next_games"),
        rates.win_rate(F.sum("next_wins"), F.sum("next_games")).alias("next_win_rate"),
    )
