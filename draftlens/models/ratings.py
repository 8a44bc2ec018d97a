"""Compute Elo ratings for all players from their teams' results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_date

from draftlens.functions.clock import utc_week
from draftlens.operators.facts import deduplicate_by_key
from draftlens.operators.skew import HotKeys
from draftlens.settings import TEAM_IDS
from draftlens.sources.storage import empty_frame, materialize, materialize_partitioned

# A rating advantage of this size corresponds to 10:1 odds of winning.
_RATING_SCALE = 400


def player_ratings(
    facts: DataFrame,
    initial: float = 1500.0,
    k_factor: float = 32.0,
    full_weight_games: int = 10,
) -> DataFrame:
    """Return each player's game count and final Elo rating.

    Ratings are fixed within a UTC week, so each week's matches form one batch and only the weeks run sequentially.
    If a player has more than `full_weight_games` games in a week, the update is scaled down to that many games.
    """
    valid_facts = facts.dropna(subset=["puuid", "game_start"]).filter(
        col("team_id").isin(*TEAM_IDS)
    )
    week = unix_date(utc_week("game_start")).alias("week")
    deduped = deduplicate_by_key(valid_facts, ["match_id", "puuid"], "slot").select(
        "match_id", "team_id", "puuid", "win", week
    )
    games = materialize_partitioned(deduped, "week")
    hot_keys = HotKeys.find(games, ["puuid"])

    rating_delta = f"{k_factor} * coalesce(sum(surprise), 0) / greatest(1, count(surprise) / {full_weight_games})"
    ratings = empty_frame(
        facts.sparkSession, "puuid string, games bigint, rating double"
    )
    for (week_start,) in sorted(games.select("week").distinct().collect()):
        rated_games = hot_keys.join(
            games.filter(col("week") == week_start),
            ratings.select("puuid", "rating"),
            "left",
        )
        ratings = materialize(
            ratings.unionByName(
                _compute_residuals(rated_games.fillna(initial, "rating")),
                allowMissingColumns=True,
            )
            .groupBy("puuid")
            .agg(
                expr("sum(games) AS games"),
                expr(f"coalesce(max(rating), {initial}) + {rating_delta} AS rating"),
            )
        )
    return ratings


def _compute_residuals(rated_games: DataFrame) -> DataFrame:
    """Return each game's actual minus expected result, based on mean team ratings. Skip matches missing a team."""
    first, second = (
        f"avg(if(team_id = {team}, rating, NULL)) OVER (PARTITION BY match_id)"
        for team in TEAM_IDS
    )
    rating_deficit = f"if(team_id = {TEAM_IDS[0]}, 1, -1) * ({second} - {first})"
    residual = (
        f"int(win) - 1 / (1 + pow(10, {rating_deficit} / {_RATING_SCALE})) AS surprise"
    )
    return rated_games.selectExpr("puuid", "1L AS games", residual).filter(
        "surprise IS NOT NULL"
    )
