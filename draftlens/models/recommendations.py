"""Recommend new champions to each player based on what similar players pick."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    mode,
    size,
    when,
)

from draftlens.operators.skew import broadcast_if_small
from draftlens.sources.storage import materialize


def recommend(facts: DataFrame, count: int = 3) -> DataFrame:
    """Return, for each player, the `count` unplayed champions that the most players in their cohort have played.

    A cohort (`circle`) is the players who share a main role. On held-out matches this outperforms similarity by shared
    champions, and it avoids pairwise comparisons: each cohort has one champion ranking, and a player gets its top
    unplayed entries. Champions that a cohort has never played rank last, ordered by their overall player count.
    """
    players = materialize(
        facts.filter("puuid IS NOT NULL")
        .groupBy("puuid")
        .agg(
            mode("team_position", deterministic=True).alias("circle"),
            collect_set("champion_name").alias("played"),
        )
    )
    rankings = materialize(_rank_champions(players))
    num_ranking_entries = rankings.agg(F.sum(size("ranking"))).first()[0] or 0
    return (
        players.join(broadcast_if_small(rankings, num_ranking_entries), "circle")
        .selectExpr(
            "puuid",
            f"array_except(slice(ranking, 1, size(played) + {count}), played) AS candidates",
        )
        .selectExpr(
            "puuid",
            f"posexplode(slice(candidates, 1, {count})) AS (place, champion_name)",
        )
        .selectExpr("puuid", "place + 1 AS rank", "champion_name")
    )


def _rank_champions(players: DataFrame) -> DataFrame:
    """Return one row per cohort with its `ranking` of all champions by popularity."""
    picks = players.select("circle", explode("played").alias("champion_name"))
    counts = picks.groupingSets(
        [["circle", "champion_name"], ["champion_name"]], "circle", "champion_name"
    ).count()
    by_popularity = expr(
        "sort_array(collect_list(struct(-count AS place, champion_name))).champion_name"
    )
    rankings = counts.groupBy("circle").agg(by_popularity.alias("champions"))
    overall = F.max(when(isnull("circle"), col("champions"))).over(Window.partitionBy())
    return rankings.select(
        "circle", array_union("champions", overall).alias("ranking")
    ).filter("circle IS NOT NULL")
