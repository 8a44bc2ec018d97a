"""Cluster champions into play styles by their combat and economy profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, rank, sequence

from draftlens.operators.stats import PICK_KEY
from draftlens.session import runs_in_tasks
from draftlens.settings import DEFAULTS, Settings

_FEATURES = ("kills", "deaths", "assists", "minions", "gold")
_SCHEMA = "champion_name string, team_position string, games bigint, start int, archetype int, distance double"


def archetypes(
    facts: DataFrame, styles: int = 6, starts: int = 64, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the k-means cluster (`archetype`) of each pick with enough games, and its `distance` to the centroid.

    There is only one point per pick regardless of the number of games, so the data is small, but k-means often
    converges to a poor local optimum. Spark runs `starts` initializations in parallel and keeps the lowest-cost result.
    """
    seeded = build_pick_profiles(facts, settings).withColumn(
        "start", explode(sequence(lit(1), lit(starts)))
    )
    clusterings = seeded.groupBy("start").applyInArrow(
        lambda picks: _run_kmeans(picks, styles), _SCHEMA
    )
    scored = clusterings.withColumn(
        "cost", F.sum(F.pow("distance", 2)).over(Window.partitionBy("start"))
    )
    ranked = scored.withColumn("place", rank().over(Window.orderBy("cost", "start")))
    return ranked.filter("place = 1").select(
        *PICK_KEY, "games", "archetype", "distance"
    )


def build_pick_profiles(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each pick's kills, deaths, assists, minions and gold per second, standardized across picks."""
    per_second = (
        expr(f"sum({name}) / sum(game_duration) AS {name}") for name in _FEATURES
    )
    picks = (
        facts.dropna(subset=_FEATURES)
        .groupBy(*PICK_KEY)
        .agg(count("*").alias("games"), *per_second)
    )
    standardized = (
        f"coalesce(try_divide({name} - avg({name}) OVER (), stddev_pop({name}) OVER ()), 0) AS {name}"
        for name in _FEATURES
    )
    return picks.filter(col("games") >= settings.min_games).selectExpr(
        *PICK_KEY, "games", *standardized
    )


@runs_in_tasks
def _run_kmeans(picks: pa.Table, styles: int) -> pa.Table:
    """Run Lloyd's algorithm once with k-means++ initialization. Picks are sorted so the result is deterministic."""
    picks = picks.sort_by([(name, "ascending") for name in PICK_KEY])
    points = np.column_stack([picks[name].to_numpy() for name in _FEATURES])
    rng = np.random.default_rng(picks["start"][0].as_py())

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while (
        len(centroids) < styles
        and (min_sq_distances := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    # Each iteration lowers the sum of squared distances until convergence, so centroids only repeat once converged.
    seen = set()
    while (key := np.array(centroids).tobytes()) not in seen:
        seen.add(key)
        nonempty_clusters, labels = np.unique(
            squared_distances(centroids).argmin(axis=1), return_inverse=True
        )
        centroids = [
            points[labels == cluster].mean(axis=0)
            for cluster in range(len(nonempty_clusters))
        ]
    distances = np.linalg.norm(points - np.array(centroids)[labels], axis=1)
    labelled = picks.drop_columns(_FEATURES).append_column(
        "archetype", pa.array(labels, pa.int32())
    )
    return labelled.append_column("distance", pa.array(distances))
