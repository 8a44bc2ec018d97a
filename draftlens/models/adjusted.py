"""Estimate each champion's effect on winning, controlling for player skill.

Winning is modelled by ridge regression as mean + player effect + pick effect, where a pick is a champion in a role.
There are too many players to solve for directly. Given the pick effects, however, each player effect has a closed form,
and substituting it back leaves one equation per pick:

    (diag(games + penalty) - sum over players of w n n') effects = excess wins - sum over players of w r n

Here n is a player's games per pick, r is the player's excess wins over the mean, and w = 1 / (the player's games +
penalty). The system is solved with the conjugate gradient method. Each iteration is one pass over the players, and the
matrix is never materialized, so the driver and each task hold only a few values per pick.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, struct

from draftlens.operators.skew import broadcast_if_small
from draftlens.operators.stats import PICK_KEY, sums
from draftlens.session import runs_in_tasks
from draftlens.sources.storage import empty_frame, materialize

_SCHEMA = "champion_name string, team_position string, games bigint, win_rate double, adjusted_win_rate double"
_TOLERANCE = 1e-11
# In exact arithmetic, the solver would need at most one iteration per pick.
_MAX_ITERATIONS_PER_PICK = 10


def adjusted_win_rates(facts: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Return each pick's raw win rate and its estimated win rate for an average player."""
    spark = facts.sparkSession
    player_window = Window.partitionBy("puuid")
    # Aggregate to one row per player and pick, so even a hot key has no more rows than there are picks.
    player_picks = materialize(
        facts.filter("puuid IS NOT NULL")
        .groupBy("puuid", *PICK_KEY)
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .withColumns(
            {
                f"player_{name}": F.sum(name).over(player_window)
                for name in ("games", "wins")
            }
        )
        .withColumn("weight", 1 / (col("player_games") + penalty))
    )
    explained = (
        expr(f"sum(games * weight * player_{name}) AS explained_{name}")
        for name in ("games", "wins")
    )
    picks = (
        player_picks.groupBy(*PICK_KEY)
        .agg(*sums("games", "wins"), *explained)
        .toArrow()
    )
    if not picks.num_rows:
        return empty_frame(spark, _SCHEMA)

    games, wins, explained_games, explained_wins = (
        column.to_numpy() for column in picks.columns[len(PICK_KEY) :]
    )
    mean_win_rate = wins.sum() / games.sum()
    rhs = (wins - explained_wins) - mean_win_rate * (games - explained_games)
    gram_matvec = partial(
        _multiply_gram_matrix, _build_player_vectors(player_picks, picks)
    )
    effects = _conjugate_gradient(
        lambda vector: (games + penalty) * vector - gram_matvec(vector),
        rhs,
        games + penalty,
    )
    win_rates = picks.select([*PICK_KEY, "games"]).append_column(
        "win_rate", [wins / games]
    )
    return spark.createDataFrame(
        win_rates.append_column("adjusted_win_rate", [mean_win_rate + effects])
    )


def _build_player_vectors(player_picks: DataFrame, picks: pa.Table) -> DataFrame:
    """Materialize one row per player, with the sparse vector n * sqrt(w) in `entries`."""
    pick_ids = player_picks.sparkSession.createDataFrame(
        picks.select(PICK_KEY).append_column("pick", [np.arange(len(picks))])
    )
    indexed = player_picks.join(
        broadcast_if_small(pick_ids, len(picks)), list(PICK_KEY)
    )
    entries = collect_list(struct("pick", expr("games * sqrt(weight) AS value"))).alias(
        "entries"
    )
    return materialize(indexed.groupBy("puuid").agg(entries).select("entries"))


def _multiply_gram_matrix(players: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix (the sum of w n n' over players) by `vector`."""
    partial_sums = players.mapInArrow(
        partial(_sum_projections, vector), "pick bigint, value double"
    )
    return (
        partial_sums.groupBy("pick")
        .agg(*sums("value"))
        .toArrow()
        .sort_by("pick")["value"]
        .to_numpy()
    )


@runs_in_tasks
def _sum_projections(
    vector: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vector))
    for batch in batches:
        row_ids = batch["entries"].value_parent_indices().to_numpy()
        pick_ids, values = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        total += np.bincount(
            pick_ids,
            values * np.bincount(row_ids, values * vector[pick_ids])[row_ids],
            len(vector),
        )
    yield pa.record_batch({"pick": np.arange(len(vector)), "value": total})


def _conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS_PER_PICK * len(rhs)):
        if np.abs(residual / diagonal).max() <= _TOLERANCE:
            return solution
        residual_norm_sq = residual @ (residual / diagonal)
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_norm_sq * direction
        )
    raise ArithmeticError("The pick effects did not converge.")
