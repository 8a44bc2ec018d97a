"""Estimate champion strength within each role, adjusted for opponent strength (the Bradley-Terry model)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from draftlens.analytics.matchups import duels
from draftlens.session import runs_in_tasks

_SCHEMA = "team_position string, champion_name string, duels bigint, duel_wins bigint, strength double"
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


def champion_strengths(facts: DataFrame) -> DataFrame:
    """Fit the maximum likelihood `strength` per champion and role, where P(i beats j) = s_i / (s_i + s_j).

    As a prior, each champion gets one win and one loss against a reference opponent of strength 1. This fixes the scale
    and keeps an undefeated champion's strength finite. Each role is fitted from its duel counts per champion pair.
    """
    return (
        duels(facts).groupBy("team_position").applyInArrow(_fit_role_strengths, _SCHEMA)
    )


@runs_in_tasks
def _fit_role_strengths(pairs: pa.Table) -> pa.Table:
    names = pc.unique(
        pa.chunked_array(pairs["winner"].chunks + pairs["loser"].chunks)
    ).sort()
    winners, losers = (
        pc.index_in(pairs[side], names).to_numpy() for side in ("winner", "loser")
    )
    win_matrix = np.zeros((len(names), len(names)), dtype=np.int64)
    win_matrix[winners, losers] = pairs["duels"].to_numpy()
    return pa.table(
        {
            "team_position": pa.repeat(pairs["team_position"][0], len(names)),
            "champion_name": names,
            "duels": (win_matrix + win_matrix.T).sum(axis=1),
            "duel_wins": win_matrix.sum(axis=1),
            "strength": np.exp(_fit_log_strengths(win_matrix)),
        }
    )


def _fit_log_strengths(win_matrix: np.ndarray) -> np.ndarray:
    """Fit log strengths with the damped Newton method.

    Scaling a step's range from d down to log(1 + d) ensures that the likelihood increases from any starting point.
    """
    log_strengths = np.zeros(len(win_matrix))
    for _ in range(_MAX_ITERATIONS):
        win_prob = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        prob_vs_reference = 1 / (1 + np.exp(-log_strengths))
        win_residuals = win_matrix * win_prob.T
        gradient = (
            (win_residuals - win_residuals.T).sum(axis=1) + 1 - 2 * prob_vs_reference
        )
        information = (win_matrix + win_matrix.T) * win_prob * win_prob.T
        neg_hessian = (
            np.diag(
                information.sum(axis=1)
                + 2 * prob_vs_reference * (1 - prob_vs_reference)
            )
            - information
        )
        step = np.linalg.solve(neg_hessian, gradient)
        step_range = np.ptp(np.append(step, 0))
        if step_range < _TOLERANCE:
            return log_strengths + step
        log_strengths += step * np.log1p(step_range) / step_range
    raise ArithmeticError("Champion strengths did not converge.")
