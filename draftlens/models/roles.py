"""Impute missing participant roles from the champion and in-game statistics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    expr,
    get,
    lit,
    log,
    nullif,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from draftlens.functions.rates import per_minute
from draftlens.operators.skew import broadcast_if_small
from draftlens.settings import ROLES
from draftlens.sources.storage import materialize

_FEATURES = ("kills", "deaths", "assists", "minions", "gold")
# Variance smoothing: added to every variance so the density is defined for a role with few or identical rows.
_VARIANCE_FLOOR = 1e-4
# Additive smoothing: a pseudocount for every champion and role, so no role has zero probability.
_PRIOR_GAMES = 0.2


def infer_roles(
    facts: DataFrame, trained_until: datetime, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Return a `predicted_role` for rows with a missing role, and for holdout rows with a `known_role` for evaluation.

    `facts` includes rows with an empty role. The model is Gaussian naive Bayes: the champion's role frequency is the
    prior, multiplied by the role's normal density for the square root of each per-minute feature. Null features are
    skipped. Training is two aggregations and scoring is one expression, so no iterative passes are needed.
    """
    features = (
        sqrt(F.abs(per_minute(name, "game_duration"))).alias(name) for name in _FEATURES
    )
    facts = materialize(
        facts.select(
            "match_id",
            "slot",
            "team_position",
            "champion_name",
            "game_start",
            *features,
        )
    )
    role = col("team_position")
    game_start = col("game_start")
    training = facts.filter(role.isin(*roles) & (game_start < trained_until))
    to_score = facts.filter(
        (role == "") | (role.isin(*roles) & (game_start >= trained_until))
    )

    role_params = {
        row["team_position"]: row for row in _fit_role_gaussians(training).collect()
    }
    role_games = array(*(count_if(role == name) for name in roles)).alias("role_games")
    role_counts = materialize(training.groupBy("champion_name").agg(role_games))

    def score_role(index: int, name: str) -> Column:
        log_prior = log(zeroifnull(get("role_games", index)) + _PRIOR_GAMES)
        log_likelihood = (
            _log_density(role_params[name]) if name in role_params else float("-inf")
        )
        return struct(
            (log_prior + log_likelihood).alias("score"), lit(name).alias("role")
        )

    best = array_max(
        array(*(score_role(index, name) for index, name in enumerate(roles)))
    )
    return to_score.join(
        broadcast_if_small(role_counts), "champion_name", "left"
    ).select(
        "match_id",
        "slot",
        nullif(role, lit("")).alias("known_role"),
        best["role"].alias("predicted_role"),
    )


def _fit_role_gaussians(training: DataFrame) -> DataFrame:
    """Return one row per role with the mean and variance of each feature."""
    moments = (
        array(avg(name), var_pop(name) + _VARIANCE_FLOOR).alias(name)
        for name in _FEATURES
    )
    return training.dropna(subset=_FEATURES).groupBy("team_position").agg(*moments)


def _log_density(params: Row) -> Column:
    """Return the log density of a row's features under a role's Gaussians, up to an additive constant."""

    def build_term(name: str) -> str:
        mean, variance = params[name]
        return f"coalesce(-(ln({variance}D) + ({name} - {mean}D) * ({name} - {mean}D) / {variance}D) / 2, 0)"

    return expr(" + ".join(map(build_term, _FEATURES)))
