"""Predict the winner of a match from the ten champions picked."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    transform,
)

from draftlens.settings import ROLES, TEAM_IDS
from draftlens.sources.storage import materialize

_MIN_PROBABILITY = 1e-6


def build_drafts(facts: DataFrame) -> DataFrame:
    """Return both teams' champions for each match that has a start time, two full teams and a single winner."""
    first_id, second_id = TEAM_IDS
    matches = facts.filter("game_start IS NOT NULL").groupBy("match_id", "game_start")
    drafts = matches.agg(
        count("*").alias("players"),
        expr(
            f"collect_list(if(team_id = {first_id}, champion_name, NULL)) AS first_team"
        ),
        expr(
            f"collect_list(if(team_id = {second_id}, champion_name, NULL)) AS second_team"
        ),
        expr(f"collect_set(win = (team_id = {first_id})) AS outcomes"),
    )
    is_complete = f"players = {2 * len(ROLES)} AND size(first_team) = {len(ROLES)} AND size(second_team) = {len(ROLES)}"
    return drafts.filter(f"{is_complete} AND size(outcomes) = 1").selectExpr(
        "match_id",
        "game_start",
        "first_team",
        "second_team",
        "outcomes[0] AS team_100_won",
    )


def score_drafts(
    facts: DataFrame, trained_until: datetime, penalty: float = 20.0
) -> DataFrame:
    """Train on matches before `trained_until` and predict team 100's win probability for the remaining matches.

    The model is a ridge logistic regression on side and champions. Each training match is included from both teams'
    perspectives, so having a champion and facing it get exactly opposite coefficients. Unseen champions are ignored.
    """
    features = {
        "terms": _draft_features("first_team", "second_team"),
        "mirrored_terms": _draft_features("second_team", "first_team"),
    }
    matches = materialize(
        build_drafts(facts).withColumns(features).drop("first_team", "second_team")
    )
    is_training = col("game_start") < trained_until
    holdout = matches.filter(~is_training)
    training = matches.filter(is_training).selectExpr(
        "stack(2, terms, double(team_100_won), mirrored_terms, double(NOT team_100_won)) AS (terms, label)"
    )
    num_rows = training.count()
    if not num_rows:
        return holdout.select(
            "match_id", "team_100_won", lit(0.5).alias("win_probability")
        )

    classifier = LogisticRegression(
        regParam=penalty / num_rows, standardization=False, fitIntercept=False, tol=1e-4
    )
    model = Pipeline(
        stages=[CountVectorizer(inputCol="terms", outputCol="features"), classifier]
    ).fit(training)
    predictions = model.transform(holdout)
    # Round off the last digits, which are nondeterministic because they depend on task completion order.
    probability = F.round(vector_to_array("probability")[1], 6)
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return predictions.select(
        "match_id", "team_100_won", clipped.alias("win_probability")
    )


def _draft_features(team_col: str, opponent_col: str) -> Column:
    """Build the feature terms from one team's perspective: its side, its champions and the opposing champions."""
    team_terms = transform(team_col, lambda name: concat(lit("with "), name))
    opponent_terms = transform(opponent_col, lambda name: concat(lit("against "), name))
    return concat(array(lit(team_col)), team_terms, opponent_terms)
