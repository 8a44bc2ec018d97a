"""Named queries that run each model on a directory of landed tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftlens.models import (
    accounts,
    adjusted,
    archetypes,
    change_points,
    draft,
    ratings,
    recommendations,
    roles,
    strength,
)
from draftlens.operators import documents, facts, ladder
from draftlens.operators.inputs import read_facts, read_identities
from draftlens.sources.tables import read_for_parsing, read_table

# Default training cutoff: the predictive models train on matches before this time and score the rest.
DEFAULT_TRAINED_UNTIL = datetime(2026, 2, 18, tzinfo=UTC)


def champion_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate champions within each role by head-to-head results, adjusted for opponent strength."""
    return strength.champion_strengths(read_facts(spark, data_dir))


def skill_adjusted_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's win rate adjusted for player skill."""
    return adjusted.adjusted_win_rates(read_facts(spark, data_dir, "puuid"))


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all players, on the ladder or not, with weekly updates from their teams' results."""
    return ratings.player_ratings(read_facts(spark, data_dir, "puuid", "team_id"))


def draft_win_model(
    spark: SparkSession, data_dir: str, trained_until: datetime = DEFAULT_TRAINED_UNTIL
) -> DataFrame:
    """Predict team 100's win probability for each holdout match, using only the ten champions picked."""
    return draft.score_drafts(read_facts(spark, data_dir, "team_id"), trained_until)


def missing_role_model(
    spark: SparkSession, data_dir: str, trained_until: datetime = DEFAULT_TRAINED_UNTIL
) -> DataFrame:
    """Predict roles for participants with a missing role and for holdout participants whose role is known."""
    matches = documents.parse_well_formed_matches(
        read_for_parsing(spark, data_dir), ["minions", "gold"]
    )
    return roles.infer_roles(
        facts.fact_rows(matches, keep_missing_roles=True), trained_until
    )


def champion_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster champions into six play styles."""
    return archetypes.archetypes(read_facts(spark, data_dir, "minions", "gold"))


def champion_recommendations(
    spark: SparkSession, data_dir: str, trained_until: datetime = DEFAULT_TRAINED_UNTIL
) -> DataFrame:
    """Recommend three champions per player that they had not played before `trained_until`."""
    return recommendations.recommend(
        read_facts(spark, data_dir, "puuid").filter(col("game_start") < trained_until)
    )


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared, boosted or unusually strong accounts whose results distort champion statistics."""
    history = read_table(spark, data_dir, "match_history")
    tiers = ladder.player_tiers(read_identities(spark, data_dir))
    return accounts.find_suspicious_accounts(
        read_facts(spark, data_dir, "puuid"), tiers, history
    )


def meta_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with a sustained shift in a champion's pick or win rate, at a patch or between patches."""
    return change_points.change_points(read_facts(spark, data_dir))
