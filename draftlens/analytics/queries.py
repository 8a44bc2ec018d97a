"""Named analytics queries over a directory of landed tables.

Each query derives its facts from the match files, reading only the fields it needs. To run many analyses, build the
fact table once and pass it to the underlying analytics functions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftlens.analytics import (
    backtest,
    champions,
    estimates,
    matchups,
    membership,
    networks,
    players,
    trends,
)
from draftlens.operators import documents, facts, history, ladder, ranking
from draftlens.operators import queries as steps
from draftlens.operators.inputs import read_facts, read_identities
from draftlens.settings import DEFAULTS
from draftlens.sources.storage import scratch_folder
from draftlens.sources.tables import read_for_parsing, read_table
from draftlens.sources.versioned import SnapshotTable


def patch_over_patch_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win and pick rate changes between consecutive patches, with a win rate z-score."""
    return trends.patch_shift(read_facts(spark, data_dir))


def weekly_leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank champions per role and week, with the week-over-week rank change."""
    return trends.weekly_moves(read_facts(spark, data_dir))


def backtest_top_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week's top champions against the following week, at six minimum-games thresholds."""
    return backtest.follow_top_champions(read_facts(spark, data_dir))


def rolling_champion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling win rate, pick rate and KDA per champion and day."""
    return trends.rolling_trend(read_facts(spark, data_dir))


def confidence_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current leaderboard by the lower confidence bound of the win rate."""
    return champions.confidence_leaderboard(
        ranking.leaderboard(steps.champion_stats(spark, data_dir))
    )


def shrunk_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink win rates toward the role mean, with stronger shrinkage for noisier estimates."""
    return champions.shrunk_win_rates(steps.champion_totals(spark, data_dir))


def champion_stats_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statistics for every combination of patch, role and champion, including subtotals."""
    return champions.stats_cube(read_facts(spark, data_dir, "puuid"))


def champion_stats_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate picks and results by player tier, including untracked players."""
    tiers = ladder.player_tiers(read_identities(spark, data_dir))
    return champions.stats_by_tier(read_facts(spark, data_dir, "puuid"), tiers)


def win_rate_by_game_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate by game length."""
    return champions.win_rate_by_length(read_facts(spark, data_dir))


def meta_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of champion picks per role and patch."""
    return champions.diversity(read_facts(spark, data_dir))


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head results for opposing champions in the same role."""
    return matchups.lane_matchups(read_facts(spark, data_dir, "team_id", "gold"))


def side_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the win rate advantage of one map side over the other, per patch."""
    return matchups.side_advantage(read_facts(spark, data_dir, "team_id"))


def champion_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion pair's win rate as teammates with their overall win rates."""
    return matchups.compute_synergy(_read_teams(spark, data_dir))


def frequent_team_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sets of two to five champions on the same team, with their win rates."""
    return matchups.find_frequent_champion_sets(_read_teams(spark, data_dir))


def player_champion_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's games, results, main role, main champion and champion pool breadth."""
    return players.champion_pools(read_facts(spark, data_dir, "puuid"))


def champion_experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's results by how many games the player has played on it."""
    return players.experience_curve(read_facts(spark, data_dir, "puuid"))


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest winning and losing streaks, and current form."""
    return players.streaks(read_facts(spark, data_dir, "puuid"))


def performance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks for each performance within its role and patch."""
    return players.performance_percentiles(read_facts(spark, data_dir, "gold"))


def premade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players who regularly queue together and therefore bias solo statistics."""
    return networks.premade_groups(read_facts(spark, data_dir, "puuid", "team_id"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster summoner ids and puuids across the ladder, cache and directory to find ambiguous cache entries."""
    table_names = ("ladder_pages", "identity_cache", "player_directory")
    return networks.identity_clusters(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def ladder_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's hop distance to the nearest top-tier player via shared ranked matches."""
    tiers = ladder.player_tiers(read_identities(spark, data_dir))
    seed_players = tiers.filter(col("tier") == DEFAULTS.tiers[0])
    return networks.find_reachable_players(
        seed_players,
        history.filter_ranked(read_table(spark, data_dir, "match_history")),
    )


def approx_champion_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count per champion and patch."""
    return estimates.estimate_champion_players(
        documents.valid_rows(read_for_parsing(spark, data_dir), ["puuid"])
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven-day rolling player and match counts per queue from stored daily summaries."""
    summary_table = SnapshotTable(
        scratch_folder(spark, "daily_reach"), estimates.DAILY_REACH_SCHEMA
    )
    summary_table.write(
        estimates.daily_reach(read_table(spark, data_dir, "match_history"))
    )
    return estimates.estimate_rolling_reach(summary_table.read())


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate benchmark quantiles of KDA, gold and minions per minute for each role and patch."""
    return estimates.stat_quantiles(read_facts(spark, data_dir, "minions", "gold"))


def approx_frequent_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent five-champion lineups, with approximate counts."""
    return estimates.find_frequent_lineups(_read_teams(spark, data_dir))


def sampled_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview champion statistics on a deterministic 10% sample of whole matches."""
    return estimates.compute_sampled_stats(read_for_parsing(spark, data_dir))


def bootstrap_kda_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each listed champion's KDA."""
    return estimates.kda_intervals(read_facts(spark, data_dir))


def ledger_membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every match id in the history against a stored Bloom filter of the ledger."""
    filter_table = SnapshotTable(
        scratch_folder(spark, "ledger_filter"), membership.FILTER_SCHEMA
    )
    filter_table.write(
        membership.build_bloom_filter(read_table(spark, data_dir, "processed_ledger"))
    )
    return membership.probe_bloom_filter(
        read_table(spark, data_dir, "match_history"), filter_table.read()
    )


def _read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.teams(read_facts(spark, data_dir, "team_id"))
