"""Run analyses and models on the persisted fact table, so the match documents are parsed only once."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from draftlens.analytics import (
    backtest,
    champions,
    estimates,
    matchups,
    networks,
    players,
    trends,
)
from draftlens.models import (
    adjusted,
    archetypes,
    change_points,
    ratings,
    recommendations,
    strength,
)
from draftlens.operators.facts import teams
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import Location
from draftlens.sources.versioned import SnapshotTable


def get_available_analyses(
    settings: Settings = DEFAULTS,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the analyses that depend only on the fact table, keyed by query name."""
    return {
        "patch_over_patch_shift": partial(trends.patch_shift, settings=settings),
        "weekly_leaderboard_moves": partial(trends.weekly_moves, settings=settings),
        "backtest_top_champions": partial(
            backtest.follow_top_champions, settings=settings
        ),
        "rolling_champion_trend": trends.rolling_trend,
        "champion_stats_cube": champions.stats_cube,
        "win_rate_by_game_length": champions.win_rate_by_length,
        "meta_diversity": champions.diversity,
        "lane_matchups": matchups.lane_matchups,
        "side_advantage": matchups.side_advantage,
        "champion_synergy": lambda facts: matchups.compute_synergy(teams(facts)),
        "frequent_team_cores": lambda facts: matchups.find_frequent_champion_sets(
            teams(facts)
        ),
        "player_champion_pools": players.champion_pools,
        "champion_experience_curve": players.experience_curve,
        "player_streaks": players.streaks,
        "performance_percentiles": players.performance_percentiles,
        "premade_groups": networks.premade_groups,
        "approx_stat_quantiles": estimates.stat_quantiles,
        "approx_frequent_lineups": lambda facts: estimates.find_frequent_lineups(
            teams(facts)
        ),
        "bootstrap_kda_intervals": partial(estimates.kda_intervals, settings=settings),
        "champion_strength_ratings": strength.champion_strengths,
        "skill_adjusted_win_rates": adjusted.adjusted_win_rates,
        "player_skill_ratings": ratings.player_ratings,
        "champion_archetypes": partial(archetypes.archetypes, settings=settings),
        "champion_recommendations": recommendations.recommend,
        "meta_change_points": partial(change_points.change_points, settings=settings),
    }


def run(
    workspace: Workspace, names: Iterable[str], settings: Settings = DEFAULTS
) -> dict[str, Location]:
    """Write a new snapshot of each named analysis from the same fact table version, and return the output locations."""
    if not workspace.facts.versions():
        raise FileNotFoundError("The workspace has no fact table; build it first.")
    facts = workspace.facts.read()
    analyses = get_available_analyses(settings)
    output_locations = {}
    for name in names:
        result = analyses[name](facts)
        output_locations[name] = SnapshotTable(
            workspace.analyses / name, result.schema.toDDL()
        ).write(result)
    return output_locations
