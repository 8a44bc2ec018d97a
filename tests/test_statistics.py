"""Tests for champion statistics and leaderboards, with hand-computed results."""

import pytest

from draftlens import Settings
from draftlens.operators import ranking, stats
from draftlens.settings import ROLES
from tests.builders import fact_row, facts, frame, rows_of


def champion_stats(spark, rows, **options):
    return stats.champion_stats(stats.tally(facts(spark, rows)), **options)


def test_kda_is_a_ratio_of_sums(spark):
    games = [
        fact_row(1, kills=12, deaths=1, assists=6),
        fact_row(2, win=False, kills=1, deaths=7, assists=1),
    ]
    assert rows_of(champion_stats(spark, games)) == [
        ("Ash", "TOP", "21.9", 2, 1, 0.5, 1.0, 2.5)
    ]


@pytest.mark.parametrize(("teams", "pick_rate"), [(1, 2.0), (2, 1.0)])
def test_pick_rate_is_per_match_or_per_team(spark, teams, pick_rate):
    mirror_match = [fact_row(1, 0), fact_row(1, 5, team_id=200, win=False)]
    assert rows_of(champion_stats(spark, mirror_match, teams=teams), "pick_rate") == [
        (pick_rate,)
    ]


def test_pick_rate_uses_per_patch_match_count(spark):
    games = [
        fact_row(1),
        fact_row(2, champion_name="Birch"),
        fact_row(3, patch="21.10"),
    ]
    expected = [("Ash", "21.10", 1.0), ("Ash", "21.9", 0.5), ("Birch", "21.9", 0.5)]
    assert (
        rows_of(champion_stats(spark, games), "champion_name", "patch", "pick_rate")
        == expected
    )


def test_overview_counts_matches_on_all_patches_and_champions_on_current_patch(spark):
    games = [
        fact_row(1, champion_name="Birch"),
        fact_row(1, patch="21.10"),
        fact_row(2, patch="21.10", team_position="OTHER"),
        fact_row(3, patch="22", champion_name="Cedar"),
    ]
    overview_df = stats.build_overview(stats.tally(facts(spark, games), overall=True))
    assert rows_of(overview_df) == [("21.10", 3, 1, list(ROLES), 4)]


@pytest.fixture
def standings(spark):
    rows = [
        ("Cedar", "TOP", "21.10", 10, 6, 0.6),
        ("Ash", "TOP", "21.10", 20, 12, 0.6),
        ("Birch", "TOP", "21.10", 10_000, 6_001, 0.6001),
        ("Rare", "TOP", "21.10", 9, 9, 1.0),
        ("Lost", "top", "21.10", 50, 50, 1.0),
        ("Ash", "MIDDLE", "21.10", 10, 1, 0.1),
        ("Old", "TOP", "21.9", 50, 50, 1.0),
    ]
    return frame(spark, stats.STATS_SCHEMA, rows)


def test_champions_rank_by_unrounded_win_rate_and_then_by_name(standings):
    expected = [
        ("MIDDLE", 1, "Ash"),
        ("TOP", 1, "Birch"),
        ("TOP", 2, "Ash"),
        ("TOP", 3, "Cedar"),
    ]
    assert (
        rows_of(
            ranking.leaderboard(standings), "team_position", "rank", "champion_name"
        )
        == expected
    )


def test_leaderboard_filters_by_requested_patch(standings):
    assert rows_of(ranking.leaderboard(standings, "21.9"), "champion_name") == [
        ("Old",)
    ]
    assert ranking.leaderboard(standings, "21.99").isEmpty()


def test_min_games_is_configurable(standings):
    assert rows_of(
        ranking.leaderboard(standings, settings=Settings(min_games=21)), "champion_name"
    ) == [("Birch",)]


def test_first_game_of_new_patch_empties_leaderboard(spark, standings):
    new_patch_df = frame(
        spark, stats.STATS_SCHEMA, [("Ash", "OTHER", "21.11", 1, 1, 1.0)]
    )
    assert ranking.leaderboard(standings.union(new_patch_df)).isEmpty()
