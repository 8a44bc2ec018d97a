"""Tests for the models, using brute-force reference solutions, held-out matches and injected effects."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from draftlens import catalog
from draftlens.models import (
    accounts,
    adjusted,
    change_points,
    draft,
    queries,
    recommendations,
    roles,
    strength,
)
from draftlens.portable_sql import expand_references, load_statement
from draftlens.settings import ROLES
from tests.builders import MONDAY, fact_row, facts, frame, rows_of, write_tables
from tests.comparison import assert_same_rows, fetch

CUTOFF = queries.DEFAULT_TRAINED_UNTIL


@pytest.fixture(scope="module")
def league_facts(league_dir) -> list[dict]:
    return fetch(league_dir, load_statement("match_player_facts"))


@pytest.fixture(scope="module")
def season_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def season(season_dir) -> pd.DataFrame:
    return pd.DataFrame(fetch(season_dir, load_statement("match_player_facts")))


def group_rows(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.mark.parametrize("name", catalog.discover_queries(("models",)))
def test_model_returns_no_rows_for_empty_input(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_tables(tmp_path)).collect() == []


def test_fitted_strengths_reproduce_observed_wins(spark, league_dir, league_facts):
    ratings = {
        row[:2]: row[2:]
        for row in rows_of(queries.champion_strength_ratings(spark, league_dir))
    }
    duels, wins = Counter(), Counter()
    expected_wins = {
        pick: 2 * rating / (rating + 1) - 1 for pick, (*_, rating) in ratings.items()
    }
    for (_, role), lane_rows in group_rows(
        league_facts, "match_id", "team_position"
    ).items():
        for row, opponent in itertools.permutations(lane_rows, 2):
            pick, opponent_pick = (role, row["champion_name"]), (
                role,
                opponent["champion_name"],
            )
            if pick != opponent_pick and row["win"] != opponent["win"]:
                duels[pick] += 1
                wins[pick] += row["win"]
                expected_wins[pick] += ratings[pick][2] / (
                    ratings[pick][2] + ratings[opponent_pick][2]
                )
    assert {pick: rating[:2] for pick, rating in ratings.items()} == {
        pick: (duels[pick], wins[pick]) for pick in duels
    }
    assert expected_wins == pytest.approx(dict(wins), abs=1e-8)


def test_undefeated_champion_has_finite_strength(spark):
    sides = [(0, "Best", True), (5, "Worst", False)]
    rows = [
        fact_row(match, slot, champion_name=name, win=win)
        for match in range(5_000)
        for slot, name, win in sides
    ]
    (best,), (worst,) = rows_of(
        strength.champion_strengths(facts(spark, rows)), "strength"
    )[::-1]
    assert best * worst == pytest.approx(1)
    assert 5_000 * best / (best + worst) + 2 * best / (best + 1) == pytest.approx(
        5_001, abs=1e-8
    )


def test_adjusted_win_rates_match_closed_form_ridge_regression(
    spark, league_dir, league_facts
):
    rows = [row for row in league_facts if row["puuid"]]
    picks = group_rows(rows, "champion_name", "team_position")
    players = group_rows(rows, "puuid")
    keys = [
        {(row["champion_name"], row["team_position"]), (row["puuid"],)} for row in rows
    ]
    design = np.array(
        [[effect in row_keys for effect in (*picks, *players)] for row_keys in keys],
        float,
    )
    labels = np.array([row["win"] for row in rows], float)
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (labels - labels.mean()),
    )
    expected = [
        (
            *pick,
            len(games),
            mean(float(row["win"]) for row in games),
            float(labels.mean() + effect),
        )
        for (pick, games), effect in zip(picks.items(), effects, strict=False)
    ]
    assert_same_rows(
        queries.skill_adjusted_win_rates(spark, league_dir).collect(), expected
    )


def test_solver_raises_on_non_convergence():
    asymmetric_matrix = np.array([[1.0, 5.0], [-5.0, 1.0]])
    with pytest.raises(ArithmeticError):
        adjusted._conjugate_gradient(asymmetric_matrix.dot, np.ones(2), np.ones(2))


def test_player_ratings_match_reference_elo_calculation(
    spark, league_dir, league_facts
):
    valid_rows = [
        row
        for row in league_facts
        if row["puuid"] and row["game_start"] and row["team_id"] in (100, 200)
    ]
    deduped = [
        min(rows, key=lambda row: row["slot"])
        for rows in group_rows(valid_rows, "match_id", "puuid").values()
    ]
    weeks = group_rows(
        (
            {"week": row["game_start"].astimezone(UTC).isocalendar()[:2], **row}
            for row in deduped
        ),
        "week",
    )
    ratings = defaultdict(lambda: 1500.0)
    games = Counter()
    for week in sorted(weeks):
        teams, residuals_by_player = group_rows(
            weeks[week], "match_id", "team_id"
        ), defaultdict(list)
        team_ratings = {
            team: mean(ratings[row["puuid"]] for row in rows)
            for team, rows in teams.items()
        }
        for row in weeks[week]:
            if (
                opponent_rating := team_ratings.get(
                    (row["match_id"], 300 - row["team_id"])
                )
            ) is not None:
                expected = 1 / (
                    1
                    + 10
                    ** (
                        (
                            opponent_rating
                            - team_ratings[row["match_id"], row["team_id"]]
                        )
                        / 400
                    )
                )
                residuals_by_player[row["puuid"]].append(row["win"] - expected)
        for player, residuals in residuals_by_player.items():
            ratings[player] += 32 * sum(residuals) / max(1, len(residuals) / 10)
            games[player] += len(residuals)
    expected_rows = [
        (player, count, ratings[player]) for player, count in games.items()
    ]
    assert_same_rows(
        queries.player_skill_ratings(spark, league_dir).collect(), expected_rows
    )


def test_draft_model_beats_base_rate_on_held_out_matches(spark, season_dir, season):
    predictions = queries.draft_win_model(spark, season_dir).toPandas()

    def log_loss(probability):
        return -np.log(
            np.where(predictions.team_100_won, probability, 1 - probability)
        ).mean()

    base_rate = season[
        (season.game_start < CUTOFF) & (season.team_id == 100)
    ].win.mean()
    assert log_loss(predictions.win_probability) <= 0.94 * log_loss(base_rate)


def test_predictive_models_score_only_eligible_rows_in_edge_case_data(
    spark, league_dir, league_facts
):
    holdout_rows = [
        row for row in league_facts if row["game_start"] and row["game_start"] >= CUTOFF
    ]
    regular_matches = [
        (match_id, won)
        for (match_id,), rows in group_rows(holdout_rows, "match_id").items()
        for won in (False, True)
        if Counter((row["team_id"], row["win"]) for row in rows)
        == {(100, won): 5, (200, not won): 5}
    ]
    assert rows_of(
        queries.draft_win_model(spark, league_dir), "match_id", "team_100_won"
    ) == sorted(regular_matches)

    unlabelled_sql = """
        SELECT match_id, slot, NULL AS known_role
        FROM (SELECT match_id, game_duration, unnest(participants, recursive := true) FROM ${latest_copies})
        WHERE game_duration >= 900 AND team_position = ''"""
    expected = [
        (row["match_id"], row["slot"], row["team_position"])
        for row in holdout_rows
        if row["team_position"] in ROLES
    ]
    expected += [
        tuple(row.values())
        for row in fetch(league_dir, expand_references(unlabelled_sql))
    ]
    predictions = rows_of(queries.missing_role_model(spark, league_dir))
    assert [row[:3] for row in predictions] == sorted(expected)
    assert {row[3] for row in predictions} == set(ROLES)


def match_rows(match_id, game_start, team_100_won, first_champion="Ash", players=10):
    """Build fact rows for a match with `first_champion` in slot 0 and identical champions in the other lanes."""
    return [
        fact_row(
            match_id,
            slot,
            champion_name=f"C{slot % 5}" if slot else first_champion,
            game_start=game_start,
        )
        | {"team_id": 100 if slot < 5 else 200, "win": (slot < 5) == team_100_won}
        for slot in range(players)
    ]


def test_draft_model_scores_only_regular_matches_without_label_leakage(spark):
    train_rows = [
        row
        for n in range(60)
        for row in match_rows(n, MONDAY, n % 2 == 0, ("Ash", "Birch")[n % 2])
    ]
    test_rows = [
        *match_rows("won", CUTOFF, True),
        *match_rows("lost", CUTOFF, False),
        *match_rows("unseen", CUTOFF, True, "Newcomer"),
        *match_rows("short", CUTOFF, True, players=9),
        *match_rows("undated", None, True),
        *(row | {"win": False} for row in match_rows("no winner", CUTOFF, True)),
    ]
    win_probs = dict(
        rows_of(
            draft.score_drafts(facts(spark, train_rows + test_rows), CUTOFF),
            "match_id",
            "win_probability",
        )
    )
    assert set(win_probs) == {"won", "lost", "unseen"}
    assert 1 > win_probs["won"] == win_probs["lost"] > win_probs["unseen"] > 0
    assert (
        rows_of(draft.score_drafts(facts(spark, test_rows), CUTOFF), "win_probability")
        == [(0.5,)] * 3
    )


def test_role_model_beats_most_frequent_role_baseline_on_held_out_rows(
    spark, season_dir, season
):
    train_df = season[(season.game_start < CUTOFF) & season.team_position.isin(ROLES)]
    most_frequent_role = pd.crosstab(
        train_df.champion_name, train_df.team_position
    ).idxmax(axis=1)
    predictions = (
        queries.missing_role_model(spark, season_dir)
        .toPandas()
        .merge(season, on=["match_id", "slot"])
    )
    assert (
        len(predictions)
        == ((season.game_start >= CUTOFF) & season.team_position.isin(ROLES)).sum()
    )
    baseline_errors = (
        predictions.champion_name.map(most_frequent_role) != predictions.known_role
    ).sum()
    assert (
        predictions.predicted_role != predictions.known_role
    ).sum() <= 0.5 * baseline_errors


def test_role_model_handles_missing_features(spark):
    def make_role_row(match_id, role, **overrides):
        return (
            fact_row(
                match_id, team_position=role, minions={"UTILITY": 30}.get(role, 200)
            )
            | overrides
        )

    train_rows = [
        make_role_row(n, role, champion_name=role.title())
        for n, role in enumerate(["TOP", "UTILITY"] * 5)
    ]
    test_rows = [
        make_role_row(
            "by minions",
            "UTILITY",
            champion_name="Newcomer",
            team_position="",
            game_start=None,
        ),
        make_role_row(
            "by champion", "", champion_name="Utility", minions=None, gold=None
        ),
        make_role_row(
            "mislabelled",
            "TOP",
            champion_name="Top",
            team_position="JUNGLE",
            game_start=CUTOFF,
        ),
        make_role_row("unknown role", "OTHER", game_start=CUTOFF),
    ]
    expected = [("by champion", 0, None, "UTILITY"), ("by minions", 0, None, "UTILITY")]
    predictions = roles.infer_roles(facts(spark, train_rows + test_rows), CUTOFF)
    assert rows_of(predictions) == [*expected, ("mislabelled", 0, "JUNGLE", "TOP")]
    untrained_predictions = rows_of(
        roles.infer_roles(facts(spark, test_rows), CUTOFF), "predicted_role"
    )
    assert [role in ROLES for (role,) in untrained_predictions] == [True] * 3


@pytest.mark.parametrize("tables", ["league_dir", "season_dir"])
def test_archetypes_assign_each_profile_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feature_cols = ["kills", "deaths", "assists", "minions", "gold"]
    key_cols = ["champion_name", "team_position"]
    picks = (
        pd.DataFrame(fetch(data_dir, load_statement("match_player_facts")))
        .dropna(subset=feature_cols)
        .groupby(key_cols)
    )
    profiles = (
        picks[feature_cols]
        .sum()
        .div(picks.game_duration.sum(), axis=0)[picks.size() >= 10]
    )
    profiles = (profiles - profiles.mean()) / profiles.std(ddof=0)
    clustered = (
        queries.champion_archetypes(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert clustered.index.equals(profiles.index)
    centroids = profiles.groupby(clustered.archetype).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert list(clustered.archetype) == list(distances.argmin(axis=1))
    assert list(clustered.distance) == pytest.approx(distances.min(axis=1))
    assert (clustered.distance**2).mean() <= 2.25


def test_recommendations_beat_popularity_baseline_on_held_out_games(
    spark, season_dir, season
):
    identified_df = season.dropna(subset=["puuid"])
    train_df = identified_df[identified_df.game_start < CUTOFF]
    train_picks = train_df.groupby("puuid").champion_name.agg(set)
    holdout_picks = (
        identified_df[identified_df.game_start >= CUTOFF]
        .groupby("puuid")
        .champion_name.agg(set)
    )
    popular = list(
        train_df.groupby("champion_name")
        .puuid.nunique()
        .sort_values(ascending=False)
        .index
    )
    recommended = (
        queries.champion_recommendations(spark, season_dir)
        .toPandas()
        .groupby("puuid")
        .champion_name.agg(set)
    )
    assert all(
        len(recommended[player] - champions) == 3
        for player, champions in train_picks.items()
    )

    def count_hits(picks_by_player):
        return sum(
            bool(picks & holdout_picks.get(player, set()))
            for player, picks in picks_by_player.items()
        )

    baseline = {
        player: set([name for name in popular if name not in played][:3])
        for player, played in train_picks.items()
    }
    assert count_hits(recommended) >= 1.5 * count_hits(baseline)


def test_recommendations_fall_back_to_other_cohorts_until_candidates_are_exhausted(
    spark,
):
    pools = {
        ("a", "TOP"): "AB",
        ("b", "TOP"): "A",
        ("c", "MIDDLE"): "CD",
        ("d", "OTHER"): "ABCDE",
        (None, "TOP"): "Z",
    }
    rows = [
        fact_row(name, puuid=player, team_position=role, champion_name=name)
        for (player, role), names in pools.items()
        for name in names
    ]
    recommended = defaultdict(str)
    for player, _, name in rows_of(recommendations.recommend(facts(spark, rows))):
        recommended[player] += name
    assert recommended == {"a": "CDE", "b": "BCD", "c": "ABE"}


def test_flags_only_injected_suspicious_accounts(spark):
    rng, rows = random.Random(2), []
    for player in [
        "smurf",
        "champion",
        "boosted",
        "two seats",
        "two places",
        *(f"p{n}" for n in range(150)),
    ]:
        for game in range(42):
            is_strong = player in ("smurf", "champion") or (
                player == "boosted" and game // 7 == 3
            )
            stats = {
                "kills": rng.randrange(8) + 20 * is_strong,
                "deaths": 1 if is_strong else rng.randrange(2, 9),
            }
            start = MONDAY + timedelta(days=game)
            won = is_strong or rng.random() < 0.5
            rows.append(
                fact_row(
                    f"{player}-{game}", puuid=player, game_start=start, win=won, **stats
                )
            )
    rows += [
        fact_row(f"two seats-{game}", 1, puuid="two seats", first_seat=False)
        for game in range(9)
    ]
    rows += [
        fact_row("undated", puuid="p1", game_start=None),
        fact_row("anonymous", kills=99),
    ]
    history = [
        (row["puuid"], row["match_id"], 420, row["game_start"]) for row in rows[:-1]
    ] * 2
    history += [
        ("two places", f"elsewhere-{day}", None, MONDAY + timedelta(days=day))
        for day in range(9)
    ]
    tiers_df = frame(
        spark,
        "puuid string, tier string",
        [("champion", "CHALLENGER"), ("smurf", "GRANDMASTER")],
    )

    flagged_df = accounts.find_suspicious_accounts(
        facts(spark, rows), tiers_df, frame(spark, "match_history", history)
    )
    assert rows_of(flagged_df, "puuid", "reason", "week_start", "tier") == [
        ("boosted", "boosted", MONDAY.date() + timedelta(weeks=3), "UNTRACKED"),
        ("smurf", "too_strong", None, "GRANDMASTER"),
        ("two places", "shared", None, "UNTRACKED"),
        ("two seats", "shared", None, "UNTRACKED"),
    ]


def test_change_points_detects_injected_shifts_and_ignores_spikes(spark):
    def get_games_and_wins(day):
        picks = {
            "Buffed": (40, 16 if day < 20 else 26),
            "Dropped": (20, 10) if day < 30 else (0, 0),
            "Fad": (110, 55) if day == 25 else (10, 5),
        }
        remaining_games = 1_000 - sum(games for games, _ in picks.values())
        return picks | {"Rest": (remaining_games, remaining_games // 2)}

    rows = [
        fact_row(
            day,
            champion_name=name,
            win=game < wins,
            game_start=MONDAY + timedelta(days=day),
        )
        | {"patch": "21.9" if day < 20 else "21.10"}
        for day in range(50)
        for name, (games, wins) in get_games_and_wins(day).items()
        for game in range(games)
    ]
    rows += [
        fact_row("undated", game_start=None),
        fact_row("odd role", team_position="OTHER"),
        fact_row("odd patch", patch="22"),
    ]
    shifts_df = change_points.change_points(facts(spark, rows))
    assert rows_of(
        shifts_df,
        "champion_name",
        "metric",
        "day",
        "rate_before",
        "rate_after",
        "patch",
        "at_patch",
    ) == [
        (
            "Buffed",
            "win_rate",
            MONDAY.date() + timedelta(days=20),
            0.4,
            0.65,
            "21.10",
            True,
        ),
        (
            "Dropped",
            "pick_rate",
            MONDAY.date() + timedelta(days=30),
            0.02,
            0.0,
            "21.10",
            False,
        ),
        # "Rest" permanently gains the games of "Dropped", so its pick rate shifts too.
        (
            "Rest",
            "pick_rate",
            MONDAY.date() + timedelta(days=30),
            (14 * 930 - 100) / 14_000,
            0.95,
            "21.10",
            False,
        ),
    ]


def test_change_points_ignores_boundary_spikes_but_detects_shift_after_two_days(spark):
    def get_pick_counts(day):
        counts = {
            role: 300 if day == peak_day else 50
            for role, peak_day in (("TOP", 0), ("MIDDLE", 1), ("BOTTOM", 39))
        }
        spikes = [
            (role, *pick)
            for role, count in counts.items()
            for pick in (("Fad", count), ("Rest", 1_000 - count))
        ]
        return [
            *spikes,
            ("JUNGLE", "Early", 100 if day < 2 else 20),
            ("JUNGLE", "Heir", 100 if day < 2 else 180),
        ]

    rows = [
        fact_row(
            day,
            champion_name=name,
            team_position=role,
            win=game % 2 == 0,
            game_start=MONDAY + timedelta(days=day),
        )
        for day in range(40)
        for role, name, count in get_pick_counts(day)
        for game in range(count)
    ]
    third_day = MONDAY.date() + timedelta(days=2)
    shifts_df = change_points.change_points(facts(spark, rows))
    assert rows_of(shifts_df, "champion_name", "day") == [
        ("Early", third_day),
        ("Heir", third_day),
    ]
