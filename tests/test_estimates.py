"""Test that each estimate is within its stated error bound of the exact result."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from draftlens.analytics import estimates, membership, queries
from draftlens.portable_sql import expand_references
from draftlens.settings import Settings
from draftlens.sources.storage import Location
from draftlens.sources.versioned import SnapshotTable
from tests.builders import fact_row, facts, frame, rows_of
from tests.comparison import fetch


@pytest.fixture(params=["odd rows", "generated tables"])
def data_dir(request, league_dir, data_root) -> str:
    return league_dir if request.param == "odd rows" else str(data_root / "sf0.1")


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_approx_players_per_champion_is_within_tolerance(spark, data_dir):
    exact = fetch(
        data_dir,
        expand_references(
            """
            SELECT champion_name, patch, count(*) AS games, count(DISTINCT puuid) AS players FROM ${participants}
            WHERE game_duration >= 900 AND team_position <> '' GROUP BY ALL ORDER BY ALL"""
        ),
    )
    for estimate, row in zip(
        rows_of(queries.approx_champion_players(spark, data_dir)), exact, strict=True
    ):
        assert estimate[:3] == (row["champion_name"], row["patch"], row["games"])
        assert is_close_count(estimate[3], row["players"])


def test_approx_rolling_reach_is_within_tolerance(spark, data_dir):
    daily_sql = """
        SELECT queue_id, timezone('UTC', game_start)::DATE AS day, list(puuid) AS players, list(match_id) AS matches
        FROM match_history WHERE queue_id IS NOT NULL AND game_start IS NOT NULL GROUP BY ALL"""
    daily_rows = {
        (row["queue_id"], row["day"]): row for row in fetch(data_dir, daily_sql)
    }
    reach = rows_of(queries.approx_rolling_reach(spark, data_dir))
    assert [row[:3] for row in reach] == sorted(
        (*key, len(row["players"])) for key, row in daily_rows.items()
    )
    for queue, day, _, *approx_counts in reach:
        window_rows = [
            daily_rows[key]
            for lag in range(7)
            if (key := (queue, day - timedelta(days=lag))) in daily_rows
        ]
        for estimate, column in zip(approx_counts, ("players", "matches"), strict=True):
            assert is_close_count(
                estimate, len({value for row in window_rows for value in row[column]})
            )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in fetch(data_dir, expand_references("FROM ${match_player_facts}")):
        group_key = row["patch"], row["team_position"]
        values[*group_key, "kda"].append(
            (row["kills"] + row["assists"]) / max(row["deaths"], 1)
        )
        for metric in ("gold", "minions"):
            if row[metric] is not None:
                values[*group_key, f"{metric}_per_minute"].append(
                    60 * row[metric] / row["game_duration"]
                )
    approx_rows = rows_of(queries.approx_stat_quantiles(spark, data_dir))
    assert [row[:4] for row in approx_rows] == sorted(
        (*key, len(group)) for key, group in values.items()
    )
    for row in approx_rows:
        sorted_values, n = sorted(values[row[:3]]), row[3]
        for estimate, quantile in zip(row[4:], (0.10, 0.50, 0.90, 0.99), strict=True):
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = min(math.ceil((quantile + 0.005) * n), n)
            assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_lineup_counts_are_exact_at_low_cardinality(spark, league_dir):
    teams = fetch(
        league_dir, expand_references("FROM ${teams} WHERE len(champions) = 5")
    )
    lineups = Counter("|".join(sorted(team["champions"])) for team in teams)
    expected = sorted((lineup, count, len(teams)) for lineup, count in lineups.items())
    assert rows_of(queries.approx_frequent_lineups(spark, league_dir)) == expected


def test_finds_frequent_lineups_when_cardinality_exceeds_sketch_capacity(spark):
    rng, total = random.Random(5), 300_000
    names = [
        f"c{int(rng.paretovariate(0.5))}" if i % 3 == 0 else f"rare{i}"
        for i in range(total)
    ]
    teams_df = frame(spark, "name string", zip(names)).selectExpr(
        "array('A', 'B', 'C', 'D', name) AS champions"
    )
    exact = Counter(f"A|B|C|D|{name}" for name in names)
    approx = dict(
        rows_of(estimates.find_frequent_lineups(teams_df), "lineup", "approx_teams")
    )
    assert {
        lineup for lineup, count in exact.items() if count >= 0.0002 * total
    } <= set(approx)
    assert all(
        exact[lineup] >= 0.0001 * total >= abs(count - exact[lineup])
        for lineup, count in approx.items()
    )


@pytest.mark.parametrize("members", [0, 3, 150, 50_000])
def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path, members):
    ids_df = spark.range(members + 20_000).select(
        concat(lit("M"), "id").alias("match_id"), "id"
    )
    filter_table = SnapshotTable(
        Location(spark, str(tmp_path)), membership.FILTER_SCHEMA
    )
    snapshot_dir = filter_table.write(
        membership.build_bloom_filter(ids_df.filter(col("id") < members))
    )
    assert (
        sum(file.stat().st_size for file in Path(snapshot_dir.path).iterdir())
        <= 3 * members + 1024
    )

    probed_df = membership.probe_bloom_filter(
        ids_df.union(ids_df), filter_table.read()
    ).join(ids_df, "match_id")
    positives = [
        row_id
        for row_id, positive in rows_of(probed_df, "id", "maybe_processed")
        if positive
    ]
    assert positives[:members] == list(range(members))
    assert len(positives) - members <= (200 if members else 0)


def test_ledger_bloom_filter_approximates_exact_membership(spark, league_dir):
    sql = "SELECT DISTINCT match_id, match_id IN (FROM processed_ledger) AS held FROM match_history ORDER BY ALL"
    exact = fetch(league_dir, sql)
    approx = rows_of(queries.ledger_membership_filter(spark, league_dir))
    assert [match_id for match_id, _ in approx] == [row["match_id"] for row in exact]
    confusion_matrix = Counter(
        (row["held"], positive)
        for row, (_, positive) in zip(exact, approx, strict=True)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 3


def test_kda_intervals_match_exact_bootstrap_distribution(spark):
    rng = random.Random(11)
    groups = {
        f"C{group}": [(rng.randrange(25), rng.randrange(8)) for _ in range(6)]
        for group in range(8)
    }
    groups |= {
        "Deathless": [(kills, 0) for kills in range(6)],
        "Constant": [(4, 2)] * 6,
    }
    rows = [
        fact_row(game, champion_name=name, kills=kills, assists=0, deaths=deaths)
        for name, game_stats in (groups | {"Rare": [(1, 1)] * 5}).items()
        for game, (kills, deaths) in enumerate(game_stats)
    ]
    settings = Settings(min_games=6)
    intervals = rows_of(estimates.kda_intervals(facts(spark, rows), settings=settings))
    assert intervals == rows_of(
        estimates.kda_intervals(
            facts(spark, rows[::-1]).repartition(3), settings=settings
        )
    )
    assert [row[0] for row in intervals] == sorted(groups)
    for name, *_, low, high in intervals:
        takedowns, deaths = (
            np.array(list(itertools.product(groups[name], repeat=6))).sum(axis=1).T
        )
        bounds = np.quantile(
            takedowns / np.maximum(deaths, 1),
            [0.005, 0.06, 0.94, 0.995],
            method="inverted_cdf",
        )
        assert bounds[0] <= low <= bounds[1]
        assert bounds[2] <= high <= bounds[3]


def test_kda_intervals_contain_exact_kda(spark, league_dir):
    sql = """
        SELECT champion_name, team_position, patch, count(*) AS games,
               sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda
        FROM ${match_player_facts} GROUP BY ALL HAVING games >= 10 ORDER BY ALL"""
    intervals = rows_of(queries.bootstrap_kda_intervals(spark, league_dir))
    assert [row[:5] for row in intervals] == [
        tuple(row.values()) for row in fetch(league_dir, expand_references(sql))
    ]
    assert all(low < kda < high for *_, kda, low, high in intervals)
