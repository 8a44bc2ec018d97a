"""Boundary tests for analysis and audit queries, using small synthetic leagues and hand-calculated results.

Unless a test says otherwise, a participant has 3 kills, 2 deaths and 5 assists, for a KDA of 4.
"""

import json
import math
from datetime import timedelta
from hashlib import sha256
from itertools import count, islice

import pytest

from draftlens import catalog
from tests.builders import (
    MISSING,
    MONDAY,
    RUN_TIME,
    document,
    file_rows,
    info,
    epoch_millis,
    participant,
    champion_documents,
    write_tables,
)
from tests.comparison import assert_same_rows

QUERIES = catalog.discover_queries()


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query over match documents and any other tables, and return its rows."""

    def run(query_name, payloads=(), **tables):
        return QUERIES[query_name](
            spark,
            write_tables(tmp_path, **{"match_files": file_rows(payloads)} | tables),
        ).collect()

    return run


def matches(*lineups, **fields):
    """Build one match document for each list of participants."""
    return [
        document(f"{index:04} {fields}", lineup, **fields)
        for index, lineup in enumerate(lineups)
    ]


def team(champions, win=True):
    return [participant(champion, win=win, teamId=100) for champion in champions]


def start_time_fields(**offset):
    return {"gameStartTimestamp": epoch_millis(MONDAY + timedelta(**offset))}


def games(champion, wins, total, **fields):
    return [[participant(champion, win=game < wins, **fields)] for game in range(total)]


def day(offset_days):
    return MONDAY.date() + timedelta(days=offset_days)


def ladder_rows(*puuids, tier="CHALLENGER"):
    return [(tier, 1, pos, None, None, puuid) for pos, puuid in enumerate(puuids)]


def test_lane_matchups_count_all_pairs_when_role_is_duplicated(answer):
    lineup = [
        participant("A", teamId=100, goldEarned=900),
        participant("B", win=False, teamId=200, goldEarned=600),
        participant("B", win=False, teamId=200),
        participant("no team"),
        participant("no opponent", "JUNGLE", teamId=100),
    ]
    mirror_lineup = [
        participant("A", teamId=100),
        participant("A", win=False, teamId=200),
    ]
    expected = [
        ("A", "B", 2, 2, 1.0, 300.0),
        ("B", "A", 2, 0, 0.0, -300.0),
        ("A", "A", 2, 1, 0.5, None),
    ]
    assert_same_rows(
        answer("lane_matchups", matches(lineup, mirror_lineup)),
        [("21.9", "TOP", *row) for row in expected],
    )


def test_synergy_requires_ten_teams_and_deduplicates_champions(answer):
    lineups = (
        [team("AAB")] * 6
        + [team("AB", win=False)] * 4
        + [team("AC", win=False)] * 9
        + [team("A", win=False)]
    )
    assert_same_rows(
        answer("champion_synergy", matches(*lineups)),
        [("A", "B", 10, 0.6, 0.45, 0.6 / 0.45)],
    )


def test_frequent_team_cores_require_minimum_support(answer):
    lineups = (
        [team("ABC")] * 10
        + [team("CBA", win=False)]
        + [team("XY")] * 10
        + [team("Z")] * 5_479
    )
    expected = [
        (core, core.count("|") + 1, 11, 0.002, 10 / 11)
        for core in ("A|B", "A|C", "B|C", "A|B|C")
    ]
    assert_same_rows(answer("frequent_team_cores", matches(*lineups)), expected)


def test_champion_pools_use_first_slot_per_player_and_break_ties_by_name(answer):
    first = [
        participant("B", "JUNGLE", puuid="p", deaths=0),
        participant("B", "JUNGLE", puuid="p"),
    ]
    second = [
        participant("A", "TOP", win=False, puuid="p", deaths=0),
        participant("nobody's"),
    ]
    actual = answer("player_champion_pools", matches(first, second))
    assert_same_rows(actual, [("p", 2, 2, 0.5, 16.0, "A", "JUNGLE", 0.5)])


def test_experience_buckets_have_inclusive_lower_bounds(answer):
    dated = matches(*games("A", 3, 21, puuid="p"), *games("A", 0, 1, puuid="q"))
    undated = matches(*games("A", 1, 1, puuid="p"), gameStartTimestamp=MISSING)
    buckets = [
        (0, 2, 2, 0.5),
        (1, 1, 1, 1.0),
        (2, 3, 1, 1 / 3),
        (5, 5, 1, 0.0),
        (10, 10, 1, 0.0),
        (20, 1, 1, 0.0),
    ]
    assert_same_rows(
        answer("champion_experience_curve", dated + undated),
        [("A", *bucket, 4.0) for bucket in buckets],
    )


def test_equal_ratios_share_a_percentile(answer):
    stats = [(2, 0, 3_000), (4, 2, 6_000), (9, 3, MISSING), (1, 1, 6_000)]
    players = [
        participant(kills=kills, deaths=deaths, assists=0, goldEarned=gold)
        for kills, deaths, gold in stats
    ]
    expected = [
        (2.0, 100.0, 0.75, 1 / 3),
        (2.0, 200.0, 0.75, 1.0),
        (3.0, None, 1.0, None),
        (1.0, 200.0, 0.25, 1.0),
    ]
    actual = answer("performance_percentiles", [document("M", players)])
    assert_same_rows(actual, [("M", slot, *row) for slot, row in enumerate(expected)])


def test_premade_partners_require_three_shared_matches_and_twenty_percent_overlap(
    answer,
):
    match_counts = {"ab": 3, "a": 12, "bc": 3, "de": 3, "d": 13, "fg": 2}
    lineups = [
        [participant(puuid=p, teamId=100) for p in puuids]
        for puuids, n in match_counts.items()
        for _ in range(n)
    ]
    actual = answer("premade_groups", matches(*lineups))
    assert_same_rows(actual, [("a", 1, "a", 3), ("b", 2, "a", 3), ("c", 1, "a", 3)])


def test_identity_clusters_span_tables_and_distinguish_id_types(answer):
    actual = answer(
        "identity_clusters",
        ladder_pages=[("MASTER", 9, 0, None, "s1", "p2")],
        identity_cache=[("s1", "p1"), ("p1", "s1")],
        player_directory=[("s2", "p2"), ("s2", "p2"), ("s3", ""), ("s4", None)],
    )
    assert_same_rows(
        actual,
        [("s1", "p1", 2, 2, True), ("s2", "p1", 2, 2, True), ("p1", "s1", 1, 1, False)],
    )


def test_ladder_reach_selects_nearest_seed_and_breaks_ties_by_lowest_id(answer):
    lobbies = {"M1": "bx", "M2": "cxy", "M3": "yz", "M4": "aw", "M5": "wy"}
    history = [
        (puuid, match_id, 420, None)
        for match_id, lobby in lobbies.items()
        for puuid in lobby
    ]
    history += [("a", "casual", 450, None), ("unreached", "casual", 450, None)]
    ladder = ladder_rows("a", "b", "c", "idle") + ladder_rows(
        "unreached", tier="GRANDMASTER"
    )
    seeds = [(puuid, 0, puuid) for puuid in ("a", "b", "c", "idle")]
    reachable = [("w", 1, "a"), ("x", 1, "b"), ("y", 1, "c"), ("z", 2, "c")]
    assert_same_rows(
        answer("ladder_reach_hops", ladder_pages=ladder, match_history=history),
        seeds + reachable,
    )


def test_patch_shift_compares_numerically_adjacent_patches_with_ten_games_each(answer):
    records = [("A", "21.8", 9, 9), ("A", "21.9", 2, 10), ("A", "21.10", 8, 10)]
    records += [("B", "21.8", 5, 10), ("B", "21.10", 5, 10)]
    payloads = [
        payload
        for name, patch, wins, total in records
        for payload in champion_documents(name, wins, total, gameVersion=patch)
    ]
    expected_row = (
        "A",
        "TOP",
        "21.10",
        "21.9",
        10,
        10,
        0.6,
        -0.5,
        0.6 / math.sqrt(0.05),
    )
    assert_same_rows(answer("patch_over_patch_shift", payloads), [expected_row])


def test_previous_rank_is_null_after_skipped_week(answer):
    payloads = matches(
        *games("A", 6, 10), *games("B", 6, 10), **start_time_fields(days=7, seconds=-1)
    )
    payloads += matches(
        *games("A", 9, 9), *games("B", 1, 10), **start_time_fields(days=7)
    )
    payloads += matches(*games("B", 2, 10), **start_time_fields(days=21))
    assert_same_rows(
        answer("weekly_leaderboard_moves", payloads),
        [
            (day(0), "TOP", "A", 10, 0.6, 1, None, None),
            (day(0), "TOP", "B", 10, 0.6, 2, None, None),
            (day(7), "TOP", "B", 10, 0.1, 1, 2, 1),
            (day(21), "TOP", "B", 10, 0.2, 1, None, None),
        ],
    )


def test_rolling_window_spans_seven_calendar_days(answer):
    schedule = [(0, "A", True), (3, "B", True), (6, "A", False), (7, "A", False)]
    payloads = [
        document(
            str(offset), [participant(name, win=win)], **start_time_fields(days=offset)
        )
        for offset, name, win in schedule
    ]
    expected = [
        ("A", 0, 1, 1.0, 1.0),
        ("B", 3, 1, 1.0, 0.5),
        ("A", 6, 2, 0.5, 2 / 3),
        ("A", 7, 2, 0.0, 2 / 3),
    ]
    actual = answer("rolling_champion_trend", payloads)
    assert_same_rows(
        actual,
        [
            (name, "TOP", day(offset), 1, *window_stats, 4.0)
            for name, offset, *window_stats in expected
        ],
    )


def test_cube_distinct_counts_are_non_additive(answer):
    payloads = matches(
        [participant("A", puuid="p"), participant("B", win=False, puuid="p")],
        [participant("A")],
    )
    expected = []
    for level, patch, role in (
        (0, "21.9", "TOP"),
        (2, "21.9", "*"),
        (4, "*", "TOP"),
        (6, "*", "*"),
    ):
        expected += [
            (level, patch, role, "A", 2, 2, 2, 1, 1.0, 4.0),
            (level, patch, role, "B", 1, 0, 1, 1, 0.0, 4.0),
        ]
        expected += [(level + 1, patch, role, "*", 3, 2, 2, 1, 2 / 3, 4.0)]
    assert_same_rows(answer("champion_stats_cube", payloads), expected)


def test_player_in_multiple_tiers_counts_once_in_highest_tier(answer):
    picks = [
        ("A", "both"),
        ("A", "both"),
        ("B", "both"),
        ("A", "second"),
        ("A", "unlisted"),
        ("A", MISSING),
    ]
    ladder = ladder_rows("both", "both") + ladder_rows(
        "both", "second", tier="GRANDMASTER"
    )
    actual = answer(
        "champion_stats_by_tier",
        matches([participant(c, puuid=p) for c, p in picks]),
        ladder_pages=ladder,
    )
    shares = [
        ("CHALLENGER", "A", 2, 2 / 3),
        ("CHALLENGER", "B", 1, 1 / 3),
        ("GRANDMASTER", "A", 1, 1.0),
    ]
    shares.append(("UNTRACKED", "A", 2, 1.0))
    assert_same_rows(
        actual,
        [
            (tier, "21.9", "TOP", name, n, 1.0, share, 4.0)
            for tier, name, n, share in shares
        ],
    )


def test_game_durations_use_five_minute_buckets_capped_at_45(answer):
    durations = (899, 900, 1_199, 1_200, 2_699, 2_700, 9_000)
    payloads = [
        document(
            str(duration), [participant(win=duration % 2 == 0)], gameDuration=duration
        )
        for duration in durations
    ]
    buckets = [
        (15, 2, 1, 0.5, 2 / 6),
        (20, 1, 1, 1.0, 1 / 6),
        (40, 1, 0, 0.0, 1 / 6),
        (45, 2, 2, 1.0, 2 / 6),
    ]
    assert_same_rows(
        answer("win_rate_by_game_length", payloads),
        [("Ash", "TOP", *bucket, 4 / 6) for bucket in buckets],
    )


def test_meta_diversity_half_of_games_threshold_is_inclusive(answer):
    picks = [participant(name) for name in "AAABBCDEFG"] + [participant(role="OTHER")]
    expected = [
        ("21.9", "TOP", 10, 7, 0.8, 100 / 18, 2),
        ("21.9", "OTHER", 1, 1, 1.0, 1.0, 1),
    ]
    assert_same_rows(answer("meta_diversity", matches(picks)), expected)


def test_win_rates_shrink_toward_prior_and_equal_it_when_noise_explains_variance(
    answer,
):
    """For TOP the prior's variance is (20 × 0.16 - 2 × 0.25) / 20 = 0.135, so a row's weight is 1.35 / 1.6."""
    payloads = (
        champion_documents("A", 9, 10)
        + champion_documents("B", 1, 10)
        + champion_documents("C", 6, 10, "JUNGLE")
        + champion_documents("D", 4, 10, "JUNGLE")
    )
    rates = [("A", "TOP", 0.9, 0.8375), ("B", "TOP", 0.1, 0.1625)]
    rates += [("C", "JUNGLE", 0.6, 0.5), ("D", "JUNGLE", 0.4, 0.5)]
    expected = [
        (name, role, "21.9", 10, raw_rate, 0.5, shrunk_rate)
        for name, role, raw_rate, shrunk_rate in rates
    ]
    assert_same_rows(answer("shrunk_win_rates", payloads), expected)


def test_wilson_lower_bound_ranks_large_sample_above_small_undefeated_sample(answer):
    payloads = (
        champion_documents("Perfect", 10, 10)
        + champion_documents("Proven", 90, 100)
        + champion_documents("Winless", 0, 10)
        + champion_documents("Rare", 9, 9)
    )
    centre = 91.9208 / 103.8416
    margin = 1.96 * math.sqrt(9 + 0.9604) / 103.8416
    assert_same_rows(
        answer("confidence_leaderboard", payloads),
        [
            ("TOP", "Proven", 100, 90, centre - margin, centre + margin, 1, 2),
            ("TOP", "Perfect", 10, 10, 10 / 13.8416, 1.0, 2, 1),
            ("TOP", "Winless", 10, 0, 0.0, 3.8416 / 13.8416, 3, 3),
        ],
    )


def test_sampling_selects_whole_matches_by_id_hash(answer):
    def generate_match_ids(bucket):
        return (
            match_id
            for match_id in map(str, count())
            if int(sha256(match_id.encode()).hexdigest()[:8], 16) % 10 == bucket
        )

    duplicate_id, unique_id = islice(generate_match_ids(0), 2)
    payloads = [document(duplicate_id, team("A"))] * 2 + [
        document(unique_id, team("AB", False)),
        document(next(generate_match_ids(1)), team("C")),
    ]
    expected = [
        ("A", "TOP", "21.9", 3, 30, 2 / 3, 1.5, 4.0),
        ("B", "TOP", "21.9", 1, 10, 0.0, 0.5, 4.0),
    ]
    assert_same_rows(answer("sampled_champion_stats", payloads), expected)


def test_ledger_audit_matches_on_file_names_in_date_partitions(answer):
    stored_files = file_rows(
        ["broken", document(), document()], "2026-02-01"
    ) + file_rows([None], "2026-02-02")
    stored_files += file_rows([document()] * 4, "debug")
    assert_same_rows(
        answer(
            "audit_ledger_against_store",
            match_files=stored_files,
            processed_ledger=[("0000",), ("0001",), ("0003",)],
        ),
        [
            ("0000", "only_malformed", 2, 0, "2026-02-02"),
            ("0000", "stored_twice", 2, 0, "2026-02-02"),
            ("0002", "not_in_ledger", 1, 1, "2026-02-01"),
            ("0003", "no_file", 0, 0, None),
        ],
    )


def test_coverage_counts_shared_match_at_minimum_recency_rank(answer):
    history = [
        ("busy", f"M{age}", 420, RUN_TIME - timedelta(hours=age))
        for age in range(1, 26)
    ]
    history += [("calm", "M3", 420, RUN_TIME), ("untracked", "other", 420, RUN_TIME)]
    tables = {
        "ladder_pages": ladder_rows("busy", "calm"),
        "match_history": history,
        "processed_ledger": [("M1",)],
    }
    covered_counts = [2, 3, *range(3, 21)]
    expected = [
        (cap, total, total - 1, 1, total / 25)
        for cap, total in enumerate(covered_counts, start=1)
    ]
    assert_same_rows(answer("history_cap_coverage", **tables), expected)


def test_request_budget_uses_rate_limit_of_100_per_two_minutes(answer):
    id_pairs = [
        ("cached", None),
        ("unknown", None),
        ("missing", None),
        *[(None, "p1")] * 202,
    ]
    history = [
        (puuid, match_id, 420, RUN_TIME)
        for puuid in ("p1", "p2")
        for match_id in ("new", "old")
    ]
    actual = answer(
        "fetch_request_budget",
        ladder_pages=[
            ("CHALLENGER", 1, pos, None, *pair) for pos, pair in enumerate(id_pairs)
        ],
        identity_cache=[("cached", "p1")],
        player_directory=[("unknown", "p2")],
        match_history=history,
        processed_ledger=[("old",)],
    )
    requests = [
        ("ladder_page", 3, 0),
        ("identity_lookup", 2, 1),
        ("player_history", 2, 1),
        ("match_document", 1, 3),
    ]
    assert_same_rows(
        actual,
        [(kind, needed, avoided, needed / 50) for kind, needed, avoided in requests],
    )


def test_empty_id_is_treated_as_missing(answer):
    id_pairs = [("s", "p"), ("", "p"), ("s", ""), ("", None)]
    ladder = [("CHALLENGER", 1, pos, None, *pair) for pos, pair in enumerate(id_pairs)]
    actual = answer("classify_identities", ladder_pages=ladder)
    routes = [
        ("s", "inline"),
        ("p", "inline"),
        ("s", "needs_lookup"),
        (None, "dropped"),
    ]
    assert_same_rows(
        actual, [("CHALLENGER", 1, pos, *route) for pos, route in enumerate(routes)]
    )


def test_model_tests_count_failing_rows(answer):
    invalid_players_json = json.dumps(info([participant(MISSING, deaths="n/a")] * 20))
    invalid_fields_json = json.dumps(
        info([participant(role="top", win=None)], gameVersion="22")
    )
    raw_rows = [
        ("M", invalid_players_json, MONDAY),
        ("M", invalid_fields_json, MONDAY),
        ("N", None, MONDAY),
    ]
    actual = answer("warehouse_model_tests", raw_matches=raw_rows)
    null_counts = {
        "champion_name": 20,
        "win": 1,
        "kills": 0,
        "deaths": 20,
        "assists": 0,
        "patch": 1,
    }
    expected = [
        ("raw_matches", "unique_match_id", 3, 2),
        ("raw_matches", "not_null_info", 3, 1),
    ]
    expected += [
        ("stg_matches", f"not_null_{column}", 21, failures)
        for column, failures in null_counts.items()
    ]
    expected += [
        ("stg_matches", "accepted_team_position", 21, 1),
        ("fct_champion_stats", "range_pick_rate", 1, 1),
    ]
    expected += [
        ("fct_champion_stats", f"not_null_{column}", 1, 1)
        for column in ("champion_name", "avg_kda")
    ]
    assert_same_rows(actual, [(*row, row[-1] == 0) for row in expected])


def test_reports_require_ten_games_and_mart_requires_twenty(answer):
    report_payloads = (
        champion_documents("Equal", 5, 20)
        + champion_documents("Differs", 5, 20)
        + champion_documents("Report", 5, 10)
    )
    mart_lineups = (
        games("Equal", 5, 20)
        + games("Differs", 6, 20)
        + games("Report", 5, 19)
        + games("Mart", 0, 21)
    )
    raw_rows = [
        (f"M{index}", json.dumps(info(lineup)), MONDAY)
        for index, lineup in enumerate(mart_lineups)
    ]
    assert_same_rows(
        answer("reconcile_mart_and_reports", report_payloads, raw_matches=raw_rows),
        [
            ("Equal", "TOP", "21.9", 20, 5, 0.4, 20, 5, 0.125, "equal"),
            ("Differs", "TOP", "21.9", 20, 5, 0.4, 20, 6, 0.125, "differs"),
            ("Report", "TOP", "21.9", 10, 5, 0.2, None, None, None, "report_only"),
            ("Mart", "TOP", "21.9", None, None, None, 21, 0, 0.1313, "mart_only"),
        ],
    )


def test_transform_metrics_classify_rows_as_remake_missing_role_or_valid(answer):
    lineup = [participant("A"), participant("a"), participant(role="")]
    payloads = [document("M", lineup, gameDuration=900)] * 2 + [
        document("remake", lineup, gameDuration=899),
        None,
    ]
    payloads.append(document("N", [participant("A")], gameVersion=MISSING))
    assert_same_rows(
        answer("transform_metrics", payloads), [(5, 1, 10, 3, 2, 5, 3, 2, 2, 2)]
    )
