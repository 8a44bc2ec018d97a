"""Tests that force the code paths for large or skewed data on small inputs and check the query plans they rely on."""

import itertools
import math
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array, spark_partition_id

from draftlens import catalog, portable_sql
from draftlens.analytics import players
from draftlens.operators import components, history, skew, warehouse
from draftlens.operators.distributions import cumulative_counts
from draftlens.sources.tables import read_table
from tests.builders import MONDAY, RUN_TIME, fact_row, facts, frame, rows_of
from tests.comparison import assert_matches_sql

QUERIES = catalog.discover_queries()


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Simulate large data by disabling broadcast joins and partition coalescing and lowering the hot-key threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(skew, "HOT_ROWS", 12)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)


def formatted_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_new_matches",
        "load_raw_match_table",
        "import_identity_cache",
        "import_processed_ledger",
        "champion_stats_by_tier",
        "history_cap_coverage",
        "performance_percentiles",
        "frequent_team_cores",
        "premade_groups",
        "identity_clusters",
        "ladder_reach_hops",
        "stream_player_sessions",
        "backfill_missed_ingests",
        "repair_raw_store",
        "erase_players",
    ],
)
def test_shuffled_and_salted_joins_match_sql_results(spark, league_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, league_dir), league_dir, portable_sql.load_statement(name)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    keys = (
        ["hot"] * 300
        + ["hot, unmatched"] * 50
        + [None] * 50
        + [f"k{i}" for i in range(200)]
    )
    df = frame(spark, "key string", zip(keys))
    lookup_df = frame(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    assert rows_of(skew.skew_aware_join(df, lookup_df, ["key"], how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_identical_hot_key_rows_are_spread_across_partitions(spark):
    df = spark.range(3_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    joined_df = skew.skew_aware_join(
        df, frame(spark, "key string", [("hot",)]), ["key"]
    )
    partition_sizes = [
        size for _, size in rows_of(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1_000
    assert max(partition_sizes) < 500


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = [f"c{i}" for i in range(150)]
    spokes = [f"s{i}" for i in range(100)]
    edges = [*itertools.pairwise(chain), *(("hub", spoke) for spoke in spokes)]
    edges += [
        ("a", "b"),
        ("b", "a"),
        ("a", "b"),
        ("b", ""),
        ("loop", "loop"),
        ("half", None),
    ]
    components_df = components.connected_components(
        frame(spark, "node string, other string", edges)
    )
    actual = rows_of(
        components_df.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert actual == [
        ("", ["", "a", "b"]),
        ("c0", sorted(chain)),
        ("hub", sorted(["hub", *spokes])),
    ]


def test_streaks_spanning_multiple_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(4)
    results = {
        "streaky": [
            won for run in range(12) for won in [run % 2 == 0] * rng.randrange(1, 90)
        ],
        "restless": [rng.random() < 0.5 for _ in range(300)],
        "unbeaten": [True] * 200,
        "newcomer": [False],
    }
    rows = [
        fact_row(
            f"{game:04}",
            puuid=player,
            win=won,
            game_start=MONDAY + timedelta(hours=game // 50),
        )
        for player, games in results.items()
        for game, won in enumerate(games)
    ]
    expected = []
    for player, games in sorted(results.items()):
        signed_streaks = [
            len(list(run)) * (1 if won else -1) for won, run in itertools.groupby(games)
        ]
        expected.append(
            (
                player,
                len(games),
                max(0, *signed_streaks),
                -min(0, *signed_streaks),
                signed_streaks[-1],
            )
        )
    assert (
        rows_of(players.streaks(facts(spark, rng.sample(rows, len(rows))))) == expected
    )


def test_cumulative_counts_across_range_buckets(spark):
    rng = random.Random(6)
    values = [0.0] * 100 + [
        rng.choice((-1, 1)) * round(rng.lognormvariate(0, 3), 1) + 0.0
        for _ in range(300)
    ]
    df = frame(
        spark, "name string, value double", [("a", value) for value in (*values, None)]
    )
    expected = sorted(
        (value, sum(other <= value for other in values), 400) for value in set(values)
    )
    assert (
        rows_of(
            cumulative_counts(df, ["name"], "value"), "value", "at_or_below", "total"
        )
        == expected
    )


@pytest.mark.parametrize(
    "name",
    ["champion_stats", "transform_metrics", "lane_matchups", "rolling_champion_trend"],
)
def test_documents_are_scanned_and_parsed_once_in_jvm(spark, league_dir, name):
    plan = formatted_plan(spark, QUERIES[name](spark, league_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert not re.search("Python|Arrow|Pandas|Join", plan)


@pytest.mark.parametrize("name", ["champion_stats_cube", "champion_experience_curve"])
def test_plan_branches_reuse_parsed_documents(spark, league_dir, name):
    result_df = QUERIES[name](spark, league_dir)
    result_df.collect()
    final_plan = formatted_plan(spark, result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
    assert re.search(
        r"ReusedExchange.*\nOutput .*participants", formatted_plan(spark, result_df)
    )


def test_history_filters_are_pushed_down_and_limit_precedes_player_shuffle(
    spark, league_dir
):
    plan = formatted_plan(
        spark, QUERIES["recent_matches_per_player"](spark, league_dir)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(queue_id,420\).*GreaterThanOrEqual\(game_start",
        plan,
    )
    assert (
        plan.index("5, Partial")
        < re.search(r"hashpartitioning\(puuid#\d+, \d+\)", plan).start()
    )


def test_deduplicates_and_prunes_payload_before_match_shuffle(spark, league_dir):
    plan = formatted_plan(spark, QUERIES["meta_diversity"](spark, league_dir))
    shuffle = re.search(r"Input .*\nArguments: hashpartitioning\(match_id", plan)
    assert plan.index("1, Partial") < shuffle.start()
    assert "payload" not in shuffle[0]


def nodes_above_payload_scan(df) -> list[str]:
    """Return the physical plan nodes from the scan that reads `payload` up to the root."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_index = next(
        i
        for i, line in enumerate(lines)
        if re.search(r"FileScan parquet \[.*payload", line)
    )
    nodes, depth = [], math.inf
    for line in reversed(lines[: scan_index + 1]):
        if (indent := re.search("[A-Z]", line).start()) < depth:
            nodes.append(line[indent:])
            depth = indent
    return nodes


@pytest.mark.parametrize(
    "broadcast_rows", [0, 1_000], ids=["by a Bloom filter", "by the ids"]
)
def test_payloads_are_prefiltered_before_any_sort_or_shuffle(
    spark, league_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    docs_df = read_table(spark, league_dir, "match_documents")
    files_df = read_table(spark, league_dir, "match_files")
    single_match_df = files_df.drop("payload").withColumn("match_id", lit("M1"))
    for result_df in (
        history.get_earliest_payloads(
            docs_df, frame(spark, "processed_ledger", [("M1",)])
        ),
        warehouse.get_pending_upserts(
            files_df, single_match_df, frame(spark, "raw_matches", []), RUN_TIME
        ),
    ):
        costly_nodes = [
            n
            for n in nodes_above_payload_scan(result_df)
            if re.search("Join|Sort|Exchange|get_json", n)
        ]
        assert re.match("BroadcastHashJoin .*LeftSemi", costly_nodes[0])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("string(id) AS key")
    filtered_df = skew.prefilter_by_keys(df, df.where("key % 10 = 0"), "key")
    assert filtered_df.where("key % 10 = 0").count() == 5_000
    assert filtered_df.count() < 5_500


@pytest.mark.parametrize(
    "broadcast_rows", [0, 1_000], ids=["by a Bloom filter", "by the ids"]
)
def test_sparse_left_join_matches_standard_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(5_000).selectExpr("nullif(id % 2500, 7) AS key", "id AS value")
    lookup_df = spark.range(0, 3_000, 10).selectExpr("id AS key", "-id AS found")
    assert rows_of(skew.sparse_left_join(df, lookup_df, "key")) == rows_of(
        df.join(lookup_df, "key", "left")
    )
