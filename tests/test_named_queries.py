"""Tests that each named query with a SQL equivalent returns the same rows and types as that SQL."""

from pathlib import Path

import pytest

from draftlens import catalog, portable_sql
from tests.builders import write_tables
from tests.comparison import assert_matches_sql

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in portable_sql.names()]

# Together, these queries cover every input table and every JSON reader.
GENERATED_TABLE_QUERIES = (
    "weekly_meta_refresh",
    "refresh_reports",
    "quarantine_malformed",
    "match_player_facts",
    "build_warehouse_models",
    "import_identity_cache",
    "import_processed_ledger",
    "document_schema_drift",
    "repair_raw_store",
    "replay_quarantine",
    "erase_players",
)
# These queries count, iterate or publish, so they must handle empty input.
EMPTY_TABLE_QUERIES = (
    "ingest_metrics",
    "transform_metrics",
    "top_champions_per_role",
    "meta_summary",
    "backfill_run_reports",
    "upsert_champion_totals",
    "warehouse_model_tests",
    "history_cap_coverage",
    "frequent_team_cores",
    "identity_clusters",
    "ladder_reach_hops",
    "stream_leaderboard",
    "backfill_missed_ingests",
    "repair_raw_store",
    "empty_role_warnings",
    "replay_quarantine",
    "maintain_stores",
    "erase_players",
    "snapshot_mart_history",
    "backtest_top_champions",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_rows(spark, league_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, league_dir),
            league_dir,
            portable_sql.load_statement(name),
        )
        > 0
    )


@pytest.mark.parametrize("name", GENERATED_TABLE_QUERIES)
def test_query_matches_sql_on_generated_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, portable_sql.load_statement(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", EMPTY_TABLE_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, portable_sql.load_statement(name)
    )


def test_query_guide_matches_docstrings():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    expected_lines = {
        name: f"| `{name}` | {query.__doc__.splitlines()[0]} |"
        for name, query in QUERIES.items()
    }
    assert [name for name, line in expected_lines.items() if line not in guide] == []
