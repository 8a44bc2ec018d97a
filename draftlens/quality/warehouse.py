"""Data quality audits for the warehouse models."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull

from draftlens.operators.stats import STATS_KEY, tally
from draftlens.operators.warehouse import build_mart_from_aggregates
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize


def run_model_tests(
    raw: DataFrame, staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per model and data test, with counts of checked and failing rows.

    Staged rows are scanned once: their failures are counted in the same aggregation that the mart is built from.
    """
    load_counts = raw.groupBy("match_id").agg(
        F.count("*").alias("loads"), F.count("info").alias("with_info")
    )
    raw_failures = {
        "unique_match_id": expr("sum(loads) FILTER (WHERE loads > 1)"),
        "not_null_info": expr("sum(loads - with_info)"),
    }
    staged_tests = {
        **_not_null_tests(
            "champion_name", "win", "kills", "deaths", "assists", "patch"
        ),
        "accepted_team_position": ~col("team_position").isin(*settings.roles),
    }
    mart_tests = {
        **_not_null_tests("champion_name", "avg_kda"),
        "range_pick_rate": ~col("pick_rate").between(0, 1),
    }

    flagged = staged.withColumns(
        {test: is_invalid.cast("int") for test, is_invalid in staged_tests.items()}
    )
    aggregates = materialize(tally(flagged, also_sum=list(staged_tests)))
    role_aggregates = aggregates.filter("team_position IS NOT NULL")
    mart = build_mart_from_aggregates(aggregates.filter("patch IS NOT NULL"), settings)
    results = (
        _run_tests("raw_matches", load_counts, F.sum("loads"), raw_failures),
        _run_tests(
            "stg_matches",
            role_aggregates,
            F.sum("games_played"),
            {test: F.sum(test) for test in staged_tests},
        ),
        _run_tests(
            "fct_champion_stats",
            mart,
            F.count("*"),
            {test: count_if(is_invalid) for test, is_invalid in mart_tests.items()},
        ),
    )
    return (
        reduce(DataFrame.union, results)
        .fillna(0)
        .selectExpr("*", "failures = 0 AS passed")
    )


def _not_null_tests(*columns: str) -> dict[str, Column]:
    return {f"not_null_{column}": isnull(column) for column in columns}


def _run_tests(
    model: str, df: DataFrame, row_count: Column, failure_counts: dict[str, Column]
) -> DataFrame:
    counts = df.agg(
        row_count.alias("rows_checked"),
        *(count.alias(test) for test, count in failure_counts.items()),
    )
    results = counts.unpivot("rows_checked", list(failure_counts), "test", "failures")
    return results.selectExpr(f"'{model}' AS model", "test", "rows_checked", "failures")


def reconcile(
    champion_stats: DataFrame, mart: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Full outer join the report statistics to the mart, adding a `status` that compares their games and wins."""

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *STATS_KEY,
            f"games_played AS {prefix}_games",
            f"wins AS {prefix}_wins",
            f"pick_rate AS {prefix}_pick_rate",
        )

    report_stats = select_metrics(
        champion_stats.filter(col("games_played") >= settings.min_games), "report"
    )
    return report_stats.join(
        select_metrics(mart.filter("champion_name IS NOT NULL"), "mart"),
        list(STATS_KEY),
        "full",
    ).selectExpr(
        "*",
        """CASE WHEN mart_games IS NULL THEN 'report_only'
                WHEN report_games IS NULL THEN 'mart_only'
                WHEN report_games = mart_games AND report_wins = mart_wins THEN 'equal'
                ELSE 'differs' END AS status""",
    )
