"""Schemas, JSON serialization and parsing for the three published reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from draftlens.functions.clock import format_utc_timestamp
from draftlens.functions.json_text import indented
from draftlens.operators import ranking
from draftlens.settings import DEFAULTS, Settings

SUMMARY = "meta_summary"
TOP_CHAMPIONS = "top_champions"
CHAMPIONS_BY_ROLE = "champions_by_role"
LIST_REPORTS = (TOP_CHAMPIONS, CHAMPIONS_BY_ROLE)

# Record fields for each report, in published order.
_SUMMARY_FIELDS = {
    "patch": "string",
    "region": "string",
    "tiers": "array<string>",
    "total_matches": "bigint",
    "total_champions_tracked": "bigint",
    "last_updated": "string",
}
_TOP_FIELDS = {
    "win_rate": "double",
    "pick_rate": "double",
    "avg_kda": "double",
    "games": "bigint",
    "champion": "string",
}
_BY_ROLE_FIELDS = {
    "team_position": "string",
    "patch": "string",
    "wins": "bigint",
    **_TOP_FIELDS,
}

CONTENT_COLUMNS = (
    "report",
    "team_position",
    "rank",
    "champion",
    "games",
    "wins",
    "win_rate",
    "pick_rate",
    "avg_kda",
    "patch",
    "total_matches",
    "total_champions_tracked",
)


def render(
    champion_stats: DataFrame,
    overview: DataFrame,
    run_time: datetime,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    patch: Column | None = None,
) -> DataFrame:
    """Render the `json` of each `report` for every `by` group in `overview`. `patch` can set the patch per group."""
    records = ranking.as_records(
        ranking.leaderboard(champion_stats, patch, by, settings)
    )
    # The summary row also ensures that a group with no eligible champions is still rendered, with empty lists.
    combined = records.unionByName(
        render_summary(overview, run_time, by, settings), allowMissingColumns=True
    )
    rendered = combined.groupBy(*by).agg(
        F.max("json").alias(SUMMARY),
        *(_list_report_json(report, settings) for report in LIST_REPORTS),
    )
    return rendered.filter(isnotnull(SUMMARY)).unpivot(
        list(by), [SUMMARY, *LIST_REPORTS], "report", "json"
    )


def render_summary(
    overview: DataFrame,
    run_time: datetime,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Render the summary report as JSON, skipping groups with no current patch."""
    metadata = {
        "region": settings.region,
        "tiers": list(settings.tiers),
        "last_updated": format_utc_timestamp(run_time),
    }
    summaries = overview.filter("patch IS NOT NULL").withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    summary_json = _to_report_json(struct(*_SUMMARY_FIELDS), _SUMMARY_FIELDS, settings)
    return summaries.select(
        *by, lit(SUMMARY).alias("report"), summary_json.alias("json")
    )


def render_lists(
    champion_stats: DataFrame,
    reports: Sequence[str] = LIST_REPORTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Render the `json` of each list report named in `reports`."""
    records = ranking.as_records(ranking.leaderboard(champion_stats, settings=settings))
    rendered = records.agg(*(_list_report_json(report, settings) for report in reports))
    return rendered.unpivot([], list(reports), "report", "json")


def parse_list_records(reports_df: DataFrame) -> DataFrame:
    """Parse the list reports in `reports_df` into one row per record, with its role and 1-based `rank`."""
    records_by_role = from_json(
        "json", f"map<string, array<struct<{_fields_to_ddl(_BY_ROLE_FIELDS)}>>>"
    )
    passthrough_columns = [name for name in reports_df.columns if name != "json"]
    return (
        reports_df.filter(col("report") != SUMMARY)
        .select(*passthrough_columns, explode(records_by_role).alias("role", "records"))
        .selectExpr(
            *passthrough_columns, "role", "posexplode(records) AS (place, record)"
        )
        .selectExpr(
            *passthrough_columns,
            "role AS team_position",
            "place + 1 AS rank",
            *(f"record.{name}" for name in _BY_ROLE_FIELDS if name != "team_position"),
        )
    )


def top_champions(reports_df: DataFrame) -> DataFrame:
    """Parse the records of the top champions report in `reports_df`."""
    records = parse_list_records(reports_df.filter(col("report") == TOP_CHAMPIONS))
    return records.selectExpr(
        "team_position", "rank", "champion", "games", "win_rate", "pick_rate", "avg_kda"
    )


def parse_summary_records(reports_df: DataFrame) -> DataFrame:
    """Parse each summary report in `reports_df` into one row."""
    summaries = reports_df.filter(col("report") == SUMMARY)
    parsed = summaries.withColumn(
        "json", from_json("json", _fields_to_ddl(_SUMMARY_FIELDS))
    )
    return parsed.select("*", "json.*").drop("json")


def parse_contents(reports_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parse all reports in `reports_df` into one table. Summary rows have role `ALL` and rank 0."""
    summaries = parse_summary_records(reports_df).selectExpr(
        "*", "'ALL' AS team_position", "0 AS rank"
    )
    return (
        parse_list_records(reports_df)
        .unionByName(summaries, allowMissingColumns=True)
        .selectExpr(*by, *CONTENT_COLUMNS)
    )


def _list_report_json(report: str, settings: Settings) -> Column:
    """Aggregate ranked records (at most one per champion and role) into a JSON object of lists keyed by role."""
    fields = _TOP_FIELDS if report == TOP_CHAMPIONS else _BY_ROLE_FIELDS
    entry = expr(f"struct(rank, struct({', '.join(fields)}) AS record)")
    if report == TOP_CHAMPIONS:
        entry = when(col("rank") <= settings.top_n, entry)

    def collect_sorted_records(role: str) -> Column:
        return sort_array(collect_list(when(col("team_position") == role, entry)))[
            "record"
        ].alias(role)

    role_fields = dict.fromkeys(
        settings.roles, f"array<struct<{_fields_to_ddl(fields)}>>"
    )
    return _to_report_json(
        struct(*map(collect_sorted_records, settings.roles)), role_fields, settings
    ).alias(report)


def _to_report_json(
    report: Column, fields: dict[str, str], settings: Settings
) -> Column:
    return (
        indented(report, StructType.fromDDL(_fields_to_ddl(fields)))
        if settings.indent_reports
        else to_json(report)
    )


def _fields_to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
