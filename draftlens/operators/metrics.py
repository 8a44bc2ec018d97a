"""Pipeline run metrics and dead-letter records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from draftlens.functions.ids import short_digest
from draftlens.operators import ladder
from draftlens.settings import DEFAULTS, Settings

# The metrics that a candidate match increments, by status.
_STATUS_METRICS = {
    "already_processed": ["ids_seen", "ids_processed"],
    "saved": ["ids_seen", "ids_new", "documents_saved"],
    "skipped": ["ids_seen", "ids_new", "documents_skipped"],
}


def ingest_metrics(
    entries: DataFrame,
    identities: DataFrame,
    statuses: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one (metric, value) row per ingestion counter, from ladder entries to saved documents, including zeros."""
    metric_names = {
        *(f"entries_{tier.lower()}" for tier in settings.tiers),
        "entries_without_id",
        *(f"identities_{origin}" for origin in (*ladder.ORIGINS, "unresolved")),
        "players_tracked",
        *(name for metrics in _STATUS_METRICS.values() for name in metrics),
    }
    status_metrics = coalesce(
        *(
            when(col("status") == status, lit(metrics))
            for status, metrics in _STATUS_METRICS.items()
        )
    )
    entry_metrics_sql = "array('entries_' || lower(request_tier), CASE WHEN player_key IS NULL THEN 'entries_without_id' END)"
    metric_dfs = (
        entries.sparkSession.range(1, numPartitions=1).select(
            explode(lit(sorted(metric_names))), lit(0)
        ),
        ladder.with_player_key(entries).selectExpr(
            f"explode({entry_metrics_sql})", "1"
        ),
        identities.selectExpr("'identities_' || origin", "1"),
        ladder.tracked_players(identities).selectExpr("'players_tracked'", "1"),
        statuses.select(explode(status_metrics), lit(1)),
    )
    increments = (
        reduce(DataFrame.union, metric_dfs)
        .toDF("metric", "value")
        .filter("metric IS NOT NULL")
    )
    return increments.groupBy("metric").agg(F.sum("value").alias("value"))


def dead_letters(
    entries: DataFrame, identities: DataFrame, history: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count the records an ingestion run skipped, by `kind` and `item`. Players appear by tag, never by puuid."""
    entries_without_id = ladder.with_player_key(entries).filter("player_key IS NULL")
    missing_history = ladder.tracked_players(identities).join(
        history.select("puuid").distinct(), "puuid", "left_anti"
    )
    dead_letter_dfs = (
        entries_without_id.selectExpr(
            "'no_identity' AS kind", "concat_ws('/', request_tier, page, pos) AS item"
        ),
        identities.filter("puuid IS NULL").selectExpr("'unresolved'", "player_key"),
        missing_history.select(lit("no_history"), short_digest("puuid")),
        statuses.filter("status = 'skipped'").selectExpr("'no_document'", "match_id"),
    )
    return (
        reduce(DataFrame.union, dead_letter_dfs)
        .groupBy("kind", "item")
        .agg(count("*").alias("occurrences"))
    )


def transform_metrics(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single row of input, dropped and output counts for the transformation of the parsed documents."""
    participants = parsed.selectExpr(
        "reason",
        "match_id",
        "patch",
        "game_duration",
        "posexplode_outer(CASE WHEN reason IS NULL THEN participants END) AS (slot, player)",
    ).selectExpr(
        "*",
        "player.*",
        f"""CASE WHEN slot IS NULL THEN NULL
                 WHEN game_duration < {settings.min_duration} THEN 'remake'
                 WHEN player.team_position != '' THEN 'valid'
                 ELSE 'no_role' END AS fate""",
    )
    # Pre-aggregate to one row per champion group and one per match before the distinct counts expand the rows.
    group_cols = ["fate", "champion_name", "team_position", "patch"]
    match_cols = ["fate", "match_id"]
    partial_counts = participants.groupingSets(
        [group_cols, match_cols], *group_cols, "match_id"
    ).agg(
        F.expr("grouping(match_id) AS is_group"),
        F.expr("count(slot) AS participants"),
        F.expr("count_if(coalesce(slot, 0) = 0) AS files"),
        F.expr("count(reason) AS malformed"),
    )
    group_counts = partial_counts.groupBy(*group_cols).agg(
        *(
            F.expr(f"sum({name} * is_group) AS {name}")
            for name in ("participants", "files", "malformed")
        ),
        F.expr("count(match_id) AS matches"),
    )
    valid_filter_sql = "FILTER (WHERE fate = 'valid')"
    metric_exprs = {
        "files": "sum(files)",
        "malformed": "sum(malformed)",
        "rows_parsed": "sum(participants)",
        "rows_remake": "sum(participants) FILTER (WHERE fate = 'remake')",
        "rows_no_role": "sum(participants) FILTER (WHERE fate = 'no_role')",
        "rows_valid": f"sum(participants) {valid_filter_sql}",
        "stat_groups": f"count(patch) {valid_filter_sql}",
        "patches": f"count(DISTINCT patch) {valid_filter_sql}",
        "matches": f"sum(matches) {valid_filter_sql}",
        "champions": f"count(DISTINCT champion_name) {valid_filter_sql}",
    }
    return group_counts.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metric_exprs.items())
    )
