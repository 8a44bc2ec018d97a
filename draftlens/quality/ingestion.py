"""Ingestion audits: ledger-to-store reconciliation, match coverage and API request budget."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    try_divide,
    when,
)

from draftlens.operators import history
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.match_files import match_id_from_path
from draftlens.sources.storage import materialize

# Game API rate limits per API key, as (requests, seconds). Both limits apply simultaneously.
RATE_LIMITS = ((20, 1), (100, 120))

_LEDGER_ISSUES = {
    "not_in_ledger": "files > 0 AND NOT in_ledger",
    "no_file": "files = 0",
    "only_malformed": "files > 0 AND sound_files = 0",
    "stored_twice": "files > 1",
}


def find_ledger_issues(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the ledger with the parsed files and return one row per match and issue.

    A file's match ID is its `stored_id`, falling back to the ID in its file name.
    """
    match_id = (
        coalesce("stored_id", match_id_from_path())
        if "stored_id" in parsed.columns
        else match_id_from_path()
    )
    stored_files = parsed.select(
        match_id.alias("match_id"), "run_folder", isnull("reason").alias("sound")
    )
    matches = (
        stored_files.unionByName(ledger, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            count("sound").alias("files"),
            count_if("sound").alias("sound_files"),
            F.max("run_folder").alias("last_folder"),
            bool_or(isnull("sound")).alias("in_ledger"),
        )
    )
    issues = array(
        *(when(expr(condition), issue) for issue, condition in _LEDGER_ISSUES.items())
    )
    flagged = matches.select(
        "match_id",
        explode(issues).alias("issue"),
        "files",
        "sound_files",
        "last_folder",
    )
    return flagged.filter("issue IS NOT NULL")


def compute_cap_coverage(
    recent_matches: DataFrame, players: DataFrame, ledger: DataFrame, max_cap: int = 20
) -> DataFrame:
    """Compute how many of the players' recent matches a run would ingest at each per-player cap up to `max_cap`."""
    player_matches = materialize(
        history.filter_by_players(
            recent_matches.select("puuid", "match_id", "game_start"), players
        )
    )
    # Rank up to max_cap + 1 to detect whether the highest cap truncates a player's history; later ranks aren't needed.
    ranked = materialize(
        history.newest_per_player(player_matches, max_cap + 1).select(
            "match_id", "recency"
        )
    )
    all_matches = ranked.unionByName(
        player_matches.select("match_id"), allowMissingColumns=True
    )
    min_caps = history.mark_processed(
        all_matches.groupBy("match_id").agg(F.min("recency").alias("cap")), ledger
    )
    counts_by_cap = (
        min_caps.selectExpr(
            f"coalesce(cap, {max_cap + 1})", "1", "int(NOT processed)", "0"
        )
        .union(ranked.selectExpr("recency - 1", "0", "0", "1"))
        .union(
            recent_matches.sparkSession.range(
                1, max_cap + 1, numPartitions=1
            ).selectExpr("int(id)", "0", "0", "0")
        )
        .toDF("cap", "matches", "new_matches", "players_capped")
        .groupBy("cap")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("matches", "new_matches", "players_capped")
            )
        )
    )
    cumulative_window = Window.orderBy("cap")
    global_window = Window.partitionBy()
    return counts_by_cap.select(
        "cap",
        F.sum("matches").over(cumulative_window).alias("matches"),
        F.sum("new_matches").over(cumulative_window).alias("new_matches"),
        "players_capped",
        try_divide(
            F.sum("matches").over(cumulative_window),
            F.sum("matches").over(global_window),
        ).alias("coverage"),
    ).filter(col("cap").between(1, max_cap))


def estimate_request_budget(
    entries: DataFrame,
    identities: DataFrame,
    candidates: DataFrame,
    rate_limits: Sequence[tuple[int, int]] = RATE_LIMITS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate a run's API calls per `request` type and the `minutes` they take with a single API key.

    `avoided` counts the requests saved by the cache, the ledger and deduplication.
    """
    # Each tier needs one request per full page, plus one for the final partial or empty page.
    full_pages = entries.groupBy("request_tier").agg(
        expr(f"count(*) DIV {settings.page_size} AS pages")
    )
    new_id_count_sql = "count_if(NOT processed)"
    request_counts = (
        full_pages.selectExpr(
            "'ladder_page'", f"coalesce(sum(pages), 0) + {len(settings.tiers)}", "0L"
        ),
        identities.selectExpr(
            "'identity_lookup'",
            "count_if(origin IN ('lookup', 'unresolved'))",
            "count_if(origin = 'cache')",
        ),
        identities.selectExpr(
            "'player_history'",
            "count(DISTINCT puuid)",
            "count(puuid) - count(DISTINCT puuid)",
        ),
        candidates.selectExpr(
            "'match_document'",
            new_id_count_sql,
            f"coalesce(sum(listed_by), 0) - {new_id_count_sql}",
        ),
    )
    seconds_per_request = max(seconds / requests for requests, seconds in rate_limits)
    budget = reduce(DataFrame.union, request_counts).toDF(
        "request", "needed", "avoided"
    )
    return budget.withColumn("minutes", col("needed") * seconds_per_request / 60)
