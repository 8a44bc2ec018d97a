"""Warehouse models: a staging view over the raw match table, and the champion statistics mart.

They intentionally differ from the reports. Staging has no defaults or quarantine: invalid values become null and their
rows are kept. The mart computes pick rate per team rather than per match, requires more games, and rounds half up.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get_json_object, isnull, lit, row_number

from draftlens.functions.clock import to_utc
from draftlens.functions.json_values import (
    once,
    parse_strict,
    parse_objects,
    parse_lenient,
    truth_value,
    parse_exact_integer,
)
from draftlens.operators import facts, stats
from draftlens.operators.skew import broadcast_if_small, prefilter_by_keys
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize

MART_SCHEMA = f"{stats.STATS_SCHEMA}, sort_position int"

# Decimal places of the ratios in the mart.
_MART_DECIMALS = {"win_rate": 4, "pick_rate": 4, "avg_kda": 2}


def _info_type(numeric_type: str, participant_type: str) -> str:
    return f"struct<gameDuration {numeric_type}, gameVersion string, participants array<{participant_type}>>"


def _participant_type(numeric_type: str, boolean_type: str) -> str:
    score_fields = f"win {boolean_type}, kills {numeric_type}, deaths {numeric_type}, assists {numeric_type}"
    return f"struct<championName string, teamPosition string, {score_fields}>"


def staging_sql(source: str, settings: Settings = DEFAULTS) -> str:
    """Build the staging SQL over the table or view named `source`, suitable for registering as a catalog view.

    JSON is parsed as in `documents`: a strict typed pass first, then a fallback that reads scalars as strings for rows
    that don't match the schema.
    """
    strict_expr = parse_strict(
        "info", _info_type("bigint", _participant_type("bigint", "boolean"))
    )
    lenient_expr = parse_lenient("info", _info_type("string", "string"))
    participants_expr = parse_objects(
        "textual.participants", _participant_type("string", "string")
    )
    score_exprs = ", ".join(
        f"{parse_exact_integer(f'p.{name}')} AS {name}"
        for name in ("kills", "deaths", "assists")
    )
    typed_participant = f"struct(p.championName, p.teamPosition, {truth_value('p.win')} AS win, {score_exprs})"
    return f"""
        SELECT
            match_id,
            loaded_at,
            player.championName AS champion_name,
            player.teamPosition AS team_position,
            player.win,
            player.kills,
            player.deaths,
            player.assists,
            gameDuration AS game_duration,
            CASE WHEN contains(gameVersion, '.') THEN substring_index(gameVersion, '.', 2) END AS patch
        FROM {source}
        LATERAL VIEW explode(array({strict_expr})) AS typed
        LATERAL VIEW explode(array(CASE WHEN typed IS NULL THEN {lenient_expr} END)) AS textual
        LATERAL VIEW inline(array(coalesce(typed, struct(
            {parse_exact_integer("textual.gameDuration")} AS gameDuration,
            textual.gameVersion,
            transform({participants_expr}, p -> {typed_participant}) AS participants
        )))) game
        LATERAL VIEW explode(participants) AS player
        WHERE gameDuration >= {settings.min_duration} AND player.teamPosition != ''
    """


def stage_participants(
    raw_matches: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse a raw table or stream into typed participant rows.

    Remakes and rows with no role are dropped. Duplicate loads are kept.
    """
    template = (
        staging_sql("<raw>", settings)
        .replace("{", "{{")
        .replace("}", "}}")
        .replace("<raw>", "{raw}")
    )
    return raw_matches.sparkSession.sql(template, raw=raw_matches)


def build_mart_from_aggregates(
    aggregates: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mart's rounded statistics for each champion, role and patch with enough games, per `by` group."""
    eligible_stats = stats.champion_stats(aggregates, by, teams=2).filter(
        col("games_played") >= settings.mart_min_games
    )
    return round_for_mart(eligible_stats)


def round_for_mart(champion_stats: DataFrame) -> DataFrame:
    """Round the three ratios to the mart's precision, with halves rounded away from zero."""
    return champion_stats.withColumns(
        {name: F.round(name, decimals) for name, decimals in _MART_DECIMALS.items()}
    )


def mart(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the mart from the staged rows with a non-null patch."""
    return build_mart_from_aggregates(
        stats.tally(staged.filter("patch IS NOT NULL")), settings
    )


def with_sort_position(mart_rows: DataFrame) -> DataFrame:
    """Add `sort_position`, ordering by patch (lexicographically) and then win rate, both descending.

    The unpartitioned window stays small because the mart has at most one row per champion, role and patch.
    """
    sort_window = Window.orderBy(
        desc("patch"), desc("win_rate"), "champion_name", "team_position"
    )
    return mart_rows.withColumn("sort_position", row_number().over(sort_window))


def get_latest_loads(raw_matches: DataFrame) -> DataFrame:
    """Deduplicate a raw table to the latest load of each match, breaking ties by the `info` string."""
    return facts.deduplicate_by_key(
        raw_matches, ["match_id"], desc("loaded_at"), desc("info")
    )


def get_pending_upserts(
    files: DataFrame, matches: DataFrame, target: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the raw rows to upsert: matches that are missing from `target` or landed again after being loaded.

    `matches` holds the `match_id` of each well-formed file in `files`. Pending files are selected from those narrow
    rows, so only their run folders are rescanned and only their `info` objects are extracted and shuffled.
    """
    latest_files = facts.latest_copies(
        matches.select("match_id", "landed_at", "file_path", "run_folder")
    )
    with_loaded_at = latest_files.join(
        target.select("match_id", "loaded_at"), "match_id", "left"
    )
    pending = materialize(
        with_loaded_at.filter("loaded_at IS NULL OR landed_at > loaded_at").drop(
            "loaded_at"
        )
    )
    counts_by_folder = dict(pending.groupBy("run_folder").count().collect())
    pruned_files = files.filter(
        col("run_folder").isin(list(counts_by_folder)) | isnull("run_folder")
    )
    candidate_files = prefilter_by_keys(
        pruned_files,
        pending,
        "file_path",
        pending_count := sum(counts_by_folder.values()),
    )
    match_info = candidate_files.select(
        "file_path", "landed_at", get_json_object("payload", "$.info").alias("info")
    )
    upserts = match_info.join(
        broadcast_if_small(pending, pending_count), ["file_path", "landed_at"]
    )
    return upserts.select("match_id", "info", lit(to_utc(run_time)).alias("loaded_at"))


def describe_loads(raw_matches: DataFrame) -> DataFrame:
    """Replace each raw row's JSON with its `game_version` and `participant_count`, which are null when missing."""
    parsed_info = parse_strict(
        "info", "struct<gameVersion string, participants string>"
    )
    return raw_matches.withColumn("outline", once(parsed_info)).selectExpr(
        "match_id",
        "loaded_at",
        "outline.gameVersion AS game_version",
        "json_array_length(outline.participants) AS participant_count",
    )
