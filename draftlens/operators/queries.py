"""Named, read-only queries over a directory of raw tables, one for each pipeline step from ladder to report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    unix_seconds,
    when,
)

from draftlens.functions import clock, rates
from draftlens.functions.ids import present, short_digest
from draftlens.functions.patches import release_order
from draftlens.operators import (
    documents,
    history,
    ladder,
    metrics,
    ranking,
    reports,
    stats,
    warehouse,
)
from draftlens.operators.inputs import read_identities
from draftlens.settings import DEFAULT_RUN_TIME, DEFAULTS
from draftlens.sources import match_files, state_files
from draftlens.sources.storage import materialize
from draftlens.sources.tables import read_for_parsing, read_table


def union_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ladder entries in the tracked tiers, including stale pages."""
    return ladder.filter_tracked_tiers(read_table(spark, data_dir, "ladder_pages"))


def assemble_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ladder entries of each tracked tier, up to its first partial page."""
    return ladder.assemble_pages(read_table(spark, data_dir, "ladder_pages"))


def classify_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ladder entry's player key and puuid resolution route: `inline`, `needs_lookup` or `dropped`."""
    route = when(present("puuid").isNotNull(), "inline").when(
        isnotnull("player_key"), "needs_lookup"
    )
    entries = ladder.with_player_key(assemble_ladder(spark, data_dir))
    return entries.select(
        "request_tier",
        "page",
        "pos",
        "player_key",
        route.otherwise("dropped").alias("route"),
    )


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ladder player's puuid from the entry, falling back to the cache and then the player directory."""
    return read_identities(spark, data_dir).drop("standing")


def player_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tracked puuid to the tag used for it in logs and dead-letter records."""
    return _tracked_players(spark, data_dir).withColumn(
        "player_tag", short_digest("puuid")
    )


def filter_recent_ranked(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Filter the match history to the tracked queue and the lookback window."""
    return history.recent_ranked(read_table(spark, data_dir, "match_history"), run_time)


def tracked_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full match history of the tracked players."""
    return history.filter_by_players(
        read_table(spark, data_dir, "match_history"), _tracked_players(spark, data_dir)
    )


def run_clock(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count total and in-lookback history rows per day, and add the run's date, timestamp and lookback start."""
    lookback_start = clock.lookback_start(run_time, DEFAULTS.lookback_days)
    by_day = read_table(spark, data_dir, "match_history").groupBy(
        clock.utc_day("game_start").alias("day")
    )
    return by_day.agg(
        count("*").alias("history_rows"),
        count_if(col("game_start") >= lookback_start).alias("rows_in_lookback"),
        unix_seconds(lit(lookback_start)).alias("lookback_start_seconds"),
        lit(clock.run_date(run_time)).alias("run_date"),
        lit(clock.format_utc_timestamp(run_time)).alias("run_stamp"),
    )


def recent_matches_per_player(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each tracked player's five latest ranked matches from the last seven days."""
    match_history = read_table(spark, data_dir, "match_history")
    return history.recent_matches(
        match_history, _tracked_players(spark, data_dir), run_time
    )


def distinct_match_ids(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return a run's candidates: the tracked players' recent matches, deduplicated."""
    return history.distinct_matches(
        recent_matches_per_player(spark, data_dir, run_time)
    )


def new_match_ids(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the matches to fetch: candidates that no earlier run has processed."""
    ledger = read_table(spark, data_dir, "processed_ledger")
    return distinct_match_ids(spark, data_dir, run_time).join(
        ledger, "match_id", "left_anti"
    )


def attach_match_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the payload a run would save for each new match id that has one."""
    new_ids = materialize(new_match_ids(spark, data_dir, run_time).select("match_id"))
    return history.get_earliest_payloads(
        read_table(spark, data_dir, "match_documents"), new_ids
    )


def merge_processed_ids(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the union of the ledger and the match ids a run would save."""
    saved_ids = attach_match_documents(spark, data_dir, run_time).select("match_id")
    return read_table(spark, data_dir, "processed_ledger").unionByName(saved_ids)


def read_identity_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collectors' JSON cache files and aggregate their entries by summoner id."""
    return state_files.aggregate_cache_entries(
        state_files.parse_caches(read_table(spark, data_dir, "state_files"))
    )


def read_processed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match ids from the collectors' JSON ledger files, in either format."""
    return state_files.aggregate_ledger_ids(
        state_files.parse_ledgers(read_table(spark, data_dir, "state_files"))
    )


def scan_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match files in the latest dated run folder."""
    files = read_table(spark, data_dir, "match_files")
    latest_folder = match_files.latest_dated_folder(files)
    if latest_folder is None:
        raise match_files.NoRunFolderError
    return files.filter(col("run_folder") == latest_folder)


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed match-level fields from each well-formed file."""
    return _read_well_formed_matches(spark, data_dir).selectExpr(
        "file_path",
        "match_id",
        "game_duration",
        "game_start_ms",
        "game_end_ms",
        "size(participants) AS participants",
    )


def malformed_ratio_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run folder's malformed file ratio and check whether it is low enough to publish."""
    return documents.check_malformed_ratio(
        documents.parse_documents(read_for_parsing(spark, data_dir)), ["run_folder"]
    )


def flatten_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the well-formed files to one typed row per participant, without filtering or deduplicating."""
    return documents.flatten(_read_well_formed_matches(spark, data_dir)).selectExpr(
        "file_path",
        "slot",
        "match_id",
        *stats.PICK_KEY,
        "win",
        "kills",
        "deaths",
        "assists",
        "game_duration",
        "patch",
    )


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participant rows used for statistics, excluding remakes and rows with no role."""
    return documents.filter_valid_rows(flatten_participants(spark, data_dir))


def patch_from_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game version in the well-formed files with its patch and file count."""
    return (
        _read_well_formed_matches(spark, data_dir)
        .groupBy("game_version", "patch")
        .agg(count("*").alias("files"))
    )


def patch_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patch in the well-formed files with its major and minor version, null if non-numeric."""
    sort_key = release_order(col("patch"))
    patches = _read_well_formed_matches(spark, data_dir).select("patch").distinct()
    return patches.withColumns({"major": sort_key["major"], "minor": sort_key["minor"]})


def patch_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows and distinct matches per patch, and flag the current patch."""
    return stats.patch_counts(filter_valid(spark, data_dir))


def current_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest numeric patch with a valid row, or an empty DataFrame if there is none."""
    patches = filter_valid(spark, data_dir).select("patch").distinct()
    return patches.agg(
        max_by("patch", release_order(col("patch"))).alias("patch")
    ).dropna()


def champion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, wins, kills, deaths and assists per champion, role and patch."""
    return filter_valid(spark, data_dir).groupBy(*stats.STATS_KEY).agg(*stats.totals())


def attach_patch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion totals with each patch's distinct match count."""
    return stats.attach_match_counts(_compute_aggregates(spark, data_dir))


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per champion, role and patch."""
    rate = rates.win_rate("wins", "games_played").alias("win_rate")
    return champion_totals(spark, data_dir).select(*stats.STATS_KEY, rate)


def pick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pick rate per match (used by the reports) and per team (used by the mart)."""
    return attach_patch_totals(spark, data_dir).select(
        *stats.STATS_KEY,
        rates.pick_rate("games_played", "matches").alias("per_match"),
        rates.pick_rate("games_played", "matches", teams=2).alias("per_team"),
    )


def kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDA (kills plus assists per death) for each champion, role and patch."""
    return champion_totals(spark, data_dir).select(
        *stats.STATS_KEY, stats.total_kda().alias("avg_kda")
    )


def champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded win rate, pick rate and KDA per champion, role and patch, with no minimum game count."""
    return stats.champion_stats(_compute_aggregates(spark, data_dir))


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics eligible for the reports: current patch, a known role and enough games."""
    return ranking.eligible(champion_stats(spark, data_dir))


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics with the reports' rounding and field names."""
    return ranking.as_records(champion_stats(spark, data_dir))


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics rounded to the mart's precision."""
    return warehouse.round_for_mart(champion_stats(spark, data_dir))


def nest_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the JSON that would be published for the two list reports."""
    return reports.render_lists(champion_stats(spark, data_dir))


def transform_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of input, dropped and output counts for the transformation of all match files."""
    return metrics.transform_metrics(
        documents.parse_documents(read_for_parsing(spark, data_dir))
    )


def champion_stats_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse mart from the raw table without writing it."""
    return warehouse.mart(
        warehouse.stage_participants(read_for_parsing(spark, data_dir, "raw_matches"))
    )


def sort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart in its published order, with each row's `sort_position`."""
    return warehouse.with_sort_position(champion_stats_mart(spark, data_dir)).orderBy(
        "sort_position"
    )


def _tracked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return ladder.tracked_players(read_identities(spark, data_dir))


def _read_well_formed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_well_formed_matches(read_for_parsing(spark, data_dir))


def _compute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tally(documents.valid_rows(read_for_parsing(spark, data_dir)))
