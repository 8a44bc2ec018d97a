"""Streaming reporting jobs: champion statistics, the leaderboard and the mart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)

from draftlens.functions import rates
from draftlens.functions.clock import from_epoch_millis
from draftlens.operators import documents, facts, reports, stats, warehouse
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import report_files
from draftlens.sources.storage import Location, materialize
from draftlens.sources.versioned import LogTable, SnapshotTable
from draftlens.streaming import novelty
from draftlens.streaming.job import StreamJob

# Columns of a match copy. Order matters: the leading columns determine which duplicate is kept.
_MATCH_COPY_COLUMNS = (
    "landed_at",
    "file_path",
    novelty.BATCH_TIME,
    "patch",
    "game_duration",
    "participants",
)
# Beyond this many batches, an IN filter would prune too little data to justify its size.
_MAX_FILTER_BATCHES = 256


def champion_stats(
    files: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain champion statistics, counting each match once from its most recently landed well-formed file.

    The state store tracks each match's latest copy and the batches it appeared in. When a copy becomes the latest, it
    is added to the aggregates and logged under its batch. Any superseded copy is looked up in the logs of only those
    batches and retracted from the aggregates, so a batch of new matches reads no stored matches. Malformed files
    bypass the state store and go directly to quarantine.
    """
    parsed_df = _with_reusable_shuffle(
        documents.clear_well_formed_payloads(documents.parse_documents(files)),
        "file_path",
    )
    by_match = novelty.with_batch_time(parsed_df.filter("reason IS NULL")).groupBy(
        "match_id"
    )
    latest_df = by_match.agg(
        F.max(struct(*_MATCH_COPY_COLUMNS)).alias("copy"),
        collect_set(novelty.BATCH_TIME).alias("batches"),
    )
    malformed_df = documents.malformed(parsed_df).select(struct("*").alias("set_aside"))
    updates_df = latest_df.unionByName(malformed_df, allowMissingColumns=True)
    copy_schema = updates_df.select("match_id", "copy.*").schema.toNullable().toDDL()
    copies_table = LogTable(
        folder / "copies", copy_schema, shrink=_latest_logged_copies
    )
    quarantine_table = LogTable(folder / "quarantine", documents.MALFORMED_SCHEMA)
    aggregates_table = SnapshotTable(folder / "tally", stats.AGGREGATES_SCHEMA)
    result_table = SnapshotTable(folder / "result", stats.STATS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quarantine_table.write(
            batch_df.filter("set_aside IS NOT NULL").select("set_aside.*"), batch_id
        )
        upserts_df = batch_df.filter(
            col("copy")[novelty.BATCH_TIME] == array_max("batches")
        )
        added_df = upserts_df.select("match_id", "copy.*")
        retracted_df = _find_superseded_copies(
            upserts_df, copies_table.read(before=batch_id)
        )
        copies_table.write(added_df, batch_id)
        changes_df = added_df.withColumn("change", lit(1)).unionByName(
            retracted_df.withColumn("change", lit(-1))
        )
        participants_df = documents.filter_valid_rows(
            documents.flatten(changes_df), settings
        )
        delta_df = stats.scale(stats.tally(participants_df, by=["change"]), "change")
        aggregates_table.write(
            stats.merge_aggregates(aggregates_table.read(before=batch_id), delta_df),
            batch_id,
        )
        result_table.write(stats.champion_stats(aggregates_table.read()), batch_id)

    return StreamJob(folder, updates_df, write_batch, result_table.read)


def _with_reusable_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` so downstream branches reuse one exchange instead of recomputing the input.

    Packing each row into one value blocks column pruning and predicate pushdown, which would prevent exchange reuse.
    """
    return (
        df.select(key, array(struct("*")).alias("packed"))
        .repartition(key)
        .select(inline("packed"))
    )


def _find_superseded_copies(upserts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the logged copies that `upserts_df` supersedes, using Parquet statistics to skip unrelated batches."""
    prior_batches_df = upserts_df.select(
        explode(array_remove("batches", array_max("batches"))).alias("time")
    )
    batch_times = (
        prior_batches_df.select(unix_micros("time"))
        .distinct()
        .take(_MAX_FILTER_BATCHES + 1)
    )
    if len(batch_times) <= _MAX_FILTER_BATCHES:
        log_df = log_df.filter(
            col(novelty.BATCH_TIME).isin(
                [timestamp_micros(lit(ts)) for (ts,) in batch_times]
            )
        )
    return _latest_logged_copies(
        log_df.join(upserts_df.filter("size(batches) > 1"), "match_id", "left_semi")
    )


def _latest_logged_copies(copies: DataFrame) -> DataFrame:
    return facts.deduplicate_by_key(copies, ["match_id"], desc(novelty.BATCH_TIME))


def leaderboard(
    files: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Replace `<folder>/reports/top_champions.json` after every batch with the leaderboard of all files so far."""
    report_path = folder / f"reports/{reports.TOP_CHAMPIONS}.json"

    def publish(aggregates_df: DataFrame, _batch_id: int) -> None:
        # One partition is enough: the aggregates have one row per pick and patch, and the output is a single file.
        rendered = reports.render_lists(
            stats.champion_stats(aggregates_df.coalesce(1)),
            [reports.TOP_CHAMPIONS],
            settings,
        )
        report_files.publish_reports(rendered, report_path.parent)

    def read_result() -> DataFrame:
        return reports.top_champions(
            report_files.read(
                folder.spark, [report_path] if report_path.exists() else []
            )
        )

    return _build_aggregation_job(
        documents.valid_rows(files, settings=settings), folder, publish, read_result
    )


def mart(
    raw_matches: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Refresh the warehouse mart incrementally from appends to the raw table, without rereading earlier rows."""
    table = SnapshotTable(folder / "result", stats.STATS_SCHEMA)

    def publish(aggregates_df: DataFrame, batch_id: int) -> None:
        table.write(
            warehouse.build_mart_from_aggregates(aggregates_df, settings), batch_id
        )

    return _build_aggregation_job(
        warehouse.stage_participants(raw_matches, settings).filter("patch IS NOT NULL"),
        folder,
        publish,
        table.read,
    )


def _build_aggregation_job(
    participants_df: DataFrame,
    folder: Location,
    publish: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that maintains running aggregates of participant rows and passes them to `publish` after each batch.

    Streaming does not support distinct counts, so a single aggregation tracks one key per match alongside the running
    champion totals. Updated totals replace the stored ones, and each new match increments its patch's match count.
    """
    aggregates_table = SnapshotTable(folder / "tally", stats.AGGREGATES_SCHEMA)
    aggregates_df = (
        novelty.with_batch_time(participants_df)
        .groupingSets(
            [list(stats.STATS_KEY), ["patch", "match_id"]], *stats.STATS_KEY, "match_id"
        )
        .agg(*stats.totals(), novelty.is_new().alias("is_new"))
    )
    updates_df = aggregates_df.selectExpr(
        *stats.STATS_KEY,
        *(
            f"CASE WHEN match_id IS NULL THEN {name} END AS {name}"
            for name in stats.TOTAL_COLUMNS
        ),
        "bigint(match_id IS NOT NULL AND is_new) AS matches",
        "true AS updated",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = aggregates_table.read(before=batch_id).withColumn(
            "updated", lit(False)
        )
        latest_totals = (
            max_by(name, "updated").alias(name) for name in stats.TOTAL_COLUMNS
        )
        merged_df = (
            previous_df.unionByName(batch_df)
            .groupBy(*stats.STATS_KEY)
            .agg(*latest_totals, *stats.sums("matches"))
        )
        aggregates_table.write(merged_df, batch_id)
        publish(aggregates_table.read(), batch_id)

    return StreamJob(folder, updates_df, write_batch, read_result)


def sliding_picks(
    files: DataFrame,
    folder: Location,
    length: str = "24 hours",
    slide: str = "6 hours",
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Count each champion's picks and wins in sliding windows over game start time, deduplicating participants."""
    participants_df = documents.valid_rows(files, settings=settings).withColumn(
        "start", from_epoch_millis(col("game_start_ms"))
    )
    picks_df = participants_df.filter("start IS NOT NULL").select(
        "match_id", "slot", "champion_name", "win", "start"
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start", "champion_name").agg(
            *stats.sums("picks", "wins")
        )

    schema = "window_start timestamp, champion_name string, picks bigint, wins bigint"
    table = LogTable(folder / "result", schema, sum_counts)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.select(
            window("start", length, slide), "champion_name", "win"
        )
        counts_df = windowed_df.selectExpr(
            "window.start AS window_start",
            "champion_name",
            "1 AS picks",
            "int(win) AS wins",
        )
        table.write(sum_counts(counts_df), batch_id)

    def read_result() -> DataFrame:
        return table.read().withColumn("win_rate", rates.win_rate("wins", "picks"))

    return StreamJob(
        folder, novelty.deduplicate_stream(picks_df), write_batch, read_result
    )
