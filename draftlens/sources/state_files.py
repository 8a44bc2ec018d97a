"""Read and export the JSON state files used by standalone collectors.

An identity cache is an object mapping summoner id to puuid. A ledger is an array of match ids or, in the legacy format,
an object keyed by match id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    format_string,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)

from draftlens.functions.json_values import once, parse_strict
from draftlens.operators.skew import broadcast_if_small
from draftlens.sources import json_pieces
from draftlens.sources.storage import Location, empty_frame, materialize
from draftlens.sources.tables import SCHEMAS

CACHE = "identity_cache"
LEDGER = "processed_ledger"
ENTRIES_PER_FILE = 100_000

# Path of each kind of state file, relative to the collector's root folder and without the extension.
_PATH_PREFIXES = {CACHE: "cache/puuids", LEDGER: "cache/processed_matches"}


def read_folder(
    root: Location, block_bytes: int = json_pieces.BLOCK_BYTES
) -> DataFrame:
    """Read the state files under a collector's root, including exported ones, as a `state_files` table.

    A file larger than `block_bytes` is read in parallel and yields one row per chunk, all with the same `file_path`.
    """
    paths = [
        location.path
        for prefix in _PATH_PREFIXES.values()
        for location in (root / f"{prefix}.json", root / prefix)
        if location.exists()
    ]
    if not paths:
        return empty_frame(root.spark, SCHEMAS["state_files"])
    listing = root.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    files = listing.selectExpr(
        f"substring(path, {len(root.absolute) + 2}) AS file_path", "length AS size"
    )
    kind = (
        when(col("file_path").startswith(_PATH_PREFIXES[CACHE]), CACHE)
        .otherwise(LEDGER)
        .alias("kind")
    )
    # A checkpoint is read row by row. With Parquet, a task would load all of its chunks as one columnar batch.
    return materialize(
        json_pieces.read_chunks(root, files, block_bytes).select(
            "file_path", kind, "content"
        )
    )


def parse_caches(state_files: DataFrame) -> DataFrame:
    """Parse cache files into an `entries` map, which is null if the content is not a single JSON object."""
    entries = parse_strict("content", "map<string, string>")
    return state_files.filter(col("kind") == CACHE).withColumn("entries", once(entries))


def parse_ledgers(state_files: DataFrame) -> DataFrame:
    """Parse ledger files into an `entries` array, which is null if the content matches neither ledger format."""
    array_expr = parse_strict("content", "array<string>")
    map_expr = parse_strict("content", "map<string, string>")
    ids_expr = f"coalesce({array_expr}, map_keys({map_expr}))"
    return state_files.filter(col("kind") == LEDGER).withColumn(
        "entries", once(ids_expr)
    )


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the state files or chunks that failed to parse and must be quarantined."""
    return parsed.filter("entries IS NULL").drop("entries")


def exclude_files(parsed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Drop all rows of the files in the materialized `quarantined`. One corrupt chunk invalidates its whole file."""
    return parsed.join(
        broadcast_if_small(quarantined.select("file_path")), "file_path", "left_anti"
    )


def aggregate_cache_entries(caches: DataFrame) -> DataFrame:
    """Return the min and max puuid per summoner id in the parsed caches, and the number of `files` that provide one."""
    entries = caches.select(
        "file_path", explode("entries").alias("summoner_id", "puuid")
    )
    return (
        entries.filter("summoner_id != '' AND puuid != ''")
        .groupBy("summoner_id")
        .agg(
            F.min("puuid").alias("least_puuid"),
            F.max("puuid").alias("greatest_puuid"),
            count_distinct("file_path").alias("files"),
        )
    )


def aggregate_ledger_ids(ledgers: DataFrame) -> DataFrame:
    """Return each match id in the parsed ledgers, with the number of `files` that contain it."""
    ids = ledgers.select("file_path", explode("entries").alias("match_id"))
    return (
        ids.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(count_distinct("file_path").alias("files"))
    )


def export_ledger(
    ledger: DataFrame, root: Location, entries_per_file: int = ENTRIES_PER_FILE
) -> Location:
    """Write distinct match ids under `root` as JSON arrays, ascending within and across files in path order."""
    ids = sort_array(collect_list("match_id"))
    return _export_chunks(
        ledger.orderBy("match_id"), ids, root / _PATH_PREFIXES[LEDGER], entries_per_file
    )


def export_cache(
    cache: DataFrame, root: Location, entries_per_file: int = ENTRIES_PER_FILE
) -> Location:
    """Write entries with distinct summoner ids under `root` as JSON objects, sorted as in `export_ledger`."""
    entries = map_from_entries(sort_array(collect_list(struct("summoner_id", "puuid"))))
    return _export_chunks(
        cache.orderBy("summoner_id"),
        entries,
        root / _PATH_PREFIXES[CACHE],
        entries_per_file,
    )


def _export_chunks(
    sorted_df: DataFrame, agg_expr: Column, folder: Location, entries_per_file: int
) -> Location:
    """Split sorted rows into chunks of at most `entries_per_file` and write each one's `agg_expr` to a new folder."""
    position = col("position")
    chunk_id = format_string("%019d", position - position % entries_per_file).alias(
        "chunk"
    )
    chunks = sorted_df.withColumn("position", monotonically_increasing_id()).groupBy(
        chunk_id
    )
    chunks.agg(to_json(agg_expr)).write.partitionBy("chunk").text(folder.path)
    return folder
