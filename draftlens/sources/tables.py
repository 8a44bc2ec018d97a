"""Readers for the landed input tables. Schemas are declared, never inferred."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.storage import APPEND

SCHEMAS = {
    "ladder_pages": (
        "request_tier string, page int, pos int, tier string, summoner_id string, puuid string, "
        "summoner_name string, league_points bigint"
    ),
    "player_directory": "summoner_id string, puuid string",
    "identity_cache": "summoner_id string, puuid string",
    "match_history": "puuid string, match_id string, queue_id int, game_start timestamp",
    "processed_ledger": "match_id string",
    "match_documents": "match_id string, payload string, fetched_at timestamp",
    "match_files": "file_path string, run_folder string, landed_at timestamp, payload string",
    "raw_matches": "match_id string, info string, loaded_at timestamp",
    "state_files": "file_path string, kind string, content string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return (
        spark.read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
        .drop(APPEND)
    )


def read_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str = "match_files"
) -> DataFrame:
    """Read a table of JSON strings, repartitioning if needed to parallelize parsing."""
    return spread(read_table(spark, data_dir, table_name))


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, using the schema of `table_name`."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path).drop(APPEND)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan to one partition per core if it would otherwise use at most half the cores.

    JSON compresses about tenfold, so even a few small files can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


@dataclass(frozen=True)
class Feeds:
    """Input tables for an ingestion run, fetched from the game's services by the collectors."""

    ladder_pages: DataFrame
    player_directory: DataFrame
    match_history: DataFrame
    match_documents: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read the four feeds from a directory of landed tables."""
        return cls(*(read_table(spark, data_dir, field.name) for field in fields(cls)))
