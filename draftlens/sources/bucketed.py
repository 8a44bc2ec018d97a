"""Parquet directories bucketed by a key, for shuffle-free joins and fast lookups.

Spark only tracks bucketing through its catalog. A directory is registered there just for the duration of a write, or
until a read is planned, so it needs no metastore and is not tied to a session.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, left, lit

from draftlens.session import setting
from draftlens.sources.storage import APPEND, Location, OwnFolder

# Maximum number of key ranges that a lookup pushes down to the scan.
MAX_RANGES = 128

_MAX_PREFIX_LENGTH = 48
# Lookups skip row groups using min/max statistics or Bloom filters, and skip pages using the page index.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 17,
    "parquet.page.row.count.limit": 256,
    "parquet.enable.dictionary": False,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 1 << 18,
}


def append(df: DataFrame, location: Location, key: str, num_buckets: int) -> OwnFolder:
    """Write `df` to a new subfolder, bucketed and sorted by `key`, with Bloom filters on that column.

    Each task writes one file per bucket it has rows for, so `df` should already be partitioned to match the buckets.
    """
    with location.staging() as staging, _temporary_table_name(
        df.sparkSession
    ) as table_name:
        writer = (
            df.write.bucketBy(num_buckets, key)
            .sortBy(key)
            .options(**_LOOKUP_PARQUET_OPTIONS)
        )
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", True)
        writer.saveAsTable(
            table_name, "parquet", path=(staging / "rows").absolute, compression="zstd"
        )
        (staging / "rows").move_to(folder := location.new_folder(f"{APPEND}=a"))
    return folder


def scan(
    location: Location,
    subfolders: Sequence[str],
    schema: str,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read subfolders written by `append` as a single bucketed table."""
    spark = location.spark
    folder_glob = location / f"{{{','.join(subfolders)}}}"
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {folder_glob.sql_literal}
        """)
        return spark.table(table_name)


def store(df: DataFrame, location: Location, key: str, num_buckets: int) -> DataFrame:
    """Like `materialize_table`, but bucketed, so wide rows that are joined on `key` repeatedly shuffle only once."""
    spark = df.sparkSession
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        folder = append(df.repartition(num_buckets, key), location, key, num_buckets)
    return scan(
        location, [folder.name], df.schema.toNullable().toDDL(), key, num_buckets
    )


def near(keys_df: DataFrame, key: str) -> Column:
    """Build a bounded-size Parquet pushdown predicate that matches every key in the distinct, materialized `keys_df`.

    A small key set uses equality predicates. A larger one is grouped by the longest prefix that yields few enough
    groups, with one min/max range per group. An outlier key therefore stays a single value and widens no range.
    """
    ranges = keys_df.select(key, key).take(MAX_RANGES + 1)
    if len(ranges) > MAX_RANGES:
        ranges = _prefix_ranges(keys_df, key)
    return expr(
        " OR ".join(_range_predicate(key, *bounds) for bounds in ranges) or "false"
    )


def _prefix_ranges(keys_df: DataFrame, key: str) -> list:
    prefixes = keys_df.selectExpr(
        key, f"explode(sequence(0, {_MAX_PREFIX_LENGTH})) AS length"
    )
    group_counts = prefixes.groupBy("length").agg(
        expr(f"approx_count_distinct(left({key}, length)) AS groups")
    )
    prefix_length = max(
        row["length"] for row in group_counts.collect() if row["groups"] <= MAX_RANGES
    )
    prefix = left(key, lit(prefix_length)).alias("prefix")
    return keys_df.groupBy(prefix).agg(F.min(key), F.max(key)).drop("prefix").collect()


def _range_predicate(key: str, min_value: str, max_value: str) -> str:
    low, high = (
        f"string(X'{bound.encode().hex()}')" for bound in (min_value, max_value)
    )
    return (
        f"{key} = {low}"
        if min_value == max_value
        else f"{key} BETWEEN {low} AND {high}"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
    table_name = f"draftlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
