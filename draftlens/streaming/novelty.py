"""Skew-resistant stream deduplication and detection of first-seen keys.

`dropDuplicates` shuffles all duplicates of a key to one task, so a heavily duplicated match would cause skew.
An aggregation combines duplicates before the shuffle and can identify new keys from their batch timestamps. In a
stream, `current_timestamp` is the batch timestamp, which is checkpointed and stays the same when a batch is replayed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

BATCH_TIME = "batch_time"


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the `BATCH_TIME` column required by `is_new`."""
    return stream_df.withColumn(BATCH_TIME, current_timestamp())


def is_new() -> Column:
    """Return an aggregate expression that is true only in the first batch that updates a group."""
    return F.min(BATCH_TIME) == F.max(BATCH_TIME)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update output mode."""
    distinct_df = (
        with_batch_time(stream_df)
        .groupBy(*stream_df.columns)
        .agg(is_new().alias("_is_new"))
    )
    return distinct_df.filter("_is_new").drop("_is_new")
