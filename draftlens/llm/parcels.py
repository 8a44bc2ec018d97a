"""Shuffle text as compressed blocks: a chunk's rows for the same bucket are serialized into one `parcel` value.

This halves the shuffle size compared with Spark's own shuffle compression, and the JVM handles far fewer rows.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from draftlens.llm.batches import (
    CHUNK_BYTES,
    Batches,
    coalesce_batches,
    groups,
    releases_memory,
    runs,
)

SCHEMA = "bucket bigint, parcel binary"
# Maximum number of blocks per chunk. Beyond this, compression is so poor that an extra shuffle stage is cheaper.
FAN_OUT = 16_384


def bucket_count(size: int, bucket_size: int, partitions: int) -> int:
    """Return a bucket count that is a multiple of `partitions` and keeps each bucket within `bucket_size`."""
    return partitions * max(1, math.ceil(size / bucket_size / partitions))


def pack(rows: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize and compress `rows` into one block per non-empty bucket."""
    sort_indices = np.argsort(buckets, kind="stable")
    rows, buckets = rows.take(sort_indices), buckets[sort_indices]
    compressor = zstandard.ZstdCompressor(level=3)
    bounds = list(runs(buckets))
    blocks = [
        compressor.compress(rows.slice(start, end - start).serialize())
        for start, end in bounds
    ]
    keys = pa.array([buckets[start] for start, _ in bounds], pa.int64())
    return pa.record_batch({"bucket": keys, "parcel": pa.array(blocks, pa.binary())})


def deliver(blocks_df: DataFrame, partitions: int, *sort_cols: Column) -> DataFrame:
    """Distribute buckets evenly across partitions and sort each partition by bucket, then by `sort_cols`."""
    partitioned_df = blocks_df.repartitionById(
        partitions, (col("bucket") % partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket", *sort_cols)


def unpack(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Batches:
    """Decompress each block and yield its rows as a record batch."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for block in batch["parcel"]:
            yield pa.ipc.read_record_batch(
                pa.py_buffer(decompressor.decompress(block.as_buffer())), schema
            )


@dataclass(frozen=True)
class Route:
    """A shuffle plan for any number of `buckets`, with as many stages as needed to keep the blocks large.

    The first stage partitions by bucket range. Tasks that each hold much of one range then split it into narrower ones.
    """

    buckets: int
    fan_out: int = FAN_OUT

    @property
    def widths(self) -> list[int]:
        """The width of the bucket range that one block covers at each stage."""
        num_stages = max(math.ceil(math.log(self.buckets, self.fan_out)), 1)
        return [
            math.ceil(self.buckets ** (1 / num_stages)) ** stage
            for stage in reversed(range(num_stages))
        ]

    def pack(
        self, rows: pa.RecordBatch, buckets: np.ndarray, stage: int = 0
    ) -> pa.RecordBatch:
        """Compress `rows` into blocks for `stage`. Rows include a bucket column in all but the last stage."""
        width = self.widths[stage]
        return pack(
            rows if width == 1 else rows.append_column("bucket", pa.array(buckets)),
            buckets // width,
        )

    def deliver(
        self, blocks_df: DataFrame, schema: pa.Schema, partitions: int
    ) -> DataFrame:
        """Shuffle first-stage blocks, whose rows have `schema`, through the remaining stages and `deliver` them."""
        for stage, width in enumerate(self.widths[:-1], start=1):
            salt = pmod(
                xxhash64("parcel"), lit(math.ceil(partitions * width / self.buckets))
            )
            shuffled_df = blocks_df.repartition(
                partitions, "bucket", salt
            ).sortWithinPartitions("bucket")
            blocks_df = shuffled_df.mapInArrow(
                partial(self.repack, schema, stage), SCHEMA
            )
        return deliver(blocks_df, partitions)

    @releases_memory
    def repack(self, schema: pa.Schema, stage: int, batches: Batches) -> Batches:
        """Repack the previous stage's blocks for `stage`. The input must be sorted by bucket range."""
        for group in groups(batches, "bucket"):
            for rows in coalesce_batches(
                unpack(group, schema.append(pa.field("bucket", pa.int64()))),
                4 * CHUNK_BYTES,
            ):
                yield self.pack(
                    rows.drop_columns("bucket"), rows["bucket"].to_numpy(), stage
                )
