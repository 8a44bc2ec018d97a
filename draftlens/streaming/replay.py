"""Replay stored tables through a streaming job to test it on real data before deployment."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from draftlens.sources.storage import Location
from draftlens.streaming.job import StreamJob


def replay(
    build_job: Callable[..., StreamJob],
    tables: Sequence[DataFrame],
    folder: Location,
    batches_per_run: Sequence[int] = (1, 2),
) -> DataFrame:
    """Stream all rows of `tables` through a job, unchanged and in stored order, and return its final result.

    `build_job(*streams, folder)` creates the job. For each entry in `batches_per_run`, the job is rebuilt, resumed
    from its checkpoint and stopped after that many micro-batches.
    """
    num_batches = sum(batches_per_run)
    with folder.staging() as staging_dir:
        sources = [
            _ReplaySource(table, staging_dir / f"table-{i}", num_batches)
            for i, table in enumerate(tables)
        ]
        for batch_count in batches_per_run:
            job = build_job(*(source.stream for source in sources), folder)
            query = job.start()
            try:
                for _ in range(batch_count):
                    for source in sources:
                        source.deliver_next()
                    query.processAllAvailable()
            finally:
                query.stop()
    return job.result()


class _ReplaySource:
    """A file source that stages one directory per batch and moves each atomically into the stream's input path."""

    def __init__(self, table: DataFrame, folder: Location, num_batches: int):
        spark = table.sparkSession
        row_counts = dict(table.groupBy(spark_partition_id()).count().collect())
        *offsets, total = accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
        # The lower 33 bits of this ID are the row index within the partition.
        row_number = lit(offsets)[
            spark_partition_id()
        ] + monotonically_increasing_id() % (1 << 33)
        batched_df = table.withColumn(
            "batch", floor(row_number * num_batches / max(total, 1))
        )
        rows_per_file = math.ceil(
            total / (num_batches * spark.sparkContext.defaultParallelism)
        )
        writer = batched_df.write.partitionBy("batch").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet((folder / "waiting").path)
        self._upcoming = iter(range(num_batches))
        self._folder = folder
        (folder / "arrived").create()
        self.stream = spark.readStream.schema(table.schema).parquet(
            (folder / "arrived/*").path
        )

    def deliver_next(self) -> None:
        """Move the next batch into the stream's input path, unless it is empty."""
        batch_index = next(self._upcoming)
        if (pending_dir := self._folder / f"waiting/batch={batch_index}").exists():
            pending_dir.move_to(self._folder / f"arrived/{batch_index}")
