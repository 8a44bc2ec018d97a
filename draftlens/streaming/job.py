"""Common definition and startup logic for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from draftlens.session import is_local
from draftlens.sources.storage import Location
from draftlens.sources.versioned import UpsertTable

# State is never evicted, so it needs off-heap storage and changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and the persisted result that it maintains.

    Attributes:
        folder: Directory for the job's checkpoint and tables. A job using the same directory resumes from it.
        updates: The streaming DataFrame. For aggregations, only changed rows are passed to `store`.
        store: Writes one micro-batch under its ID. Must be idempotent, since Spark replays a batch after a failure.
        result: Reads the current persisted result.
    """

    folder: Location
    updates: DataFrame
    store: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]

    @classmethod
    def upserting(
        cls, folder: Location, updates: DataFrame, keys: Sequence[str]
    ) -> "StreamJob":
        """Create a job that upserts a streaming aggregation into `<folder>/result` by `keys`."""
        table = UpsertTable(
            folder / "result", updates.schema.toNullable().toDDL(), keys
        )
        return cls(folder, updates, table.write, table.read)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed to `DataStreamWriter.trigger`, e.g. `availableNow=True`.

        Unless configured in the session, state uses RocksDB and local mode uses one shuffle partition per core.
        """
        spark = self.updates.sparkSession
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.store)
        if trigger:
            writer = writer.trigger(**trigger)
        default_conf = dict(_STATE_STORE_CONF)
        if is_local(spark):
            default_conf["spark.sql.shuffle.partitions"] = (
                spark.sparkContext.defaultParallelism
            )
        missing_conf = {
            key: value
            for key, value in default_conf.items()
            if spark.conf.get(key, None) is None
        }
        # A query copies the session config on start, so these settings can be unset immediately afterwards.
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        try:
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)
        finally:
            for key in missing_conf:
                spark.conf.unset(key)
