"""Versioned Parquet tables that remain readable during writes.

Each write goes to a new `v<version>-<attempt>` directory and is committed once Spark writes its `_SUCCESS` marker.
An interrupted job therefore leaves the table unchanged, and rewriting a version (a retried task, a replayed
micro-batch) supersedes the earlier attempt instead of appending to it. Concurrent writers are not supported. Nothing
is ever deleted: use the storage system's retention policies to expire old versions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, rank, split_part

from draftlens.sources.storage import Location, empty_frame

COMPACTION_INTERVAL = 32


class SnapshotTable:
    """A table that stores a full snapshot in each version."""

    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one before version `before`. Later writes don't affect the result."""
        return self._scan(list(self.versions(before).values())[-1:])

    def write(self, df: DataFrame, version: int | None = None) -> Location:
        """Write `df` as `version` (by default, the next version) and return its directory."""
        version = self.next_version() if version is None else version
        attempts = [
            int(folder.name.partition("-")[2])
            for folder in self.location.glob(f"v{version:09d}-*")
        ]
        folder = self.location / f"v{version:09d}-{max(attempts, default=-1) + 1:04d}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder.path)
        return folder

    def versions(self, before: int | None = None) -> dict[int, Location]:
        """Map each committed version to its directory, oldest first."""
        folders = [marker.parent for marker in self.location.glob("v*/_SUCCESS")]
        latest_attempts = {
            int(folder.name[1:].partition("-")[0]): folder for folder in folders
        }
        return {
            version: folder
            for version, folder in latest_attempts.items()
            if before is None or version < before
        }

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return max(self.versions(), default=-1) + 1

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return empty_frame(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )


class LogTable(SnapshotTable):
    """A table that stores a delta in each version, so write cost depends only on the new rows.

    Reads combine the versions with `merge`, which must accept its own output as input. Tiered compaction limits read
    amplification: every `fold_every` versions are compacted into a segment that is read in their place, every
    `fold_every` segments into a larger one, and so on. Each row is therefore rewritten once per tier. `shrink` selects
    the rows to retain during compaction.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        fold_every: int = COMPACTION_INTERVAL,
        shrink: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(location, schema)
        self._merge = merge
        self._fold_every = fold_every
        self._shrink = shrink

    def read(self, before: int | None = None) -> DataFrame:
        """Read and merge all versions, or only those before version `before`."""
        return self._combine(self._parts(0, before))

    def write(self, df: DataFrame, version: int | None = None) -> Location:
        """Append `df` as `version` (by default, the next version) and return the directory of that delta."""
        version = self.next_version() if version is None else version
        span = 1
        while version > 0 and version % (span * self._fold_every) == 0:
            span *= self._fold_every
        if span > 1:
            compacted_df = self._shrink(
                self._combine(self._parts(version - span, version))
            )
            SnapshotTable(self.location / f"folds-{span}", self.schema).write(
                compacted_df, version - 1
            )
        return super().write(df, version)

    def _combine(self, folders: Sequence[Location]) -> DataFrame:
        return self._merge(self._scan(folders))

    def _parts(self, start_version: int, before: int | None) -> list[Location]:
        """Return the fewest compacted segments and deltas that cover the version range, oldest first."""
        ranges = [
            (version, version, folder)
            for version, folder in self.versions(before).items()
        ]
        for tier in self.location.glob("folds*"):
            # If the tier name has no span suffix, its segments start at version 0.
            span, segments = tier.name.partition("-")[2], SnapshotTable(
                tier, self.schema
            ).versions(before)
            ranges += [
                (last + 1 - int(span) if span else 0, last, folder)
                for last, folder in segments.items()
            ]
        folders = []
        for first, last, folder in sorted(
            ranges, key=lambda entry: (entry[0], -entry[1])
        ):
            if first >= start_version:
                folders.append(folder)
                start_version = last + 1
        return folders


class UpsertTable(LogTable):
    """A merge-on-read table in which each version replaces all earlier rows with the same non-null `keys`."""

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(location, schema, fold_every=fold_every)
        self._keys = list(keys)

    def _combine(self, folders: Sequence[Location]) -> DataFrame:
        base_df = self._scan(folders[:1])
        if len(folders) < 2:
            return base_df
        changes_df = self._scan(folders[1:])
        version = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(version.desc())
        )
        latest_df = (
            changes_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )
        return latest_df.unionByName(base_df.join(changes_df, self._keys, "left_anti"))
