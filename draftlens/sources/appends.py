"""Append-based Parquet tables with atomic compaction and deletion.

Each append is written to its own directory, and `_manifest.json` lists the active appends. A commit writes its
directories first and then replaces the manifest, so changes are atomic and reads never list inactive directories.
Each table supports a single writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame

from draftlens.sources.storage import (
    APPEND,
    Location,
    OwnFolder,
    append_parquet,
    empty_frame,
)

# Compaction threshold: the maximum number of appends per partition.
MAX_APPENDS = 8

_MANIFEST = "_manifest.json"
_LOOSE_FILES_GLOB = "part-*"
# Placeholder that Spark uses in directory names for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Append:
    """A set of files committed together. It is `pending` until the writer completes its post-commit processing."""

    path: str
    partition: str
    size: int
    pending: bool = False

    @property
    def is_loose(self) -> bool:
        """Whether the files are directly under the partition directory, as written by Spark's native append mode."""
        return self.path.endswith(_LOOSE_FILES_GLOB)


@dataclass(frozen=True)
class Manifest:
    """A table's active appends and, if the table is bucketed, its number of `buckets`."""

    appends: tuple[Append, ...] = ()
    buckets: int | None = None

    def of(self, partitions: Collection[str] | None) -> list[Append]:
        """Return the appends in the given partitions, or all appends if `partitions` is None."""
        return [
            append
            for append in self.appends
            if partitions is None or append.partition in partitions
        ]


class AppendTable:
    """An append-based table, optionally partitioned by the string column `partition_by`."""

    def __init__(
        self, location: Location, schema: str, partition_by: str | None = None
    ):
        self.location = location
        self.schema = schema
        self.partition_by = partition_by
        self._own_folders: dict[str, OwnFolder] = {}
        self._own_superseded: list[OwnFolder] = []

    def manifest(self) -> Manifest:
        """Load the current manifest. If none exists, treat all Parquet files as active and pending."""
        manifest_file = self.location / _MANIFEST
        if not manifest_file.exists():
            return Manifest(
                tuple(
                    self._describe(path, pending=True) for path in self._listed_paths()
                )
            )
        metadata = json.loads(manifest_file.read_bytes())
        return Manifest(
            tuple(Append(**append) for append in metadata["appends"]),
            metadata["buckets"],
        )

    def partitions(self) -> list[str]:
        """Return the partition values in ascending order."""
        return sorted({append.partition for append in self.manifest().appends})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits are not visible in the DataFrame."""
        return self.scan(self.manifest().of(partitions))

    def scan(self, appends: Sequence[Append]) -> DataFrame:
        """Read the given appends into a DataFrame."""
        spark = self.location.spark
        if not appends:
            return empty_frame(spark, self.schema)
        reader = spark.read.schema(self.schema)
        if f"{self.partition_by} string" not in self.schema:
            return reader.parquet(*self._paths(appends), recursiveFileLookup=True)
        # Spark's partition discovery requires all paths in a scan to have the same depth.
        by_depth = (
            [append for append in appends if append.is_loose == is_loose]
            for is_loose in (False, True)
        )
        scans = (
            reader.option("basePath", self.location.path).parquet(*self._paths(group))
            for group in by_depth
            if group
        )
        df = reduce(DataFrame.union, (scan.drop(APPEND) for scan in scans))
        return (
            df
            if all(append.partition for append in appends)
            else df.fillna("", self.partition_by)
        )

    def add(
        self, df: DataFrame, to_replace: Collection[Append] = (), pending: bool = False
    ) -> None:
        """Append `df` and remove the appends in `to_replace` in a single atomic commit."""
        self.commit(
            lambda: append_parquet(df, self.location, self.partition_by),
            to_replace,
            pending,
        )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the manifest."""
        if appends := self.manifest().of(partitions):
            self.commit(list, appends)

    def commit(
        self,
        write_fn: Callable[[], Iterable[OwnFolder]],
        to_replace: Collection[Append] = (),
        pending: bool = False,
        buckets: int | None = None,
    ) -> None:
        """Commit the output of `write_fn` in place of `to_replace`, carrying over pending status per partition."""
        current = self.manifest()
        if not (self.location / _MANIFEST).exists():
            # Without an initial manifest, a crash after `write_fn` would leave both new and replaced appends active.
            self._publish(current)
        written = {self._relative(folder): folder for folder in write_fn()}
        pending_partitions = {
            append.partition for append in to_replace if append.pending
        }
        added = (
            self._describe(path, pending or self._partition(path) in pending_partitions)
            for path in written
        )
        removed = set(to_replace)
        self._publish(
            Manifest(
                (
                    *(append for append in current.appends if append not in removed),
                    *added,
                ),
                buckets,
            )
        )
        self._own_folders |= written
        if removed:
            self._release(removed)

    def settle(self, appends: Collection[Append]) -> None:
        """Clear the `pending` flag on the given appends."""
        current, completed = self.manifest(), set(appends)
        updated = (
            replace(append, pending=False) if append in completed else append
            for append in current.appends
        )
        self._publish(Manifest(tuple(updated), current.buckets))

    def compact(self, max_appends: int = MAX_APPENDS) -> int:
        """Compact all partitions to at most `max_appends` appends each in one job. Return the number merged."""
        if to_compact := select_appends_to_compact(
            self.manifest().appends, max_appends
        ):
            # Rebalancing writes one file for a small partition and splits a large one across tasks as needed.
            self.add(
                self.scan(to_compact).hint(
                    "rebalance", *filter(None, [self.partition_by])
                ),
                to_compact,
            )
        return len(to_compact)

    def superseded(self) -> list[Location]:
        """List data paths that the manifest doesn't reference, for the storage retention policy to expire."""
        active_paths = {append.path for append in self.manifest().appends}
        return [
            self.location / path
            for path in self._listed_paths()
            if path not in active_paths
        ]

    def _release(self, removed: Iterable[Append]) -> None:
        """Delete superseded appends written by this instance, deferred by one call so in-flight reads can finish."""
        for folder in self._own_superseded:
            folder.remove()
        owned_paths = (
            append.path for append in removed if append.path in self._own_folders
        )
        self._own_superseded = [self._own_folders.pop(path) for path in owned_paths]

    def _publish(self, manifest: Manifest) -> None:
        (self.location / _MANIFEST).write_bytes(
            json.dumps(asdict(manifest), indent=1).encode()
        )

    def _listed_paths(self) -> list[str]:
        prefixes = ["", f"{self.partition_by}=*/"] if self.partition_by else [""]
        folders = [
            folder
            for prefix in prefixes
            for folder in self.location.glob(f"{prefix}{APPEND}=*")
        ]
        file_globs = [
            file.parent / _LOOSE_FILES_GLOB
            for prefix in prefixes
            for file in self.location.glob(prefix + _LOOSE_FILES_GLOB)
        ]
        return sorted(
            {self._relative(location) for location in (*folders, *file_globs)}
        )

    def _relative(self, location: Location) -> str:
        is_partitioned = location.parent.name.startswith(f"{self.partition_by}=")
        return (
            f"{location.parent.name}/{location.name}"
            if is_partitioned
            else location.name
        )

    def _describe(self, path: str, pending: bool) -> Append:
        return Append(
            path,
            self._partition(path),
            sum(part.size() for part in self.location.glob(path)),
            pending,
        )

    def _paths(self, appends: Iterable[Append]) -> list[str]:
        return [(self.location / append.path).path for append in appends]

    @staticmethod
    def _partition(path: str) -> str:
        value = path.rpartition("/")[0].partition("=")[2]
        return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


class RunTable(AppendTable):
    """Rows derived from match files, partitioned by `run_folder`. `add_missing` is idempotent per source file."""

    def __init__(self, location: Location, schema: str):
        super().__init__(location, schema, "run_folder")

    def add_missing(
        self, df: DataFrame, run_folders: Collection[str] | None = None
    ) -> None:
        """Append rows from source files not yet in the table. Pass `run_folders` to scan only those partitions."""
        join_keys = ["run_folder", "file_path"]
        self.add(
            df.join(
                self.read(run_folders).select(join_keys), join_keys, "left_anti"
            ).hint("rebalance", "run_folder")
        )


def select_appends_to_compact(
    appends: Iterable[Append], max_appends: int
) -> list[Append]:
    """Select appends to compact so that no partition has loose files or more than `max_appends` appends.

    Selection is size-tiered: the smallest appends are chosen first, and the next is included unless it exceeds their
    combined size times a growth factor. The factor splits the range from the smallest append to the partition size
    into `max_appends` geometric tiers. After n appends, write amplification is roughly
    `max_appends * n ** (1 / max_appends)`.
    """
    selected = []
    sorted_appends = sorted(
        appends, key=lambda append: (append.partition, not append.is_loose, append.size)
    )
    for _, group in groupby(sorted_appends, lambda append: append.partition):
        group = list(group)
        sizes = [append.size for append in group]
        excess = len(group) - max_appends
        growth_factor = (sum(sizes) / max(min(sizes), 1)) ** (1 / max_appends)
        merge_count = max(
            excess + 1 if excess > 0 else 0, sum(append.is_loose for append in group)
        )
        while 0 < merge_count < len(group) and sizes[
            merge_count
        ] <= growth_factor * sum(sizes[:merge_count]):
            merge_count += 1
        selected += group[:merge_count]
    return selected
