"""Manifest-based commits for shard files written directly by Spark tasks.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits those rows as the folder's
manifest. Readers rely only on the manifest, so orphan files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.storage import Location

_MANIFEST = "manifest"


def new_folder(spark: SparkSession, path: str) -> str:
    """Create a shard folder and return its URI for use in tasks. Raise FileExistsError if it already has a manifest."""
    folder = Location(spark, path)
    if (folder / _MANIFEST).exists():
        raise FileExistsError(f"{path} already has a manifest.")
    folder.create()
    return folder.arrow_uri


def write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Write the shard manifest as Parquet and return the persisted rows."""
    manifest.write.parquet(f"{path}/{_MANIFEST}")
    return read_manifest(manifest.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed folder's manifest, which has one row per shard."""
    return spark.read.parquet(f"{path}/{_MANIFEST}")


def repartition_per_row(splits: DataFrame) -> DataFrame:
    """Repartition persisted rows to about one per partition, since each represents a large file split."""
    return splits.repartitionByRange(max(1, splits.count()), *splits.columns[:2])


@contextmanager
def create_shard(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a shard and yield its file name and output stream. Must be called from a Spark task."""
    shard_name = (
        f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    )
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_output_stream(
        f"{path}/{shard_name}", compression=None, buffer_size=1 << 20
    ) as stream:
        yield shard_name, stream


def open_shard(folder: str, shard_name: str) -> pa.NativeFile:
    """Open a shard for random-access reads from a Spark task."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{shard_name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return (
        (fs.LocalFileSystem(), folder)
        if folder.startswith("/")
        else fs.FileSystem.from_uri(folder)
    )
