"""The collectors' file layout: one JSON document per match at `raw/<run folder>/matches/<match id>.json`."""

import math
import os
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_like, regexp_replace, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from draftlens.session import runs_in_tasks
from draftlens.sources.storage import (
    Location,
    read_parquet,
    scratch_folder,
    materialize_table,
)
from draftlens.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["match_files"]
# Target input size per read task. Opening a file counts as reading an extra `_FILE_OPEN_COST_BYTES`.
TASK_BYTES = 128 << 20

# A run folder is dated if its full name matches this pattern, which is valid as both a glob and a regular expression.
_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "run_folder": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_CONTENTS_SCHEMA = (
    "file_path string, run_folder string, landed_at timestamp, payload binary"
)
_BATCH_BYTES = 4 << 20
_FILES_PER_BATCH = 1_024
_FILES_PER_PAGE = 100_000
_FILE_OPEN_COST_BYTES = 16 << 10


class NoRunFolderError(FileNotFoundError):
    """Raised when there is no dated run folder to replay."""

    def __init__(self) -> None:
        super().__init__(
            "The raw store has no dated run folder; ingest some matches first."
        )


def is_dated(run_folder: Column | str = "run_folder") -> Column:
    """Return whether a run folder's name has the form YYYY-MM-DD, which excludes folders such as `debug`."""
    return regexp_like(run_folder, lit(rf"^{_DATE_GLOB}\z"))


def is_dated_name(run_folder: str) -> bool:
    """Apply the `is_dated` check to a Python string."""
    return re.fullmatch(_DATE_GLOB, run_folder) is not None


def match_id_from_path(file_path: Column | str = "file_path") -> Column:
    """Extract the match id from the file name."""
    return regexp_replace(substring_index(file_path, "/", -1), r"\.json\z", "")


def list_dated_folders(root: Location) -> list[str]:
    """List the names of the dated run folders under `root`, oldest first."""
    return [
        folder.name for folder in (root / "raw").glob(_DATE_GLOB, folders_only=True)
    ]


def latest_dated_folder(files: DataFrame) -> str | None:
    """Return the latest dated `run_folder` in a table of match files, or None if there is none."""
    return files.where(is_dated()).agg(F.max("run_folder")).first()[0]


def list_files(root: Location, run_folders: Sequence[str]) -> DataFrame:
    """List (file_path, run_folder, landed_at, size) for every match file in the run folders, using bounded memory.

    A folder on a mounted file system is streamed by a task; any other is listed by `list_files_paginated`. Spark's
    built-in readers would hold all names in memory, and skip empty files and names that start with `_` or `.`.

    A run without a `matches` folder has no files. The listing fails if it exists but an executor can't access it.
    """
    if not (mount := root.arrow_uri).startswith("/"):
        return list_files_paginated(root, run_folders)
    existing_runs = [
        name for name in run_folders if os.path.isdir(f"{mount}/raw/{name}/matches")
    ]
    run_indices = root.spark.range(
        len(existing_runs), numPartitions=max(1, len(existing_runs))
    )
    return run_indices.mapInArrow(
        partial(_list_batches, mount, existing_runs), from_arrow_schema(_LISTING_SCHEMA)
    )


def list_files_paginated(
    root: Location, run_folders: Sequence[str], files_per_page: int = _FILES_PER_PAGE
) -> DataFrame:
    """List match files on HDFS or an object store. Pagination needs the Hadoop client, which tasks don't have.

    Each page is written to the shared scratch folder before the next is fetched.
    """
    spark = root.spark
    pages_folder = scratch_folder(root.spark, "listing")
    rows = (
        row
        for name in run_folders
        for row in _match_file_rows(name, (root / f"raw/{name}/matches").files())
    )
    for page_number, page in enumerate(_to_record_batches(rows, files_per_page)):
        spark.createDataFrame(pa.table(page)).write.parquet(
            (pages_folder / f"page-{page_number}").path
        )
    return read_parquet(pages_folder, from_arrow_schema(_LISTING_SCHEMA).toDDL())


def read_files(
    root: Location,
    listing: DataFrame,
    task_bytes: int = TASK_BYTES,
    lenient: bool = False,
) -> DataFrame:
    """Read the full text of each file in `listing`, whether single-line or multiline.

    The number of tasks scales with the total file size, so a failed task rereads about `task_bytes`. Any DataFrame
    with the `list_files` columns is accepted, such as an object store's inventory report.

    A file that was deleted after listing, or lacks read permission, fails the read or gets a null payload if `lenient`.
    Any other error, such as a folder that an executor can't access, always fails the task so that Spark retries it.
    """
    listing = materialize_table(listing)
    total_bytes = (
        listing.agg(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_tasks = max(
        math.ceil(total_bytes / task_bytes), root.spark.sparkContext.defaultParallelism
    )
    repartitioned = listing.drop("size").repartition(num_tasks, "file_path")
    contents = repartitioned.mapInArrow(
        partial(_read_batches, root.arrow_uri, lenient), _CONTENTS_SCHEMA
    )
    return contents.withColumn("payload", col("payload").cast("string"))


def read_folders(root: Location, run_folders: Sequence[str]) -> DataFrame:
    """Read the non-empty match files in the run folders, one row per file."""
    return read_files(root, list_files(root, run_folders).where("size > 0"))


def read_latest_folder(root: Location) -> DataFrame:
    """Read all match files in the latest dated run folder, even empty or unreadable ones. No other run is listed."""
    folders = list_dated_folders(root)
    if not folders:
        raise NoRunFolderError
    return read_files(root, list_files(root, folders[-1:]), lenient=True)


def write_files(files: DataFrame, root: Location) -> None:
    """Export a table of match files to the collectors' layout, writing from the executors.

    A null payload produces an empty file. Task retries are idempotent: they write the same bytes to the same paths.
    """
    contents = files.selectExpr(
        "file_path", "CAST(coalesce(payload, '') AS BINARY) AS content"
    )
    writer = partial(_write_batches, root.arrow_uri)
    contents.mapInArrow(writer, "written int").write.format("noop").mode(
        "append"
    ).save()


@runs_in_tasks
def _list_batches(
    mount: str, run_folders: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (
        run_folders[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        yield from _to_record_batches(
            _match_file_rows(name, _list_mounted_files(f"{mount}/raw/{name}/matches")),
            _FILES_PER_BATCH,
        )


def _list_mounted_files(folder: str) -> Iterator[tuple[str, int, int]]:
    """List files like `Location.files`, but on an executor. Files deleted during the listing are skipped."""
    with os.scandir(folder) as entries:
        for entry in filter(os.DirEntry.is_file, entries):
            with suppress(FileNotFoundError):
                yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1_000_000


def _match_file_rows(
    run_folder: str, files: Iterable[tuple[str, int, int]]
) -> Iterator[tuple]:
    for name, size, mtime_ms in files:
        if name.endswith(".json"):
            yield f"raw/{run_folder}/matches/{name}", run_folder, mtime_ms * 1_000, size


def _to_record_batches(rows: Iterable[tuple], size: int) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch, strict=True)), _LISTING_SCHEMA)
        for batch in batched(rows, size)
    )


@runs_in_tasks
def _read_batches(
    root_uri: str, lenient: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield payloads as soon as they fill a batch, so a task buffers little more than its largest file."""
    file_system, root = FileSystem.from_uri(root_uri)
    for files in batches:
        payloads, buffered_bytes = [], 0
        for end, file_path in enumerate(files["file_path"].to_pylist(), start=1):
            payloads.append(
                _read_file_bytes(file_system, f"{root}/{file_path}", lenient)
            )
            buffered_bytes += len(payloads[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == len(files):
                yield files[end - len(payloads) : end].append_column(
                    "payload", pa.array(payloads, pa.binary())
                )
                payloads, buffered_bytes = [], 0


def _read_file_bytes(file_system: FileSystem, path: str, lenient: bool) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        if (
            lenient
            and file_system.get_file_info(posixpath.dirname(path)).type
            == FileType.Directory
        ):
            return None
        raise


@runs_in_tasks
def _write_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)
    created_folders = set()
    for batch in batches:
        for file_path, content in zip(
            batch["file_path"].to_pylist(), batch["content"].to_pylist(), strict=True
        ):
            path = posixpath.normpath(f"{root}/{file_path}")
            if not path.startswith(f"{root}/"):
                raise ValueError(f"{file_path!r} lies outside the export folder")
            if (folder := posixpath.dirname(path)) not in created_folders:
                file_system.create_dir(folder)
                created_folders.add(folder)
            with file_system.open_output_stream(path, compression=None) as stream:
                stream.write(content)
    return iter(())
