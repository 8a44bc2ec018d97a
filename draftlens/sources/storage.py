"""Hadoop file system paths and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from draftlens.session import is_local, setting

# Partition discovery exposes the subdirectories written by `append_parquet` as a column with this name.
APPEND = "append"
# Name prefix for staging directories.
STAGING_PREFIX = "_staging-"

_scoped_folders: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "scoped_folders", default=None
)


class Location:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._qualified_path.toString()

    @property
    def arrow_uri(self) -> str:
        """The Arrow-compatible path, for the few tasks that open files directly."""
        uri = self._qualified_path.toUri()
        return (
            uri.getPath()
            if uri.getScheme() == "file"
            else uri.toString().replace("s3a://", "s3://", 1)
        )

    @property
    def sql_literal(self) -> str:
        """The fully qualified path as an escaped SQL string literal."""
        return "'" + self.absolute.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._file_system.getFileStatus(self._hadoop_path)
        return status.getLen() if status.isFile() else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Create or atomically overwrite a small file."""
        # Skip the checksum file for local writes, since it could not be replaced atomically with the data file.
        file_system = (
            self._file_system.getRawFileSystem()
            if self._is_local
            else self._file_system
        )
        with self.parent.staging() as staging_dir:
            with closing(
                file_system.create((staging_dir / self.name)._hadoop_path)
            ) as stream:
                stream.write(bytearray(content))
            (staging_dir / self.name).move_to(self)

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield (name, size, mtime in epoch milliseconds) for each file in this directory, using a paginated listing."""
        if self.exists():
            entries = self._file_system.listStatusIterator(self._hadoop_path)
            while entries.hasNext():
                if (entry := entries.next()).isFile():
                    yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime()

    def create(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def glob(self, pattern: str, folders_only: bool = False) -> list["Location"]:
        """Return the paths under this directory that match `pattern`, in ascending order."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        paths = [
            status.getPath().toString()
            for status in statuses
            if not folders_only or status.isDirectory()
        ]
        return [Location(self.spark, path) for path in sorted(paths)]

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. A file at `target` is replaced atomically to prevent partial reads."""
        target.parent.create()
        can_rename = self._is_local or not target.exists()
        if not (
            can_rename and self._renamer.rename(self._hadoop_path, target._hadoop_path)
        ):
            # Non-local file systems require the OVERWRITE option to rename onto an existing file.
            rename_enum = self._hadoop_class("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop_class("FileContext").getFileContext(
                self._file_system.getUri(), self._configuration
            )
            context.rename(self._hadoop_path, target._hadoop_path, options)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a unique subdirectory path without creating it."""
        return OwnFolder(self, prefix)

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Create a hidden staging subdirectory and delete it on exit."""
        staging_dir = self.new_folder(STAGING_PREFIX)
        staging_dir.create()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @property
    def _configuration(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @property
    def _qualified_path(self):
        return self._file_system.makeQualified(self._hadoop_path)

    @property
    def _is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    @property
    def _renamer(self):
        """The file system for renames. Hadoop's LocalFileSystem overwrites atomically; Hive's substitute does not."""
        if self._is_local:
            return self._hadoop_class("LocalFileSystem")(
                self._file_system.getRawFileSystem()
            )
        return self._file_system

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._configuration)


class OwnFolder(Location):
    """An application-owned directory with a generated name. Only these directories are ever deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)


def shared_folder(spark: SparkSession) -> Location:
    """This application's part of `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # The SparkContext only picks up this setting if it was set before startup.
        if (
            current_dir is None
            or Location(spark, current_dir).parent.absolute
            != Location(spark, configured_dir).absolute
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="draftlens-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return Location(spark, sc.getCheckpointDir())


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a unique scratch path in the shared directory."""
    folder = shared_folder(spark).new_folder(f"{label}-")
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories and tables on exit, invalidating any DataFrames that read them."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, allowing column pruning downstream.

    Writes to a scratch directory unless a new `folder` is given. Upstream shuffle files are no longer needed after
    the write, so they are cleaned up immediately to free disk space.
    """
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "table")
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(folder.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize `df` as Parquet partitioned by `partition_col`, allowing partition pruning downstream."""
    folder = scratch_folder(df.sparkSession, "table")
    df.write.partitionBy(partition_col).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) WHERE false"
    )


def read_parquet(
    location: Location, schema: str, partitioned: bool = False
) -> DataFrame:
    """Read a Parquet directory, treating a missing one as empty. `partitioned` enables partition discovery."""
    if not location.exists():
        return empty_frame(location.spark, schema)
    return (
        location.spark.read.schema(schema)
        .parquet(location.path, recursiveFileLookup=not partitioned)
        .drop(APPEND)
    )


def append_parquet(
    df: DataFrame, location: Location, partition_by: str | None = None
) -> list[OwnFolder]:
    """Append `df` as one `append=<id>` subdirectory per table or partition, and return the new subdirectories.

    Each subdirectory is staged and then committed with a single rename, regardless of file count. Spark's append
    mode shares one temporary directory across all writes to a table, so a retry would also commit the output of a
    killed job's completed tasks and duplicate those rows.
    """
    appended_dirs = []
    with location.staging() as staging_dir:
        output_dir = staging_dir / "rows"
        df.write.parquet(output_dir.path, partitionBy=partition_by)
        for source_dir in (
            output_dir.glob(f"{partition_by}=*") if partition_by else [output_dir]
        ):
            appended_dirs.append(
                (location / source_dir.name if partition_by else location).new_folder(
                    f"{APPEND}=a"
                )
            )
            source_dir.move_to(appended_dirs[-1])
    return appended_dirs
