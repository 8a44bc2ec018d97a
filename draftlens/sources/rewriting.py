"""In-place file rewrites for data erasure. Writing a new table version would leave the old rows in storage."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema

from draftlens.sources.appends import AppendTable
from draftlens.sources.storage import Location, empty_frame, read_parquet

# Columns that identify a physical row: its Parquet file path and its row index within that file.
ROW_LOCATION_COLUMNS = ("stored_in", "stored_at")


def read_physical_rows(table: AppendTable) -> DataFrame:
    """Read all Parquet files in the table's folder, including unreferenced ones, and add `ROW_LOCATION_COLUMNS`.

    A filter on `stored_in` prunes the other files; a join on it does not.
    """
    spark = table.location.spark
    if not table.location.exists():
        return empty_frame(spark, f"{table.schema}, stored_in string, stored_at bigint")
    df = spark.read.schema(table.schema).parquet(
        table.location.path, recursiveFileLookup=True
    )
    return df.selectExpr(
        "*", "_metadata.file_path AS stored_in", "_metadata.row_index AS stored_at"
    )


def replace_files(
    table: AppendTable,
    files: Sequence[str],
    df: DataFrame,
    validate: Callable[[DataFrame], None] = lambda df: None,
) -> int:
    """Overwrite each of the table's `files` with the rows of `df` whose `stored_in` matches, and return the file count.

    All new files are staged and passed to `validate`, which may raise. Each then replaces its original atomically, so
    an interruption leaves every file complete, in either its old or its new state.
    """
    spark = table.location.spark
    schema = df.drop(*ROW_LOCATION_COLUMNS, *filter(None, [table.partition_by])).schema
    file_ids = spark.createDataFrame(
        pa.table({"stored_in": files, "file": pa.array(range(len(files)), pa.int32())})
    )
    joined = df.join(broadcast(file_ids), "stored_in").select(
        *schema.names, "file", "stored_at"
    )
    # Partition by id so that each task sorts exactly one file. Hash partitioning could assign several to one task.
    sorted_df = (
        joined.repartitionById(len(files), "file")
        .sortWithinPartitions("file", "stored_at")
        .drop("stored_at")
    )
    with table.location.staging() as staging:
        output_folder = staging / "rows"
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(
            output_folder.path, partitionBy="file"
        )
        validate(read_parquet(output_folder, schema.toDDL()))
        for file_id, path in enumerate(files):
            original = Location(spark, unquote(path))
            if part_files := output_folder.glob(f"file={file_id}/part-*"):
                part_files[0].move_to(original)
            else:
                original.write_bytes(_empty_parquet_bytes(to_arrow_schema(schema)))
    return len(files)


def _empty_parquet_bytes(schema: pa.Schema) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.ParquetWriter(buffer, schema).close()
    return buffer.getvalue().to_pybytes()
