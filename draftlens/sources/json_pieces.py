"""Read a large JSON array or object in parallel by splitting it into chunks that are arrays or objects themselves.

A task that starts mid-file knows neither its nesting depth nor whether it is inside a string, so it scans its block
for both the in-string and out-of-string case. Running sums over the blocks then determine which case applies, and
therefore which commas separate top-level members. The file is split at those commas.

All chunks are valid JSON if and only if the file is, so parsing them strictly also validates the file.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftlens.session import runs_in_tasks
from draftlens.sources.storage import Location, materialize

BLOCK_BYTES = 4 << 20
# A longer span with no top-level comma indicates a missing quote or bracket, and is rejected without being read.
MAX_PIECE_BYTES = 128 << 20

_BLOCKS_PER_TASK = 16
_BLOCK_SCAN_SCHEMA = "file_path string, size long, start long, in_string int, quotes long, nesting long, comma long, depth long"
_CHUNK_SCHEMA = "file_path string, content binary"
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_WHITESPACE = b" \t\n\r"
_PEEK_BYTES = 256


def read_chunks(
    root: Location, files: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split `files` (file_path, size) under `root` into (file_path, content) chunks of about `block_bytes` each.

    A single-block file yields a single chunk. The content is null for a chunk that can't be part of valid JSON.
    """
    start_offsets = explode(
        sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(block_bytes))
    )
    blocks = materialize(
        files.select("file_path", "size", start_offsets.alias("start"))
    )
    num_tasks = max(
        blocks.count() // _BLOCKS_PER_TASK, root.spark.sparkContext.defaultParallelism
    )

    def read_parallel(df: DataFrame, read: Callable, schema: str) -> DataFrame:
        reader = partial(
            _read_rows,
            root.arrow_uri,
            read,
            to_arrow_schema(StructType.fromDDL(schema)),
        )
        return df.repartition(num_tasks, "file_path", "start").mapInArrow(
            reader, schema
        )

    block_stats = read_parallel(
        blocks.where(col("size") > block_bytes),
        partial(_scan_block, block_bytes),
        _BLOCK_SCAN_SCHEMA,
    )
    chunks = blocks.where("start = 0").union(_find_split_offsets(block_stats))
    next_start = lead("start").over(Window.partitionBy("file_path").orderBy("start"))
    byte_ranges = chunks.withColumn("end", coalesce(next_start - 1, "size"))
    return read_parallel(byte_ranges, _read_chunk, _CHUNK_SCHEMA).withColumn(
        "content", col("content").cast("string")
    )


def _find_split_offsets(block_stats: DataFrame) -> DataFrame:
    """Return (file_path, size, start) after each block's first top-level comma, skipping each file's first block."""
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quotes_before = zeroifnull(
        F.sum(when(col("in_string") == 0, col("quotes"))).over(preceding)
    )
    resolved_stats = block_stats.withColumn("quotes_before", quotes_before).where(
        "in_string = quotes_before % 2"
    )
    with_absolute_depth = resolved_stats.withColumn(
        "depth", col("depth") + F.sum("nesting").over(preceding)
    )
    return with_absolute_depth.where("depth = 1").selectExpr(
        "file_path", "size", "comma + 1 AS start"
    )


@runs_in_tasks
def _read_rows(
    uri: str, read: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    file_system, root = FileSystem.from_uri(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{row['file_path']}") as file:
            yield pa.RecordBatch.from_pylist(
                [row | result for result in read(file, row)], schema
            )


def _scan_block(block_bytes: int, file: pa.NativeFile, block: dict) -> Iterator[dict]:
    """Yield the block's quote count, depth change and outermost comma, for a start outside and inside a string."""
    text = file.read_at(block_bytes, block["start"])
    if _is_escaped(file, block["start"]):
        text = b"_" + text[1:]
    data = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", text), np.uint8)
    offsets = np.flatnonzero(np.isin(data, list(b'",[]{}')))
    tokens = data[offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(
        tokens, list(b"]}")
    )
    for in_string in (0, 1):
        is_unquoted = np.cumsum(is_quote) % 2 == in_string
        stats = {
            "in_string": in_string,
            "quotes": is_quote.sum(),
            "nesting": depth_deltas[is_unquoted].sum(),
        }
        depths = np.cumsum(depth_deltas * is_unquoted)
        commas = np.flatnonzero(is_unquoted & (tokens == ord(",")))
        if len(commas):
            outermost = commas[depths[commas].argmin()]
            stats |= {
                "comma": block["start"] + offsets[outermost],
                "depth": depths[outermost],
            }
        yield stats


def _is_escaped(file: pa.NativeFile, place: int) -> bool:
    """Return whether the byte at offset `place` is preceded by an odd number of backslashes."""
    cursor = place
    while cursor > 0:
        start = max(cursor - _PEEK_BYTES, 0)
        cursor = start + len(file.read_at(cursor - start, start).rstrip(b"\\"))
        if cursor > start:
            break
    return (place - cursor) % 2 == 1


def _read_chunk(file: pa.NativeFile, piece: dict) -> Iterator[dict]:
    """Read a chunk, replacing the commas it was split at with brackets that match the file's top-level type."""
    start = piece["start"]
    end = piece["end"]
    size = piece["size"]
    if end - start > MAX_PIECE_BYTES:
        yield {"content": None}
    elif end - start == size:
        yield {"content": file.read_at(size, 0)}
    else:
        opening, closing = (
            (b"{", b"}")
            if _first_non_whitespace_byte(file, size) == b"{"
            else (b"[", b"]")
        )
        content = (
            opening * (start > 0)
            + file.read_at(end - start, start)
            + closing * (end < size)
        )
        # An empty chunk would parse as valid JSON and hide the invalid comma next to it.
        yield {
            "content": (
                content if content.strip(_WHITESPACE)[1:-1].strip(_WHITESPACE) else None
            )
        }


def _first_non_whitespace_byte(file: pa.NativeFile, size: int) -> bytes:
    buffers = (
        file.read_at(_PEEK_BYTES, start).lstrip(_WHITESPACE)
        for start in range(0, size, _PEEK_BYTES)
    )
    return next(filter(None, buffers), b"")[:1]
