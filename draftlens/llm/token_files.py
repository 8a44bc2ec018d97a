"""Store token ids in seekable files, so that readers decompress only the documents they request.

Each shard holds a range of doc_ids. Its frames contain whole documents as little-endian 16-bit token ids, or 32-bit if
the vocabulary requires it. A final metadata frame, just before the seek table, holds the id width, the doc_ids and
their token counts. The manifest records each shard's doc_id range and `start`, the token count of all preceding shards.
"""

from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from tokenizers import Tokenizer

from draftlens.llm import corpus, parcels
from draftlens.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunks,
    lists,
    lengths_to_offsets,
    releases_memory,
    runs,
)
from draftlens.llm.seekable import SeekableReader, SeekableWriter
from draftlens.llm.shards import (
    create_shard,
    new_folder,
    repartition_per_row,
    open_shard,
    write_manifest,
    read_manifest,
)
from draftlens.llm.word_encoder import WordEncoder
from draftlens.sources.storage import Location, materialize_table

FRAME_BYTES = 128 << 10
SHARD_TEXT_BYTES = 256 << 20

_SHARD_SCHEMA = "first_doc_id bigint, last_doc_id bigint, file string, n_documents bigint, n_tokens bigint"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, write the tokens in ascending doc_id order and return the manifest.

    A null or empty text is written as just `end_id`, and a very long one gets a frame large enough to hold it. Empty
    input gives an empty manifest. Ids are handled as in `deduplicate_by_id`, except that copies in a data mix, which
    differ in `mix_copy`, are all written. Other columns are ignored. The tokenizer's JSON file is read on the driver
    and serialized with the tasks.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    width = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )
    copy_columns = [name for name in docs.columns if name == corpus.MIX_COPY_COLUMN]
    texts = corpus.deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), *copy_columns, "text"),
        "doc_id",
        *copy_columns,
    )
    num_shards = parcels.bucket_count(
        corpus.total_bytes(texts),
        shard_text_bytes,
        spark.sparkContext.defaultParallelism,
    )
    write_partition = partial(
        _write_shard, new_folder(spark, path), definition, end_id, width, frame_bytes
    )
    sorted_texts = texts.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", *copy_columns
    )
    shards = materialize_table(sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA))
    start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col("n_tokens")
    return write_manifest(shards.withColumn("start", start), path)


def read_tokens(
    spark: SparkSession,
    path: str,
    requested_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for all stored documents, or for those whose doc_id is in `requested_ids`.

    `start` is the document's global token offset. `ids` is an array or, if `packed`, a binary value of little-endian
    unsigned 32-bit integers. Only frames containing a requested document are read, and a corrupt one fails the job.
    Null or unknown ids return no rows; other ids return one row per stored copy, however often they are requested.
    """
    manifest = read_manifest(spark, path)
    if requested_ids is None:
        requests = repartition_per_row(manifest).withColumn(
            "wanted", lit(None).cast("array<bigint>")
        )
    else:
        requests = repartition_per_row(
            materialize_table(
                manifest.join(
                    _group_ids_by_shard(requested_ids, manifest), "first_doc_id"
                )
            )
        )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return requests.mapInArrow(
        partial(_read_shards, Location(spark, path).arrow_uri, packed), schema
    )


def _group_ids_by_shard(requested_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group the requested ids by shard range. The collected ranges take 16 bytes per shard, or 6 MB for 100 TB of text."""
    bounds = (
        manifest.select("first_doc_id", "last_doc_id").orderBy("first_doc_id").toArrow()
    )
    first_ids, last_ids = (column.to_numpy() for column in bounds.columns)

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            shard = np.searchsorted(last_ids, ids)
            in_range = np.searchsorted(first_ids, ids, side="right") > shard
            yield pa.record_batch(
                {"first_doc_id": first_ids[shard[in_range]], "doc_id": ids[in_range]}
            )

    ids = requested_ids.select(col("doc_id").cast("bigint")).filter(
        "doc_id IS NOT NULL"
    )
    assignments = ids.mapInArrow(assign_shards, "first_doc_id bigint, doc_id bigint")
    return assignments.groupBy("first_doc_id").agg(
        collect_set("doc_id").alias("wanted")
    )


@releases_memory
def _write_shard(
    folder: str,
    definition: str,
    end_id: int,
    width: int,
    frame_bytes: int,
    batches: Batches,
) -> Batches:
    chunk_iter = chunks(batches)
    if (first := next(chunk_iter, None)) is None:
        return
    encoder = WordEncoder(definition)
    doc_ids = []
    counts = []
    with create_shard(folder, ".tokens.zst") as (name, stream):
        writer = SeekableWriter(stream)
        for chunk in chain([first], chunk_iter):
            encoded = encoder.encode(chunk["text"])
            ids = np.insert(
                encoded.values.to_numpy().astype(f"<u{width}"),
                encoded.offsets.to_numpy()[1:],
                end_id,
            )
            doc_ids.append(chunk["doc_id"].to_numpy().copy())
            counts.append(encoded.value_lengths().to_numpy() + 1)
            offsets = lengths_to_offsets(counts[-1])
            for start, end in runs(offsets[:-1] * width // frame_bytes):
                writer.add_frame(ids[offsets[start] : offsets[end]].tobytes())
        writer.add_metadata(
            np.concatenate([[width], *doc_ids, *counts]).astype("<i8").tobytes()
        )
        writer.finish()
    totals = {
        "n_documents": sum(map(len, counts)),
        "n_tokens": sum(int(chunk_counts.sum()) for chunk_counts in counts),
    }
    yield pa.RecordBatch.from_pylist(
        [
            {
                "first_doc_id": doc_ids[0][0],
                "last_doc_id": doc_ids[-1][-1],
                "file": name,
                **totals,
            }
        ]
    )


@releases_memory
def _read_shards(folder: str, packed: bool, batches: Batches) -> Batches:
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_shard(folder, request["file"]) as file:
            yield from _read_shard(
                SeekableReader(file), request["start"], request["wanted"], packed
            )


def _read_shard(
    reader: SeekableReader,
    shard_start: int,
    requested_ids: list[int] | None,
    packed: bool,
) -> Batches:
    index = np.frombuffer(reader.metadata(len(reader) - 1), "<i8")
    width, (doc_ids, counts) = index[0], index[1:].reshape(2, -1)
    selection = (
        slice(None) if requested_ids is None else np.isin(doc_ids, requested_ids)
    )
    doc_ids = doc_ids[selection]
    starts = lengths_to_offsets(counts)[:-1][selection]
    counts = counts[selection]
    frame_starts = reader.content_offsets // width
    frames = np.searchsorted(frame_starts, starts, side="right") - 1
    cached_frame, frame_tokens = None, None
    for low, high in runs(lengths_to_offsets(counts)[:-1] * 4 // CHUNK_BYTES):
        doc_tokens = []
        for frame, start, count in zip(
            frames[low:high], starts[low:high], counts[low:high], strict=True
        ):
            if frame != cached_frame:
                cached_frame = frame
                frame_tokens = np.frombuffer(reader.frame(frame), f"<u{width}").astype(
                    "<i4"
                )
            doc_tokens.append(frame_tokens[start - frame_starts[frame] :][:count])
        if packed:
            ids = pa.array([tokens.tobytes() for tokens in doc_tokens], pa.binary())
        else:
            ids = lists(
                lengths_to_offsets(counts[low:high]), np.concatenate(doc_tokens)
            )
        range_columns = {
            "start": shard_start + starts[low:high],
            "n_tokens": counts[low:high],
        }
        yield pa.record_batch(
            {"doc_id": doc_ids[low:high], **range_columns, "ids": ids}
        )
