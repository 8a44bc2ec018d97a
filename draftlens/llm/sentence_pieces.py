"""SentencePiece encoding and decoding of a corpus, matching the reference library's token ids and decoded text.

Texts are hash-partitioned into buckets of bounded size. Each bucket emits its distinct words, `piece_lattice` segments
every distinct word in the corpus once, and each bucket assembles its documents' token ids from the results. No word,
however frequent, is shuffled more than once per bucket, and no vocabulary that grows with the corpus is broadcast.
"""

from functools import partial
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from draftlens.llm import corpus, parcels, piece_lattice
from draftlens.llm.batches import (
    Batches,
    chunks,
    concatenate_lists,
    coalesce_batches,
    groups,
    releases_memory,
)
from draftlens.llm.piece_model import PieceModel, WordSplitter
from draftlens.sources.storage import scratch_folder, scratch_scope, materialize_table

BUCKET_BYTES = 128 << 20

# Words, token ids and decoded pieces use roughly 50 times as much memory as the input text.
_ASSEMBLY_BYTES = 1 << 20
_TEXT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
_LEXICON_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def encode(
    docs: DataFrame,
    model: PieceModel,
    round_trip: bool = False,
    bucket_bytes: int = BUCKET_BYTES,
    stretch_bytes: int = piece_lattice.WORD_CHUNK_BYTES,
) -> DataFrame:
    """Tokenise every row of `docs` into (doc_id, ids), including rows with a null or duplicate `doc_id`.

    Extra columns are ignored. Null or empty text produces no tokens, and empty input produces an empty result. With
    `round_trip`, the same tasks also decode the token ids into a `decoded` column.

    Long texts and words are never truncated; a long word takes one extra pass per `stretch_bytes`. `stretch_bytes` and
    `bucket_bytes` control memory usage per task and do not affect the result.
    """
    spark = docs.sparkSession
    num_buckets = parcels.bucket_count(
        corpus.total_bytes(docs), bucket_bytes, spark.sparkContext.defaultParallelism
    )
    bucket = pmod(xxhash64("doc_id", "text"), lit(num_buckets)).alias("bucket")
    texts = docs.select("doc_id", "text", bucket).mapInArrow(
        partial(_pack_batches, _TEXT_SCHEMA), parcels.SCHEMA
    )
    words = parcels.deliver(texts, num_buckets).mapInArrow(
        partial(_extract_distinct_words, model), "bucket bigint, word binary"
    )
    folder = scratch_folder(spark, "lexicons")
    with scratch_scope():
        segmented = piece_lattice.segment_words(
            materialize_table(words), model, stretch_bytes
        )
        lexicons = materialize_table(
            segmented.mapInArrow(
                partial(_pack_batches, _LEXICON_SCHEMA), parcels.SCHEMA
            ),
            folder,
        )
    lexicons_and_texts = lexicons.withColumn("is_text", lit(False)).union(
        texts.withColumn("is_text", lit(True))
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return parcels.deliver(lexicons_and_texts, num_buckets, col("is_text")).mapInArrow(
        partial(_assemble_token_ids, model, round_trip), schema
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text using `PieceModel.decode`."""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return arrow_udf(decode_ids, "string")(token_ids)


@releases_memory
def _pack_batches(schema: pa.Schema, batches: Batches) -> Batches:
    for chunk in coalesce_batches(batches):
        yield parcels.pack(
            chunk.select(schema.names).cast(schema), chunk["bucket"].to_numpy()
        )


@releases_memory
def _extract_distinct_words(model: PieceModel, batches: Batches) -> Batches:
    splitter = WordSplitter(model)
    for bucket_batches in groups(batches, "bucket"):
        first_batch = next(bucket_batches)
        texts = coalesce_batches(
            parcels.unpack(chain([first_batch], bucket_batches), _TEXT_SCHEMA)
        )
        words = pa.chunked_array(
            [splitter.split(chunk["text"])[0].unique() for chunk in texts]
        ).unique()
        yield pa.record_batch(
            {"bucket": pa.repeat(first_batch["bucket"][0], len(words)), "word": words}
        )


@releases_memory
def _assemble_token_ids(
    model: PieceModel, round_trip: bool, batches: Batches
) -> Batches:
    """Build each document's token ids by looking up its words in the bucket's lexicon.

    Each lexicon immediately precedes its bucket's texts. A bucket of only empty texts has no lexicon and needs none.
    """
    splitter = WordSplitter(model)
    lexicon = pa.RecordBatch.from_pylist([], _LEXICON_SCHEMA)
    for group in groups(batches, "bucket", "is_text"):
        first_batch = next(group)
        if not first_batch["is_text"][0].as_py():
            lexicon = pa.concat_batches(
                list(parcels.unpack(chain([first_batch], group), _LEXICON_SCHEMA))
            )
            continue
        word_index = pd.Index(lexicon["word"].to_numpy(zero_copy_only=False))
        texts = chunks(
            parcels.unpack(chain([first_batch], group), _TEXT_SCHEMA),
            size=_ASSEMBLY_BYTES // 2,
        )
        for chunk in coalesce_batches(texts, _ASSEMBLY_BYTES):
            words, offsets = splitter.split(chunk["text"])
            encoded = words.dictionary_encode()
            ids_by_code = lexicon["ids"].take(
                word_index.get_indexer(
                    encoded.dictionary.to_numpy(zero_copy_only=False)
                )
            )
            token_ids = concatenate_lists(ids_by_code.take(encoded.indices), offsets)
            result = pa.record_batch({"doc_id": chunk["doc_id"], "ids": token_ids})
            yield (
                result.append_column("decoded", model.decode(token_ids))
                if round_trip
                else result
            )
