"""Test the tokenization, deduplication, hashing and batching helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import create_map, lit

from draftlens.llm import batches, corpus, parcels
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, split_words


def test_spark_sql_and_arrow_tokenization_match(spark):
    expected = [split_words(text) for text in EDGE_CASE_TEXTS]
    sql_rows = rows_of(
        documents(spark, enumerate(EDGE_CASE_TEXTS)).select("doc_id", corpus.words())
    )
    arrow_words = batches.Words(pa.array(["before", *EDGE_CASE_TEXTS])[1:])
    assert (
        [words for _, words in sql_rows]
        == batches.lists(arrow_words.offsets, arrow_words.strings).to_pylist()
        == expected
    )


def test_deduplicate_by_id_keeps_max_row_with_unorderable_columns(spark):
    docs_df = documents(
        spark, [(1, None), (1, "a"), (1, "b"), (1, "b"), (None, "c"), (2, None)]
    )
    docs_df = docs_df.withColumns(
        {"greatest": create_map(lit("k"), lit(1)), "count": lit(0), "a.b": lit(0)}
    )
    assert rows_of(corpus.deduplicate_by_id(docs_df, "doc_id"), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_span_hash_is_position_independent():
    left = batches.HashedWords(pa.array(["a b c"]))
    right = batches.HashedWords(pa.array(["x c b", "b c"]))
    assert (
        left.span_hashes(np.array([1]), 2) == right.span_hashes(np.array([1, 3]), 2)
    ).tolist() == [False, True]


def test_pack_and_unpack_group_rows_by_bucket_across_batches():
    batch = pa.record_batch({"number": range(10), "text": ["x" * 10] * 10})
    packed = [
        parcels.pack(chunk, chunk["number"].to_numpy() % 3)
        for chunk in batches.chunks([batch], size=40)
    ]
    shuffled = (
        pa.Table.from_batches(packed).sort_by("bucket").to_batches(max_chunksize=2)
    )
    buckets = (
        pa.Table.from_batches(parcels.unpack(group, batch.schema))
        for group in batches.groups(shuffled, "bucket")
    )
    assert len(packed) == 3
    assert [bucket["number"].to_pylist() for bucket in buckets] == [
        [0, 3, 6, 9],
        [1, 4, 7],
        [2, 5, 8],
    ]
