"""The named queries over generated tables, against their SQL or else against the tokenizers' own results."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from draftlens.llm import queries
from draftlens.llm.corpus import get_tokenizer_path
from draftlens.portable_sql import load_statement
from tests.builders import rows_of
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_components,
        queries.repeat_removal_digests,
        queries.archive_records,
        queries.duplicate_removal_digests,
        queries.centroid_clusters,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert (
        assert_matches_sql(
            query(spark, data_dir), data_dir, load_statement(query.__name__)
        )
        > 0
    )


def test_token_file_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    offset = 0
    expected = []
    for encoding in tokenizer.encode_batch(texts, add_special_tokens=False):
        ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert [
        row[1:] for row in rows_of(queries.token_file_digests(spark, data_dir))
    ] == expected


def test_piece_ids_match_sentencepiece(spark, data_dir, texts):
    encoded = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    ).encode(texts)
    expected = [
        (ids, len(ids), sha256(text.encode()).hexdigest())
        for ids, text in zip(encoded, texts, strict=True)
    ]
    assert [row[1:] for row in rows_of(queries.piece_ids(spark, data_dir))] == expected


def test_source_mix_meets_budget_within_epoch_cap(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    sources = rows_of(
        plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert sum(target for _, _, target, _ in sources) == pytest.approx(
        1.5 * sum(size for _, size, _, _ in sources)
    )
    assert all(
        sampled == pytest.approx(target, rel=0.001) and target <= 2 * size
        for _, size, target, sampled in sources
    )
