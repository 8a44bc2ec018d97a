"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and repeated passages."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from draftlens.llm.corpus import SCHEMAS, read_table, get_tokenizer_path
from draftlens.llm.queries import PIECE_MODEL
from draftlens.sources.storage import shared_folder, materialize_table
from tests.builders import arrow_table, rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, replace_random_words, prose, split_words


def write_corpus(directory, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: prose(rng, rng.randrange(100, 200)) for doc_id in range(200)}
    low_quality = {
        doc_id: prose(rng, 80).replace(" ", "### ") for doc_id in range(200, 230)
    }
    duplicates = {300: clean[0], 301: replace_random_words(rng, clean[1], 1)}
    unique_text = prose(rng, 90)
    overlapping = {
        400: " ".join([unique_text, *clean[2].split()[:55]]),
        401: " ".join(clean[3].split()[:52]),
    }
    texts = (
        clean
        | low_quality
        | duplicates
        | overlapping
        | dict(enumerate(EDGE_CASE_TEXTS, start=500))
    )
    rows = [
        (i, text, "en", ("a", "b", None)[i % 3], text and len(text) or None)
        for i, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean), 0) for doc_id in range(20, 220)]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[5], (None, prose(rng, 60))], labels=labels
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_table(
            stage(
                spark,
                docs_df.withColumns({"n_words": lit("mine"), "id": lit(0)}),
                data_dir,
            )
        )
        stage_dfs.append(docs_df)
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs[:-1]
    )
    filtered, deduplicated, trimmed, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert {doc_id for doc_id, _ in filtered} == {
        None,
        *clean,
        *duplicates,
        *overlapping,
    }
    assert deduplicated == sorted((clean | overlapping).items())
    assert trimmed == sorted((clean | {400: unique_text}).items())
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in stage_rows)
        for stage_rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert rows_of(stage_dfs[-1], "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text)) for doc_id, text in mixed
    ]


def test_full_run_encodes_long_text_and_cleans_up_intermediate_tables(spark, tmp_path):
    rng = random.Random(2)
    texts = {1: prose(rng, 80), 2: prose(rng, 150_000), 3: None}
    data_dir = write_corpus(
        tmp_path, documents=[*texts.items(), (4, texts[2])], labels=[]
    )

    def list_materialized_tables() -> set[str]:
        return {
            path.name
            for path in shared_folder(spark).glob("*")
            if not path.name.startswith("rdd-")
        }

    tables_before = list_materialized_tables()
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    encoded = dict(rows_of(corpus_pipeline.run(spark, data_dir), "doc_id", "ids"))
    assert encoded == {doc_id: tokenizer.encode(texts[doc_id]) for doc_id in (1, 2)}
    assert len(list_materialized_tables() - tables_before) == 1


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], labels=[])
    )
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "n_tokens"],
        [],
    )
