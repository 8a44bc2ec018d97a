"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of corpus tables, and processes the full output
of the previous stage. All but the last return the `documents` columns; extra input columns are dropped. Every stage
accepts an empty table and processes very long texts without splitting or truncating them. See each operator's docstring
for how it handles nulls and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from draftlens.llm import (
    corpus,
    jaccard_join,
    mixing,
    quality_rules,
    sentence_pieces,
    substring_dedup,
)
from draftlens.llm.piece_model import PieceModel
from draftlens.llm.queries import PIECE_MODEL, SOURCE_MIX
from draftlens.session import ARROW_BATCH_BYTES, apply_tuning_default
from draftlens.sources.storage import scratch_folder, scratch_scope, materialize_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Shorter duplicate spans are often common phrases; spans of at least this length are copied text (Lee et al., 2022).
PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check (e.g. null or empty text) or the rules calibrated on `labels`."""
    return quality_rules.filter_by_quality(
        _prepare_input(spark, docs), corpus.read_table(spark, sf_dir, "labels")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(_prepare_input(spark, docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents left empty as a result."""
    deduplicated = substring_dedup.remove_repeats(
        _prepare_input(spark, docs), window=PASSAGE_WORDS
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled documents keep their original id."""
    return mixing.mix(_prepare_input(spark, docs), SOURCE_MIX).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return (doc_id, ids, n_tokens)."""
    encoded = sentence_pieces.encode(
        _prepare_input(spark, docs),
        PieceModel.load(corpus.get_tokenizer_path(PIECE_MODEL)),
    )
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared scratch directory.

    After each stage, its intermediate tables and the previous output are deleted, so only the final output remains.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize_table(stage(spark, docs, sf_dir), output_dir)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = output_dir
    return docs


def _prepare_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the stage input columns, and apply the `build_session` Arrow batch size if the session sets none."""
    apply_tuning_default(spark, ARROW_BATCH_BYTES)
    return docs.select(*COLUMNS)
