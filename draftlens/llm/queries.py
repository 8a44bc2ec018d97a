"""Queries that run each operator on its full input table in a corpus directory and summarise the output."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from draftlens.llm import (
    centroids,
    chat,
    corpus,
    embedding_dedup,
    html_text,
    jaccard_join,
    mixing,
    periodic_runs,
    quality_rules,
    sentence_pieces,
    substring_dedup,
    suffix_dedup,
    token_files,
    warc,
)
from draftlens.llm.piece_model import PieceModel
from draftlens.session import ARROW_BATCH_BYTES, apply_tuning_default
from draftlens.sources.storage import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SOURCE_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a query's input table. If the session has no Arrow batch size set, apply the `build_session` default."""
    apply_tuning_default(spark, ARROW_BATCH_BYTES)
    return corpus.read_table(spark, data_dir, table_name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = scratch_folder(spark, "tokens").path
    docs = read_input(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, path, corpus.get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    tokens = token_files.read_tokens(spark, path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    similarity = jaccard_join.Similarity(shingle_words=3, percent=90)
    return jaccard_join.group_documents(
        read_input(spark, data_dir, "documents"), similarity
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base check and the rules calibrated for its language."""
    evaluated = quality_rules.evaluate_quality(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeats(
        read_input(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    digest = sha2(concat_ws(" ", corpus.words()), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix takes from each document, along with the target for its source."""
    return mixing.plan_mix(read_input(spark, data_dir, "documents"), SOURCE_MIX)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = html_text.extract_text(read_input(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and a digest of the decoded text."""
    model = PieceModel.load(corpus.get_tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode(
        read_input(spark, data_dir, "documents"), model, round_trip=True
    )
    decoded_digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"), decoded_digest
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least 0.93."""
    return embedding_dedup.link_vectors(
        read_input(spark, data_dir, "embeddings"), cosine=0.93
    )


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    path = scratch_folder(spark, "archives").path
    warc.write_archives(read_input(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        warc.page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and compute a digest of each as parsed back from its formatted text."""
    return chat.compute_conversation_digests(chat.format_conversations(turns))


def duplicate_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's counts and a digest of the remaining bytes."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(corpus.text_or_empty()).cast("bigint")
    return suffix_dedup.remove_duplicates(docs, min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text."""

    def length_desc_key(run: Column) -> Column:
        return struct((-run["length"]).alias("shortness"), run.alias("run"))

    longest_run = array_min(transform("runs", length_desc_key))["run"]
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = periodic_runs.collapse_runs(
        docs.select("doc_id", "text"), min_words=6, min_repeats=4
    )
    return collapsed.withColumn("longest", longest_run).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=16) and return each vector's cluster and squared distance, with inertias and a centroid digest."""
    config = centroids.KMeansConfig(
        clusters=16, iterations=3, dimensions=64, scale=64, seed=1
    )
    clustering = centroids.cluster_vectors(
        read_input(spark, data_dir, "embeddings"), config
    )
    # There is only one row per cluster, so the unpartitioned window and the broadcast are cheap.
    clusters = clustering.clusters().select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        sha2(array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = clustering.assignments.join(broadcast(clusters), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
