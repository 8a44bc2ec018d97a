"""Corpus table schemas, and the word tokenisation and id deduplication rules shared by all operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from draftlens.llm.batches import CHUNK_BYTES
from draftlens.sources.storage import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Distinguishes repeated copies of a document in a data mix, since they share the same id.
MIX_COPY_COLUMN = "mix_copy"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of `<data_dir>/<name>.parquet`, preserving the stored numeric types.

    A table stored as one small file is repartitioned across all cores so it isn't processed by a single task.
    """
    location = Location(spark, data_dir) / f"{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(location.path).select(
        *(field.split()[0] for field in SCHEMAS[name].split(", "))
    )
    return (
        df.repartition(parallelism)
        if 0 < (location.file_size() or 0) < parallelism * CHUNK_BYTES
        else df
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def words(column: str = "text") -> Column:
    """Split a text column into words. Null text produces an empty array."""
    return regexp_extract_all(text_or_empty(column), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def deduplicate_by_id(df: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    """Return one row per id, or per id and `extra_keys`, for operators that compare rows.

    Rows with a null id are dropped because results cannot reference them. Rows that share an id are treated as
    versions of one record, and the maximum by column-wise comparison is kept. The duplicate check reads only the keys.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.groupBy(key, *extra_keys).count().filter("count > 1").count() == 0:
        return valid_df
    sort_key = struct(
        *(
            f"`{name}`"
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )
    return (
        valid_df.groupBy(key, *extra_keys)
        .agg(max_by(struct("*"), sort_key).alias("greatest"))
        .select("greatest.*")
    )


def total_bytes(df: DataFrame, column: str = "text") -> int:
    """Return the total size in bytes of a string or binary column. Operators use it to choose their bucket count."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0
