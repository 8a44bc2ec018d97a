"""Skew-aware joins for tables dominated by a hot key, such as the id shared by all hidden accounts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Keys with more rows than this are salted across several tasks.
HOT_ROWS = 50_000
# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = 500_000

# Any key outside the top 512 holds less than 0.2% of the rows, so it is left to adaptive query execution.
_MAX_HOT_KEYS = 512
_MAX_SALTS = 4_096
_SALTS_PER_HOT_ROWS = 8
_SAMPLED_ROWS_PER_HOT_KEY = 200
# A Bloom filter with this many 64-bit words has a false positive rate under 3% for up to 30 million keys.
_MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of a join key, and the number of salt buckets for each."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def find(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys of `rows` from a sample. A missed key stays skewed but never affects correctness.

        This scans `rows`, so pass a materialized DataFrame and reuse the result for joins on any subset of it.
        """
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS)
        sampled_keys = rows.select(xxhash64(*columns).alias("key")).sample(
            fraction, seed=1
        )
        estimated_counts = sampled_keys.groupBy("key").agg(
            (count("*") / fraction).alias("rows")
        )
        hot_keys = (
            estimated_counts.filter(col("rows") > HOT_ROWS)
            .orderBy(desc("rows"))
            .take(_MAX_HOT_KEYS)
        )
        if not hot_keys:
            return cls(tuple(columns))
        num_salts = min(
            _MAX_SALTS, math.ceil(_SALTS_PER_HOT_ROWS * hot_keys[0]["rows"] / HOT_ROWS)
        )
        return cls(tuple(columns), tuple(row["key"] for row in hot_keys), num_salts)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to `lookup` on the join key; `how` is inner, left, left_semi or left_anti.

        Only hot keys are salted, so only their lookup rows are replicated. The salt is deterministic to keep task
        retries consistent. It hashes the row together with its partition id, which helps spread duplicate rows.
        """
        if not self.hashes:
            return rows.join(lookup, list(self.columns), how)
        num_salts = when(
            xxhash64(*self.columns).isin(*self.hashes), self.salts
        ).otherwise(1)
        salted = rows.withColumn(
            "_salt", pmod(F.hash(*rows.columns, spark_partition_id()), num_salts)
        )
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [*self.columns, "_salt"], how).drop(
            "_salt"
        )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join materialized `rows` to `lookup`, detecting and salting any hot keys."""
    return HotKeys.find(rows, columns).join(rows, lookup, how)


def is_broadcastable(lookup: DataFrame, row_count: int | None = None) -> bool:
    """Check whether a narrow table can be broadcast. Without `row_count` this runs a count, so materialize it first."""
    return (lookup.count() if row_count is None else row_count) <= BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table `is_broadcastable`; larger tables fall back to a shuffle join."""
    return broadcast(lookup) if is_broadcastable(lookup, row_count) else lookup


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key_column: str, key_count: int | None = None
) -> DataFrame:
    """Filter `rows` to those whose `key_column` is in `keys`, without shuffling them. May keep false positives.

    Use this before an exact join to avoid shuffling wide rows that it would drop. Key sets too large to broadcast are
    sent as a Bloom filter of bounded size. Without `key_count` this counts `keys`, so materialize it first.
    """
    return _apply_key_filter(
        rows,
        keys,
        key_column,
        keys.count() if key_count is None else key_count,
        "left_semi",
    )


def get_prefilter_rejects(
    rows: DataFrame, keys: DataFrame, key_column: str, key_count: int
) -> DataFrame:
    """Return exactly the `rows` that `prefilter_by_keys` drops, also without shuffling them."""
    return _apply_key_filter(rows, keys, key_column, key_count, "left_anti")


def sparse_left_join(rows: DataFrame, lookup: DataFrame, key_column: str) -> DataFrame:
    """Left-join wide `rows` to a materialized `lookup` that few of them match.

    This scans `rows` twice, but shuffles only those that pass the prefilter.
    """
    key_count = lookup.count()
    joined = prefilter_by_keys(rows, lookup, key_column, key_count).join(
        lookup, key_column, "left"
    )
    return joined.unionByName(
        _apply_key_filter(rows, lookup, key_column, key_count, "left_anti"),
        allowMissingColumns=True,
    )


def _apply_key_filter(
    rows: DataFrame, keys: DataFrame, key_column: str, key_count: int, how: str
) -> DataFrame:
    if is_broadcastable(keys, key_count):
        return rows.join(broadcast(keys.select(key_column)), key_column, how)
    word_index = pmod(
        xxhash64(key_column),
        lit(min(key_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)),
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, `{key_column}`) & 63)"
            for seed in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
