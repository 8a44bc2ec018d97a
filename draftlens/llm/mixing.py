"""Mix sources to target weights by sampling whole documents, solving each source's budget as a subset-sum problem."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from draftlens.llm import corpus
from draftlens.operators.skew import skew_aware_join, broadcast_if_small
from draftlens.sources.storage import materialize_table

# Minimum budget reserved for the knapsack solver, so that it has many combinations that hit the target exactly.
_MIN_RESERVE = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of `budget` times the corpus size, using each document at most `max_epochs` times.

    `weights` is either a mapping from source name to weight, where unlisted sources get zero, or a sequence assigned
    cyclically to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs, self.seed) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        """Return the weight of a source, where `source_index` is its zero-based position in sort order."""
        if not isinstance(self.weights, Mapping):
            return lit([float(weight) for weight in self.weights])[
                source_index % len(self.weights)
            ]
        weight_exprs = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*weight_exprs, lit(0.0))


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, copies, source) per document, with `taken` = size * copies.

    `size` is the document length and defaults to the word count. Each source is repeated for as many full epochs as
    fit in its target. For the remainder, `fit_budget` sets a quota per length, which is filled by the documents with
    the lowest seeded hash, so the result does not depend on partitioning.

    Documents with a null or zero size are never sampled, and null is treated as a separate source. Extra columns are
    ignored, and ids are handled as in `deduplicate_by_id`. Empty input produces empty output. Documents are never
    split, so a very long one can cause its source to miss the exact target.
    """
    size = regexp_count("text", lit(corpus.WORD_PATTERN)) if size is None else size
    size = greatest(size.cast("bigint"), lit(0)).alias("size")
    doc_sizes = materialize_table(
        corpus.deduplicate_by_id(docs, "doc_id").select("doc_id", "source", size)
    )
    histogram = materialize_table(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    sources = broadcast_if_small(
        materialize_table(
            _compute_targets(histogram, config).withColumnRenamed("source", "name")
        )
    )
    join_condition = expr("source <=> name")

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        return _compute_quotas(group, config.seed)

    by_source = (
        histogram.join(sources, join_condition)
        .select("place", "size", "documents", "rest")
        .groupBy("place")
    )
    quotas = materialize_table(
        by_source.applyInArrow(
            compute_source_quotas,
            "place int, size bigint, documents bigint, quota bigint",
        )
    )
    ranked = _assign_row_numbers(
        skew_aware_join(
            doc_sizes.join(sources, join_condition), quotas, ["place", "size"]
        ),
        config.seed,
    )
    plan = ranked.withColumn(
        "copies", expr("if(size = 0, 0, epochs + int(number <= quota))")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix(docs: DataFrame, config: MixConfig, size: Column | None = None) -> DataFrame:
    """Replicate each row of `docs` according to `plan_mix`, preserving all columns. `mix_copy` numbers copies from 1."""
    docs = corpus.deduplicate_by_id(docs.drop(corpus.MIX_COPY_COLUMN), "doc_id")
    plan = materialize_table(
        plan_mix(docs, config, size).filter("copies > 0").select("doc_id", "copies")
    )
    sampled = docs.select("doc_id", struct("*").alias("doc")).join(
        broadcast_if_small(plan), "doc_id"
    )
    return sampled.select(
        "doc.*", explode(sequence(lit(1), "copies")).alias(corpus.MIX_COPY_COLUMN)
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the number of documents to sample per length so that their total length is closest to `budget`.

    `lengths` must be in ascending order, and `counts` gives the number of documents available for each.

    Most of a large budget is allocated by sampling the same fraction of every length, which avoids length bias. The
    remainder is at most a few times the maximum length, regardless of source size, and is filled by `bounded_knapsack`.
    """
    reserve = max(_MIN_RESERVE, 2 * lengths[-1])
    fraction = max(budget - reserve, 0) / max(lengths @ counts, 1)
    base_quotas = np.diff(
        np.floor(np.cumsum(counts) * fraction + rng.random()), prepend=0
    ).astype(np.int64)
    return base_quotas + bounded_knapsack(
        lengths, counts - base_quotas, int(budget - lengths @ base_quotas), rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, bounded by `counts`, whose total length is closest to `budget`.

    Ties go to the lower total. Binary decomposition splits each count into items of 1, 2, 4, ... documents. Reachable
    sums are tracked in an integer bitset, and the first item to reach each sum is recorded for backtracking.
    """
    limit, items = 2 * budget, []
    for length_index in np.flatnonzero(lengths):
        remaining = min(counts[length_index], limit // lengths[length_index])
        item_size = 1
        while remaining > 0:
            items.append((length_index, min(item_size, remaining)))
            remaining = remaining - item_size
            item_size = 2 * item_size
    reachable = 1
    limit_mask = (2 << limit) - 1
    reached_by = np.full(limit + 1, -1)
    for item_index in rng.permutation(len(items)):
        if reachable >> budget & 1:
            break
        length_index, n_docs = items[item_index]
        if (
            new_sums := reachable << int(n_docs * lengths[length_index])
            & limit_mask
            & ~reachable
        ):
            reached_by[_find_set_bits(new_sums)] = item_index
            reachable |= new_sums
    totals = np.append(0, np.flatnonzero(reached_by >= 0))
    total = totals[np.argmin(np.abs(totals - budget))]
    selected_counts = np.zeros(len(counts), np.int64)
    while total:
        length_index, n_docs = items[reached_by[total]]
        selected_counts[length_index] += n_docs
        total -= n_docs * lengths[length_index]
    return selected_counts


def _find_set_bits(bitset: int) -> np.ndarray:
    words = np.frombuffer(
        bitset.to_bytes(8 * (bitset.bit_length() // 64 + 1), "little"), "<u8"
    )
    word_indices = np.flatnonzero(words)
    bit_indices = np.flatnonzero(
        np.unpackbits(words[word_indices].view(np.uint8), bitorder="little")
    )
    return 64 * word_indices[bit_indices // 64] + bit_indices % 64


def _compute_targets(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its target size, computed by weighted water-filling.

    Each target is capped, and the excess is redistributed by weight until no source exceeds its cap. Sources saturate
    in order of their cap-to-weight ratio. Assuming that the first k are saturated and distributing the remaining budget
    never overestimates the fill level, and the correct k gives the exact level, so it is the maximum over all k.
    """
    sources = histogram.groupBy("source").agg(
        expr("sum(size * documents) AS source_size")
    )
    sources = sources.withColumn(
        "place", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weight = config.weight(col("source"), col("place"))
    cap = col("source_size") * float(config.max_epochs)
    running_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = config.budget * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    with_level = sources.withColumn(
        "level", when(weight > 0, remaining_budget / remaining_weight).otherwise(0.0)
    )
    with_target = with_level.withColumn(
        "target", least(cap, weight * F.max("level").over(full_window))
    )
    with_epochs = with_target.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    return with_epochs.withColumn(
        "rest", expr("greatest(bigint(round(target - epochs * source_size)), 0)")
    ).drop("level")


def _compute_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute the sampling quota for each document length in one source.

    The input has one row per distinct length, so at most sqrt(2 * source_size) rows.
    """
    histogram = histogram.sort_by("size")
    rng = np.random.default_rng([seed, histogram["place"][0].as_py()])
    quotas = fit_budget(
        histogram["size"].to_numpy(),
        histogram["documents"].to_numpy(),
        histogram["rest"][0].as_py(),
        rng,
    )
    return histogram.drop_columns("rest").append_column("quota", pa.array(quotas))


def _assign_row_numbers(docs: DataFrame, seed: int) -> DataFrame:
    """Assign row numbers within each (source, length) group in a seeded pseudorandom order.

    To limit skew, a group of n documents is split into sqrt(n) buckets of about sqrt(n) rows each.
    """
    seeded_hash = xxhash64(lit(seed), "doc_id")
    group_keys = ["place", "size"]
    bucketed = materialize_table(
        docs.withColumn("slice", pmod(seeded_hash, floor(sqrt("documents"))))
    )
    bucket_sizes = bucketed.groupBy(*group_keys, "slice").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_keys).orderBy("slice")
    ) - col("count")
    bucket_row_number = row_number().over(
        Window.partitionBy(*group_keys, "slice").orderBy(seeded_hash, "doc_id")
    )
    with_offset = bucketed.join(
        bucket_sizes.withColumn("ahead", bucket_offset), [*group_keys, "slice"]
    )
    return with_offset.withColumn("number", col("ahead") + bucket_row_number)
