"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine, and very little of it would contain duplicates. The
corpus is therefore indexed in small, independent buckets:

1. Each window of the minimum length has an *anchor*: its minimizer, the substring with the smallest hash. Equal windows
   have equal anchors, so a window with a unique anchor can't be a duplicate.
2. Each anchor is assigned a bucket (the `home` column) based on the text block where it first occurs. All anchors of a
   duplicated passage share a bucket, so it is shuffled as one excerpt and co-located with its other occurrences.
3. Each bucket builds a suffix array of its excerpts, in which equal windows are adjacent and share a long prefix.

A skewed bucket with too many distinct excerpts, such as that of a licence text, goes through these steps a second time
with the whole window as the anchor.

Only candidate documents (`suspects`), those with a repeated anchor, are ever shuffled. They are bucketed by id once,
and the ranges to extract or remove are shuffled to them.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from draftlens.llm import corpus, suffix_sort
from draftlens.llm.batches import (
    Batches,
    chunks,
    coalesce_batches,
    groups,
    lengths_to_offsets,
    releases_memory,
    run_starts,
)
from draftlens.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    prefilter_by_keys,
    get_prefilter_rejects,
    sparse_left_join,
)
from draftlens.session import shuffle_partitions
from draftlens.sources import bucketed
from draftlens.sources.storage import scratch_folder, scratch_scope, materialize_table

BUCKET_BYTES = 2 << 20

_TASK_BYTES = 16 << 20
# Buckets are sorted, and text is hashed, in batches that roughly fill the CPU cache.
_SORT_BATCH_BYTES = 64 << 10
_HASH_BATCH_WINDOWS = 128 << 10
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PART_KEYS = ("doc_id", "offset")
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_duplicates(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return every document with its sorted duplicate (start, end) ranges as `spans` and the remaining bytes as `kept`.

    See `find_duplicate_spans` for what counts as a duplicate. `kept` is binary because a span may end mid-character.
    It is empty for a null or empty text, and a text shorter than `min_bytes` is kept whole. Other columns pass through
    unless they are named `spans` or `kept`. Ids are handled as in `deduplicate_by_id`, and empty input gives empty
    output. Very long texts are searched in full, in excerpts of a few KB.
    """
    result = _spans_by_document(
        corpus.deduplicate_by_id(docs, "doc_id").drop("spans", "kept"),
        min_bytes,
        bucket_bytes,
    )
    joined = sparse_left_join(result.suspects, result.spans, "doc_id")
    all_docs = joined.unionByName(result.others, allowMissingColumns=True)
    with_spans = all_docs.select("doc.*", coalesce("spans", array()).alias("spans"))
    return with_spans.withColumn(
        "kept", corpus.let(corpus.text_or_empty().cast("binary"), _remove_spans)
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the maximal UTF-8 byte ranges (doc_id, start, end) covered by repeated substrings of `min_bytes`.

    Every occurrence counts, including the first, whether in different documents or overlapping within one. Matches
    never cross document boundaries. A task needs about 50 times `bucket_bytes` of memory; the setting does not affect
    the result.
    """
    result = _spans_by_document(
        corpus.deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"),
        min_bytes,
        bucket_bytes,
    )
    return result.spans.select("doc_id", inline("spans"))


@dataclass(frozen=True)
class _Routing:
    """Sizes in bytes of a window, its anchor, and the text block (`neighbourhood`) that defines a bucket."""

    window: int
    anchor: int
    neighbourhood: int


@dataclass(frozen=True)
class _SearchResult:
    """All (doc_id, doc) rows, split into materialized candidates (`suspects`) and `others`, plus the candidates' `spans`."""

    suspects: DataFrame
    others: DataFrame
    spans: DataFrame


def _spans_by_document(
    docs: DataFrame, window: int, bucket_bytes: int
) -> _SearchResult:
    if window < 1:
        raise ValueError("A duplicate has at least one byte.")
    output_dir = scratch_folder(docs.sparkSession, "spans")
    other_columns = (f"`{name}`" for name in docs.drop("doc_id").columns)
    keyed = docs.select(
        expr("bigint(doc_id) AS doc_id"), struct("doc_id", *other_columns).alias("doc")
    )
    part_exprs = ("doc_id", "0L AS offset", "binary(coalesce(doc.text, '')) AS data")
    with scratch_scope():
        routes = _compute_routes(
            keyed.selectExpr(*part_exprs),
            _Routing(window, anchor=window // 3 + 1, neighbourhood=4096),
        )
        ids = materialize_table(
            routes.groupBy("doc_id").agg(F.max("end").alias("end")), output_dir / "ids"
        )
        count, min_total_bytes = ids.agg(
            F.count("*"), F.sum(col("end") + window - 1)
        ).first()
        num_buckets = _choose_partition_count(docs.sparkSession, min_total_bytes or 0)
        candidates = bucketed.store(
            prefilter_by_keys(keyed, ids, "doc_id", count),
            output_dir / "suspects",
            "doc_id",
            num_buckets,
        )
        spans = _merge_ranges(
            _find_repeated_spans(
                candidates.selectExpr(*part_exprs), routes, window, bucket_bytes
            ),
            "doc_id",
        ).groupBy("doc_id")
        doc_spans = spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        return _SearchResult(
            candidates,
            get_prefilter_rejects(keyed, ids, "doc_id", count),
            materialize_table(doc_spans, output_dir / "spans"),
        )


def _find_repeated_spans(
    parts: DataFrame, routes: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (doc_id, start, end) of the repeated windows in `routes`."""
    excerpts, known_duplicates = _locate_excerpts(parts, routes, window)
    bucket_sizes = excerpts.groupBy("home").agg(F.sum("size").alias("load"))
    oversized = materialize_table(bucket_sizes.filter(col("load") > bucket_bytes))
    total_bytes = excerpts.agg(F.sum("size")).first()[0] or 0
    num_oversized = oversized.count()
    skewed_buckets = broadcast_if_small(oversized, num_oversized)
    span_dfs = [
        known_duplicates,
        _search_excerpts(
            _excerpts_to_parts(
                parts, excerpts.join(skewed_buckets, "home", "left_anti")
            ),
            window,
            total_bytes,
        ),
    ]
    if num_oversized:
        parts = materialize_table(
            _excerpts_to_parts(
                parts, excerpts.join(skewed_buckets, "home", "left_semi")
            )
        )
        routes = _compute_routes(
            parts, _Routing(window, anchor=window, neighbourhood=48)
        )
        parts = prefilter_by_keys(parts, routes, "doc_id")
        excerpts, known_duplicates = _locate_excerpts(parts, routes, window)
        span_dfs += [
            known_duplicates,
            _search_excerpts(_excerpts_to_parts(parts, excerpts), window, total_bytes),
        ]
    return reduce(DataFrame.union, span_dfs)


def _locate_excerpts(
    parts: DataFrame, routes: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts to shuffle, materialized as (doc_id, offset, start, size, home), and known duplicate spans.

    Two copies of an excerpt per bucket are enough to detect all its duplicates. Additional copies are identified by
    digest and returned directly as spans, without being shuffled.
    """
    all_excerpts = routes.withColumn("size", col("end") - col("start") + window - 1)
    digests = (
        _extract_excerpts(parts, all_excerpts)
        .withColumn("digest", unhex(sha2("data", 256)))
        .drop("data")
    )
    copy_number = row_number().over(
        Window.partitionBy("home", "digest").orderBy("doc_id", "start")
    )
    to_shuffle = materialize_table(
        digests.withColumn("copy", copy_number)
        .filter("copy <= 2")
        .drop("copy", "digest")
    )
    known_duplicates = all_excerpts.join(
        to_shuffle.select("doc_id", "start"), ["doc_id", "start"], "left_anti"
    )
    return to_shuffle, known_duplicates.selectExpr(
        "doc_id", "start", "start + size AS end"
    )


def _extract_excerpts(parts: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Add `data` to `excerpts` (doc_id, offset, start, size, home), sliced from `parts` (doc_id, offset, data)."""
    excerpts_by_part = excerpts.groupBy(*_PART_KEYS).agg(
        collect_list(struct("start", "size", "home")).alias("wanted")
    )

    def slice_excerpts(data: Column) -> Column:
        def with_data(route: Column) -> Column:
            return route.withField(
                "data",
                substring(data, route["start"] - col("offset") + 1, route["size"]),
            )

        return transform("wanted", with_data)

    joined = parts.select(*_PART_KEYS, "data").join(excerpts_by_part, list(_PART_KEYS))
    return joined.select(*_PART_KEYS, inline(corpus.let(col("data"), slice_excerpts)))


def _excerpts_to_parts(parts: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Extract `excerpts` from `parts` as standalone parts, each with its bucket key `home`."""
    return _extract_excerpts(parts, excerpts).selectExpr(
        "home", "doc_id", "start AS offset", "data"
    )


def _compute_routes(parts: DataFrame, routing: _Routing) -> DataFrame:
    """Materialize disjoint ranges of window starts with repeated anchors, as (doc_id, offset, home, start, end)."""
    schema = "doc_id bigint, offset bigint, start bigint, end bigint, anchor bigint, occurrences int"
    anchor_ranges = materialize_table(
        parts.select(*_PART_KEYS, "data").mapInArrow(
            partial(_find_anchor_ranges, routing), schema
        )
    )
    anchors = anchor_ranges.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    bucket_key = xxhash64("doc_id", floor(col("start") / routing.neighbourhood)).alias(
        "home"
    )
    routed = skew_aware_join(
        anchor_ranges,
        anchors.filter("occurrences > 1").select("anchor", bucket_key),
        ["anchor"],
    )
    # Split long ranges to bound the number of distinct excerpts, even for periodic text.
    max_length = 2 * routing.neighbourhood
    ranges = _merge_ranges(routed, *_PART_KEYS, "home")
    split_ranges = ranges.withColumn(
        "start", explode(sequence("start", col("end") - 1, lit(max_length)))
    )
    return materialize_table(
        split_ranges.withColumn("end", least("end", col("start") + max_length))
    )


def _search_excerpts(excerpts: DataFrame, window: int, total_bytes: int) -> DataFrame:
    num_partitions = _choose_partition_count(excerpts.sparkSession, total_bytes)
    by_bucket = (
        excerpts.select("home", *_PART_KEYS, "data")
        .repartition(num_partitions, "home")
        .sortWithinPartitions("home")
    )
    return by_bucket.mapInArrow(partial(_search_buckets, window), _SPAN_SCHEMA)


def _choose_partition_count(spark: SparkSession, total_bytes: int) -> int:
    return max(shuffle_partitions(spark), total_bytes // _TASK_BYTES)


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping (start, end) ranges within each group of `keys`."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = ranges.withColumn("gap", col("start") > prev_max_end).withColumn(
        "gaps", count_if("gap").over(window_spec)
    )
    return (
        numbered.groupBy(*keys, "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps")
    )


def _remove_spans(data: Column) -> Column:
    starts = array_prepend("spans.end", lit(0).cast("bigint"))
    ends = array_append("spans.start", F.length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


@releases_memory
def _find_anchor_ranges(routing: _Routing, batches: Batches) -> Batches:
    """Yield ranges of window starts that share an anchor. An anchor that recurs nearby counts as two occurrences."""
    powers, inverse_powers = (
        np.cumprod(np.full(_HASH_BATCH_WINDOWS + routing.window, base, np.uint64))
        for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
    )
    for parts in chunks(batches, "data"):
        text, offsets = _concat_with_offsets(parts)
        last_starts = offsets[1:] - routing.window
        for block_start in range(
            0, len(text) - routing.window + 1, _HASH_BATCH_WINDOWS
        ):
            block = text[
                block_start : block_start + _HASH_BATCH_WINDOWS + routing.window - 1
            ]
            hashes = _substring_hashes(block, routing.anchor, powers, inverse_powers)
            anchors = _sliding_minima(hashes, routing.window - routing.anchor + 1)
            boundaries = np.concatenate(
                (block_start + run_starts(anchors), offsets, last_starts + 1)
            )
            boundaries = np.unique(
                boundaries.clip(block_start, block_start + len(anchors))
            )
            rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            in_bounds = boundaries[:-1] <= last_starts[rows]
            starts = boundaries[:-1][in_bounds]
            ends = boundaries[1:][in_bounds]
            rows = rows[in_bounds]
            range_anchors = anchors[starts - block_start]
            sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
            occurrences = np.minimum(
                np.searchsorted(sorted_hashes, range_anchors, side="right")
                - np.searchsorted(sorted_hashes, range_anchors),
                2,
            )
            part_keys = parts.select(_PART_KEYS).take(rows)
            shift = part_keys["offset"].to_numpy() - offsets[rows]
            columns = [
                *part_keys.columns,
                starts + shift,
                ends + shift,
                range_anchors,
                occurrences.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, names=[*_PART_KEYS, "start", "end", "anchor", "occurrences"]
            )


def _substring_hashes(
    text: np.ndarray, length: int, powers: np.ndarray, inverse_powers: np.ndarray
) -> np.ndarray:
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text * powers[: len(text)], out=prefix_sums[1:])
    hashes = prefix_sums[length:] - prefix_sums[:-length]
    hashes *= inverse_powers[: len(hashes)]
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@releases_memory
def _search_buckets(window: int, batches: Batches) -> Batches:
    buckets = (pa.concat_batches(list(bucket)) for bucket in groups(batches, "home"))
    return coalesce_batches(
        _find_repeated_windows(excerpts, window)
        for excerpts in coalesce_batches(buckets, _SORT_BATCH_BYTES)
    )


def _find_repeated_windows(excerpts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of repeated windows in `excerpts`, ignoring windows that cross an excerpt boundary."""
    text, offsets = _concat_with_offsets(excerpts)
    suffix_array = suffix_sort.build_suffix_array(text, window)
    group_ids = np.cumsum(
        suffix_sort.build_lcp_array(text, suffix_array, window) < window
    )
    in_bounds = (
        suffix_array + window <= np.repeat(offsets[1:], np.diff(offsets))[suffix_array]
    )
    occurrences = np.bincount(group_ids[in_bounds], minlength=len(text) + 1)
    starts = np.sort(suffix_array[in_bounds & (occurrences[group_ids] > 1)])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    run_offsets = run_starts(starts - np.arange(len(starts)), rows)
    span_starts = (starts - offsets[rows] + excerpts["offset"].to_numpy()[rows])[
        run_offsets
    ]
    span_ends = span_starts + np.diff(run_offsets, append=len(starts)) + window - 1
    return pa.record_batch(
        {
            "doc_id": excerpts["doc_id"].take(rows[run_offsets]),
            "start": span_starts,
            "end": span_ends,
        }
    )


def _concat_with_offsets(parts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all parts, and each part's start offset followed by the total length."""
    joined = b"".join(parts["data"].to_pylist())
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(parts["data"]).to_numpy()
    )
