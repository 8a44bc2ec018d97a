"""Exact substring deduplication using super-k-mer partitioning.

A window is k consecutive words, and its minimiser is the smallest hash among its word trigrams. Identical windows have
the same minimiser, and adjacent windows usually do too. Each run of windows with the same minimiser is shuffled to that
minimiser's bucket as a single string, a super-k-mer, which moves about three times the input size instead of k times.
Each bucket then sorts its windows to find all duplicates (Deorowicz et al., "KMC 2", 2015).
"""

import re
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    struct,
)

from draftlens.llm import corpus, parcels
from draftlens.llm.batches import (
    Batches,
    HashedWords,
    Words,
    chunks,
    groups,
    lists,
    lengths_to_offsets,
    concatenate_ranges,
    release_memory,
    releases_memory,
    run_starts,
)
from draftlens.operators.skew import sparse_left_join
from draftlens.session import shuffle_partitions
from draftlens.sources.storage import materialize_table

BUCKET_BYTES = 3 << 20

_PHRASE_WORDS = 3
_SLOTS_PER_BUCKET = 16
_BYTES_PER_WORD = 6
_EXPANSION_FACTOR = 3

# A run of consecutive windows. Null text marks a run already known to duplicate earlier windows.
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "text": pa.string(),
    }
)
_WORD_AND_SPACE = re.compile(f"{corpus.WORD_PATTERN}{corpus.WHITESPACE_PATTERN}*")


def remove_repeats(
    docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`, adding `n_words` (the original word count) and `n_removed`.

    Text with nothing to remove, such as null, empty or short text, is returned unchanged. Otherwise each remaining word
    but the last keeps its trailing whitespace. Extra columns pass through unless they collide with the two new ones.
    Ids are handled as in `deduplicate_by_id`, and empty input produces an empty result. Each text, however long, has
    its spans removed by a single task.
    """
    docs = corpus.deduplicate_by_id(docs, "doc_id")
    spans = _find_spans(docs, window, bucket_bytes)
    spans_by_doc = materialize_table(
        spans.groupBy("doc_id").agg(collect_list(array("start", "end")).alias("spans"))
    )
    joined = sparse_left_join(
        docs.select("doc_id", struct("*").alias("doc")), spans_by_doc, "doc_id"
    )
    deduplicated = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )("doc.text", "spans")
    column_names = [
        name for name in docs.columns if name.lower() not in ("n_words", "n_removed")
    ]
    columns = [
        col("cut" if name == "text" else "doc")[name].alias(name)
        for name in column_names
    ]
    # Wrap the UDF in a generator (explode) so a downstream filter on its counts doesn't evaluate it twice.
    return joined.select("doc", explode(array(deduplicated)).alias("cut")).select(
        *columns, "cut.n_words", "cut.n_removed"
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return (doc_id, start, end) word ranges, possibly overlapping, covering windows that duplicate an earlier one.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. `bucket_bytes` is the
    amount of input text per bucket; it controls memory usage per task and does not affect the result.
    """
    return materialize_table(
        _find_spans(
            corpus.deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"),
            window,
            bucket_bytes,
        )
    )


@dataclass(frozen=True)
class _Routing:
    """Maps minimisers to slots and slots to buckets. Windows in a skewed slot are partitioned by their own hash."""

    window: int
    route: parcels.Route
    crowded_slots: tuple[int, ...] = ()

    def slots(self, minimisers: np.ndarray) -> np.ndarray:
        return minimisers % (self.route.buckets * _SLOTS_PER_BUCKET)

    def keys(self, windows: "_Windows") -> np.ndarray:
        minimisers = windows.minimisers()
        return np.where(
            np.isin(self.slots(minimisers), self.crowded_slots),
            windows.hashes(),
            minimisers,
        )


def _find_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_buckets = parcels.bucket_count(
        corpus.total_bytes(texts), bucket_bytes, num_partitions
    )
    routing = _Routing(window, parcels.Route(num_buckets))

    # Detect skew: a common n-gram can be the minimiser of arbitrarily many distinct windows.
    slot_loads = texts.mapInArrow(
        partial(_compute_slot_loads, routing), "slot bigint, windows bigint"
    )
    skewed_slots = slot_loads.groupBy("slot").agg(F.sum("windows").alias("windows"))
    skewed_slots = skewed_slots.filter(
        col("windows") * _BYTES_PER_WORD > bucket_bytes / 2
    )
    routing = replace(
        routing, crowded_slots=tuple(row.slot for row in skewed_slots.collect())
    )

    shuffled = routing.route.deliver(
        texts.mapInArrow(partial(_deduplicate_and_route, routing), parcels.SCHEMA),
        _RUN_SCHEMA,
        num_partitions,
    )
    find_duplicates = partial(_deduplicate_buckets, window, bucket_bytes)
    duplicate_runs = shuffled.mapInArrow(
        find_duplicates, "doc_id bigint, start int, windows int"
    )
    return duplicate_runs.select(
        "doc_id", "start", (expr("start + windows") + window - 1).alias("end")
    )


class _Windows:
    """All sliding word windows in a batch. Rows are whole documents, or fragments if there is a `start` column."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        self.length = length
        self.words = HashedWords(rows["text"])
        row_offsets = self.words.offsets[:-1]
        window_counts = np.maximum(self.words.counts - length + 1, 0)
        fragment_starts = (
            rows["start"].to_numpy() if "start" in rows.column_names else 0
        )
        self.places = concatenate_ranges(row_offsets, window_counts)
        self.doc_ids = np.repeat(rows["doc_id"].to_numpy(), window_counts)
        self.starts = self.places - np.repeat(
            row_offsets - fragment_starts, window_counts
        )

    def hashes(self) -> np.ndarray:
        return self.words.span_hashes(self.places, self.length)

    def minimisers(self) -> np.ndarray:
        ngram_size = min(_PHRASE_WORDS, self.length)
        min_hashes = self.words.span_hashes(
            np.arange(max(len(self.words.codes) - ngram_size + 1, 0)), ngram_size
        )
        covered = 1
        ngrams_per_window = self.length - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes[self.places]

    def repeated(self) -> np.ndarray:
        """Return a mask of the windows that duplicate an earlier one in this batch.

        Hashes only group the candidates. Windows are compared word by word, so collisions cannot cause false matches.
        """
        hashes = self.hashes()
        is_duplicate = np.zeros(len(self.places), bool)
        candidates = np.argsort(hashes)
        group_sizes = np.diff(run_starts(hashes[candidates]), append=len(candidates))
        candidates = candidates[np.repeat(group_sizes > 1, group_sizes)]
        candidates = candidates[
            np.lexsort(
                (self.starts[candidates], self.doc_ids[candidates], hashes[candidates])
            )
        ]
        while len(candidates):
            group_starts = run_starts(hashes[candidates])
            positions = self.places[candidates]
            first_positions = np.repeat(
                positions[group_starts], np.diff(group_starts, append=len(candidates))
            )
            is_match = np.ones(len(candidates), bool)
            for offset in range(self.length):
                is_match &= (
                    self.words.codes[positions + offset]
                    == self.words.codes[first_positions + offset]
                )
            is_duplicate[candidates[is_match & (positions != first_positions)]] = True
            candidates = candidates[~is_match]
        return is_duplicate

    def runs(
        self, mask: np.ndarray, *keys: np.ndarray, with_text: bool
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Merge adjacent selected windows with equal `keys`, returning the runs and each run's first window index."""
        indices = np.flatnonzero(mask)
        # Within a run, a window's position differs by a constant from both its rank and its document offset.
        adjacency_keys = (
            self.places[indices] - np.arange(len(indices)),
            self.places[indices] - self.starts[indices],
        )
        run_offsets = run_starts(
            self.doc_ids[indices], *adjacency_keys, *(key[indices] for key in keys)
        )
        first_indices = indices[run_offsets]
        run_lengths = np.diff(run_offsets, append=len(indices))
        text = pa.nulls(len(first_indices), pa.string())
        if with_text:
            word_counts = run_lengths + self.length - 1
            words = self.words.strings.take(
                concatenate_ranges(self.places[first_indices], word_counts)
            ).cast(pa.string())
            text = pc.binary_join(lists(lengths_to_offsets(word_counts), words), " ")
        return (
            pa.record_batch(
                [
                    self.doc_ids[first_indices],
                    self.starts[first_indices],
                    run_lengths,
                    text,
                ],
                schema=_RUN_SCHEMA,
            ),
            first_indices,
        )


@releases_memory
def _compute_slot_loads(routing: _Routing, batches: Batches) -> Batches:
    counts = [
        pc.value_counts(routing.slots(_Windows(chunk, routing.window).minimisers()))
        for chunk in chunks(batches)
    ]
    if counts:
        counts_by_slot = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
            "values", use_threads=False
        )
        yield from counts_by_slot.aggregate([("counts", "sum")]).rename_columns(
            ["slot", "windows"]
        ).to_batches()


@releases_memory
def _deduplicate_and_route(routing: _Routing, batches: Batches) -> Batches:
    """Deduplicate map-side so a window's text is shuffled at most once per chunk, then route the runs to buckets."""
    for chunk in chunks(batches):
        windows = _Windows(chunk, routing.window)
        is_duplicate = windows.repeated()
        keys = routing.keys(windows)
        duplicate_runs, duplicate_starts = windows.runs(is_duplicate, with_text=False)
        super_kmers, super_kmer_starts = windows.runs(
            ~is_duplicate, keys, with_text=True
        )
        partition_keys = np.concatenate(
            (windows.doc_ids[duplicate_starts], keys[super_kmer_starts])
        )
        yield routing.route.pack(
            pa.concat_batches([duplicate_runs, super_kmers]),
            partition_keys % routing.route.buckets,
        )


@releases_memory
def _deduplicate_buckets(window: int, bucket_bytes: int, batches: Batches) -> Batches:
    for bucket_batches in groups(batches, "bucket"):
        for duplicate_runs in _deduplicate_bucket(
            parcels.unpack(bucket_batches, _RUN_SCHEMA),
            window,
            2 * _EXPANSION_FACTOR * bucket_bytes,
        ):
            yield duplicate_runs.drop_columns("text")


def _deduplicate_bucket(batches: Batches, window: int, limit: int) -> Batches:
    """Yield one bucket's duplicate runs, compacting the buffer to first occurrences after every `limit` input bytes."""
    buffer, bytes_received = [], 0
    for batch in batches:
        if bytes_received > limit:
            duplicate_runs, unique_runs = _deduplicate_windows(
                buffer, window, carry=True
            )
            yield duplicate_runs
            buffer = [unique_runs]
            bytes_received = 0
            limit = max(limit, unique_runs.nbytes)
        buffer.append(batch)
        bytes_received += batch.nbytes
    yield _deduplicate_windows(buffer, window, carry=False)[0]


def _deduplicate_windows(
    buffer: list[pa.RecordBatch], window: int, carry: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    rows = pa.concat_batches(buffer)
    windows = _Windows(rows, window)
    is_duplicate = windows.repeated()
    duplicate_runs = pa.concat_batches(
        [
            rows.filter(rows["text"].is_null()),
            windows.runs(is_duplicate, with_text=False)[0],
        ]
    )
    return duplicate_runs, windows.runs(~is_duplicate & carry, with_text=True)[0]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts = [
        Words(chunk["text"]).counts
        for chunk in chunks([pa.record_batch({"text": texts})])
    ]
    n_removed = np.zeros(len(texts), np.int64)
    deduplicated_texts = []
    for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
        words = _WORD_AND_SPACE.findall(texts[row].as_py())
        remaining_words, cursor = [], 0
        for start, end in [*sorted(spans[row].as_py()), (len(words), len(words))]:
            remaining_words += words[cursor:start]
            cursor = max(cursor, end)
        n_removed[row] = len(words) - len(remaining_words)
        deduplicated_texts.append("".join(remaining_words).rstrip(" \t\n\v\f\r"))
    texts = pc.replace_with_mask(
        texts, spans.is_valid(), pa.array(deduplicated_texts, texts.type)
    )
    n_words = pa.chunked_array(word_counts, pa.int64()).combine_chunks()
    release_memory()
    return pa.StructArray.from_arrays(
        [texts, n_words, pa.array(n_removed)], ["text", "n_words", "n_removed"]
    )
