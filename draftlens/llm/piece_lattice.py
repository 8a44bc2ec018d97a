"""Encode words as SentencePiece ids using relational operators: explode, join, group by, and a Viterbi fold.

The fold visits a word's lattice edges by end position, shortest first, and keeps one backpointer (survivor) per
position: the last piece of the best segmentation up to that position. Backtracking from the end gives the ids.

For a unigram model, the survivor is the edge with the highest cumulative score. BPE scores are merge priorities, so
summing them would give different ids from those the model was trained with. Instead, an edge replaces the survivor
if BPE would merge it: its right part is that survivor, and no higher-priority merge has consumed its left part.

Lookback is bounded by the longest piece, so edges are grouped by word and fixed-size chunk, and the fold state is
carried from one chunk to the next. Nearly every word fits in a single chunk.
"""

from collections.abc import Callable
from functools import partial, reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    expr,
    get,
    getbit,
    greatest,
    inline,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from draftlens.llm.corpus import let
from draftlens.llm.piece_model import MAX_PIECE_LENGTH, PieceModel
from draftlens.session import shuffle_partitions
from draftlens.sources.storage import materialize_table

# Number of bytes of a word whose edges are held in memory at once. A run of dashes has about sixteen edges per byte.
WORD_CHUNK_BYTES = 32 << 10

_Fold = Callable[[Column, Column], Column]

_BLOCK_SIZE = 64
# An edge's `mark` packs its id and length into the low bits, and one-hot encodes its length in the high bits.
_NUM_LENGTHS = MAX_PIECE_LENGTH + 1
_LOW_BITS = 62 - MAX_PIECE_LENGTH
# Each task sorts dozens of edges per word, so use more partitions than the session's shuffle default.
_PARTITION_MULTIPLIER = 4


def segment_words(
    words: DataFrame, model: PieceModel, stretch_bytes: int = WORD_CHUNK_BYTES
) -> DataFrame:
    """Add the token `ids` of each `word` (UTF-8 bytes from a `WordSplitter`). Each distinct word is encoded once."""
    spark = words.sparkSession
    mark_expr = (
        f"shiftleft(1L, {_LOW_BITS} + length) + id * {_NUM_LENGTHS} + length AS mark"
    )
    # The vocabulary doesn't grow with the corpus, so it is safe to broadcast.
    pieces = broadcast(
        spark.createDataFrame(model.pieces).selectExpr(
            "piece", "length", "score", "tail", mark_expr
        )
    )
    max_piece_bytes = pc.max(pc.binary_length(model.pieces["piece"])).as_py()
    initial_state = (
        f"{1 << _LOW_BITS}L"
        if model.merges
        else "named_struct('score', 0D, 'mark', 0L)"
    )
    initial_cols = (
        "0 AS done",
        f"array({initial_state}) AS states",
        "array()::array<int> AS survivors",
    )
    pending = words.select("word").distinct().selectExpr("word", *initial_cols)
    chunk_result = let(
        let(col("edges"), _group_edges_by_end),
        partial(_process_next_chunk, model, stretch_bytes),
    )
    partitions = _PARTITION_MULTIPLIER * shuffle_partitions(spark)
    completed = []
    while partitions:
        lattices = _build_lattices(
            pending, pieces, max_piece_bytes, stretch_bytes, partitions
        )
        processed = materialize_table(
            lattices.select("word", inline(array(chunk_result)))
        )
        completed.append(processed.filter("ids IS NOT NULL").select("word", "ids"))
        pending = processed.filter("states IS NOT NULL").drop("ids")
        partitions = min(partitions, pending.count())
    encoded = reduce(DataFrame.union, completed)
    return words.join(encoded, "word", "left").withColumn(
        "ids", coalesce("ids", _unknown_word_ids(model))
    )


def _build_lattices(
    pending: DataFrame,
    pieces: DataFrame,
    max_piece_bytes: int,
    stretch_bytes: int,
    partitions: int,
) -> DataFrame:
    """Collect the `edges` ending in each word's next chunk or up to one piece before it. Drop words with no edges."""
    # Key edges by a 128-bit hash of the word; storing the word on every edge would take quadratic space.
    hash_cols = {"key": xxhash64("word"), "check": xxhash64(lit(1), "word")}
    words = pending.withColumns(
        hash_cols | {"first_end": expr(f"greatest(done - {max_piece_bytes}, 0) + 1")}
    )
    last_end = f"least(done + {stretch_bytes}, length(word))"
    ends = words.repartition(partitions, *hash_cols).withColumn(
        "end", expr(f"explode(sequence(first_end, {last_end}))")
    )
    spans = ends.withColumn(
        "start",
        expr(f"explode(sequence(end - 1, greatest(end - {max_piece_bytes}, 0), -1))"),
    )
    edges = spans.withColumn(
        "piece", expr("substring(word, start + 1, end - start)")
    ).join(pieces, "piece")
    payload_expr = f"if(length = 1 AND start < first_end, struct({', '.join(pending.columns)}), NULL) AS carried"
    by_word = edges.selectExpr(
        *hash_cols, payload_expr, "struct(end, length, mark, score, tail) AS edge"
    ).groupBy(*hash_cols)
    # Only a word's first edge holds the payload. Any aggregate other than a list would copy it for every later edge.
    lattices = by_word.agg(
        collect_list("carried")[0].alias("carried"), collect_list("edge").alias("edges")
    )
    return lattices.select("carried.*", sort_array("edges").alias("edges"))


def _group_edges_by_end(edges: Column) -> Column:
    """Group sorted edges by end position, splitting at the single-character edge that starts each group."""

    def split_groups(group_starts: Column) -> Column:
        def slice_group(start: Column, index: Column) -> Column:
            return F.slice(
                edges,
                start + 1,
                coalesce(get(group_starts, index + 1), size(edges)) - start,
            )

        return transform(group_starts, slice_group)

    return let(
        F.filter(
            sequence(lit(0), size(edges) - 1), lambda index: edges[index]["length"] == 1
        ),
        split_groups,
    )


def _process_next_chunk(
    model: PieceModel, stretch_bytes: int, ending: Column
) -> Column:
    """Fold a word's next chunk into (done, states, survivors, ids). `ending` holds its edges grouped by end position.

    A completed word has only its `ids`. A pending word has its most recent `states` and its `survivors` so far, each
    an id and a length packed into one integer.
    """
    chunk_end = col("done") + stretch_bytes
    all_positions = sequence(lit(0), size(ending) - 1)
    new_positions = F.filter(
        all_positions, lambda pos: ending[pos][0]["end"] > col("done")
    )
    positions = when(col("done") == 0, all_positions).otherwise(new_positions)

    def get_survivor(state: Column) -> Column:
        return (
            (state if model.merges else state["mark"])
            .bitwiseAND((1 << _LOW_BITS) - 1)
            .cast("int")
        )

    def build_result(states: Column) -> Column:
        new_survivors = transform(
            F.slice(states, size("states") + 1, size(states)), get_survivor
        )
        survivors = concat("survivors", new_survivors)
        has_more = F.length("word") > chunk_end
        last_states = F.slice(
            states,
            greatest(size(states) - MAX_PIECE_LENGTH + 1, lit(1)),
            MAX_PIECE_LENGTH,
        )
        return struct(
            chunk_end.alias("done"),
            when(has_more, last_states).alias("states"),
            when(has_more, survivors).alias("survivors"),
            when(~has_more, let(survivors, _backtrack_best_path)).alias("ids"),
        )

    return let(
        (_compute_bpe_states if model.merges else _compute_unigram_states)(
            ending, positions, col("states")
        ),
        build_result,
    )


def _backtrack_best_path(survivors: Column) -> Column:
    """Return the ids on the best path by following `survivors` from a word's last character back to its first."""

    def follow_backpointer(path: Column, pos: Column) -> Column:
        prev_pos = element_at(path, -1) - survivors[element_at(path, -1)] % _NUM_LENGTHS
        return when(pos == prev_pos, array_append(path, pos)).otherwise(path)

    last_pos = size(survivors) - 1
    path = _scan_with_lookback(
        sequence(last_pos, lit(0)), array(last_pos), follow_backpointer, visible=1
    )
    return transform(
        reverse(path), lambda pos: (survivors[pos] / _NUM_LENGTHS).cast("int")
    )


def _compute_unigram_states(ending: Column, places: Column, earlier: Column) -> Column:
    """Append one unigram state per position to `earlier`: the best cumulative score and its survivor's `mark`."""

    def append_state(states: Column, pos: Column) -> Column:
        def score_edge(edge: Column) -> Column:
            score = element_at(states, -edge["length"])["score"] + edge["score"]
            return struct(score.alias("score"), edge["mark"].alias("mark"))

        return array_append(states, array_max(transform(ending[pos], score_edge)))

    return _scan_with_lookback(places, earlier, append_state)


def _compute_bpe_states(ending: Column, places: Column, earlier: Column) -> Column:
    """Append one BPE state per position to `earlier`: its survivor's `mark` plus its prior survivors' length bits."""

    def append_state(states: Column, pos: Column) -> Column:
        def try_merge(state: Column, edge: Column) -> Column:
            left_state = element_at(states, -edge["tail"])
            left_length = edge["length"] - edge["tail"]

            def merges_left_part_later(other_edge: Column) -> Column:
                was_survivor = getbit(left_state, other_edge["length"] + _LOW_BITS) == 1
                return (
                    (other_edge["tail"] == left_length)
                    & (other_edge["score"] < edge["score"])
                    & was_survivor
                )

            left_available = _latest_survivor_has_length(
                left_state, left_length
            ) | exists(ending[pos - edge["tail"]], merges_left_part_later)
            merged = state.bitwiseAND(-1 << _LOW_BITS) + edge["mark"]
            return when(
                _latest_survivor_has_length(state, edge["tail"]) & left_available,
                merged,
            ).otherwise(state)

        return array_append(
            states, aggregate(ending[pos], ending[pos][0]["mark"], try_merge)
        )

    return _scan_with_lookback(places, earlier, append_state)


def _latest_survivor_has_length(state: Column, length: Column) -> Column:
    """Check whether a position's latest survivor has `length`. Always false for 0, a single character's `tail`."""
    return call_function("shiftright", state, length + _LOW_BITS) == 1


def _scan_with_lookback(
    items: Column, initial: Column, step: _Fold, visible: int = MAX_PIECE_LENGTH
) -> Column:
    """Fold `step` over `items` to extend the `initial` array. Each step may read only the last `visible` elements.

    Spark copies the accumulator at every step. Splitting off its finalized prefix after each block of items, and again
    after each block of blocks, keeps the copies cheap even for very long words.
    """

    def fold_directly(start: Column, values: Column) -> Column:
        return aggregate(values, start, step)

    def fold_in_blocks(
        block_size: int, fold: _Fold, start: Column, values: Column
    ) -> Column:
        def add_block(acc: Column, offset: Column) -> Column:
            prefix_length = greatest(size(acc) - visible, lit(0))
            suffix = let(
                F.slice(values, offset, block_size),
                partial(fold, F.slice(acc, prefix_length + 1, visible)),
            )
            return concat(F.slice(acc, 1, prefix_length), suffix)

        return aggregate(
            sequence(lit(1), size(values), lit(block_size)), start, add_block
        )

    def fold_all(values: Column) -> Column:
        blockwise = fold_in_blocks(
            _BLOCK_SIZE**2,
            partial(fold_in_blocks, _BLOCK_SIZE, fold_directly),
            initial,
            values,
        )
        return when(size(values) > _BLOCK_SIZE, blockwise).otherwise(
            fold_directly(initial, values)
        )

    return let(items, fold_all)


def _unknown_word_ids(model: PieceModel) -> Column:
    """Return the fallback ids for a word of out-of-vocabulary characters, which has no edges."""
    if not model.byte_ids:
        return array(lit(model.unknown_id))

    def encode_bytes(word: Column) -> Column:
        positions = sequence(lit(1), F.length(word))
        byte_values = transform(
            positions,
            lambda pos: conv(F.hex(substring(word, pos, 1)), 16, 10).cast("int"),
        )
        return transform(byte_values, lambda value: lit(model.byte_ids)[value])

    return let(col("word"), encode_bytes)
