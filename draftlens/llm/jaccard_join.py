"""Exact Jaccard similarity self-join on the word n-grams of documents, using prefix trees.

Under any global ordering, two similar sets must share an element in their prefixes (Chaudhuri, Ganti and Kaushik,
"A primitive operator for similarity joins", 2006). This prefix filter is used to partition the corpus into blocks of
bounded size and to find the block pairs, called cells, that may contain a link (a pair of similar documents). Each
cell is then joined by `prefix_tree`.

Shingles whose hash falls in a fixed low range are ordered first, by ascending frequency, and the rest by hash. A
document's leading shingles (`lead`) are those in that range, extended to at least its prefix length. Frequencies are
only needed for leading shingles, at most a third of the total, and this introduces no false negatives. Shingles are
compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from draftlens.llm import corpus
from draftlens.llm.batches import (
    Batches,
    HashedWords,
    chunks,
    groups,
    lists,
    lengths_to_offsets,
    concatenate_ranges,
    releases_memory,
)
from draftlens.llm.links import (
    SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_components,
    summarise_links,
    batch_summaries,
)
from draftlens.llm.prefix_tree import find_similar_pairs
from draftlens.operators.components import connected_components
from draftlens.operators.skew import HotKeys, skew_aware_join, broadcast_if_small
from draftlens.session import shuffle_partitions
from draftlens.sources.storage import materialize_table

BLOCK_SHINGLES = 1 << 18

# Minimum weight of a set, in shingles, when sizing blocks. This bounds the number of sets per block.
_MIN_WEIGHT = 256
# Extra percentage of shingles, beyond the prefix fraction, to search for rare shingles.
_MARGIN_PERCENT = 15


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking documents: at least `percent` Jaccard similarity over shingles of `shingle_words` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles have at least one word, and the percentage lies between 1 and 100."
            )

    def prefix_length(self, size):
        """Return the prefix length for a set of `size` shingles: the most that a similar set can lack, plus one."""
        return size * (100 - self.percent) // 100 + 1

    def lead_length(self, shingles: np.ndarray) -> int:
        """Return the number of leading shingles in a set sorted by ascending hash."""
        max_hash = ((1 << 64) - 1) * min(
            100, 100 - self.percent + _MARGIN_PERCENT
        ) // 100 - (1 << 63)
        return max(
            int(np.searchsorted(shingles, max_hash, side="right")),
            self.prefix_length(len(shingles)),
        )


DEFAULT_SIMILARITY = Similarity()


def link_documents(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link similar documents and return (doc_id, n_shingles, component_id, n_links).

    `component_id` is the minimum id in the connected component, and `n_links` is the number of direct matches.

    Word comparison is ASCII case-insensitive. A text shorter than the shingle width becomes a single shingle. A text
    that is null or has no words has no shingles and no links. Extra columns are ignored, and ids are handled as in
    `deduplicate_by_id`. `block_shingles` controls per-task memory and does not affect the result. Very long texts are
    still processed as a single set, and empty input produces empty output.

    Exact duplicates require no comparisons. Counting the links in a group of near-duplicates takes time quadratic in
    the group size. That work is distributed across cells, and pairs are aggregated within each task. Use
    `group_documents` if the counts are not needed.
    """
    return _similarity_join(docs, similarity, block_shingles, count_links=True)


def group_documents(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the result of `link_documents` without `n_links`, in linear time even for huge near-duplicate groups.

    Each block of such a group is first joined with the group's first block. Sets connected in that pass are then
    compared with all other sets, but not with each other again.
    """
    return _similarity_join(docs, similarity, block_shingles, count_links=False).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the minimum id in each group found by `group_documents`, preserving all columns."""
    docs = corpus.deduplicate_by_id(docs, "doc_id")
    duplicate_ids = materialize_table(
        group_documents(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


_DIGEST_SCHEMA = "id bigint, n_shingles bigint, prefix_length bigint, digest binary"
_SET_SCHEMA = "id bigint, copies bigint, n_shingles int, prefix_length int, lead_length int, shingles array<bigint>"
_CELL_KEYS = ("stored_block", "probe_block")


def _similarity_join(
    docs: DataFrame, similarity: Similarity, block_shingles: int, count_links: bool
) -> DataFrame:
    texts = corpus.deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint").alias("id"), "text"), "id"
    )
    records = materialize_table(
        texts.mapInArrow(partial(_compute_digests, similarity), _DIGEST_SCHEMA)
    )
    digest_groups = group_exact_duplicates(records)
    candidates = broadcast_if_small(
        _find_candidates(texts, records, digest_groups, similarity)
    )
    sets = materialize_table(
        texts.join(candidates, "id").mapInArrow(
            partial(_build_full_sets, similarity), _SET_SCHEMA
        )
    )

    def join_block_pairs(meetings: DataFrame) -> DataFrame:
        return _cells(sets, meetings).mapInArrow(
            partial(_join_cells, similarity.percent), SUMMARY_SCHEMA
        )

    blocks = _assign_blocks(_assign_home_keys(sets), block_shingles)
    summaries = []
    if (
        not count_links
        and not (hot_key_blocks := blocks.filter("blocks > 1")).isEmpty()
    ):
        summaries.append(
            materialize_table(join_block_pairs(_pair_with_first_block(hot_key_blocks)))
        )
        blocks = _assign_blocks(
            _reassign_largest_components(blocks, summaries[0]), block_shingles
        )
    labelled = assign_components(
        records,
        digest_groups,
        reduce(
            DataFrame.union,
            summaries,
            join_block_pairs(_pair_with_candidate_blocks(blocks)),
        ),
    )
    return labelled.selectExpr("id AS doc_id", "n_shingles", "component_id", "n_links")


def _find_candidates(
    texts: DataFrame,
    records: DataFrame,
    digest_groups: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return (id, copies) for each distinct set, pruning sets whose prefix shingles occur in no other document."""
    postings = texts.mapInArrow(
        partial(_extract_leading_shingles, similarity), "id bigint, shingle bigint"
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.max("id").alias("id")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    isolated_records = records.join(unique_counts, "id").filter(
        "private >= prefix_length"
    )
    return materialize_table(
        digest_groups.join(isolated_records, "id", "left_anti").select("id", "copies")
    )


def _assign_home_keys(sets: DataFrame) -> DataFrame:
    """Return (id, n_shingles, prefix, home, connected) for the sets whose prefix overlaps another set's prefix.

    The home key is a set's blocking key: the shingle in its prefix that occurs in the most prefixes. Similar sets
    usually share a home key, and the sets containing the n-th most frequent shingle span at most n home keys.
    """
    lead_shingle = explode(F.slice("shingles", 1, col("lead_length"))).alias("shingle")
    lead_postings = sets.select(
        "id", "n_shingles", expr("lead_length - prefix_length AS surplus"), lead_shingle
    )
    hot_keys = HotKeys.find(lead_postings, ["shingle"])

    def collect_shared_by_frequency(postings: DataFrame) -> DataFrame:
        counts = materialize_table(
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        sorted_shingles = sort_array(collect_list(struct("holders", "shingle")))[
            "shingle"
        ]
        return (
            hot_keys.join(postings, counts)
            .groupBy(*postings.drop("shingle").columns)
            .agg(sorted_shingles.alias("shared"))
        )

    prefix_expr = (
        "explode(slice(shared, 1, greatest(size(shared) - surplus, 0))) AS shingle"
    )
    prefix_postings = materialize_table(
        collect_shared_by_frequency(lead_postings).selectExpr(
            "id", "n_shingles", prefix_expr
        )
    )
    prefixes = collect_shared_by_frequency(prefix_postings).withColumnRenamed(
        "shared", "prefix"
    )
    return materialize_table(
        prefixes.withColumns(
            {"home": element_at("prefix", -1), "connected": lit(False)}
        )
    )


def _reassign_largest_components(blocks: DataFrame, summaries: DataFrame) -> DataFrame:
    """Move the largest known component under each home key to a separate key and flag it as `connected`."""
    components = connected_components(
        summaries.selectExpr("id AS node", "root AS other")
    )
    labelled = materialize_table(
        blocks.join(components.withColumnRenamed("node", "id"), "id", "left")
    )
    sizes = (
        labelled.filter("component IS NOT NULL").groupBy("home", "component").count()
    )
    largest = sizes.groupBy("home").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    in_largest = coalesce(col("component") == col("largest"), lit(False))
    home_key = when(in_largest, xxhash64("home")).otherwise(col("home")).alias("home")
    joined = skew_aware_join(labelled, largest, ["home"], "left")
    return materialize_table(
        joined.select(
            "id", "n_shingles", "prefix", home_key, in_largest.alias("connected")
        )
    )


def _assign_blocks(keyed_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Compute the number of `blocks` each home key needs and hash each set into a `block`."""
    total_weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))
    block_counts = keyed_sets.groupBy("home").agg(
        ceil(total_weight / block_shingles).alias("blocks")
    )
    block_id = _block_id("home", pmod(xxhash64("id"), "blocks"))
    return materialize_table(
        skew_aware_join(keyed_sets, block_counts, ["home"]).withColumn(
            "block", block_id
        )
    )


def _block_id(home: str, number: Column) -> Column:
    return xxhash64(home, number.cast("bigint"))


def _pair_with_first_block(blocks: DataFrame) -> DataFrame:
    """Return (id, block, partner) rows that pair each block only with the first block of its home key."""
    last_index = when(
        col("block") == _block_id("home", lit(0)), col("blocks") - 1
    ).otherwise(0)
    exploded = blocks.withColumn("number", explode(sequence(lit(0), last_index)))
    return exploded.withColumn("partner", _block_id("home", col("number")))


def _pair_with_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Return (id, block, partner) rows that pair each set with the blocks of every home key sharing a prefix shingle."""
    postings = blocks.withColumn("shingle", explode("prefix")).drop("prefix")
    inverted_index = materialize_table(
        postings.selectExpr(
            "shingle", "home AS other_home", "blocks AS other_blocks"
        ).distinct()
    )
    matches = skew_aware_join(postings, inverted_index, ["shingle"]).filter(
        "NOT (connected AND home = other_home)"
    )
    candidate_keys = matches.select(
        "id", "block", "other_home", "other_blocks"
    ).distinct()
    exploded = candidate_keys.withColumn(
        "number", expr("explode(sequence(0, other_blocks - 1))")
    )
    return exploded.withColumn("partner", _block_id("other_home", col("number")))


def _cells(sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """Repartition and sort the sets so that the rows of each block pair in `meetings` are contiguous."""
    cell_exprs = (
        "least(block, partner) AS stored_block",
        "greatest(block, partner) AS probe_block",
    )
    assignments = broadcast_if_small(
        materialize_table(meetings.selectExpr("id", "block", *cell_exprs))
    )
    cell_sets = sets.select("id", "copies", "shingles").join(assignments, "id")
    return cell_sets.repartition(
        shuffle_partitions(sets.sparkSession), *_CELL_KEYS
    ).sortWithinPartitions(*_CELL_KEYS)


def _iter_shingle_sets(
    similarity: Similarity, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each chunk with the distinct shingle hashes of each text, sorted in ascending order."""
    for chunk in chunks(batches):
        words = HashedWords(pc.ascii_lower(chunk["text"]))
        widths = np.minimum(words.counts, similarity.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = words.span_hashes(
            concatenate_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
        yield chunk, [
            np.concatenate((row[:1], row[1:][row[1:] != row[:-1]]))
            for row in sorted_hashes
        ]


@releases_memory
def _compute_digests(similarity: Similarity, batches: Batches) -> Batches:
    for chunk, sets in _iter_shingle_sets(similarity, batches):
        sizes = np.array([len(shingles) for shingles in sets])
        digests = pa.array(
            [xxhash.xxh3_128_digest(row) if len(row) else None for row in sets],
            pa.binary(),
        )
        length_columns = {
            "n_shingles": sizes,
            "prefix_length": similarity.prefix_length(sizes),
        }
        yield pa.record_batch({"id": chunk["id"], **length_columns, "digest": digests})


@releases_memory
def _extract_leading_shingles(similarity: Similarity, batches: Batches) -> Batches:
    for chunk, sets in _iter_shingle_sets(similarity, batches):
        leading_shingles = [
            shingles[: similarity.lead_length(shingles)] for shingles in sets
        ]
        ids = np.repeat(chunk["id"].to_numpy(), [len(row) for row in leading_shingles])
        yield pa.record_batch({"id": ids, "shingle": np.concatenate(leading_shingles)})


@releases_memory
def _build_full_sets(similarity: Similarity, batches: Batches) -> Batches:
    for chunk, sets in _iter_shingle_sets(similarity, batches):
        sizes = np.array([len(shingles) for shingles in sets])
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "copies": chunk["copies"],
                "n_shingles": pa.array(sizes, pa.int32()),
                "prefix_length": pa.array(similarity.prefix_length(sizes), pa.int32()),
                "lead_length": pa.array(map(similarity.lead_length, sets), pa.int32()),
                "shingles": lists(lengths_to_offsets(sizes), np.concatenate(sets)),
            }
        )


@releases_memory
def _join_cells(percent: int, batches: Batches) -> Batches:
    return batch_summaries(
        _join_cell(pa.concat_batches(list(cell)), percent)
        for cell in groups(batches, *_CELL_KEYS)
    )


def _join_cell(cell: pa.RecordBatch, percent: int) -> np.ndarray:
    blocks, (stored_block, probe_block) = cell["block"].to_numpy(), (
        cell[key][0].as_py() for key in _CELL_KEYS
    )
    sizes = cell["shingles"].value_lengths().to_numpy().astype(np.int64)
    stored_rows = np.flatnonzero(blocks == stored_block)
    probe_rows = np.flatnonzero(blocks == probe_block)
    left, right = find_similar_pairs(
        cell["shingles"].flatten().to_numpy(), sizes, stored_rows, probe_rows, percent
    )
    dedup_mask = (left < right) | (stored_block != probe_block)
    return summarise_links(cell, left[dedup_mask], right[dedup_mask])
