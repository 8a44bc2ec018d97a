"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Each vector is a member of one inverted list and probes its nearest lists as a query ("visitor" in column names).
Distance table lookups on the queries' PQ codes prune most pairs: by the triangle inequality, a pair cannot link if its
approximate distance exceeds the threshold by more than the query's quantisation error. The remaining pairs are checked
with exact cosine similarity, so only the choice of probed lists can cause false negatives.

Neighbouring lists are grouped into *regions* sized for about one task. The full vector is shuffled to its own region,
and its PQ codes (1/16 of the size) once to each other region it probes. The lookups produce the *candidates*: vectors
with a possible match, and the lists where that match occurs. Only candidates are fetched for reranking, and pairs are
never materialised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    md5,
    pmod,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from draftlens.llm import corpus
from draftlens.llm.batches import (
    Batches,
    coalesce_batches,
    groups,
    lists,
    lengths_to_offsets,
    run_starts,
    runs,
)
from draftlens.llm.links import (
    SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_components,
    summarise_links,
    batch_summaries,
)
from draftlens.llm.quantiser import Quantiser, Regions
from draftlens.operators.skew import broadcast_if_small, prefilter_by_keys
from draftlens.session import shuffle_partitions
from draftlens.sources.storage import scratch_folder, scratch_scope, materialize_table

_VALID_VECTOR_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)
_REGION_KEYS = ("label", "width", "region")
_PROBE_SCHEMA = (
    "region int, home int, member boolean, lists array<int>, codes binary, error float"
)
_LOOKUP_COLUMNS = ["embedding", "codes", "error"]
_CELL_KEYS = (*_REGION_KEYS, "member_block", "visitor_block")
_QUERIES_PER_MEMBER = 8
_STEP = 1024
# Tolerance for rounding error in single-precision distances.
_MARGIN = 0.005


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the index, which is trained on at most `sample` vectors and then applied to all of them.

    The number of inverted lists scales with the largest label, so they average at most `list_size` vectors of that
    label. The sample supports up to (`sample` / 16) ** 2 lists, or four million by default.

    Probing is tuned to find a `recall` fraction of the pairs exactly at the threshold; closer pairs have higher
    recall. A `recall` of 1 probes every list, giving exact results. Each task holds about `block` members of a region
    and the codes of eight times as many queries, so reduce `block` for high-dimensional vectors.
    """

    sample: int = 32_768
    recall: float = 0.99
    block: int = 65_536
    seed: int = 0
    list_size: int = 1_024

    def __post_init__(self):
        if min(self.sample, self.block, self.list_size) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "The sizes of an index are positive, and its recall is above 0 and at most 1."
            )


DEFAULT_INDEX = IndexSettings()


def link_vectors(
    vectors: DataFrame, cosine: float = 0.93, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Link near-duplicate vectors and return (vec_id, n_links, component_id, kept).

    `n_links` counts direct matches, `component_id` is the minimum id in the connected component, and `kept` is true
    for the vector with that id.

    Two vectors link if they share a label and their double-precision cosine similarity is at least `cosine`. A vector
    has no links if its label is null, if it is null, empty or all zeros, or if it has a null or non-finite component.
    Vectors of different dimensions never link. Extra columns are ignored, and ids are handled as in
    `deduplicate_by_id`. Empty input produces empty output, and long vectors are never truncated.
    """
    if not 0 < cosine < 1:
        raise ValueError("The cosine threshold lies between 0 and 1.")
    rows = corpus.deduplicate_by_id(
        vectors.select(col("vec_id").cast("bigint").alias("id"), "label", "embedding"),
        "id",
    )
    digest = when(
        expr(_VALID_VECTOR_FILTER),
        unhex(md5(struct("label", "embedding").cast("string"))),
    )
    records = materialize_table(rows.select("id", digest.alias("digest")))
    duplicate_groups = group_exact_duplicates(records)
    summaries = _compute_link_summaries(
        rows.join(broadcast_if_small(duplicate_groups.drop("digest")), "id"),
        cosine,
        settings,
    )
    components = assign_components(records, duplicate_groups, summaries)
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _compute_link_summaries(
    distinct: DataFrame, cosine: float, settings: IndexSettings
) -> DataFrame:
    output_dir = scratch_folder(distinct.sparkSession, "links")
    with scratch_scope():
        distinct = materialize_table(distinct.withColumn("width", size("embedding")))
        candidates = materialize_table(
            _find_candidates(distinct.drop("copies"), cosine, settings)
        )
        candidate_vectors = prefilter_by_keys(
            distinct.select("id", "copies", "embedding"), candidates, "id"
        ).join(candidates, "id")
        return materialize_table(
            _by_cell(candidate_vectors).mapInArrow(
                partial(_rerank_cells, cosine), SUMMARY_SCHEMA
            ),
            output_dir,
        )


def _find_candidates(
    distinct: DataFrame, cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return the cell rows that still have a possible match after PQ pruning, without embeddings or codes."""
    total, max_label_size = (
        distinct.groupBy("label")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    quantiser = _train_quantiser(
        distinct,
        total,
        max(math.isqrt(max_label_size), math.ceil(max_label_size / settings.list_size)),
        cosine,
        settings,
    )
    regions = quantiser.coarse.regions(math.ceil(2 * max_label_size / settings.block))
    probes = distinct.mapInArrow(
        partial(_assign_probes, quantiser, regions),
        f"{distinct.schema.toDDL()}, {_PROBE_SCHEMA}",
    )
    cells = _cells(probes, settings.block)
    return cells.mapInArrow(
        partial(_prune_cells, quantiser, cosine), cells.drop(*_LOOKUP_COLUMNS).schema
    )


def _train_quantiser(
    distinct: DataFrame,
    total: int,
    list_count: int,
    cosine: float,
    settings: IndexSettings,
) -> Quantiser:
    if not total:
        return Quantiser.fit(np.ones((1, 1)), 1, cosine, settings.recall, settings.seed)
    sample_key = pmod(xxhash64(lit(settings.seed), "id"), lit(total))
    sample = (
        distinct.filter(sample_key < 2 * settings.sample)
        .orderBy(sample_key, "id")
        .limit(settings.sample)
        .select("embedding")
    )
    unit_vectors = _to_unit_vectors(sample.toArrow()["embedding"].combine_chunks())
    return Quantiser.fit(
        unit_vectors, list_count, cosine, settings.recall, settings.seed
    )


def _cells(probes: DataFrame, block: int) -> DataFrame:
    """Partition each region into a grid of member blocks by query blocks, spreading skewed regions across tasks.

    A vector's codes are replicated across the grid row of its query block. In its own region, the full vector is
    replicated across the grid column of its member block. Where the two intersect, as in a single-cell region, the
    vector is sent only once.
    """
    member_blocks = ceil(count_if("member") / block).alias("member_blocks")
    query_blocks = ceil(count("*") / (_QUERIES_PER_MEMBER * block)).alias(
        "visitor_blocks"
    )
    grids = materialize_table(
        probes.groupBy(*_REGION_KEYS)
        .agg(member_blocks, query_blocks)
        .filter("member_blocks > 0")
    )
    member_block_id, query_block_id = (
        f"pmod(xxhash64(id), {side}_blocks)" for side in ("member", "visitor")
    )
    query_cells = f"transform(sequence(0, member_blocks - 1), other -> array(other, {query_block_id}))"
    member_cells = f"transform(sequence(0, visitor_blocks - 1), other -> array({member_block_id}, other))"
    cells = f"explode(array_union({query_cells}, if(member, {member_cells}, array()))) AS cell"
    is_member = f"member AND cell[0] = {member_block_id}"
    cell_rows = (
        probes.join(broadcast_if_small(grids), list(_REGION_KEYS))
        .selectExpr("*", cells)
        .selectExpr(
            *probes.drop("member", "embedding", "lists").columns,
            "cell[0] AS member_block",
            "cell[1] AS visitor_block",
            f"{is_member} AS member",
            f"if({is_member}, embedding, NULL) AS embedding",
            f"if(cell[1] = {query_block_id}, lists, array()) AS lists",
        )
    )
    return _by_cell(cell_rows)


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), *_CELL_KEYS
    ).sortWithinPartitions(*_CELL_KEYS)


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Return L2-normalised vectors in double precision, zero-padded to the largest dimension."""
    widths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(widths), widths.max()))
    matrix[np.arange(widths.max()) < widths[:, None]] = embeddings.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_probes(quantiser: Quantiser, regions: Regions, batches: Batches) -> Batches:
    """Yield one row per vector and region with the probed `lists`. Only its own region's row has the embedding."""
    for rows in (
        batch.slice(start, _STEP)
        for batch in batches
        for start in range(0, len(batch), _STEP)
    ):
        probed_lists, codes, errors = quantiser.encode(
            _to_unit_vectors(rows["embedding"])
        )
        # Search for each cross-list pair only once, in the list with the higher id.
        row_indices, probe_indices = np.nonzero(probed_lists >= probed_lists[:, :1])
        region_order = np.lexsort(
            (regions[probed_lists[row_indices, probe_indices]], row_indices)
        )
        row_indices, list_ids = row_indices[region_order], probed_lists[
            row_indices, probe_indices
        ][region_order].astype(np.int32)
        group_starts = run_starts(row_indices, regions[list_ids])
        row_indices, region = row_indices[group_starts], regions[list_ids[group_starts]]
        is_member = region == regions[probed_lists[row_indices, 0]]
        embedding_indices = pa.array(row_indices, mask=~is_member)
        yield pa.record_batch(
            {
                **{
                    name: rows[name].take(
                        embedding_indices if name == "embedding" else row_indices
                    )
                    for name in rows.column_names
                },
                "region": pa.array(region, pa.int32()),
                "home": pa.array(probed_lists[row_indices, 0], pa.int32()),
                "member": is_member,
                "lists": lists(np.append(group_starts, len(list_ids)), list_ids),
                "codes": pa.array([code.tobytes() for code in codes], pa.binary()).take(
                    row_indices
                ),
                "error": pa.array(errors[row_indices], pa.float32()),
            }
        )


def _iter_cells(batches: Batches) -> Batches:
    return (pa.concat_batches(list(slices)) for slices in groups(batches, *_CELL_KEYS))


def _iter_inverted_lists(
    cell: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (member row indices, query row indices, probe indices) for each inverted list in a cell.

    Probe indices refer to the cell's flattened `lists` column. Members and queries come in chunks of bounded size.
    """
    member_rows = np.flatnonzero(cell["member"].to_numpy(zero_copy_only=False))
    member_lists = cell["home"].to_numpy()[member_rows]
    probed_lists = cell["lists"].flatten().to_numpy()
    list_order = np.argsort(probed_lists, kind="stable")
    query_rows = cell["lists"].value_parent_indices().to_numpy()
    for start, end in runs(probed_lists[list_order]):
        sides = (
            member_rows[member_lists == probed_lists[list_order[start]]],
            list_order[start:end],
        )
        chunks = (
            [side[offset : offset + _STEP] for offset in range(0, len(side), _STEP)]
            for side in sides
        )
        yield from (
            (member_chunk, query_rows[probe_chunk], probe_chunk)
            for member_chunk, probe_chunk in product(*chunks)
        )


def _counted(queries: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    """Return a query-by-member mask of pairs to count. Members of the same list probe each other but count once."""
    is_cross_list = queries["home"].to_numpy() != members["home"][0].as_py()
    return is_cross_list[:, None] | (
        queries["id"].to_numpy()[:, None] < members["id"].to_numpy()
    )


def _prune_cells(quantiser: Quantiser, cosine: float, batches: Batches) -> Batches:
    return coalesce_batches(
        filter(
            len, (_prune_cell(cell, quantiser, cosine) for cell in _iter_cells(batches))
        )
    )


def _prune_cell(
    cell: pa.RecordBatch, quantiser: Quantiser, cosine: float
) -> pa.RecordBatch:
    """Drop the cell's memberships and probes for which PQ distance lookups rule out every pair."""
    member_mask = np.zeros(len(cell), bool)
    probe_mask = np.zeros(len(cell["lists"].flatten()), bool)
    for member_rows, query_rows, probe_indices in _iter_inverted_lists(cell):
        members = cell.take(member_rows)
        queries = cell.drop_columns("embedding").take(query_rows)
        codes = np.frombuffer(
            b"".join(queries["codes"].to_numpy(False)), np.uint8
        ).reshape(len(queries), -1)
        approx_distances = quantiser.distances(
            _to_unit_vectors(members["embedding"]), queries["home"].to_numpy(), codes
        )
        max_distances = (
            math.sqrt(2 - 2 * cosine) + _MARGIN + queries["error"].to_numpy()
        )
        is_candidate = (approx_distances <= max_distances[:, None]) & _counted(
            queries, members
        )
        member_mask[member_rows] |= is_candidate.any(axis=0)
        probe_mask[probe_indices] |= is_candidate.any(axis=1)
    offsets = lengths_to_offsets(probe_mask)[
        lengths_to_offsets(cell["lists"].value_lengths().to_numpy())
    ]
    pruned_columns = {
        "member": member_mask,
        "lists": lists(offsets, cell["lists"].flatten().filter(probe_mask)),
    }
    columns = {
        name: pruned_columns.get(name, cell[name])
        for name in cell.drop_columns(_LOOKUP_COLUMNS).column_names
    }
    return pa.record_batch(columns).filter(member_mask | (np.diff(offsets) > 0))


def _rerank_cells(cosine: float, batches: Batches) -> Batches:
    return batch_summaries(
        _rerank(cell.take(query_rows), cell.take(member_rows), cosine)
        for cell in _iter_cells(batches)
        for member_rows, query_rows, _ in _iter_inverted_lists(cell)
    )


def _rerank(
    queries: pa.RecordBatch, members: pa.RecordBatch, cosine: float
) -> np.ndarray:
    similarities = (
        _to_unit_vectors(queries["embedding"])
        @ _to_unit_vectors(members["embedding"]).T
    )
    query_rows, member_rows = np.nonzero(
        (similarities >= cosine) & _counted(queries, members)
    )
    return summarise_links(
        pa.concat_batches([queries, members]), query_rows, len(queries) + member_rows
    )
