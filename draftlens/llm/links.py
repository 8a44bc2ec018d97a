"""Aggregate the links from a similarity join into one row per record without materializing the pairs.

Exact duplicates are joined through a single representative. Each task reduces a cell's pairs to a link count and a
component root per record. The resulting star graphs preserve connectivity, so the output size is linear even when
every record links to every other.
"""

from collections.abc import Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, zeroifnull

from draftlens.llm.batches import Batches
from draftlens.operators.components import connected_components
from draftlens.operators.skew import skew_aware_join
from draftlens.sources.storage import materialize_table

SUMMARY_SCHEMA = "id bigint, links bigint, root bigint"

_CELLS_PER_BATCH = 256


def group_exact_duplicates(records: DataFrame) -> DataFrame:
    """Return (digest, id, copies) with the minimum id and the record count for each non-null digest."""
    with_digest = records.filter("digest IS NOT NULL")
    return materialize_table(
        with_digest.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )


def summarise_links(
    cell: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the `SUMMARY_SCHEMA` columns for the linked rows of a cell.

    `left` and `right` hold the row indices of the linked pairs. Each pair must appear only once.
    """
    ids = cell["id"].to_numpy()
    copies = cell["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged_mask = root[left] != root[right]
        left = root[left[unmerged_mask]]
        right = root[right[unmerged_mask]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    return np.stack((ids, link_counts, min_ids[root]))[:, link_counts > 0]


def batch_summaries(summaries: Iterable[np.ndarray]) -> Batches:
    """Combine a task's per-cell summaries, most of which are tiny, into larger record batches."""
    for batch in batched(summaries, _CELLS_PER_BATCH):
        yield pa.record_batch(
            list(np.concatenate(batch, axis=1)), names=["id", "links", "root"]
        )


def assign_components(
    records: DataFrame, digest_groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to the materialized `records` (id, digest, ...) and drop `digest`.

    Records with a null digest have no links.
    """
    summaries = materialize_table(summaries)
    components = connected_components(
        summaries.selectExpr("id AS node", "root AS other")
    )
    link_counts = summaries.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = digest_groups.join(link_counts, "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    linked_groups = labelled.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
    ).filter("n_links > 0")
    joined = skew_aware_join(
        records, materialize_table(linked_groups), ["digest"], "left"
    ).drop("digest")
    return joined.withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )
