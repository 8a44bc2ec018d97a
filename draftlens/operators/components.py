"""Connected components of a graph whose node ids share any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from draftlens.operators.skew import HotKeys, skew_aware_join
from draftlens.sources.storage import materialize

_STEPS_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the (node, other) edges, with the minimum reachable node id as its `component`.

    Each step contracts every node into one of its neighbours, until no edges remain. The first two steps pick the
    neighbour with the minimum id, which resolves stars and cliques of any size. Later steps pick the minimum hash. That
    removes a constant fraction of the nodes regardless of topology, so even a long chain takes a logarithmic number
    of steps (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Self-loops are ignored,
    and the result is materialized.
    """
    edges = _distinct_edges(edges)
    return (
        edges.withColumnRenamed("other", "component")
        if edges.isEmpty()
        else _contract_edges(edges, step=0)
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(normalized.distinct())


def _contract_edges(edges: DataFrame, step: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, node, node, node, other, other, other, other, node) AS (node, neighbour)"
    )
    priority = struct(
        lit(0) if step < _STEPS_BY_ID else xxhash64(lit(step), "neighbour"), "neighbour"
    )
    leaders = materialize(
        neighbours.groupBy("node").agg(F.min(priority)["neighbour"].alias("leader"))
    )
    hot_keys = HotKeys.find(neighbours, ["node"])
    half_contracted = hot_keys.join(edges, leaders).selectExpr(
        "other AS node", "leader AS other"
    )
    remaining_edges = _distinct_edges(
        hot_keys.join(half_contracted, leaders).selectExpr("leader AS node", "other")
    )
    if remaining_edges.isEmpty():
        labels = leaders.withColumnRenamed("leader", "component")
    else:
        # Only a high-degree node can be the leader of many nodes, so the same hot keys apply to this join.
        followers = leaders.selectExpr("node AS follower", "leader AS node")
        labelled = hot_keys.join(
            followers, _contract_edges(remaining_edges, step + 1), "left"
        )
        labels = materialize(
            labelled.selectExpr(
                "follower AS node", "coalesce(component, node) AS component"
            )
        )
    # Id-based steps keep a component's minimum node id as its label; hash-based steps don't.
    return _relabel_by_min_node(labels) if step == _STEPS_BY_ID else labels


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("name"))
    )
    return materialize(
        skew_aware_join(labels, min_nodes, ["component"]).selectExpr(
            "node", "name AS component"
        )
    )
