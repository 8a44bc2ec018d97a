"""Player graph analysis: premade group detection, identity resolution and reachability through shared matches."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array

from draftlens.operators.components import connected_components
from draftlens.operators.facts import player_games
from draftlens.operators.skew import HotKeys, skew_aware_join, broadcast_if_small
from draftlens.sources.storage import materialize


def premade_groups(
    facts: DataFrame, min_matches: int = 3, one_in: int = 5
) -> DataFrame:
    """Return one row per player with a regular queue partner, labeled with their group (connected component).

    Partners are teammates in at least `min_matches` matches and at least 1 / `one_in` of each player's games. Pairs
    are generated only within a team, so their count is linear in matches rather than quadratic in players.
    """
    players = sort_array(collect_list("puuid")).alias("players")
    teams = materialize(
        player_games(facts).groupBy("match_id", "team_id").agg(players).drop("match_id")
    )
    games = teams.select(explode("players").alias("puuid"))
    pairs = _count_teammate_pairs(teams).filter(col("together") >= min_matches)
    hot_player_keys = HotKeys.find(games, ["puuid"])
    game_counts = games.groupBy("puuid").agg(F.count("*").alias("games"))
    # Apply the threshold to the first player of each pair, then swap the columns and apply it to the second.
    for _ in range(2):
        frequent_pairs = hot_player_keys.join(pairs, game_counts).filter(
            col("together") * one_in >= col("games")
        )
        pairs = frequent_pairs.selectExpr(
            "partner AS puuid", "puuid AS partner", "together"
        )
    edges = materialize(pairs.selectExpr("puuid AS node", "partner AS other"))
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = (
        edges.selectExpr("explode(array(node, other)) AS node").groupBy("node").count()
    )
    enriched = skew_aware_join(members, groups, ["component"]).join(degrees, "node")
    return enriched.selectExpr(
        "node AS puuid", "count AS partners", "group_id", "group_size"
    )


def _count_teammate_pairs(teams: DataFrame) -> DataFrame:
    """Count the matches each pair of players played on the same team, as `together`."""
    return (
        teams.filter("team_id IS NOT NULL")
        .selectExpr("players", "posexplode(players) AS (place, puuid)")
        .selectExpr(
            "puuid", "explode(slice(players, place + 2, size(players))) AS partner"
        )
        .groupBy("puuid", "partner")
        .agg(F.count("*").alias("together"))
    )


def identity_clusters(*sources: DataFrame) -> DataFrame:
    """Cluster the summoner ids and puuids linked in `sources`, and return each summoner id with its cluster summary.

    Each summoner id maps to a canonical puuid, its minimum. Only the few ids with multiple puuids add edges between
    puuids, so the connected components search covers a small fraction of the links.
    """
    pairs = reduce(
        DataFrame.union, (source.select("summoner_id", "puuid") for source in sources)
    )
    links = materialize(pairs.filter("summoner_id != '' AND puuid != ''").distinct())
    canonical_ids = materialize(
        links.groupBy("summoner_id").agg(F.min("puuid").alias("node"))
    )
    components = connected_components(
        skew_aware_join(links, canonical_ids, ["summoner_id"]).selectExpr(
            "node", "puuid AS other"
        )
    )
    with_component = skew_aware_join(canonical_ids, components, ["node"], "left")
    members = materialize(
        with_component.selectExpr(
            "summoner_id", "coalesce(component, node) AS component"
        )
    )
    clusters = (
        members.unionByName(components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            expr("coalesce(min(node), component) AS cluster_id"),
            F.count("summoner_id").alias("summoner_ids"),
            expr("greatest(count(node), 1) AS puuids"),
        )
    )
    return skew_aware_join(members, clusters, ["component"]).selectExpr(
        "summoner_id", "cluster_id", "summoner_ids", "puuids", "puuids > 1 AS ambiguous"
    )


def find_reachable_players(seeds: DataFrame, history: DataFrame) -> DataFrame:
    """Return players reachable from the distinct `seeds` through shared matches, with `hops` and the nearest seed.

    Runs a breadth-first search on the bipartite player-match graph, so player pairs are never generated. Visited
    matches are pruned, which makes each level cheaper than the previous one. `history` is scanned several times, so
    pass a materialized DataFrame.
    """
    edges = history.select("puuid", "match_id")
    hot_player_keys = HotKeys.find(edges, ["puuid"])
    hot_match_keys = HotKeys.find(edges, ["match_id"])
    nearest_seed = F.min("source_puuid").alias("source_puuid")
    frontier = materialize(seeds.selectExpr("puuid", "puuid AS source_puuid"))
    levels = []
    for hops in count():
        levels.append(frontier.selectExpr("puuid", f"{hops} AS hops", "source_puuid"))
        frontier_size = frontier.count()
        if not frontier_size or edges.isEmpty():
            return reduce(DataFrame.union, levels)
        frontier_edges = hot_player_keys.join(
            edges, broadcast_if_small(frontier, frontier_size)
        )
        labeled_edges = materialize(
            hot_match_keys.join(
                edges, frontier_edges.groupBy("match_id").agg(nearest_seed), "left"
            )
        )
        neighbors = (
            labeled_edges.filter("source_puuid IS NOT NULL")
            .groupBy("puuid")
            .agg(nearest_seed)
        )
        # Earlier levels have no edges left, so only the current frontier can be revisited.
        frontier = materialize(neighbors.join(frontier, "puuid", "left_anti"))
        edges = labeled_edges.filter("source_puuid IS NULL").drop("source_puuid")
