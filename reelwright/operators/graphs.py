"""Connected components and shortest paths, computed with iterative joins over materialized tables."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.skew import HotKeys, lookup_join
from reelwright.scratch import materialize, materialize_with_metrics, release


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, identified by one of its nodes.

    In each iteration, every node picks the lowest-hashing node among itself and its neighbours as its leader,
    and the graph is contracted to the leaders. This takes a logarithmic number of iterations even for a long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Nodes whose only
    edge is a self-loop are excluded.
    """
    edges = contracted = edges.toDF("node", "other")
    leader_maps = []
    for iteration in itertools.count():
        undirected = contracted.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        distinct_edges, metrics = materialize_with_metrics(
            undirected.filter("node <> other").distinct(), n_edges=F.count("*")
        )
        release(edges)
        edges = distinct_edges
        if not metrics["n_edges"]:
            break
        # Use each hash seed twice, so that a star graph of any size is fully contracted in two iterations.
        seed = F.lit(iteration // 2)
        node_key, neighbour_key = (
            F.struct(F.xxhash64(endpoint, seed), F.col(endpoint).alias("node"))
            for endpoint in edges.columns
        )
        symmetric_edges = edges.union(edges.select("other", "node"))
        leader_maps.append(
            materialize(
                symmetric_edges.groupBy("node").agg(
                    F.min(F.least(node_key, neighbour_key))["node"].alias("leader")
                )
            )
        )
        contracted = _relabel(
            _relabel(edges, "node", leader_maps[-1]), "other", leader_maps[-1]
        )

    components = leader_maps.pop() if leader_maps else edges
    for leaders in reversed(leader_maps):
        parent_components = components
        components = materialize(
            _relabel(leaders.toDF("node", "component"), "component", parent_components)
        )
        release(leaders, parent_components)
    return components.toDF("node", "component")


def compute_hop_distances(
    members: DataFrame, node: str, group: str, sources: DataFrame
) -> DataFrame:
    """Return the minimum `hops` from `sources` to each reachable node. Members of a group are one hop apart.

    The breadth-first search alternates between nodes and groups, so a group is never expanded into pairs.
    `members` is read in every iteration and should be materialized.
    """
    hot_nodes = HotKeys(members, [node])
    hot_groups = HotKeys(members, [group])
    frontiers = [materialize(sources.select(node))]
    while True:
        groups = hot_nodes.join(members, frontiers[-1], "semi").select(group).distinct()
        neighbours = hot_groups.join(members, groups, "semi").select(node).distinct()
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        unvisited = neighbours.join(
            reduce(DataFrame.union, frontiers[-2:]), node, "anti"
        )
        frontier, metrics = materialize_with_metrics(unvisited, n_nodes=F.count("*"))
        if not metrics["n_nodes"]:
            return reduce(
                DataFrame.union,
                (
                    frontier.withColumn("hops", F.lit(hops))
                    for hops, frontier in enumerate(frontiers)
                ),
            )
        frontiers.append(frontier)
