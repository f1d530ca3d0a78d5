"""Graph traversals implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration. There is no iteration limit: each traversal runs to convergence.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join, skew_join
from ringback.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
    scratch_path,
)

# Number of merge mappings composed in one query plan before the result is materialized.
_MERGES_PER_PLAN = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node ID) and ``component_size``.

    ``edges`` holds undirected edges between ``a`` and ``b``. Each iteration contracts every node
    into its lowest-hash neighbour, shrinking both the graph and its longest chain by a constant
    factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings: list[DataFrame] = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        mapping = materialize(
            _select_leaders(edges, seed=len(mappings)), "merged-nodes"
        )
        mappings.append(mapping)
        relabelled_a = _relabel(edges, "a", mapping, "b")
        edges, edge_count = _deduplicate_edges(
            _relabel(relabelled_a, "b", mapping, "a", edges)
        )

    # Compose the mappings from the last (smallest) back to the first, materializing in batches.
    mappings.insert(0, nodes.select("node", col("node").alias("leader")))
    while len(mappings) > 1:
        composed, *later_mappings = mappings[-_MERGES_PER_PLAN:]
        for mapping in later_mappings:
            composed = _relabel(composed, "leader", mapping, "node")
        mappings[-_MERGES_PER_PLAN:] = [materialize(composed, "merged-nodes")]

    (roots,) = mappings
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, "leader", ["node"]).drop("leader")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to a terminal node, using pointer jumping.

    Returns the terminal ``end`` and the number of ``hops``, both null if the path enters a cycle.
    Each iteration doubles the distance covered. A longer chain always contains one that resolves
    in the current iteration, so once an iteration resolves no path, only cycles remain.
    """
    pending = links.select("node", "target", lit(1).cast("bigint").alias("hops"))
    pending = pending.withColumn("ended", lit(False))
    resolved_dfs: list[DataFrame] = []
    while True:
        successors = union_by_name([pending, *resolved_dfs]).select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        advanced = lookup_join(pending, successors, "target", ["node"]).select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        advanced, counts = materialize_measured(
            advanced, "chain-walks", walks=F.count("*"), ended=count_if("ended")
        )
        resolved_dfs.append(advanced.filter("ended"))
        pending = advanced.filter(~col("ended"))
        if counts["ended"] in (0, counts["walks"]):
            resolved = union_by_name(resolved_dfs).select(
                "node", col("target").alias("end"), "hops"
            )
            return union_by_name([resolved, pending.select("node")])


def find_nearest_origin(
    edges: DataFrame, start_nodes: DataFrame, shortcut_interval: int = 12
) -> DataFrame:
    """Run a multi-source shortest-path search from ``node``s labelled with an ``origin``.

    ``edges`` holds undirected edges between ``a`` and ``b``. Returns every reachable node with its
    minimum ``hops`` and the smallest origin at that distance. In each iteration, nodes whose label
    just improved propagate it to their neighbours, and only those updates are written.

    A search that exceeds ``shortcut_interval`` iterations is following long chains, so shortcuts
    are added to cross a whole chain per iteration. To keep dead ends from splitting chains, more
    leaves are pruned at each interval before the shortcuts are recomputed.
    """
    spark = edges.sparkSession
    core_arcs = materialize(_symmetrize_edges(edges).distinct(), "arcs")
    arcs = unit_arcs = core_arcs.withColumn("length", lit(1))
    candidates = start_nodes.select(
        "node", struct(lit(0).alias("hops"), "origin").alias("label")
    )
    labels = candidates.limit(0)
    labels_dir = scratch_path(spark, "search-labels")
    for iteration in count(1):
        _find_label_updates(candidates, labels).write.parquet(
            f"{labels_dir}/{iteration}"
        )
        reader = spark.read.schema(candidates.schema).option(
            "recursiveFileLookup", True
        )
        frontier = reader.parquet(f"{labels_dir}/{iteration}")
        labels = reader.parquet(labels_dir)
        if frontier.isEmpty():
            return _min_label_per_node(labels).select("node", "label.*")
        if iteration % shortcut_interval == 0:
            core_arcs = _prune_leaves(
                core_arcs, frontier, layers=iteration // shortcut_interval
            )
            arcs = materialize(
                unit_arcs.union(_chain_shortcuts(core_arcs, frontier)), "arcs"
            )
        next_label = col("label").withField("hops", col("label.hops") + col("length"))
        candidates = skew_join(
            arcs, frontier, ["node"], spread_by=["neighbour"]
        ).select(col("neighbour").alias("node"), next_label.alias("label"))


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def _find_label_updates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's minimum candidate label, unless it already has an equal or lower one."""
    is_dominated = (col("node") == col("holder")) & (col("held") <= col("label"))
    return _min_label_per_node(candidates).join(
        labels.toDF("holder", "held"), is_dominated, "left_anti"
    )


def _prune_leaves(
    arcs: DataFrame, protected_nodes: DataFrame, layers: int
) -> DataFrame:
    """Remove degree-1 nodes that are not in ``protected_nodes``, repeating ``layers`` times."""
    for _ in range(layers):
        leaves = arcs.groupBy("node").count().filter(col("count") == 1).select("node")
        leaves = materialize(
            leaves.join(protected_nodes, "node", "left_anti"), "leaves"
        )
        pruned = skew_join(arcs, leaves, ["node"], "left_anti", ["neighbour"])
        pruned = skew_join(
            pruned, leaves.toDF("neighbour"), ["neighbour"], "left_anti", ["node"]
        )
        arcs = materialize(pruned.select("node", "neighbour"), "arcs")
    return arcs


def _chain_shortcuts(arcs: DataFrame, protected_nodes: DataFrame) -> DataFrame:
    """Build shortcut arcs from each end of a chain to its other nodes, with the path ``length``.

    A chain is a path through degree-2 nodes that are not in ``protected_nodes``.
    """

    def make_arc(tail: str, head: str) -> Column:
        return struct(col(tail).alias("tail"), col(head).alias("head"))

    def make_link(src: str, dst: str) -> Column:
        return struct(
            make_arc(src, "node").alias("node"), make_arc("node", dst).alias("target")
        )

    links = (
        arcs.groupBy("node")
        .agg(
            F.min("neighbour").alias("a"),
            F.max("neighbour").alias("b"),
            F.count("*").alias("n"),
        )
        .filter(col("n") == 2)
        .join(protected_nodes, "node", "left_anti")
        .select(inline(array(make_link("a", "b"), make_link("b", "a"))))
    )
    paths = resolve_chains(materialize(links, "passages")).filter(
        col("end").isNotNull()
    )
    return paths.select("end.head", "node.tail", (col("hops") + 1).cast("int"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("a").alias("node"), col("b").alias("neighbour"))
    reverse = struct(col("b").alias("node"), col("a").alias("neighbour"))
    return edges.filter(col("a") != col("b")).select(inline(array(forward, reverse)))


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_with_count(canonical_edges.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_rank, neighbour_rank = (
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("node"))
        for name in ("node", "neighbour")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(least(node_rank, neighbour_rank))["node"].alias("leader"))
    )


def _relabel(
    df: DataFrame,
    column: str,
    leaders: DataFrame,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = lookup_join(df, mapping, column, [spread_by], key_source)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
