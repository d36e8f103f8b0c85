"""Graph algorithms implemented as iterative joins and aggregations on ``(source, target)`` edges.

Adjacency lists are never collected. Each iteration is materialized to shared storage, so losing an
executor recomputes at most one iteration, and joins get accurate size statistics and can split the
skewed partitions of high-degree nodes.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.operators.lookups import join_lookups
from spinledger.operators.merging import union_all
from spinledger.session import materialize

WALK_STEPS_PER_PASS = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, scanning ``edges`` only once."""
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    both_directions = array(struct("source", "target"), reverse_edge)
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.select(inline(both_directions), *attribute_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting the minimum itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge list never grows, and each iteration halves long paths.
    """
    source = col("source")
    target = col("target")
    min_node = col("lowest")
    oriented = edges.select(greatest(source, target), least(source, target))
    while True:
        links = materialize(
            oriented.toDF("source", "target").where(source != target).distinct()
        )
        neighbourhoods = materialize(
            symmetrize_edges(links)
            .groupBy(source)
            .agg(
                least(F.min(target), source).alias("lowest"),
                F.count("*").alias("degree"),
            )
        )
        if neighbourhoods.where((min_node < source) & (col("degree") > 1)).isEmpty():
            return links.toDF("node", "component")

        min_node_by_target = neighbourhoods.select(source.alias("target"), min_node)
        large_star = join_lookups(links, (min_node_by_target, ["target"]))
        large_star = large_star.select(source, min_node.alias("target")).distinct()
        centres = large_star.groupBy(source).agg(F.min(target).alias("lowest"))
        oriented = large_star.join(centres, "source").select(
            when(target == min_node, source).otherwise(target), min_node
        )


def find_forest_roots(
    nodes: DataFrame, keys: Sequence[str], node: str, parent: str
) -> DataFrame:
    """Add the ``root`` and ``depth`` of every node in a forest. Roots have a null ``parent``.

    Nodes are identified by ``keys`` and ``node``. Pointer jumping replaces each node's current
    ancestor with that ancestor's ancestor, so the number of iterations is logarithmic in the depth.
    Only nodes whose root is still unresolved are materialized again.
    """
    is_root = col(parent).isNull()
    initial = {
        "root": coalesce(parent, node),
        "depth": (~is_root).cast("long"),
        "_done": is_root,
    }
    state = materialize(nodes.withColumns(initial))
    resolved = []
    while not (pending := state.where(~col("_done"))).isEmpty():
        ancestors = union_all([*resolved, state]).select(
            *keys,
            col(node).alias("root"),
            struct("root", "depth", "_done").alias("_up"),
        )
        resolved.append(state.where("_done"))
        updates = {
            "root": col("_up.root"),
            "depth": col("depth") + col("_up.depth"),
            "_done": col("_up._done"),
        }
        state = materialize(
            pending.join(ancestors, [*keys, "root"]).withColumns(updates).drop("_up")
        )
    return union_all([*resolved, state]).select(*nodes.columns, "root", "depth")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    The random walk teleports to a uniformly chosen node with probability ``1 - damping``, and
    always from a dangling node. The scores solve ``x = 1 + damping * P'x``, normalized to sum to 1.

    An iteration maps ``x`` to ``s + Mx``, where ``s`` is the result of the first iteration and
    ``M`` is non-negative. If no node changes by more than ``e * s``, then every node is within a
    relative error ``e`` of its limit. The loop stops on this bound, not a fixed iteration count.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    transitions = materialize(
        edges.join(out_weights, "source").select("source", "target", share)
    )
    initial = nodes.select("node", lit(1.0).alias("mass"))

    def propagate_mass(state: DataFrame, n_steps: int) -> DataFrame:
        for _ in range(n_steps):
            inflow = transitions.join(
                state.select(col("node").alias("source"), "mass"), "source"
            )
            contributions = initial.union(
                inflow.select("target", col("mass") * col("share"))
            )
            state = contributions.groupBy("node").agg(F.sum("mass").alias("mass"))
        return state

    out_shares = transitions.groupBy(col("source").alias("node")).agg(
        F.sum("share").alias("passed_on")
    )
    state = (
        propagate_mass(initial, WALK_STEPS_PER_PASS - 1)
        .join(out_shares, "node", "left")
        .withColumns({"first_pass": col("mass"), "before": lit(0.0)})
    )
    mass = col("mass")
    while True:
        state = materialize(state)
        max_delta, total_mass, scale_factor = state.select(
            F.max(F.abs(mass - col("before")) / col("first_pass")),
            F.sum(mass),
            F.count("*") / F.sum(mass * (1 - zeroifnull("passed_on"))),
        ).first()
        # Normalizing by an approximate total can double the error.
        if max_delta is None or max_delta <= relative_error / (2 + relative_error):
            return state.select("node", (mass / lit(total_mass)).alias("score"))
        # At convergence, mass outflow equals inflow. Rescaling to enforce this removes the
        # slowest-decaying error term.
        rescaled = state.withColumn("mass", mass * scale_factor)
        state = propagate_mass(rescaled, WALK_STEPS_PER_PASS).join(
            rescaled.select("node", "passed_on", "first_pass", mass.alias("before")),
            "node",
        )


def detect_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return the ``degree`` and ``community`` of each ``node`` in an undirected, weighted graph.

    Nodes repeatedly move to the neighbouring community that raises modularity most (Barber and
    Clark, "Detecting network communities by propagating labels under constraints", 2009). Unlike
    plain label propagation, this keeps hubs from collapsing the graph into one community. Iteration
    stops when modularity improves by less than ``min_gain``.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    degrees = materialize(
        directed_edges.groupBy("target").agg(F.sum("weight").alias("degree"))
    )
    links = directed_edges.join(degrees, "target").withColumnRenamed("target", "node")
    labels = degrees.toDF("node", "degree").withColumn("community", col("node"))
    total_degree = degrees.select(F.sum("degree")).first()[0]
    if total_degree is None:
        return labels
    links = materialize(links)

    best_labels = labels
    best_modularity = float("-inf")
    for iteration in count():
        moves = materialize(_best_moves(links, labels, total_degree, iteration))
        modularity = moves.select(F.sum("modularity_before")).first()[0]
        if modularity < best_modularity + min_gain:
            return labels if modularity > best_modularity else best_labels
        best_labels = labels
        best_modularity = modularity
        labels = moves.drop("modularity_before")


def _best_moves(
    links: DataFrame, labels: DataFrame, total_degree: int, iteration: int
) -> DataFrame:
    """Return each node's next ``community`` and its modularity contribution before any moves."""
    neighbours = labels.select(col("node").alias("source"), "community")
    community_weights = (
        union_all(
            [links.join(neighbours, "source"), labels.withColumn("weight", lit(0))]
        )
        .groupBy("node", "degree", "community")
        .agg(F.sum("weight").alias("weight"), bool_or(isnull("source")).alias("is_own"))
    )
    degree = col("degree")
    is_current = col("is_own")
    volumes = labels.groupBy("community").agg(
        F.sum(degree).alias("volume"), (F.count("*") == 1).alias("alone")
    )
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    gain = (col("weight") - degree / total_degree * volume_without_node) / total_degree
    candidate = struct(gain.alias("gain"), is_current, "community", "alone")

    # Two nodes that swap communities gain nothing. To avoid oscillation, a singleton joins another
    # only if its own label is larger, and 10% of all other nodes, resampled each iteration, stay.
    best, current = col("best"), col("own")
    skip_move = when(
        current["alone"], best["alone"] & (best["community"] > current["community"])
    ).otherwise(xxhash64("node", lit(f"pass {iteration}")) % 10 == 0)
    return (
        community_weights.join(volumes, "community")
        .groupBy("node", "degree")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current, candidate)).alias("own"),
        )
        .select(
            "node",
            "degree",
            when(skip_move, current).otherwise(best)["community"].alias("community"),
            current["gain"].alias("modularity_before"),
        )
    )
