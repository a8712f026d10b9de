"""Community detection on a weighted graph, maximising modularity with joins and aggregations.

As in the Louvain method (Blondel et al., 2008), nodes move to the neighbouring community (`region`)
with the highest modularity gain, and then whole communities are merged in the same way. Here all
moves are proposed in parallel and ranked by gain. A move is applied only if it would still improve
modularity with every conflicting higher-ranked move applied too. Each iteration therefore
increases modularity, and the top-ranked move is always accepted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollbook.core.ordering import add_row_numbers
from rollbook.core.scratch import materialize
from rollbook.graphs.components import label_components

# Moves that improve modularity by less than this threshold are skipped.
MIN_MODULARITY_GAIN = 9e-7


def communities(edges: DataFrame) -> DataFrame:
    """Detect communities in an edge list with columns `a`, `b` and `weight`.

    Returns each node's `name`, `strength` (weighted degree) and `region` (community). Every
    community is connected, and no single node move or pairwise merge improves modularity.
    """
    nodes, indexed_edges = _index_graph(edges)
    total_strength = nodes.agg(F.sum("strength")).first()[0] or 1
    regions = _singleton_communities(nodes)
    while True:
        regions, _ = _run_local_moves(indexed_edges, regions, total_strength)
        merged, has_merged = _run_local_moves(
            *_contract_graph(indexed_edges, regions), total_strength
        )
        if has_merged:
            targets = merged.select("node", "region").toDF("region", "target")
            regions = _apply_moves(regions, targets, "region")
        elif (
            split_regions := _split_disconnected_regions(indexed_edges, regions)
        ) is not None:
            regions = split_regions
        else:
            return nodes.join(regions.drop("strength"), "node").select(
                "name", "strength", "region"
            )


def _index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign integer node ids, and return the nodes and the edges by id in both directions."""
    directions = array(
        struct(col("a").alias("name"), col("b").alias("other")),
        struct(col("b").alias("name"), col("a").alias("other")),
    )
    directed_edges = materialize(edges).select(inline(directions), "weight")
    strengths = directed_edges.groupBy("name").agg(F.sum("weight").alias("strength"))
    numbered = add_row_numbers(strengths, [], ["name"])
    nodes = materialize(
        numbered.select("name", col("position").alias("node"), "strength")
    )
    neighbours = nodes.select("name", "node").toDF("other", "neighbour")
    indexed_edges = directed_edges.join(nodes, "name").join(neighbours, "other")
    return nodes, materialize(indexed_edges.select("node", "neighbour", "weight"))


def _singleton_communities(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "strength", col("node").alias("region"))


def _run_local_moves(
    edges: DataFrame, regions: DataFrame, total_strength: int
) -> tuple[DataFrame, bool]:
    """Move nodes until convergence. Return the new assignments and whether any node moved."""
    has_moved = False
    while not (
        proposals := materialize(_propose_moves(edges, regions, total_strength))
    ).isEmpty():
        regions = _apply_moves(
            regions, _select_safe_moves(proposals, edges, total_strength), "node"
        )
        has_moved = True
    return regions, has_moved


def _propose_moves(
    edges: DataFrame, regions: DataFrame, total_strength: int
) -> DataFrame:
    """Return nodes with an improving move, with the best `target` and its unscaled gain, `pull`."""
    volumes = regions.groupBy("region").agg(F.sum("strength").alias("volume"))
    # Add zero-weight self-loops so that each node's current community is always a candidate.
    candidates = (
        edges.unionByName(regions.select("node", "node", lit(0)).toDF(*edges.columns))
        .join(regions.select("node", "region").toDF("neighbour", "target"), "neighbour")
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("tie"))
        .join(volumes.withColumnRenamed("region", "target"), "target")
        .join(regions, "node")
    )
    is_current_region = col("target") == col("region")
    volume_without_node = col("volume") - when(
        is_current_region, col("strength")
    ).otherwise(0)
    score = col("tie") - col("strength") / total_strength * volume_without_node
    return (
        candidates.groupBy("node", "strength", "region")
        .agg(
            F.max(struct(score, "target"))["target"].alias("target"),
            (F.max(score) - F.max(when(is_current_region, score))).alias("pull"),
        )
        .where(_exceeds_min_gain(col("pull"), total_strength))
    )


def _select_safe_moves(
    proposals: DataFrame, edges: DataFrame, total_strength: int
) -> DataFrame:
    """Select the moves that improve modularity regardless of which higher-ranked ones are applied.

    A move's gain drops when a neighbour leaves its target community or joins its source community,
    and when any node increases the target's volume or decreases the source's.
    """
    move = struct("pull", "node", "region", "target")
    own, other = col("own"), col("other")
    conflicts = (other.region == own.target).cast("int") + (
        other.target == own.region
    ).cast("int")
    lost_weights = (
        edges.join(proposals.select("node", move.alias("own")), "node")
        .join(proposals.select("node", move).toDF("neighbour", "other"), "neighbour")
        .where(other > own)
        .groupBy("node")
        .agg(F.sum(conflicts * col("weight")).alias("lost_tie"))
    )

    def sum_higher_ranked_strength(partition_col: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(desc("pull"), desc("node"))
        return F.sum("strength").over(window) - col("strength")

    volume_penalty = (
        col("strength")
        / total_strength
        * (sum_higher_ranked_strength("target") + sum_higher_ranked_strength("region"))
    )
    return (
        proposals.withColumn("crowding", volume_penalty)
        .join(lost_weights, "node", "left")
        .where(
            _exceeds_min_gain(
                col("pull") - zeroifnull("lost_tie") - col("crowding"), total_strength
            )
        )
        .select("node", "target")
    )


def _exceeds_min_gain(gain: Column, total_strength: int) -> Column:
    return 2 * gain / total_strength > MIN_MODULARITY_GAIN


def _apply_moves(regions: DataFrame, moves: DataFrame, join_key: str) -> DataFrame:
    """Reassign nodes or whole communities, depending on `join_key`, to their `target`."""
    region = coalesce("target", "region").alias("region")
    return materialize(
        regions.join(moves, join_key, "left").select("node", "strength", region)
    )


def _with_regions(edges: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the community of each edge's node as `region` and of its neighbour as `target`."""
    regions = regions.select("node", "region")
    return edges.join(regions, "node").join(
        regions.toDF("neighbour", "target"), "neighbour"
    )


def _contract_graph(
    edges: DataFrame, regions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a singleton node, so that moving a node merges communities."""
    inter_region_edges = (
        _with_regions(edges, regions)
        .where(col("region") != col("target"))
        .groupBy(col("region").alias("node"), col("target").alias("neighbour"))
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = regions.groupBy("region").agg(F.sum("strength")).toDF("node", "strength")
    return materialize(inter_region_edges), materialize(_singleton_communities(volumes))


def _split_disconnected_regions(
    edges: DataFrame, regions: DataFrame
) -> DataFrame | None:
    """Split communities into their connected components. Return None if all are connected."""
    intra_region_edges = _with_regions(edges, regions).where(
        col("region") == col("target")
    )
    endpoints = intra_region_edges.select("node", "neighbour").toDF("a", "b")
    components = materialize(label_components(regions, col("node"), endpoints))
    n_regions, n_components = components.agg(
        count_distinct("region"), count_distinct("least")
    ).first()
    split_regions = components.select("node", "strength", col("least").alias("region"))
    return split_regions if n_components > n_regions else None
