"""Scalable connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rollbook.core.joins import with_group_totals
from rollbook.core.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its component's minimum node (`least`) and `size`.

    `edges` has columns `a` and `b`, of any orderable type. In each iteration, every node picks the
    minimum-rank node in its neighbourhood as its leader, and edges are relabelled with the leaders
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first
    iteration ranks by node value, which resolves components whose nodes are all adjacent to their
    minimum. Later ones rank by hash, so the graph shrinks geometrically even if it is a long chain.
    """
    leader_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, step=len(leader_mappings))
        leader_mappings.append(leaders)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    # Compose in reverse to keep joins small: each iteration's nodes are the previous one's leaders.
    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    while leader_mappings:
        labels = materialize(_relabel_nodes(leader_mappings.pop(), "leader", labels))
    components = with_group_totals(
        labels, ["leader"], least=F.min("node"), size=count("*")
    )
    return components.drop("leader")


def label_components(nodes: DataFrame, node_id: Column, edges: DataFrame) -> DataFrame:
    """Add `least` and `size` to distinct `nodes`. Isolated nodes form singleton components."""
    return (
        nodes.withColumn("_node", node_id)
        .join(
            connected_components(edges).withColumnRenamed("node", "_node"),
            "_node",
            "left",
        )
        .withColumns(
            {"least": coalesce("least", "_node"), "size": coalesce("size", lit(1))}
        )
        .drop("_node")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        rank = xxhash64(lit(step), node_col) if step else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("first"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("first")["node"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined = df.join(
        leaders.select("node", "leader").toDF(node_col, "_leader"), node_col, "left"
    )
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")
