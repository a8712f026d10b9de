"""In-memory and distributed union-find.

Both versions are iterative. Each pass attaches every root to its smallest adjacent root (union),
compresses all paths, and rewrites the edges in terms of the new roots (find). A root left unmerged
in one pass either gains a child or is attached in the next, so the number of passes is logarithmic.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from rollbook.llm.frames import materialize_and_clean_shuffle


class DisjointSet:
    """Disjoint sets over `range(size)`. `roots` maps each node to the smallest node in its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every i."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots, which form the edges of a spanning forest."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]


def union_find(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to `root`, the minimum of its connected component.

    Nodes must be non-null and may have any orderable type. Roots get no row of their own. Every
    step is an aggregation or an equi-join of materialised tables, so components can be any size.
    """
    edges = _normalize_edges(edges)
    forest = edges.limit(0).toDF("node", "root")
    while not edges.isEmpty():
        parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        forest = _compress_paths(
            materialize_and_clean_shuffle(forest.unionByName(parents))
        )
        edges = _normalize_edges(_find(_find(edges, "a", forest), "b", forest))
    return forest


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_and_clean_shuffle(
        edges.where(col("a") != col("b")).select(*endpoints).distinct()
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Halve all paths until every node points at a root."""
    while True:
        forest = materialize_and_clean_shuffle(_find(forest, "root", forest))
        if forest.where("moved").isEmpty():
            return forest.select("node", "root")


def _find(df: DataFrame, node_col: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its parent, if any, and flag those rows as `moved`."""
    joined = df.join(
        forest.select("node", "root").toDF(node_col, "parent"), node_col, "left"
    )
    updates = {
        node_col: coalesce("parent", node_col),
        "moved": col("parent").isNotNull(),
    }
    return joined.withColumns(updates).drop("parent")
