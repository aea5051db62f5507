"""Cluster near duplicates as connected components of verified links, without listing all pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from channelmill.llm.corpus import hash_bucket, compute_num_groups
from channelmill.operators.groups import join_aggregate
from channelmill.sources.scratch import materialize

LINK_SCHEMA = "node long, parent long"
LINKS_PER_GROUP = 500_000


class UnionFind:
    """Union-find over one task's rows. Emits at most one link per node, however many pairs match."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self.root = np.arange(len(self.nodes))

    def join(self, rows_a: np.ndarray, rows_b: np.ndarray) -> None:
        a = self.node_of_row[rows_a]
        b = self.node_of_row[rows_b]
        while (is_disjoint := self.root[a] != self.root[b]).any():
            a = self.root[a[is_disjoint]]
            b = self.root[b[is_disjoint]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def links(self) -> pa.Table:
        """Return a link from each non-root node to its root, the smallest node in its component."""
        is_child = self.root != np.arange(len(self.root))
        return pa.table(
            {"node": self.nodes[is_child], "parent": self.nodes[self.root[is_child]]}
        )


def find_component_roots(
    links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `links` point from a `node` to a smaller `parent`, as produced by `UnionFind`. Each iteration
    repoints all links to their grandparents (pointer jumping), then merges trees that share a node.
    Links are grouped by child node only, so a large component is never collected in a single task.
    """
    links = materialize(links, "links")
    n_groups = compute_num_groups(links.sparkSession, links.count(), links_per_group)
    changed_df = links
    while not changed_df.isEmpty():
        grandparents_df = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed_df = join_aggregate(links, grandparents_df, "parent", "left").select(
            hash_bucket(n_groups, "node").alias("group"),
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            isnotnull("grandparent").alias("moved"),
        )
        merged_df = compressed_df.groupBy("group").applyInArrow(
            _merge, f"{LINK_SCHEMA}, changed boolean"
        )
        links = materialize(merged_df, "links")
        changed_df = links.where("changed")
    return links.select("node", col("parent").alias("root"))


def _merge(links: pa.Table) -> pa.Table:
    node = links["node"].to_numpy()
    parent = links["parent"].to_numpy()
    union_find = UnionFind(np.concatenate([node, parent]))
    union_find.join(*np.arange(2 * len(node)).reshape(2, -1))
    parent_idx = union_find.node_of_row[len(node) :]
    changed = pc.any(links["moved"]).as_py() or bool(
        (union_find.root[parent_idx] != parent_idx).any()
    )
    merged = union_find.links()
    return merged.append_column("changed", pa.repeat(changed, len(merged)))


def with_component_min(df: DataFrame, roots_df: DataFrame, column: str) -> DataFrame:
    """Add `smallest`, the minimum of `column` over the connected component of each row's `node`."""
    with_root_df = df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_min_df = with_root_df.groupBy("root").agg(F.min(column).alias("smallest"))
    return join_aggregate(with_root_df, component_min_df, "root")
