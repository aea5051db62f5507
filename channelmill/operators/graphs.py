"""Iterative, join-based graph algorithms. Each iteration is materialized to shared storage."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from channelmill.operators.groups import join_aggregate
from channelmill.session import cached
from channelmill.sources.scratch import materialize

# During a random walk, the edges of nodes above this degree are salted into shards to limit skew.
EDGES_PER_SHARD = 10_000
EDGES_PER_PARTITION = 1_000_000


def shortest_path_lengths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the minimum `steps` to every reachable `target` in each graph keyed by `scope`.

    `edges` has `source` and `target` columns; a null source is the start node. Each iteration
    relaxes all edges and applies pointer jumping to skip nodes with a single predecessor. This
    halves every linear chain, so a chain of n nodes takes log n iterations rather than n.
    """
    edge_key = [*scope, "source", "target"]
    paths = materialize(
        edges.select(*edge_key).distinct().withColumn("steps", lit(1)), "routes"
    )
    while True:
        previous = paths.where("source IS NULL").select(
            *edge_key, "steps", col("steps").alias("known")
        )
        paths = materialize(
            previous.unionByName(_extend_paths(paths, scope), allowMissingColumns=True)
            .groupBy(*edge_key)
            .agg(F.min("steps").alias("steps"), F.min("known").alias("known")),
            "routes",
        )
        reached = paths.where("source IS NULL")
        if reached.where("NOT steps <=> known").isEmpty():
            return reached.select(*scope, "target", "steps")


def _extend_paths(paths: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Extend each path backwards to the start node and, if it has only one, to its predecessor.

    Paths whose source has multiple predecessors are also kept unchanged.
    """
    incoming = paths.groupBy(*scope, "target").agg(
        F.min(when(isnull("source"), col("steps"))).alias("from_start"),
        F.count("source").alias("n_sources"),
        F.max("source").alias("only_source"),
        F.max(when(isnotnull("source"), col("steps"))).alias("from_source"),
    )
    candidates = """stack(3,
        NULL, steps + from_start,
        only_source, IF(n_sources = 1, try_add(steps, from_source), NULL),
        source, IF(n_sources > 1, steps, NULL)) AS (source, steps)"""
    return (
        join_aggregate(
            paths, incoming.withColumnRenamed("target", "source"), [*scope, "source"]
        )
        .selectExpr(*scope, "target", candidates)
        .where("steps IS NOT NULL AND NOT source <=> target")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, a member's id.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node merges into the
    neighbour with the lowest hash, with a new seed per iteration. The graph shrinks by a constant
    factor per iteration regardless of its diameter, and adjacency lists are never collected.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        return materialize(ordered.distinct(), "edges")

    mappings = []
    edges = canonicalize_edges(edges)
    for seed in count():
        hash_a = xxhash64("a", lit(seed))
        hash_b = xxhash64("b", lit(seed))
        min_hash_node = when(hash_a <= hash_b, col("a")).otherwise(col("b"))
        mapping = materialize(
            edges.withColumn("node", explode(array("a", "b")))
            .groupBy("node")
            .agg(min_by(min_hash_node, least(hash_a, hash_b)).alias("component")),
            "merges",
        )
        mappings.append(mapping)
        edges = canonicalize_edges(
            edges.join(mapping.toDF("a", "merged_a"), "a")
            .join(mapping.toDF("b", "merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def bipartite_walk(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node`'s `score` after a damped random walk from nodes to hubs and back.

    `edges` has three columns (node, hub, weight) and one row per node-hub pair. Scores propagate in
    two half steps, which avoids a self-join of nodes that share a hub. The edges are partitioned
    and cached once per direction, so each iteration only shuffles scores.
    """
    edges = _shard_edges(materialize(edges.toDF("node", "hub", "weight"), "edges"))
    n_edges, n_nodes = edges.agg(F.count("*"), count_distinct("node")).first()
    uniform_score = 1 / max(n_nodes, 1)
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, n_edges // EDGES_PER_PARTITION)

    def orient_edges(source: str, target: str) -> DataFrame:
        return edges.selectExpr(
            f"{source} AS source",
            f"{source}_shard AS shard",
            f"weight / {source}_weight AS share",
            f"{target} AS target",
            f"{target}_shards AS n_shards",
        ).repartition(n_partitions, "source", "shard")

    scores = edges.selectExpr("node AS target", "node_shards AS n_shards").distinct()
    scores = scores.withColumn("score", lit(uniform_score))
    damped_score = (1 - damping) * uniform_score + damping * col("score")
    with cached(orient_edges("node", "hub")) as to_hubs, cached(
        orient_edges("hub", "node")
    ) as to_nodes:
        for _ in range(iterations):
            propagated = _propagate_scores(_propagate_scores(scores, to_hubs), to_nodes)
            scores = materialize(propagated.withColumn("score", damped_score), "scores")
    return scores.selectExpr("target AS node", "score")


def _shard_edges(edges: DataFrame) -> DataFrame:
    """Add the total weight, shard count and assigned shard for both sides of each edge."""
    sharded = edges
    for side, other_side in (("node", "hub"), ("hub", "node")):
        totals = edges.groupBy(side).agg(
            F.sum("weight").alias(f"{side}_weight"),
            ceil(F.count("*") / EDGES_PER_SHARD).cast("int").alias(f"{side}_shards"),
        )
        shard = pmod(F.hash(other_side), col(f"{side}_shards"))
        sharded = join_aggregate(sharded, totals, side).withColumn(
            f"{side}_shard", shard
        )
    return materialize(sharded, "edges")


def _propagate_scores(scores: DataFrame, directed_edges: DataFrame) -> DataFrame:
    """Run one half step: replicate scores across shards, join to the edges and sum by target."""
    shard = explode(sequence(lit(0), col("n_shards") - 1))
    replicated = scores.select(
        col("target").alias("source"), shard.alias("shard"), "score"
    )
    return (
        directed_edges.join(replicated.hint("shuffle_hash"), ["source", "shard"])
        .groupBy("target", "n_shards")
        .agg(F.sum(col("score") * col("share")).alias("score"))
    )
