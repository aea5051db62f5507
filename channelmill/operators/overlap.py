"""Exact set overlap join: find the pairs of sets that share a minimum number of members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from channelmill.operators.groups import join_aggregate, top_k_per_key
from channelmill.sources.scratch import materialize

# Average number of sets on each side of a tile, the self-join's unit of work for a task.
TILE_SIZE = 100


def with_member_frequency(memberships: DataFrame) -> DataFrame:
    """Add `n_sets`, the number of sets containing the member, to distinct (set, member) rows."""
    memberships = materialize(memberships.toDF("set", "member"), "memberships")
    member_frequencies = memberships.groupBy("member").agg(count("*").alias("n_sets"))
    return join_aggregate(memberships, member_frequencies, "member").select(
        "set", "member", "n_sets"
    )


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all pairs `set_a` < `set_b` with `n_shared` >= `min_shared`, plus their set sizes.

    `memberships` must have the three columns returned by `with_member_frequency`.

    A self-join on member is quadratic for hot keys, such as a bot that comments everywhere. To
    limit this, sets with too few shared members to qualify are pruned, and each remaining set's
    `min_shared - 1` most frequent members (its suffix) are excluded from the join. A qualifying
    pair still matches on its least frequent common member (the prefix filter of Chaudhuri, Ganti
    and Kaushik, ICDE 2006), and suffix members are then looked up for the candidate pairs. There
    are no false negatives and all counts are exact.
    """
    memberships = materialize(
        memberships.toDF("set", "member", "n_sets"), "memberships"
    )
    candidate_sets = materialize(
        _filter_candidate_sets(memberships, min_shared), "sets"
    )
    shared_members = memberships.where("n_sets > 1").join(candidate_sets, "set")
    prefix_members = shared_members.where("NOT array_contains(held.member, member)")
    pairs = _meetings(prefix_members, tile_size)
    for side in "ab":
        pairs = pairs.join(
            candidate_sets.toDF(*(f"{name}_{side}" for name in candidate_sets.columns)),
            f"set_{side}",
        )
    return (
        _add_suffix_overlap(pairs, shared_members)
        .where(col("n_shared") >= min_shared)
        .select("set_a", "set_b", "n_shared", "size_a", "size_b")
    )


def _filter_candidate_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return each candidate `set` with its `size` and its suffix (`held`), rarest member first."""
    frequency_desc = [desc("n_sets"), desc("member")]
    top_members = top_k_per_key(
        memberships.where("n_sets > 1"), ["set"], frequency_desc, min_shared
    )
    suffix_member = when(col("place") < min_shared, struct("n_sets", "member"))
    return (
        top_members.groupBy("set")
        .agg(
            count("*").alias("n_leading"),
            sort_array(collect_list(suffix_member)).alias("held"),
        )
        .where(col("n_leading") == min_shared)
        .join(memberships.groupBy("set").agg(count("*").alias("size")), "set")
        .select("set", "size", "held")
    )


def _meetings(offered: DataFrame, tile_size: int) -> DataFrame:
    """Count the prefix members (`offered`) that each pair of sets has in common.

    Each member's sets are hashed into buckets, and each pair of buckets is a separate join key.
    This salting spreads any remaining hot keys across many tasks.
    """
    hot_members = offered.where(col("n_sets") > tile_size)
    tile_counts = hot_members.groupBy("member").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    offered = join_aggregate(hot_members, tile_counts, "member").unionByName(
        offered.where(col("n_sets") <= tile_size).withColumn("n_tiles", lit(1))
    )
    offered = materialize(offered.select("set", "member", "n_tiles"), "offers")
    hash_bucket = pmod(F.hash("set"), col("n_tiles"))
    all_buckets = explode(sequence(lit(0), col("n_tiles") - 1))
    join_keys = ["member", "tile_a", "tile_b"]
    left = offered.select("member", hash_bucket, all_buckets, "set").toDF(
        *join_keys, "set_a"
    )
    right = offered.select("member", all_buckets, hash_bucket, "set").toDF(
        *join_keys, "set_b"
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .where("set_a < set_b")
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("n_met"))
    )


def _add_suffix_overlap(pairs: DataFrame, shared_members: DataFrame) -> DataFrame:
    """Add the suffix overlap to each pair's prefix overlap to get `n_shared`.

    Any common member missed by the prefix join is in whichever of the two suffixes starts earlier
    in frequency order, so only that suffix's members are looked up in the other set.
    """
    lookup_keys_expr = """inline_outer(transform(least(held_a, held_b), held ->
        named_struct('set', IF(held_a <= held_b, set_b, set_a), 'member', held.member)))"""
    pair_columns = ["set_a", "set_b", "size_a", "size_b", "n_met"]
    return (
        pairs.selectExpr(*pair_columns, lookup_keys_expr)
        .join(
            shared_members.select("set", "member", "n_sets"), ["set", "member"], "left"
        )
        .groupBy(*pair_columns)
        .agg((col("n_met") + count("n_sets")).alias("n_shared"))
    )
