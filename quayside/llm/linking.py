"""Similarity linking within groups of any size, without materialising all pairs.

A group that fits in one block is processed by a single task, which emits a spanning forest. A larger group is
hash-partitioned into blocks, and a few pivots are replicated to each. Members linked to the group's main
(most connected) pivot already share a component and need no comparison, so a group of near-duplicates takes
linear time. Only the unmatched members (``stray``) are then compared with every block, so no link is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.llm.arrays import to_list_array, lengths_to_offsets
from quayside.llm.groups import map_groups
from quayside.operators.joins import lookup_join

BLOCK_ROWS = 64
BLOCK_BYTES = 1 << 20
NUM_PIVOTS = 4
# Block size multiplier for the unmatched pass, where each block is replicated once per block it is paired with.
STRAY_SCALE = 8

# Given a block member and candidate indices, returns a mask of the candidates similar to that member.
type Test = Callable[[int, np.ndarray], np.ndarray]
# Preprocesses a shard's payloads and returns a factory that builds the Test for a block's row range.
type Similarity = Callable[[pa.Array], Callable[[int, int], Test]]


def _find_component_roots(
    is_similar: Test, order: np.ndarray, connected: np.ndarray
) -> np.ndarray:
    """Return each member's connected component root, seeding components from the first unvisited member in ``order``.

    Each member is compared only with unvisited members. Members flagged in ``connected`` start as one component.
    """
    roots = np.empty(len(order), np.int64)
    frontier = order[connected[order]].tolist()
    unvisited = order[~connected[order]]
    while frontier or len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        roots[frontier] = root = frontier[0]
        while frontier and len(unvisited):
            is_linked = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_linked]] = root
            frontier += unvisited[is_linked].tolist()
            unvisited = unvisited[~is_linked]
        frontier = []
    return roots


def _find_block_components(df: DataFrame, similarity: Similarity) -> DataFrame:
    """Find connected components per ``(group, block)``, labelling each row with its component's ``root`` and ``pivots``."""

    def label_components(shard: pa.RecordBatch, offsets: np.ndarray) -> list:
        ids, is_pivot, connected = (
            shard[name].to_numpy(zero_copy_only=False)
            for name in ("id", "pivot", "connected")
        )
        build_predicate = similarity(shard["payload"])
        roots = np.empty(len(shard), np.int64)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            block = slice(start, stop)
            roots[block] = start + _find_component_roots(
                build_predicate(start, stop), np.argsort(ids[block]), connected[block]
            )
        pivots = ids[is_pivot][np.argsort(roots[is_pivot])]
        pivots_by_root = to_list_array(
            lengths_to_offsets(np.bincount(roots[is_pivot], minlength=len(shard))),
            pivots,
        )
        return [
            shard["group"],
            shard["blocks"],
            ids,
            ids[roots],
            pivots_by_root.take(roots),
        ]

    df = df.select("group", "blocks", "block", "id", "payload", "pivot", "connected")
    schema = "group long, blocks long, id long, root long, pivots array<long>"
    return map_groups(df, ["group", "block"], schema, label_components)


def _block_count() -> Column:
    """Build the aggregate for a group's block count, capped to keep about ``NUM_PIVOTS`` long texts per block."""
    target_blocks = F.greatest(
        F.count("*") / BLOCK_ROWS, F.sum(F.octet_length("payload")) / BLOCK_BYTES
    )
    return F.ceil(F.least(target_blocks, F.count("*") / NUM_PIVOTS))


def _home(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "id"), F.col(block_count_col))


def _block_indices(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _flag_unmatched_members(components: DataFrame) -> DataFrame:
    """Flag the members that are not linked to their group's most connected pivot."""
    pivot_set_counts = components.groupBy(
        "group", F.sort_array("pivots").alias("pivots")
    ).count()
    by_pivot = pivot_set_counts.withColumn("main", F.explode("pivots")).groupBy(
        "group", "main"
    )
    member_counts = by_pivot.agg(F.sum("count").alias("count"))
    main_pivots = store(
        member_counts.groupBy("group").agg(
            F.max(F.struct("count", "main"))["main"].alias("main")
        )
    )
    unmatched = lookup_join(components, main_pivots, ["group"]).filter(
        "NOT array_contains(pivots, main)"
    )
    return store(unmatched.selectExpr("group", "id", "true AS stray").distinct())


def _link_unmatched_members(
    members: DataFrame, unmatched: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare every block of unmatched members with every block of members in the same group."""
    members = lookup_join(members, unmatched, ["group", "id"])
    block_counts = store(
        members.filter("stray")
        .groupBy("group")
        .agg(_block_count().alias("stray_blocks"))
    )
    scaled_counts = {
        name: F.ceil(F.col(name) / STRAY_SCALE) for name in ("blocks", "stray_blocks")
    }
    members = lookup_join(members, block_counts, ["group"], "inner").withColumns(
        scaled_counts
    )

    def encode_pair(block: Column, unmatched_block: Column) -> Column:
        return block * F.col("stray_blocks") + unmatched_block

    member_pairs = F.transform(
        _block_indices("stray_blocks"),
        lambda block: encode_pair(_home("blocks"), block),
    )
    unmatched_pairs = F.transform(
        _block_indices("blocks"),
        lambda block: encode_pair(block, _home("stray_blocks")),
    )
    block_pairs = F.when(
        F.col("stray"), F.array_union(member_pairs, unmatched_pairs)
    ).otherwise(member_pairs)
    flags = {"pivot": F.lit(False), "connected": F.col("stray").isNull()}
    return _find_block_components(
        members.withColumn("block", F.explode(block_pairs)).withColumns(flags),
        similarity,
    )


def link_within_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges ``(left, right)`` that yield the same connected components as all similar pairs within groups.

    ``members`` has a long ``group``, a long ``id`` that is unique in its group, and a string or binary ``payload``.
    """
    members = store(members)
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("id").alias("first"),
        _block_count().alias("blocks"),
    )
    large_groups = store(group_stats.filter("blocks > 1"))
    members = lookup_join(members, large_groups, ["group"]).fillna({"blocks": 1})

    is_pivot = (F.col("id") == F.col("first")) | (
        F.pmod(F.xxhash64("id"), F.col("size")) < NUM_PIVOTS
    )
    flagged_members = members.withColumns(
        {"pivot": F.coalesce(is_pivot, F.lit(False)), "connected": F.lit(False)}
    )
    block_ids = F.when(F.col("pivot"), _block_indices("blocks")).otherwise(
        F.array(_home("blocks"))
    )
    components = _find_block_components(
        flagged_members.withColumn("block", F.explode(block_ids)), similarity
    )
    if not large_groups.isEmpty():
        components = store(components)
        unmatched = _flag_unmatched_members(components.filter("blocks > 1"))
        if not unmatched.isEmpty():
            components = components.union(
                _link_unmatched_members(
                    members.filter("blocks > 1"), unmatched, similarity
                )
            )
    return components.selectExpr("id AS left", "root AS right")
