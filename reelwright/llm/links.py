"""Generate and verify candidate pairs of sets that share keys, without expanding hot keys into all pairs.

The caller provides two DataFrames:

- `sets`: `set_id`, `size` and `items`. Items unique to a set may be omitted, but still count towards its size.
- `postings`: one row per `key` of each set, with `set_id` and `size`. `reach` is the size of the largest set that can
  be matched through this key. Two sets collide on a key if `scans` is true for at least one of them. They become a
  candidate pair after two collisions, or after one on a `decisive` posting.

Sets that share a hot key are first compared with its most central set, the pivot, and then packed into blocks of
bounded size. Blocks collide in the same way as sets, and each pair of blocks is verified in one step. Blocks linked to
the same pivot are already connected, so a cluster of near duplicates takes linear time. Sets that share hot keys but
do not match their pivot must still be compared with the rest, block by block.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.corpus import materialize_and_clean_shuffle
from reelwright.llm.words import sorted_distinct
from reelwright.scratch import release

# A key is hot if more than this many sets scan it.
CROWD = 16
# Approximate limits on the number of sets and items per block; whichever is reached first applies.
BLOCK_SETS, BLOCK_ITEMS = 256, 2**17

_MAX_MATRIX_CELLS = 2**21
# A block can take up a megabyte, so limit how many are written or read per batch.
_BLOCKS_PER_BATCH = 64
_LINK_SCHEMA = "left_id bigint, right_id bigint, similarity double"


class _SetBlock:
    def __init__(self, sets: pa.StructArray):
        ids, sizes, items = sets.flatten()
        self.ids = ids.to_numpy()
        self.sizes = sizes.to_numpy()
        self.items = items.flatten().to_numpy()
        self._owners = np.repeat(
            np.arange(len(sets)), np.diff(items.offsets.to_numpy())
        )

    def inverted_lists(self, items: np.ndarray) -> np.ndarray:
        """Return a binary incidence matrix with one row per item and one column per set. `items` must be sorted."""
        positions = np.searchsorted(items, self.items)
        is_present = items.take(positions, mode="clip") == self.items
        incidence = np.zeros((len(items), len(self.ids)), np.float32)
        incidence[positions[is_present], self._owners[is_present]] = 1
        return incidence


def _compute_overlap_matrix(left: _SetBlock, right: _SetBlock) -> np.ndarray:
    common_items = np.intersect1d(
        sorted_distinct(left.items), sorted_distinct(right.items), assume_unique=True
    )
    overlaps = np.zeros((len(left.ids), len(right.ids)), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // max(overlaps.shape)
    for start in range(0, len(common_items), chunk_size):
        items = common_items[start : start + chunk_size]
        overlaps += (left.inverted_lists(items).T @ right.inverted_lists(items)).astype(
            np.int64
        )
    return overlaps


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Reduce a bipartite adjacency matrix to a spanning forest by dropping redundant edges."""
    forest = np.zeros_like(adjacency)
    component_ids = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbours = np.flatnonzero(adjacency[row])
        merged_ids, first_indices = np.unique(
            component_ids[neighbours], return_index=True
        )
        forest[row, neighbours[first_indices]] = True
        component_ids[np.isin(component_ids, merged_ids)] = merged_ids[0]
    return forest


def _verify_tiles(
    threshold: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        for tile in zip(batch["left_sets"], batch["right_sets"]):
            left, right = (_SetBlock(sets.values) for sets in tile)
            overlaps = _compute_overlap_matrix(left, right)
            unions = left.sizes[:, None] + right.sizes - overlaps
            is_match = overlaps * threshold.denominator >= unions * threshold.numerator
            if left.ids[0] in right.ids:
                is_match &= left.ids[:, None] < right.ids
            rows, columns = np.nonzero(
                is_match
                if every_link or 1 in is_match.shape
                else _spanning_forest(is_match)
            )
            matches.append(
                (
                    left.ids[rows],
                    right.ids[columns],
                    overlaps[rows, columns] / unions[rows, columns],
                )
            )
        if matches:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*matches))),
                ["left_id", "right_id", "similarity"],
            )


def _filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that could collide with another, adding the posting list length as `crowd` for hot keys."""
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"),
        F.count_if("scans").alias("n_scanning"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    shared_keys = materialize_and_clean_shuffle(
        key_stats.filter("length > 1 AND n_scanning > 0")
    )
    size_filtered = postings.join(shared_keys, "key").filter(
        "reach >= least_size AND size <= most_reach"
    )
    candidate_postings = materialize_and_clean_shuffle(
        size_filtered.select(
            *postings.columns,
            F.when(F.col("n_scanning") > CROWD, F.col("length")).alias("crowd"),
        )
    )
    release(shared_keys)
    return candidate_postings


def _assign_pivots(
    sets: DataFrame, hot_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each set with a hot key the most central `pivot` of its keys, preferring pivots it is `linked` to."""
    centrality = hot_postings.groupBy("set_id").agg(F.sum("crowd").alias("centrality"))
    most_central = F.max(F.struct("centrality", F.col("set_id").alias("pivot"))).alias(
        "head"
    )
    key_pivots = materialize_and_clean_shuffle(
        hot_postings.join(centrality, "set_id").groupBy("key").agg(most_central)
    )
    pivot_pairs = (
        hot_postings.join(key_pivots, "key")
        .select("set_id", "head.*")
        .distinct()
        .join(sets, "set_id")
    )
    pivot_pairs = pivot_pairs.join(
        sets.toDF("pivot", "pivot_size", "pivot_items"), "pivot"
    )

    overlap = F.size(F.array_intersect("items", "pivot_items")).cast("bigint")
    union = F.col("size") + F.col("pivot_size") - overlap
    is_match = overlap * threshold.denominator >= union * threshold.numerator
    outcome = F.struct(
        is_match.alias("linked"),
        "centrality",
        "pivot",
        (overlap / union).alias("similarity"),
    )
    load = F.greatest(F.size("items") / BLOCK_ITEMS, F.lit(1 / BLOCK_SETS))
    scored_pairs = pivot_pairs.select(
        "set_id", load.alias("load"), outcome.alias("outcome")
    )
    best_pivots = scored_pairs.groupBy("set_id", "load").agg(
        F.max("outcome").alias("outcome")
    )
    assignments = materialize_and_clean_shuffle(
        best_pivots.select("set_id", "load", "outcome.*")
    )
    release(key_pivots)
    return assignments


def _with_block_ids(df: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """Add each set's `block`: (pivot, part), with part positive if linked and negative if not, or else (set_id, 0)."""
    singleton_block = F.struct(
        F.col("set_id").alias("family"), F.lit(0).cast("bigint").alias("part")
    )
    if blocks is None:
        return df.withColumn("block", singleton_block)
    return df.join(blocks.select("set_id", "block"), "set_id", "left").withColumn(
        "block", F.coalesce("block", singleton_block)
    )


def _pack_hot_postings(
    sets: DataFrame,
    candidate_postings: DataFrame,
    threshold: Fraction,
    every_link: bool,
) -> DataFrame | None:
    hot_postings = candidate_postings.filter("crowd IS NOT NULL")
    if hot_postings.isEmpty():
        return None
    assignments = _assign_pivots(sets, hot_postings, threshold)
    members = (
        assignments.withColumn("linked", F.lit(False)) if every_link else assignments
    )
    part_counts = materialize_and_clean_shuffle(
        members.groupBy("pivot", "linked").agg(F.ceil(F.sum("load")).alias("n_parts"))
    )
    part = (F.pmod(F.xxhash64("set_id"), "n_parts") + 1) * F.when(
        F.col("linked"), 1
    ).otherwise(-1)
    block = F.struct(F.col("pivot").alias("family"), part.alias("part"))
    blocks = materialize_and_clean_shuffle(
        members.join(part_counts, ["pivot", "linked"]).select(
            "set_id", block.alias("block"), "similarity"
        )
    )
    release(assignments, part_counts)
    return blocks


def _candidates(postings: DataFrame) -> DataFrame:
    """Return the block pairs (`left`, `right`) that collide at least twice, or once on a `decisive` posting."""
    block_aggs = [
        F.min("size").alias("size"),
        *(F.max(name).alias(name) for name in ("reach", "scans", "decisive")),
    ]
    block_group = F.struct(
        "block.family", F.signum("block.part").cast("int").alias("sign")
    )
    block_postings = materialize_and_clean_shuffle(
        postings.groupBy("key", "block")
        .agg(*block_aggs)
        .withColumn("side", block_group)
    )
    # Join through each key's block groups (`side`) so that blocks linked to the same pivot are never paired.
    key_groups = materialize_and_clean_shuffle(
        block_postings.groupBy("key", F.col("side").alias("other_side")).agg(
            F.min("scans").alias("scans_back")
        )
    )
    should_probe = "side < other_side OR (side > other_side AND NOT scans_back) OR (side = other_side AND side.sign < 0)"
    other_postings = block_postings.toDF(
        "key", *(f"other_{name}" for name in block_postings.columns[1:])
    )
    collisions = (
        block_postings.filter("scans")
        .join(key_groups, "key")
        .filter(should_probe)
        .join(other_postings, ["key", "other_side"])
    )
    candidates = materialize_and_clean_shuffle(
        collisions.filter("reach >= other_size AND other_reach >= size")
        .groupBy(
            F.least("block", "other_block").alias("left"),
            F.greatest("block", "other_block").alias("right"),
        )
        .agg(
            F.expr("count(*) > 1 OR bool_or(decisive OR other_decisive)").alias(
                "is_candidate"
            )
        )
        .filter("is_candidate")
    )
    release(block_postings, key_groups)
    return candidates


def verify_candidate_pairs(
    sets: DataFrame, postings: DataFrame, threshold: Fraction, every_link: bool = False
) -> DataFrame:
    """Materialize and return the candidate pairs (`left_id`, `right_id`) whose Jaccard `similarity` meets `threshold`.

    Unless `every_link` is set, a pair may be omitted if other pairs already connect the two sets. Both inputs are read
    several times, so they should come from a materialized DataFrame.
    """
    sets = sets.select("set_id", "size", "items")
    candidate_postings = _filter_candidate_postings(postings)
    blocks = _pack_hot_postings(sets, candidate_postings, threshold, every_link)
    candidates = _candidates(_with_block_ids(candidate_postings, blocks))
    block_sets = F.collect_list(F.struct(*sets.columns)).alias("sets")
    packed_blocks = materialize_and_clean_shuffle(
        _with_block_ids(sets, blocks).groupBy("block").agg(block_sets),
        _BLOCKS_PER_BATCH,
    )
    tiles = candidates.join(packed_blocks.toDF("left", "left_sets"), "left").join(
        packed_blocks.toDF("right", "right_sets"), "right"
    )
    links = tiles.select("left_sets", "right_sets").mapInArrow(
        partial(_verify_tiles, threshold, every_link), _LINK_SCHEMA
    )
    if blocks is not None:
        pivot_links = blocks.filter("block.part > 0 AND set_id <> block.family")
        links = links.union(pivot_links.select("block.family", "set_id", "similarity"))
    links = materialize_and_clean_shuffle(links)
    release(candidate_postings, candidates, packed_blocks, *filter(None, [blocks]))
    return links
