"""Exact co-occurrence counts: the number of groups that two items share, such as the users who rated two films.

This is the product of a sparse item-by-group matrix with its transpose. Items are indexed by ascending frequency
and partitioned into blocks of equal work. A tile holds the pairs whose less frequent item is in one block, so a hot
item's pairs are spread over all tiles. Each group is shuffled to its tiles as arrays of item codes, never as pairs,
and a task computes its tile's product in numpy and returns only the qualifying pairs. The number of blocks grows
with the data, so the work per tile stays bounded. Tiles run in waves, so only one wave's shuffle data is on disk.

If at least k shared groups are required, the k - 1 largest groups cannot qualify a pair on their
own. They are excluded from the product, then added from a bitmask to the counts of the pairs found in other groups.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.aggregates import top_n_per_group
from reelwright.operators.ordering import OrderedGroups
from reelwright.operators.skew import lookup_join
from reelwright.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffles_freed,
)
from reelwright.session import (
    register_pickle_by_value,
    compute_task_count,
    compute_task_count_for_rows,
)

register_pickle_by_value(__name__)

# Groups with more items than this are treated as large.
LARGE_GROUP = 2_000
# Target multiplications per tile, which take a few hundred megabytes of memory.
TILE_PRODUCTS = 12_000_000
# Minimum multiplications per tile; less work does not justify the overhead of another task.
MIN_TILE_PRODUCTS = 100_000
# Multiplications per input row in each wave. Each one shuffles at most four bytes.
WAVE_PRODUCTS_PER_MEMBER = 8
# Minimum tiles per core in each wave.
WAVE_TILES_PER_CORE = 4

_PAIR_COLUMNS = ("item", "other", "n_shared", "similarity")
_PAIR_SCHEMA = "item bigint, other bigint, n_shared bigint, similarity double"
_CODE_BITS = 32

# Computes a similarity from three group counts: shared, the item's and the other item's. It must work on
# both Spark columns and numpy arrays.
SimilarityMeasure = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def jaccard(
    n_shared: np.ndarray, n_item: np.ndarray, n_other: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity: the fraction of groups containing either item that contain both."""
    return n_shared / (n_item + n_other - n_shared)


def confidence(
    n_shared: np.ndarray, n_item: np.ndarray, n_other: np.ndarray
) -> np.ndarray:
    """Return the fraction of the item's groups that also contain the other item."""
    return n_shared / n_item


def _num_mask_bits(min_shared: int) -> int:
    """Return how many of the largest groups to exclude from the product. Their bitmask must fit in a byte."""
    return min(min_shared - 1, 8)


def _encode_item_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Pack each (left, right) pair of item codes in a row into an int64 key, keeping pairs with left < right."""
    n_right = batch["right_items"].value_lengths().to_numpy().astype(np.int64)
    row_indices = batch["left_items"].value_parent_indices().to_numpy()
    fan_out = n_right[row_indices]
    right_indices = np.repeat(
        np.cumsum(n_right)[row_indices] - np.cumsum(fan_out), fan_out
    ) + np.arange(fan_out.sum())
    left = np.repeat(batch["left_items"].flatten().to_numpy().astype(np.int64), fan_out)
    right = batch["right_items"].flatten().to_numpy()[right_indices]
    return (left << _CODE_BITS | right)[left < right]


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys, counts = map(np.concatenate, zip(*partial_counts))
    pair_keys, inverse_indices = np.unique(pair_keys, return_inverse=True)
    return pair_keys, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_pairs(products: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct pair keys and their counts, aggregating each full buffer to bound memory for hot items."""
    totals = np.empty(0, np.int64), np.empty(0, np.int64)
    while True:
        buffer = []
        for chunk in products:
            buffer.append(chunk)
            if sum(map(len, buffer)) > 2 * TILE_PRODUCTS:
                break
        if not buffer:
            return totals
        buffer_counts = np.unique(np.concatenate(buffer), return_counts=True)
        totals = (
            _merge_counts(totals, buffer_counts) if len(totals[0]) else buffer_counts
        )


def _top_k_candidate_mask(
    items: np.ndarray, similarity: np.ndarray, other_tags: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of pairs that could be in an item's top `k`. Pairs must be sorted by the other item's code.

    Codes follow ID order only within a tag, so a tie at the cutoff keeps the first `k` pairs of each tag.
    """
    order = np.lexsort((-similarity, items))
    positions = np.arange(len(items))
    is_run_start = np.zeros(len(items), bool)
    run_starts = []
    for values in (items[order], similarity[order], other_tags[order]):
        is_run_start[1:] |= values[1:] != values[:-1]
        run_starts.append(np.maximum.accumulate(positions * is_run_start))
    item_start, tie_start, tag_start = run_starts
    return order[(tie_start - item_start < k) & (positions - tag_start < k)]


def _count_tile_overlaps(
    batches: Iterator[pa.RecordBatch],
    tag_runs: np.ndarray,
    min_shared: int,
    k: int | None,
    measure: SimilarityMeasure,
) -> Iterator[pa.RecordBatch]:
    """Yield the tile's qualifying pairs in both directions. `tag_runs` has one (first code, tag) row per tag."""
    (first_codes, tags), mask_bits = tag_runs.T, _num_mask_bits(min_shared)

    def lookup_tags(codes: np.ndarray) -> np.ndarray:
        return tags[np.searchsorted(first_codes, codes, "right") - 1]

    pair_keys, n_shared = _count_pairs(map(_encode_item_pairs, batches))
    is_candidate = (
        n_shared
        + np.bitwise_count(lookup_tags(pair_keys >> _CODE_BITS) & (2**mask_bits - 1))
        >= min_shared
    )
    left = pair_keys[is_candidate] >> _CODE_BITS
    right = pair_keys[is_candidate] & (2**_CODE_BITS - 1)
    left_tags = lookup_tags(left)
    right_tags = lookup_tags(right)
    n_shared = n_shared[is_candidate] + np.bitwise_count(
        left_tags & right_tags & (2**mask_bits - 1)
    )

    qualified = np.flatnonzero(n_shared >= min_shared)
    sides, n_shared = [
        (left[qualified], left_tags[qualified]),
        (right[qualified], right_tags[qualified]),
    ], n_shared[qualified]
    for (item, item_tags), (other, other_tags) in (sides, sides[::-1]):
        similarity = measure(n_shared, item_tags >> mask_bits, other_tags >> mask_bits)
        selection = (
            slice(None)
            if k is None
            else _top_k_candidate_mask(item, similarity, other_tags, k)
        )
        yield pa.record_batch(
            [column[selection] for column in (item, other, n_shared, similarity)],
            names=_PAIR_COLUMNS,
        )


def _compute_group_stats(
    members: DataFrame, n_largest: int
) -> tuple[list[int], DataFrame, int]:
    """Return the largest groups, the `size` of each other multi-item group, and those others' multiplication count."""
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    sizes, metrics = materialize_with_metrics(
        sizes, products=F.zeroifnull(F.sum(F.pow("size", 2)))
    )
    largest_groups = dict(
        sizes.orderBy(F.desc("size"), "group").limit(n_largest).collect()
    )
    n_products = int(metrics["products"]) - sum(
        size**2 for size in largest_groups.values()
    )
    return (
        list(largest_groups),
        sizes.filter(~F.col("group").isin(list(largest_groups))),
        n_products,
    )


def _index_items(
    members_with_size: DataFrame,
    largest_groups: list[int],
    min_shared: int,
    tile_products: int,
) -> DataFrame:
    """Assign an integer `code`, a `block` and a `tag` to each item in at least `min_shared` groups.

    The tag packs the item's group count into the high bits and a bitmask of the largest groups into the low bits.
    """
    group_bits = (
        F.count_if(F.col("group") == group) * 2**bit
        for bit, group in enumerate(largest_groups)
    )
    tag = F.when(
        F.count("*") >= min_shared,
        sum(group_bits, F.count("*") * 2 ** _num_mask_bits(min_shared)),
    )
    items = (
        members_with_size.groupBy("item")
        .agg(tag.alias("tag"), F.sum("size").alias("work"))
        .dropna()
    )
    ranked = OrderedGroups.of(items, [], ["tag", "item"]).with_sums(
        {"code": F.lit(1), "through": F.col("work")}
    )
    block = (
        F.floor((F.col("through") - F.col("work")) / tile_products)
        .cast("int")
        .alias("block")
    )
    return materialize(
        ranked.rows.select("item", "tag", F.col("code").cast("int"), block)
    )


def _build_small_group_lists(groups: DataFrame) -> DataFrame:
    """Return one row per group and `left` block it spans, with the group's items in that block and later ones.

    `groups` has `items` and their `blocks` in descending order, so the block's own items come last, from `left_from`.
    """
    members = groups.select(
        "items", "blocks", F.posexplode("blocks").alias("place", "left")
    )
    is_last_in_block = ~F.get("blocks", F.col("place") + 1).eqNullSafe(F.col("left"))
    return members.filter(is_last_in_block & (F.col("place") > 0)).select(
        "left",
        F.array_position("blocks", F.col("left")).cast("int").alias("left_from"),
        F.slice("items", 1, F.col("place") + 1).alias("right_items"),
    )


def _build_large_group_lists(
    indexed_members: DataFrame, wave: range | None = None
) -> DataFrame:
    """Return one row per group and pair of blocks it spans, with its items in each, for `left` blocks in `wave`.

    A group with n items has at most TILE_PRODUCTS / n + 1 in a block, which bounds the array sizes. The
    join key includes the block pair, so the rows of one group are distributed across many tasks.
    """
    item_lists = indexed_members.groupBy("group", "block").agg(
        F.collect_list("item").alias("items")
    )
    group_blocks = item_lists.groupBy("group").agg(
        F.collect_list("block").alias("blocks")
    )
    replicated = (
        item_lists.join(group_blocks, "group")
        .repartition("group", "block")
        .withColumn("to", F.explode("blocks"))
    )
    left = replicated.filter("block <= to").select("group", "block", "to", "items")
    right = replicated.filter("to <= block").select("group", "to", "block", "items")
    join_keys = ["group", "left", "right"]
    block_pairs = left.toDF(*join_keys, "left_items").join(
        right.toDF(*join_keys, "right_items"), join_keys
    )
    return block_pairs if wave is None else _filter_to_wave(block_pairs, wave)


def _filter_to_wave(item_lists: DataFrame, wave: range) -> DataFrame:
    return item_lists.filter(F.col("left").between(wave[0], wave[-1]))


def _build_tiles(
    small_groups: DataFrame, large_members: DataFrame | None, wave: range
) -> DataFrame:
    """Repartition the item lists of small and large groups into one wave's tiles, keyed by `left` block."""
    item_lists = _filter_to_wave(
        _build_small_group_lists(small_groups), wave
    ).withColumn("left_items", F.lit(None).cast("array<int>"))
    if large_members is not None:
        large_group_lists = _build_large_group_lists(large_members, wave).drop(
            "group", "right"
        )
        item_lists = item_lists.unionByName(large_group_lists, allowMissingColumns=True)
    left_items = F.coalesce(
        "left_items", F.slice("right_items", "left_from", F.size("right_items"))
    )
    tiles = item_lists.repartitionById(len(wave), F.col("left") - wave[0])
    return tiles.select("left", left_items.alias("left_items"), "right_items")


def _materialize_groups(
    members_with_size: DataFrame, items: DataFrame, n_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize groups using item codes: one row of arrays per small group, and one row per large-group member."""
    indexed_members = lookup_join(
        members_with_size.dropna(subset="size"), items.drop("tag"), ["item"]
    )
    indexed_members = indexed_members.select(
        "group", "size", F.col("code").alias("item"), "block"
    )
    is_large = F.col("size") > LARGE_GROUP
    sorted_arrays = (
        F.sort_array(F.collect_list(name), asc=False).alias(f"{name}s")
        for name in ("item", "block")
    )
    small_groups = (
        indexed_members.filter(~is_large)
        .repartition(n_partitions, "group")
        .groupBy("group")
        .agg(*sorted_arrays)
    )
    return materialize(small_groups.drop("group")), materialize(
        indexed_members.filter(is_large).drop("size")
    )


def _restore_item_ids(pairs: DataFrame, items: DataFrame) -> DataFrame:
    for column in ("other", "item"):
        id_lookup = items.select(F.col("code").cast("bigint"), "item").toDF(
            column, "id"
        )
        pairs = (
            pairs.join(id_lookup, column)
            .withColumn(column, F.col("id"))
            .select(*_PAIR_COLUMNS)
        )
    return pairs


def _compute_overlaps(
    members: DataFrame, min_shared: int, k: int | None, measure: SimilarityMeasure
) -> DataFrame:
    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_tile_overlaps(batches, tag_runs, min_shared, k, measure)

    def filter_top_k_with_ties(pairs: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy("item").orderBy(F.desc("similarity")))
        return (
            pairs
            if k is None
            else pairs.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank")
        )

    spark = members.sparkSession
    n_members = members.count()
    with shuffles_freed(spark):
        largest_groups, sizes, n_products = _compute_group_stats(
            members, _num_mask_bits(min_shared)
        )
        n_tiles = compute_task_count(
            spark, n_products, MIN_TILE_PRODUCTS, TILE_PRODUCTS
        )
        tile_products = n_products // n_tiles + 1
        members_with_size = materialize(lookup_join(members, sizes, ["group"], "left"))
        items = _index_items(
            members_with_size, largest_groups, min_shared, tile_products
        )
        # Having t distinct group counts requires t * t / 2 member rows, so the tags are few enough to collect.
        tag_runs = np.array(
            sorted(
                (code, tag) for tag, code in items.groupBy("tag").min("code").collect()
            )
        )
        small_groups, large_members = _materialize_groups(
            members_with_size, items, compute_task_count_for_rows(spark, n_members)
        )
        release(members_with_size)

        min_tiles_per_wave = WAVE_TILES_PER_CORE * spark.sparkContext.defaultParallelism
        tiles_per_wave = max(
            min_tiles_per_wave,
            math.ceil(WAVE_PRODUCTS_PER_MEMBER * n_members / tile_products),
        )
        large_members_or_none = None if large_members.isEmpty() else large_members
        wave_results = []
        for wave_start in range(0, n_tiles, tiles_per_wave):
            tiles = _build_tiles(
                small_groups,
                large_members_or_none,
                range(wave_start, min(wave_start + tiles_per_wave, n_tiles)),
            )
            wave_results.append(
                materialize(
                    tiles.groupBy("left").applyInArrow(process_tile, _PAIR_SCHEMA)
                )
            )
        release(small_groups, large_members)
    return _restore_item_ids(
        filter_top_k_with_ties(reduce(DataFrame.union, wave_results)), items
    )


def find_overlapping_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Return every (`item`, `other`) pair, in both directions, that shares at least `min_shared` groups.

    `members` holds distinct pairs of bigint `group` and `item`, with fewer than 2^31 distinct items, and should be
    materialized. The result also has `n_shared` and the Jaccard `similarity`.
    """
    return _compute_overlaps(members, min_shared, k=None, measure=jaccard)


def find_nearest_items(
    members: DataFrame, min_shared: int, k: int, measure: SimilarityMeasure = jaccard
) -> DataFrame:
    """Return each item's `k` most similar overlapping pairs, ranked in `place`. Ties go to the lower `other`."""
    return top_n_per_group(
        _compute_overlaps(members, min_shared, k, measure),
        ["item"],
        [F.desc("similarity"), "other"],
        k,
    )
