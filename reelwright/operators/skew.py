"""Skew-resistant joins and group aggregates for data in which a few keys account for many of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and
never splits a window partition. This module detects hot keys with a sketch and avoids shuffling their
rows by broadcasting the matching lookup rows or aggregates, at most one row per hot key.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.sketches import approx_frequent_values
from reelwright.scratch import materialize

# A key is hot if it meets both thresholds. The minimum share caps the number of hot keys at 2,000.
HOT_SHARE = 0.0005
HOT_ROWS = 100_000
# Input limits for a single task, regardless of skew. Byte size alone is misleading because hot keys compress well.
TASK_BYTES, TASK_ROWS = 16 * 2**20, 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the on-disk size for a full table scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= TASK_BYTES and df.count() <= TASK_ROWS


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


class HotKeys:
    """The hot values of `keys` in `df`, detected on first use and cached.

    The methods accept any DataFrame with these key columns, such as one derived from `df`. Which
    keys are classified as hot affects only performance, never results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = df, list(keys)

    @cached_property
    def _is_hot(self) -> Column | None:
        if fits_one_task(self._rows):
            return None
        key_hash = F.xxhash64(*self._keys)
        frequent_df = approx_frequent_values(
            self._rows.select(key_hash.alias("key")), ["key"], HOT_SHARE
        )
        hot_hashes = [
            row.value
            for row in frequent_df.filter(F.col("approx_rows") >= HOT_ROWS).collect()
        ]
        return key_hash.isin(hot_hashes) if hot_hashes else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into regular and hot-key rows. The second element is None if there are no hot keys."""
        if self._is_hot is None:
            return df, None
        return df.filter(~self._is_hot), df.filter(self._is_hot)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` (inner, left, semi or anti) to `lookup`, which must have at most one row per join key."""
        if fits_broadcast(lookup) or self._is_hot is None:
            return df.join(lookup, self._keys, how)
        (regular_df, hot_df), (regular_lookup, hot_lookup) = self.split(df), self.split(
            materialize(lookup)
        )
        hot_joined_df = hot_df.join(F.broadcast(hot_lookup), self._keys, how)
        return regular_df.join(regular_lookup, self._keys, how).unionByName(
            hot_joined_df
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup`, which must have at most one row per join key."""
    return HotKeys(df, keys).join(df, lookup, how)


def union_with_group_aggregates(
    regular_df: DataFrame,
    hot_df: DataFrame | None,
    keys: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add per-key aggregates to both outputs of `HotKeys.split` and union them. Keys must not be null."""
    window = Window.partitionBy(*keys)
    result = regular_df.withColumns(
        {name: agg_expr.over(window) for name, agg_expr in totals.items()}
    )
    if hot_df is None:
        return result
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return result.unionByName(hot_df.join(F.broadcast(hot_aggregates), list(keys)))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add each group's aggregates to all of its rows. Keys must not be null."""
    return union_with_group_aggregates(*HotKeys(df, keys).split(df), keys, totals)
