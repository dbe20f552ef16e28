"""Row slicing and sampling for manual inspection."""

import random
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.ordering import OrderedGroups
from reelwright.operators.reshape import literal_map

SAMPLING_BUCKETS = 8192
# Each task returns its own top rows, so capping the task count bounds the size of the final merge.
MAX_RANKING_TASKS = 1_000


def slice_rows(
    df: DataFrame, order: str, n: int, offset: int = 0, from_end: bool = False
) -> DataFrame:
    """Return `n` consecutive rows at `offset` from the start or end, with their zero-based index as `row_no`.

    `order` must be unique. Only that column is sorted; the full rows are then fetched via predicate pushdown.
    """
    sorted_df = (
        df.select(order)
        .coalesce(MAX_RANKING_TASKS)
        .orderBy(F.desc(order) if from_end else F.asc(order))
    )
    sort_keys = [
        sort_key for (sort_key,) in sorted_df.offset(offset).limit(n).collect()
    ]
    if not sort_keys:
        return df.withColumn("row_no", F.lit(0).cast("bigint")).limit(0)
    sorted_index = offset + F.array_position(F.lit(sort_keys), F.col(order)) - 1
    row_no = df.count() - 1 - sorted_index if from_end else sorted_index
    return df.filter(F.col(order).isin(sort_keys)).withColumn("row_no", row_no)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly `n` rows, or all rows if there are fewer. Duplicates count as separate rows.

    The sample depends only on the data and the seed, not on partitioning or storage order. Rows are
    ordered by hash bucket and then by value, and `n` indices into that ordering are sampled. One pass
    computes the bucket sizes, so only buckets containing a sampled index need to be sorted.
    """
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.hash(*df.columns), F.lit(SAMPLING_BUCKETS))
    )
    bucket_sizes = dict(bucketed_df.groupBy("_bucket").count().collect())
    bucket_offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(SAMPLING_BUCKETS)),
    ]
    if bucket_offsets[-1] <= n:
        return df

    indices_by_bucket: dict[int, list[int]] = {}
    for index in random.Random(seed).sample(range(bucket_offsets[-1]), n):
        bucket = bisect_right(bucket_offsets, index) - 1
        indices_by_bucket.setdefault(bucket, []).append(index - bucket_offsets[bucket])

    counts_df = (
        bucketed_df.filter(F.col("_bucket").isin(*indices_by_bucket))
        .groupBy(*bucketed_df.columns)
        .agg(F.count("*").alias("_n"))
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, ["_bucket"], df.columns)
        .with_sums({"_end": F.col("_n")})
        .rows
    )
    bucket_indices = literal_map(indices_by_bucket)[F.col("_bucket")]
    row_indices = F.filter(
        bucket_indices,
        lambda index: index.between(F.col("_end") - F.col("_n"), F.col("_end") - 1),
    )
    return cumulative_df.select(
        *df.columns, F.explode(row_indices).alias("_place")
    ).drop("_place")
