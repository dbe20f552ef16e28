"""Ranking, counting and pivoting within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.columns import collect_column_specs


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys form one group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def group_count(df: DataFrame, keys: Sequence[str], counted: str) -> DataFrame:
    """Count the non-null values of `counted` per key as `count`. Null and NaN keys are dropped."""
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(counted).alias("count"))
    )


def collect_pivot_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a pivot column in ascending order."""
    return sorted(
        value
        for (value,) in collect_column_specs(df.select(column).dropna().distinct())
    )


def pivot_counts(
    counts: DataFrame, index: str, column: str, values: Sequence | None = None
) -> DataFrame:
    """Pivot a `group_count` result to one row per `index` and one column per value. Missing combinations are null."""
    values = collect_pivot_values(counts, column) if values is None else list(values)
    return (
        counts.groupBy(index)
        .pivot(column, values)
        .sum("count")
        .toDF(index, *map(str, values))
    )
