"""Single-pass approximate aggregations with bounded memory usage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of 0.8%. Small sets are stored exactly.
DISTINCT_PRECISION = 14
# A frequency sketch of this size has an error below 0.03% of the row count.
MAX_TRACKED_ITEMS = 10_000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A single task merges all partial sketches, so the input is coalesced to at most this many partitions.
MAX_SKETCHES = 4_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate an integer column into a mergeable HyperLogLog sketch of its distinct values."""
    return F.hll_sketch_agg(value, DISTINCT_PRECISION)


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Estimate which values occur in at least a `min_support` fraction of rows. All columns must have the same type.

    Returns `column_name`, `value` and `approx_rows`, with at most 1 / `min_support` rows per column.
    Only one sketch per task and column is shuffled.
    """
    k = int(1 / min_support)
    top_k_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(name), F.lit(k), F.lit(MAX_TRACKED_ITEMS)
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        df.coalesce(MAX_SKETCHES)
        .agg(F.count("*").alias("n_rows"), F.array(*top_k_exprs).alias("tops"))
        .select("n_rows", F.inline("tops"))
        .select("n_rows", "column_name", F.inline("top").alias("value", "approx_rows"))
        .filter(F.col("approx_rows") >= min_support * F.col("n_rows"))
        .drop("n_rows")
    )


def approx_percentiles(
    df: DataFrame, measures: Mapping[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    """Return `n_values` and `approx_value` per `measure` and `pct`, omitting measures that have no values."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n_values"),
            F.percentile_approx(
                value.cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("values"),
        )
        for name, value in measures.items()
    ]
    values_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        df.coalesce(MAX_SKETCHES)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "measure",
            "n_values",
            F.explode(values_by_percentile).alias("pct", "approx_value"),
        )
        .select("measure", "pct", "n_values", "approx_value")
    )
