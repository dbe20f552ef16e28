"""Data profiling summaries for exploring a table before writing rules for it."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from reelwright.functions.casts import finite_or_null
from reelwright.functions.text import matches_any
from reelwright.operators.columns import named
from reelwright.operators.ordering import summarize
from reelwright.operators.reshape import literal_map, create_literal_df, stack
from reelwright.operators.skew import lookup_join
from reelwright.scratch import materialize

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "max_value": 1.0,
}


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`n_rows`) of each `stage`."""
    counts = [
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("n_rows"))
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def null_profile(df: DataFrame) -> DataFrame:
    """Return null statistics for each `column_name`: `n_null`, `n_filled` and `null_share`."""
    non_null_counts = literal_map({name: F.count(named(name)) for name in df.columns})
    n_null = F.col("n_rows") - F.col("n_filled")
    return (
        df.agg(F.count("*").alias("n_rows"), non_null_counts.alias("filled"))
        .select("n_rows", F.explode("filled").alias("column_name", "n_filled"))
        .select(
            "column_name",
            n_null.alias("n_null"),
            "n_filled",
            F.try_divide(n_null, "n_rows").alias("null_share"),
        )
    )


def value_counts(
    df: DataFrame, column: str, dropna: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows (`n_rows`) for each distinct value, grouped by `by`. An array counts as a single value."""
    values = df.filter(F.col(column).isNotNull()) if dropna else df
    return values.groupBy(*by, column).agg(F.count("*").alias("n_rows"))


def with_frequency_rank(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the rank `place` to `value_counts` output: 1 plus the number of more frequent values in the group.

    Only the distinct frequencies are ranked, and n rows have fewer than sqrt(2n) of those.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("n_rows"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).cast("int")
    frequency_ranks = (
        counts.groupBy(*by, "n_rows").count().select(*by, "n_rows", rank.alias("place"))
    )
    return counts.join(frequency_ranks, [*by, "n_rows"]).select(
        *counts.columns, "place"
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count (`n_values`) per `column_name`. Null counts as a value, as does a whole array."""
    # Adding zero normalizes -0.0 to 0.0.
    values = {
        name: named(name) + 0 if sql_type in ("float", "double") else named(name)
        for name, sql_type in df.dtypes
    }
    json_values = {name: [F.to_json(F.array(value))] for name, value in values.items()}
    counts = (
        df.select(stack(["column_name", "value"], json_values))
        .distinct()
        .groupBy("column_name")
        .count()
    )
    column_names = create_literal_df(
        df.sparkSession, list(zip(df.columns)), "column_name string"
    )
    return column_names.join(counts, "column_name", "left").select(
        "column_name", F.zeroifnull("count").alias("n_values")
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Return one row per `column_name`, with `is_constant` and `only_value`. Null counts as a value."""
    column_stats = {}
    for field in df.schema:
        value = named(field.name)
        if isinstance(field.dataType, MapType):
            value = F.sort_array(F.map_entries(value))
        n_rows = F.count("*")
        n_non_null = F.count(value)
        min_value = F.min(value)
        is_constant = (n_rows > 0) & (
            (n_non_null == 0) | ((n_non_null == n_rows) & (min_value == F.max(value)))
        )
        column_stats[field.name] = (
            is_constant,
            F.when(is_constant, min_value.cast("string")),
        )
    return df.agg(stack(["column_name", "is_constant", "only_value"], column_stats))


def pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the values in each column that match each of its named regex patterns, ignoring case.

    Returns one row per `field` and `pattern_name`, with `n_values` and `n_matched`.
    """
    counts = {
        (column, name): (
            F.count(column),
            F.count_if(matches_any(F.col(column), [pattern])),
        )
        for column, column_patterns in patterns.items()
        for name, pattern in column_patterns.items()
    }
    return df.agg(stack(["field", "pattern_name", "n_values", "n_matched"], counts))


def describe_numeric(values: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each of `measures`.

    `values` has `measure` and `value` columns; nulls, NaN and infinities are ignored.
    """
    summaries = summarize(
        values.withColumn("value", finite_or_null(F.col("value"))),
        ["measure"],
        "value",
        SUMMARY_QUANTILES,
    )
    all_measures = create_literal_df(
        values.sparkSession, [(measure,) for measure in measures], "measure string"
    )
    return all_measures.join(summaries, "measure", "left").fillna({"n_values": 0})


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the index of the value's equal-width bin, or 0 if `low` equals `high`. The last bin includes `high`."""
    index = F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1))
    return (
        F.when(low == high, 0)
        .when(value == high, bins - 1)
        .otherwise(index)
        .cast("int")
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of the finite values: `bin_no`, `bin_low`, `bin_high` and `n_rows`.

    Empty bins are included. If all values are equal, the bins span that value plus or minus 0.5.
    """
    values = df.select(finite_or_null(F.col(column)).alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0.0, 1.0, 0
    elif low == high:
        low, high = low - 0.5, high + 0.5

    binned = values.select(
        _bin_index(F.col("value"), F.lit(low), F.lit(high), bins).alias("bin_no"),
        F.lit(1).alias("n"),
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    edge_indices = {"bin_low": F.col("bin_no"), "bin_high": F.col("bin_no") + 1}
    return (
        binned.union(all_bins)
        .groupBy("bin_no")
        .agg(
            *(
                (low + index * (high - low) / bins).alias(name)
                for name, index in edge_indices.items()
            ),
            F.sum("n").alias("n_rows"),
        )
    )


def pair_density(points: DataFrame, by: str, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram of the points (`x`, `y`) in each group, binned over that group's own ranges.

    Returns the non-empty cells: `x_bin`, `y_bin` and `n_rows`, with `x_min`, `x_max`, `y_min`, `y_max`.
    """
    points = materialize(points.select(by, "x", "y").dropna())
    bounds = {
        "x_min": F.min("x"),
        "x_max": F.max("x"),
        "y_min": F.min("y"),
        "y_max": F.max("y"),
    }
    ranges = points.groupBy(by).agg(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    bin_columns = {
        f"{axis}_bin": _bin_index(
            F.col(axis), F.col(f"{axis}_min"), F.col(f"{axis}_max"), bins
        )
        for axis in "xy"
    }
    binned = lookup_join(points, ranges, [by]).withColumns(bin_columns)
    return (
        binned.groupBy(by, *bin_columns, *bounds)
        .agg(F.count("*").alias("n_rows"))
        .select(by, *bin_columns, "n_rows", *bounds)
    )
