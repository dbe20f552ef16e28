"""Row filters with explicit null handling, since plain SQL predicates silently drop nulls."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import empty_to_null, matches_any

Bounds = Mapping[str, tuple[object, object]]


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull())


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep the rows where `column` equals `value`."""
    return df.filter(F.col(column) == value)


def filter_out_of_domain(
    df: DataFrame, column: str, allowed: Iterable[object]
) -> DataFrame:
    """Keep the rows whose value is null or not in `allowed`."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(*allowed))


def filter_missing(df: DataFrame, column: str, include_empty: bool = True) -> DataFrame:
    """Keep the rows whose value is null or, if `include_empty` is set, an empty string."""
    value = F.col(column)
    return df.filter(
        (empty_to_null(value.cast("string")) if include_empty else value).isNull()
    )


def filter_unmatched(
    df: DataFrame, column: str, patterns: Iterable[str], among: Column | None = None
) -> DataFrame:
    """Keep the non-null values that match no pattern, ignoring case. Rows where `among` is false are always kept."""
    unmatched = ~matches_any(F.col(column), patterns)
    return df.filter(unmatched if among is None else ~among | unmatched)


def filter_mismatched(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep the rows where two columns differ. A null on either or both sides counts as a mismatch."""
    return df.filter(F.coalesce(F.col(left_col) != F.col(right_col), F.lit(True)))


def within(bounds: Bounds) -> Column:
    """Build a predicate that each column is strictly between its (low, high) bounds. None means unbounded."""
    conditions = [
        F.col(name) > low for name, (low, _) in bounds.items() if low is not None
    ]
    conditions += [
        F.col(name) < high for name, (_, high) in bounds.items() if high is not None
    ]
    return reduce(and_, conditions, F.lit(True))


def filter_range(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep the rows `within` the bounds. Rows with a null in a bounded column are dropped."""
    return df.filter(within(bounds))


def drop_implausible(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where `condition` is true. Rows where it is null are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))
