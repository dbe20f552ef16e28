"""Join two sources and reconcile their conflicting columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.columns import drop_columns, rename_columns
from reelwright.operators.skew import HotKeys, lookup_join


@dataclass(frozen=True)
class PrecedenceRule:
    """Populate `out` from `primary`. With `fill_zeros`, fall back to `secondary` where `primary` is 0."""

    out: str
    primary: str
    secondary: str
    fill_zeros: bool = False


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Inner-join two sources, adding suffixes to the non-key columns they share.

    `left` must be unique on the join key. Every matching row of `right` produces an output row,
    including duplicates. Null keys do not match unless `null_safe` is set.
    """
    shared_columns = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        rename_columns(side, {name: name + suffix for name in shared_columns})
        for side, suffix in zip((left, right), suffixes)
    )
    if not null_safe:
        return lookup_join(right, left, [on])
    # Wrap the join key in a struct, because struct equality treats null fields as equal.
    joined = lookup_join(
        right.withColumn(on, F.struct(on)), left.withColumn(on, F.struct(on)), [on]
    )
    return joined.withColumn(on, F.col(on)[on])


def join_enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Enrich `left` with the columns of `right` using a left join. `right` must be unique on the join key.

    Pass `hot_keys` if they can be computed from a table that is cheaper to read than `left`.
    """
    hot_keys = hot_keys or HotKeys(left, [left_on])
    enriched = hot_keys.join(left, rename_columns(right, {right_on: left_on}), "left")
    return enriched.select(
        *left.columns, *(name for name in right.columns if name != right_on)
    )


def replace_zero(primary: Column, fallback: Column) -> Column:
    """Return `fallback`, even if null, where `primary` is exactly 0. A null `primary` stays null."""
    return F.when(primary == 0, fallback).otherwise(primary)


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Replace zeros in `primary` with `fallback`, then drop `fallback`."""
    return drop_columns(
        df.withColumn(primary, replace_zero(F.col(primary), F.col(fallback))),
        [fallback],
    )


def reconcile_sources(joined: DataFrame, rules: Sequence[PrecedenceRule]) -> DataFrame:
    """Merge each pair of conflicting columns into one according to its precedence rule."""
    reconciled = drop_columns(
        joined, [rule.secondary for rule in rules if not rule.fill_zeros]
    )
    for rule in rules:
        if rule.fill_zeros:
            reconciled = fill_zero_from(reconciled, rule.primary, rule.secondary)
    return rename_columns(reconciled, {rule.primary: rule.out for rule in rules})


def diff_tables(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots of a table on a unique key, returning each `change` and, for updates, `changed_columns`."""
    columns = [name for name in before.columns if name != key]
    old, new = F.col("old"), F.col("new")
    changed_columns = F.array_compact(
        F.array(*(F.when(~old[name].eqNullSafe(new[name]), name) for name in columns))
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.select(key, F.struct(*columns).alias("old"))
        .join(after.select(key, F.struct(*columns).alias("new")), key, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            key,
            change_type.alias("change"),
            F.when(change_type == "updated", changed_columns).alias("changed_columns"),
        )
    )
