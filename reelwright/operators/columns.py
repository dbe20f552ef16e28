"""Column selection and renaming. Unlike Spark's own methods, these helpers raise on a missing column."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_NULL_SHARE = 0.9
MAX_TABLE_WIDTH = 10_000
# Stored tables with a data-dependent schema are split into groups of this many columns.
GROUP_WIDTH = 1_000


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise KeyError(f"No such columns: {missing}")


def collect_column_specs(specs: DataFrame) -> list[Row]:
    """Collect one row per output column, raising if there are more than `MAX_TABLE_WIDTH`."""
    rows = specs.limit(MAX_TABLE_WIDTH + 1).collect()
    if len(rows) > MAX_TABLE_WIDTH:
        raise ValueError(
            f"The data calls for more than {MAX_TABLE_WIDTH} columns; keep it in long form."
        )
    return rows


def iter_column_groups(specs: DataFrame, key: str) -> Iterator[list[Row]]:
    """Paginate materialized column specs in `key` order. Always yields at least one page, which may be empty."""
    remaining = specs
    while True:
        rows = remaining.orderBy(key).limit(GROUP_WIDTH + 1).collect()
        yield rows[:GROUP_WIDTH]
        if len(rows) <= GROUP_WIDTH:
            return
        remaining = specs.filter(named(key) >= rows[-1][key])


def column_group_table_name(table: str, group_no: int) -> str:
    """Return the table name for a 1-based column group: `wide`, `wide_2`, `wide_3` and so on."""
    return table if group_no == 1 else f"{table}_{group_no}"


def select_ordered(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return df.select(*map(named, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that two columns can swap names."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def value_label(value: object) -> str:
    """Format a value for use in a column name: 0.5 becomes `0_5` and -1.0 becomes `minus_1_0`."""
    return str(value).replace(".", "_").replace("-", "minus_").replace("+", "")


def prefix_columns(df: DataFrame, prefix: str, skip: Sequence[str] = ()) -> DataFrame:
    """Rename the value columns of a pivot to `prefix` followed by their `value_label`."""
    return rename_columns(
        df,
        {name: prefix + value_label(name) for name in df.columns if name not in skip},
    )


def fill_nulls(df: DataFrame, names: Sequence[str], value: object = 0) -> DataFrame:
    """Replace nulls with `value` in the given columns only."""
    require_columns(df, names)
    return df.withColumns(
        {name: F.coalesce(named(name), F.lit(value)) for name in names}
    )


def is_dense(
    n_null: Column | int, n_rows: Column | int, max_null_share: float = MAX_NULL_SHARE
) -> Column | bool:
    """Check that the share of nulls is strictly below `max_null_share`, without floating-point rounding error."""
    threshold = Fraction(str(max_null_share))
    return n_null * threshold.denominator < n_rows * threshold.numerator


def drop_sparse_columns(
    df: DataFrame, max_null_share: float = MAX_NULL_SHARE, protected: Sequence[str] = ()
) -> DataFrame:
    """Keep the `protected` columns and those whose share of nulls is strictly below `max_null_share`."""
    n_rows, *non_null_counts = df.agg(
        F.count("*"), *(F.count(named(name)) for name in df.columns)
    ).first()
    dense_columns = {
        name
        for name, n_non_null in zip(df.columns, non_null_counts)
        if is_dense(n_rows - n_non_null, n_rows, max_null_share)
    }
    return select_ordered(
        df, [name for name in df.columns if name in dense_columns or name in protected]
    )
