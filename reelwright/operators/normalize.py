"""Turning text and loosely typed columns into typed ones.

Putting these expressions together takes hundreds of calls into the JVM, so each is built once per
column name and then reused.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import quantities
from reelwright.functions.casts import epoch_time, read_as
from reelwright.functions.json_values import as_texts, flatten_list
from reelwright.functions.text import extract_first_match


class UnparseableValueError(ValueError):
    """A column that must have a type holds text that cannot be read as that type."""


@cache
def _apply_to_column(
    function: Callable[..., Column], column: str, *options: object
) -> Column:
    return function(F.col(column), *options)


def extract_id(df: DataFrame, column: str, pattern: str, out: str) -> DataFrame:
    """Add the leftmost match of `pattern`, or null."""
    return df.withColumn(out, extract_first_match(F.col(column), [pattern]))


def to_text_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn VARIANT columns that hold text or lists of text into lists of text."""
    return df.withColumns({name: _apply_to_column(as_texts, name) for name in columns})


def flatten_lists(
    df: DataFrame, columns: Sequence[str], separator: str = " "
) -> DataFrame:
    """Turn VARIANT columns that hold text or lists of text into text."""
    return df.withColumns(
        {name: _apply_to_column(flatten_list, name, separator) for name in columns}
    )


def normalize_money(
    df: DataFrame, column: str, out: str, citations: bool = False
) -> DataFrame:
    """Add the first dollar amount in free text, or null. Other currencies are not converted."""
    tokens = df.withColumn(
        out, _apply_to_column(quantities.money_token, column, citations)
    )
    return tokens.withColumn(out, _apply_to_column(quantities.money_value, out))


def normalize_dates(
    df: DataFrame,
    column: str,
    out: str,
    all_days: bool = False,
    form_out: str | None = None,
) -> DataFrame:
    """Add the first date in free text, or null, and under `form_out` the number of its form."""
    tokens = df.withColumn(
        out, _apply_to_column(quantities.date_token, column, all_days)
    )
    form = {form_out: _apply_to_column(quantities.date_form, out)} if form_out else {}
    return tokens.withColumns(
        {**form, out: _apply_to_column(quantities.date_value, out)}
    )


def normalize_durations(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the first duration in free text, in minutes: 0 if the text has none, null if it is null."""
    tokens = df.withColumn(out, _apply_to_column(quantities.duration_token, column))
    return tokens.withColumn(out, _apply_to_column(quantities.duration_value, out))


def cast_lenient(
    df: DataFrame, types: Mapping[str, str], default: object = None
) -> DataFrame:
    """Read text columns as `types`, with `default` for whatever is missing or unreadable."""
    values = {
        name: _apply_to_column(read_as, name, sql_type)
        for name, sql_type in types.items()
    }
    if default is not None:
        values = {
            name: F.coalesce(value, F.lit(default)) for name, value in values.items()
        }
    return df.withColumns(values)


def fault(column: str) -> Column:
    """A faulty value as a struct of `column_name` and `raw_value`."""
    return F.struct(
        F.lit(column).alias("column_name"), F.col(column).alias("raw_value")
    )


@cache
def _error_if_unparseable(column: str, sql_type: str) -> Column:
    return F.when(
        (F.col(column) != "") & F.isnull(_apply_to_column(read_as, column, sql_type)),
        fault(column),
    )


def unparseable_value_errors(types: Mapping[str, str]) -> Column:
    """A list with a `fault` for each non-empty text of the row that cannot be read as its type."""
    return F.array_compact(F.array(*map(_error_if_unparseable, types, types.values())))


def first_unparseable_value_error(types: Mapping[str, str]) -> Column:
    """The first of the row's `unreadable_values`, or null."""
    return F.coalesce(*map(_error_if_unparseable, types, types.values()))


def cast_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Read text columns as `types`, raising `UnreadableValueError` now if a value cannot be read.

    The check is a job of its own. A cast that fails lazily could be pruned or filtered out of a
    later plan, or fail only after other tables had been written.
    """
    faults = df.select(first_unparseable_value_error(types).alias("fault"))
    n_rows, example = faults.agg(F.count("fault"), F.min("fault")).first()
    if n_rows:
        raise UnparseableValueError(
            f"{n_rows} row(s) hold an unreadable value, such as {example.raw_value!r} in {example.column_name}"
        )
    return cast_lenient(df, types)


def cast_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`cast_strict` for columns of dates written yyyy-MM-dd."""
    return cast_strict(df, dict.fromkeys(columns, "date"))


def flag_to_boolean(df: DataFrame, column: str, true_text: str) -> DataFrame:
    """True for exactly `true_text`, and false for anything else, null included."""
    return df.withColumn(column, F.col(column).eqNullSafe(true_text))


def epoch_to_timestamp(df: DataFrame, column: str, out: str) -> DataFrame:
    """Replace seconds since 1970 by the zone-less UTC time `out`."""
    return df.withColumn(column, epoch_time(F.col(column))).withColumnRenamed(
        column, out
    )
