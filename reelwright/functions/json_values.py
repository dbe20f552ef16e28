"""Helpers for VARIANT values whose type varies by row.

A JSON null is a regular VARIANT value, so in a `map<string,variant>` only a missing key yields SQL null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_first_present(record: Column, keys: Sequence[str]) -> Column:
    """Return the value of the first of `keys` present in the record, even if it is a JSON null."""
    return F.coalesce(*(record[key] for key in keys))


def is_non_null(value: Column) -> Column:
    """Check that the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return "text", "list", "number", "boolean", "object" or "null", or SQL null for a missing value."""
    sql_type = F.schema_of_variant(value)
    return (
        F.when(sql_type == "STRING", "text")
        .when(sql_type.startswith("ARRAY"), "list")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.isNotNull(), "number")
    )


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    # Every JSON type can be cast to string, but only JSON strings can be cast to binary.
    return value.try_cast("binary").cast("string")


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON number with no decimal point or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_array(value: Column) -> Column:
    """Return the value as `array<variant>` if it is a JSON array, otherwise null."""
    return value.try_cast("array<variant>")


def _as_string_array(value: Column) -> Column:
    return value.try_cast("array<binary>").cast("array<string>")


def as_texts(value: Column) -> Column:
    """Wrap a string in an array, or return an array's string elements in order. Other types return null."""
    text = as_text(value)
    return F.when(text.isNotNull(), F.array(text)).otherwise(
        F.array_compact(_as_string_array(value))
    )


def flatten_list(value: Column, separator: str = " ") -> Column:
    """Return a string unchanged, or join an array's string elements with `separator`. Other types return null."""
    return F.coalesce(as_text(value), F.array_join(_as_string_array(value), separator))


def canonical_json(value: Column) -> Column:
    """Serialize to a canonical JSON string that is independent of key order and number formatting."""

    def normalize_number(token: Column) -> Column:
        number = token.try_cast("double")
        integer_str = F.when(
            number == F.rint(number), number.try_cast("decimal(38,0)").cast("string")
        )
        return F.when(
            token.rlike(r"\A-?[0-9]+[.E]"),
            F.coalesce(integer_str, number.cast("string")),
        ).otherwise(token)

    # VARIANT already stores keys in sorted order, so only numbers need normalizing.
    tokens = F.regexp_extract_all(
        F.to_json(value), F.lit(r'"(?:[^"\\]++|\\.)*+"|[-0-9][-+.0-9E]*+|[^-"0-9]++'), 0
    )
    return F.array_join(F.transform(tokens, normalize_number), "")
