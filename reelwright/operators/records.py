"""Semi-structured records: JSON objects in which every key is optional and key presence is significant.

A record table stores each object in the `record` column as a `map<string,variant>`. This preserves
key case, explicit nulls and the distinction between strings and arrays, all of which are lost with
schema inference.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.json_values import (
    as_array,
    as_text,
    get_first_present,
    is_non_null,
    json_type,
)
from reelwright.operators.columns import MAX_NULL_SHARE, collect_column_specs, is_dense
from reelwright.operators.reshape import literal_map, create_literal_df
from reelwright.scratch import materialize_with_metrics

RECORD_COLUMN = "record"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that it cannot collide with input data.
_END_SENTINEL = uuid4().hex


@dataclass(frozen=True)
class WideColumn:
    """Mapping from a record key to its column name and type in a wide table."""

    key: str
    name: str
    is_list: bool

    @property
    def sql_type(self) -> str:
        return "array<string>" if self.is_list else "string"


@dataclass(frozen=True)
class PrunedRecords:
    """A wide table of the retained fields, and a report with `n_rows`, `n_null` and `kept` per `field`."""

    table: DataFrame
    report: DataFrame


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in VARIANTs. Spark only exposes this as a session config, read at execution time."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_sentinel(text: Column, sql_type: str, sentinel: str) -> Column:
    """Parse `[text, sentinel]`. The sentinel detects trailing content after a JSON value, which Spark ignores."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{sql_type}>",
        _STRICT_JSON_OPTIONS,
    )


def _dedup_keys_keep_last(record: Column) -> Column:
    keys = F.map_keys(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(record)


def parse_records(df: DataFrame, column: str) -> DataFrame:
    """Parse JSON strings into `record`, which is null unless the entire string is one valid JSON object.

    Duplicate keys resolve to their last value.
    """
    _allow_duplicate_keys(df.sparkSession)
    parsed = F.col("_marked")
    record = _dedup_keys_keep_last(
        F.when(F.get(parsed, 1)[_END_SENTINEL].isNotNull(), F.get(parsed, 0))
    )
    # Filters are not pushed down through a generator, so each string is parsed once however often it is referenced.
    return (
        df.withColumn(
            "_marked",
            _parse_with_sentinel(
                F.col(column), "map<string,variant>", f'{{"{_END_SENTINEL}":0}}'
            ),
        )
        .withColumn(RECORD_COLUMN, F.explode(F.array(record)))
        .drop("_marked")
    )


def parse_arrays(df: DataFrame, column: str) -> DataFrame:
    """Parse `column` in place into VARIANT arrays; null unless the entire string is one valid JSON array."""
    _allow_duplicate_keys(df.sparkSession)
    parsed_df = df.withColumn(
        column,
        _parse_with_sentinel(F.col(column), "array<variant>", f'["{_END_SENTINEL}"]'),
    )
    is_valid = as_text(F.get(F.get(column, 1), 0)) == _END_SENTINEL
    return parsed_df.withColumn(
        column, F.explode(F.array(F.when(is_valid, F.get(column, 0))))
    )


def explode_objects(df: DataFrame, column: str) -> DataFrame:
    """Explode arrays from `parse_arrays` into one row per object, with its zero-based index as `record_no`.

    Non-object elements count toward the index but produce no rows. Malformed arrays produce no rows either.
    """
    other_cols = [name for name in df.columns if name != column]
    objects = F.transform(
        column, lambda element: element.try_cast("map<string,variant>")
    )
    return df.select(
        *other_cols, F.posexplode(objects).alias("record_no", RECORD_COLUMN)
    ).filter(F.isnotnull(RECORD_COLUMN))


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Build a predicate on the keys of `record`. A key whose value is JSON null counts as present."""
    record = F.col(RECORD_COLUMN)
    conditions = [get_first_present(record, any_of).isNotNull()] if any_of else []
    conditions += [record[key].isNotNull() for key in all_of]
    conditions += [record[key].isNull() for key in none_of]
    return reduce(and_, conditions, record.isNotNull())


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep the records that satisfy `has_keys`."""
    return records.filter(has_keys(any_of, all_of, none_of))


def select_keys(keys: Iterable[str]) -> Column:
    """Return `record` with only the given keys."""
    return F.map_filter(RECORD_COLUMN, lambda key, _: key.isin(*keys))


def drop_keys(keys: Iterable[str]) -> Column:
    """Return `record` without the given keys."""
    return F.map_filter(RECORD_COLUMN, lambda key, _: ~key.isin(*keys))


def explode_fields(records: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Explode `record` into one (`field`, `value`) row per key, optionally restricted to `keys`."""
    record = F.col(RECORD_COLUMN) if keys is None else select_keys(keys)
    other_cols = [name for name in records.columns if name != RECORD_COLUMN]
    return records.select(*other_cols, F.explode(record).alias("field", "value"))


def filter_non_text(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a (`field`, `value`) row for each non-null, non-string value under `keys`."""
    value = F.col("value")
    return explode_fields(records, keys).filter(
        is_non_null(value) & as_text(value).isNull()
    )


def with_fields(
    records: DataFrame, fields: Mapping[str, Column], drop: Iterable[str] = ()
) -> DataFrame:
    """Set keys of `record` to VARIANT values, omitting any that are SQL null, and remove the keys in `drop`."""
    non_null_fields = F.map_filter(
        literal_map(fields), lambda _, value: value.isNotNull()
    )
    return records.withColumn(
        RECORD_COLUMN,
        F.map_concat(drop_keys(sorted({*fields, *drop})), non_null_fields),
    )


def fold_keys_to_map(records: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Move `keys` from `record` into the map column `out`, which is null if none of them is present."""
    extracted = select_keys(keys)
    return records.withColumns(
        {out: F.when(F.size(extracted) > 0, extracted), RECORD_COLUMN: drop_keys(keys)}
    )


def merge_synonyms(records: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Coalesce each list of aliases into one canonical key, using the value of the first alias present."""
    merged = {
        target: get_first_present(F.col(RECORD_COLUMN), aliases)
        for target, aliases in rules.items()
    }
    return with_fields(
        records, merged, drop=[key for aliases in rules.values() for key in aliases]
    )


def profile_schema(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `n_records` and `aggregates` for each observed (`field`, `json_type`) pair."""
    return (
        explode_fields(records)
        .groupBy("field", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("n_records"), *aggregates)
    )


def compute_field_stats(records: DataFrame) -> DataFrame:
    """Return one row per `field` with `n_filled` (non-null count) and `is_list` (whether any value is an array)."""
    value = F.col("value")
    return (
        explode_fields(records.select(RECORD_COLUMN))
        .groupBy("field")
        .agg(
            F.count_if(is_non_null(value)).alias("n_filled"),
            F.max(as_array(value).isNotNull()).alias("is_list"),
        )
    )


def plan_columns(
    field_stats: DataFrame, reserved: Iterable[str] = ()
) -> list[WideColumn]:
    """Apply `assign_column_names` to all fields in `field_stats`, which must fit in a single table."""
    return assign_column_names(
        collect_column_specs(field_stats.select("field", "is_list")), reserved
    )


def assign_column_names(
    fields: Iterable[Row], reserved: Iterable[str] = (), prefix: str = ""
) -> list[WideColumn]:
    """Assign each (`field`, `is_list`) row an ASCII column name that is case-insensitively unique.

    Sanitized keys never contain a double underscore, so a `prefix` with one can namespace a group of columns.
    """
    used_names = {name.lower() for name in reserved}
    collision_counts = Counter()
    columns = []
    for key, is_list in sorted(fields):
        name = base_name = prefix + (
            re.sub("[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        )
        while name in used_names:
            collision_counts[base_name] += 1
            name = f"{base_name}_{collision_counts[base_name] + 1}"
        used_names.add(name)
        columns.append(WideColumn(key, name, is_list))
    return columns


def build_column_mapping(
    spark: SparkSession, columns: Sequence[WideColumn]
) -> DataFrame:
    """Return the key-to-column mapping as a DataFrame of `field`, `column_name` and `column_type`."""
    rows = [(column.key, column.name, column.sql_type) for column in columns]
    return create_literal_df(
        spark, rows, "field string, column_name string, column_type string"
    )


def records_to_table(
    records: DataFrame, columns: Sequence[WideColumn] | None = None
) -> DataFrame:
    """Flatten `record` into `columns`, or by default into one column per observed key.

    Missing keys and JSON nulls become null. Non-string values are serialized as JSON, and a scalar
    in an array column is wrapped in a single-element array.
    """
    other_cols = [name for name in records.columns if name != RECORD_COLUMN]
    if columns is None:
        columns = plan_columns(compute_field_stats(records), other_cols)
    normalized_record = F.transform_values(
        F.map_filter(RECORD_COLUMN, lambda _, value: is_non_null(value)),
        lambda _, value: F.coalesce(
            value.try_cast("array<string>"), F.array(value.cast("string"))
        ),
    )
    arrays_by_key = F.col(RECORD_COLUMN)
    return records.withColumn(RECORD_COLUMN, normalized_record).select(
        *other_cols,
        *(
            (
                arrays_by_key[c.key] if c.is_list else F.get(arrays_by_key[c.key], 0)
            ).alias(c.name)
            for c in columns
        ),
    )


def drop_sparse_fields(
    records: DataFrame, max_null_fraction: float = MAX_NULL_SHARE
) -> PrunedRecords:
    """Flatten the records, keeping only fields whose null fraction is strictly below `max_null_fraction`.

    Fields are counted in long format, so sparse fields never become columns, however many there are.
    """
    records, metrics = materialize_with_metrics(records, n_rows=F.count("*"))
    n_rows = F.lit(metrics["n_rows"]).cast("bigint")
    n_null = n_rows - F.col("n_filled")
    report_cols = {
        "n_rows": n_rows,
        "n_null": n_null,
        "kept": is_dense(n_null, n_rows, max_null_fraction),
    }
    field_stats = compute_field_stats(records).withColumns(report_cols)
    table = records_to_table(
        records, plan_columns(field_stats.filter("kept"), reserved=records.columns)
    )
    return PrunedRecords(table, field_stats.select("field", "n_rows", "n_null", "kept"))
