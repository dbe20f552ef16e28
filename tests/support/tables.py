"""Helpers for reading and writing the raw Parquet tables that jobs use as test input."""

from dataclasses import dataclass
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelwright.sources.datasets import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


def read_rows(folder, table_name) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_rows(path, table_name, rows) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet using the named raw table's schema."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


@dataclass(frozen=True)
class Dataset:
    path: str

    @cache
    def rows(self, table_name) -> list[dict]:
        return read_rows(self.path, table_name)

    def query(self, sql) -> list[dict]:
        with duckdb.connect() as connection:
            for name in TABLE_NAMES:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                )
            result = connection.execute(sql)
            column_names = [column[0] for column in result.description]
            return [dict(zip(column_names, row)) for row in result.fetchall()]


def write_dataset(folder, **rows_by_table) -> Dataset:
    """Write all raw tables, leaving unspecified tables empty."""
    for name in TABLE_NAMES:
        write_rows(f"{folder}/{name}.parquet", name, rows_by_table.get(name, []))
    return Dataset(str(folder))
