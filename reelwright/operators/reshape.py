"""Helpers for unpivoting columns and building maps and DataFrames from literals."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stack(
    output_cols: Sequence[str],
    rows: Mapping[str | tuple[str, ...], Sequence[Column | str]],
) -> Column:
    """Build a generator expression that emits one row per entry in `rows`: its label(s), then its columns.

    Unlike `DataFrame.unpivot`, this supports multiple value columns, which may be aggregates.
    """
    exprs = []
    for label, columns in rows.items():
        exprs += [
            *map(F.lit, label if isinstance(label, tuple) else (label,)),
            *columns,
        ]
    return F.stack(F.lit(len(rows)), *exprs).alias(*output_cols)


def literal_map(mapping: Mapping[object, Column | object]) -> Column:
    """Build a map column with literal keys. Non-Column values are treated as literals."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
