"""Load targets: a directory of Parquet files, or a table in the session catalog."""

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.filesystem import FileSystem


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


def _write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


class Table(ABC):
    """A stored table with four write modes, each of which returns the number of rows written."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite the schema and rows, creating the table if it is missing."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if it is missing."""

    @abstractmethod
    def truncate_reload(self, df: DataFrame) -> int:
        """Overwrite the rows but keep the schema, creating the table if it is missing."""

    def create(self, df: DataFrame) -> int:
        """Create the table, raising `TableExistsError` and changing nothing if it exists."""
        if self.exists():
            raise TableExistsError(f"Table {self.name} exists already.")
        return self.append(df)

    def count(self) -> int:
        return self.read().count() if self.exists() else 0

    def count_by(self, column: str) -> DataFrame:
        """Return the row `count` for each value of a column."""
        return self.read().groupBy(column).count()

    def _conform(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Reorder and cast the columns of `df` to match an existing schema."""
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"Table {self.name} has columns {schema.names}, not {df.columns}."
            )
        if df.schema.simpleString() == schema.simpleString():
            return df
        return df.to(schema)


class CatalogTable(Table):
    """A table in the session catalog, stored in the catalog's default format."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> int:
        return _write_and_count(
            df, lambda writer: writer.saveAsTable(self.name, mode="overwrite")
        )

    def append(self, df: DataFrame) -> int:
        return _write_and_count(
            df, lambda writer: writer.saveAsTable(self.name, mode="append")
        )

    def truncate_reload(self, df: DataFrame) -> int:
        if not self.exists():
            return self.append(df)
        conformed_df = self._conform(df, self.read().schema)
        return _write_and_count(
            conformed_df, lambda writer: writer.insertInto(self.name, overwrite=True)
        )


class Batch(NamedTuple):
    """Identifies a load by its `writer` and a sequence number that increases from 0."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a `FolderTable`.

    It contains the rows of version `parent` (0 for none) plus those in the data directory `part`, which takes `size`
    bytes. `last_batches` maps each writer to the number of its last committed batch.
    """

    number: int
    parent: int
    part: str
    size: int
    schema: dict | None
    last_batches: dict[str, int]

    @property
    def definition(self) -> StructType:
        return StructType.fromJson(self.schema)


_EMPTY_VERSION = Version(
    number=0, parent=0, part="", size=0, schema=None, last_batches={}
)

# Data directories written by this process, per table path: active ones by version, and replaced ones pending deletion.
_written_parts: dict[str, dict[int, str]] = defaultdict(dict)
_replaced_parts: dict[str, list[str]] = {}


class FolderTable(Table):
    """A versioned Parquet table in a directory, with atomic commits.

    A load writes its rows to a new directory under `data/`, then publishes a fixed-size manifest under
    `versions/`. Until then readers see the previous version, so a failed or interrupted load is harmless.
    Concurrent writers are not supported.

    Replaced data is retained for active readers until the table is next replaced or compacted. It is then
    deleted if this process wrote it; `unused_folders` lists all remaining unreferenced directories.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str):
        super().__init__(spark, name)
        self.path = f"{base_dir.rstrip('/')}/{name}"
        self._files = FileSystem(spark, self.path)
        self._last_seen = 0

    def version(self) -> Version:
        """Return the latest version. Numbers are contiguous, so a galloping search avoids a directory listing."""
        number, stride = self._last_seen, 1
        while stride:
            if self._files.exists(self._version_file(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        self._last_seen = number
        return self._numbered(number)

    def parts(self) -> list[Version]:
        """Return the versions whose data directories make up the table, oldest first."""
        chain = [self.version()]
        while chain[-1].number:
            chain.append(self._numbered(chain[-1].parent))
        return chain[-2::-1]

    def exists(self) -> bool:
        return self._files.exists(self._version_file(1))

    def read(self) -> DataFrame:
        return self.read_parts(self.parts())

    def read_last_load(self) -> DataFrame:
        return self.read_parts([self.version()] if self.exists() else [])

    def read_parts(self, parts: Sequence[Version]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        part_dirs = [f"{self.path}/data/{version.part}" for version in parts]
        return self.spark.read.schema(parts[-1].definition).parquet(*part_dirs)

    def replace(self, df: DataFrame) -> int:
        return self._commit(self.version(), df, df.schema.toNullable(), parent=0)

    def next_batch(self, writer: str) -> Batch:
        return Batch(writer, self.version().last_batches.get(writer, -1) + 1)

    def has_batch(self, batch: Batch) -> bool:
        return batch.number < self.next_batch(batch.writer).number

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows. A `batch` is committed atomically with its rows, and skipped if it is replayed."""
        if batch and self.has_batch(batch):
            return 0
        version = self.version()
        return self._commit(
            version, df, self._definition(version, df), version.number, batch
        )

    def truncate_reload(self, df: DataFrame) -> int:
        version = self.version()
        return self._commit(version, df, self._definition(version, df), parent=0)

    def rewrite(
        self, start_index: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the parts from `start_index` onward as a single part, applying `transform` to their rows."""
        parts = self.parts()[start_index:]
        self._commit(
            parts[-1],
            transform(self.read_parts(parts)),
            parts[-1].definition,
            parts[0].parent,
        )

    def unused_folders(self) -> list[str]:
        """List the data directories left by earlier versions or failed loads, for the table's owner to delete."""
        active_parts = {version.part for version in self.parts()}
        return [
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data/*")
            if name not in active_parts
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _numbered(self, number: int) -> Version:
        return (
            Version(**json.loads(self._files.read_text(self._version_file(number))))
            if number
            else _EMPTY_VERSION
        )

    def _definition(self, version: Version, df: DataFrame) -> StructType:
        return version.definition if version.number else df.schema.toNullable()

    def _commit(
        self,
        previous: Version,
        df: DataFrame,
        schema: StructType,
        parent: int,
        batch: Batch | None = None,
    ) -> int:
        part = uuid4().hex
        part_dir = f"{self.path}/data/{part}"
        n_rows = _write_and_count(
            self._conform(df, schema), lambda writer: writer.parquet(part_dir)
        )
        last_batches = previous.last_batches | (
            {batch.writer: batch.number} if batch else {}
        )
        version = Version(
            previous.number + 1,
            parent,
            part,
            self._files.size(part_dir),
            schema.jsonValue(),
            last_batches,
        )
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        if parent < previous.number:
            self._retire_parts_after(parent)
        _written_parts[self.path][version.number] = part_dir
        return n_rows

    def _retire_parts_after(self, parent: int) -> None:
        for part_dir in _replaced_parts.get(self.path, []):
            self._files.remove(part_dir)
        written_dirs = _written_parts[self.path]
        _replaced_parts[self.path] = [
            written_dirs.pop(number) for number in list(written_dirs) if number > parent
        ]
