"""A merge-on-read table that supports upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.skew import fits_broadcast, fits_one_task
from reelwright.sources.tables import Batch, FolderTable

CombineFn = Callable[[DataFrame], DataFrame]

MAX_UNCOMPACTED_PARTS = 8
_MERGE_SEQ_COLUMN = "_merge_no"


class KeyedTable:
    """A table whose upsert cost scales with the size of the changes, not of the table.

    A merge appends its changes as a new part of `storage`. Parts are combined on read, and are
    compacted once the newer ones together exceed the size of an older one, so that a row is rewritten
    only a logarithmic number of times.

    `combine` reduces any mix of a key's stored rows and changes to its current row or rows, and must be
    associative. By default, the row from the latest merge wins. Rows whose boolean `deleted` column is
    true are tombstones: they stay in storage but are excluded from reads.
    """

    def __init__(
        self,
        storage: FolderTable,
        keys: Sequence[str],
        combine: CombineFn | None = None,
        deleted: str | None = None,
    ):
        self.storage = storage
        self._keys = list(keys)
        self._combine = combine
        self._deleted = deleted

    def merge(self, changes: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Merge the changes atomically and return them as stored.

        A `batch` that is replayed after a restart is not merged again.
        """
        if self._combine:
            changes = self._combine(changes)
        else:
            changes = changes.withColumn(
                _MERGE_SEQ_COLUMN, F.lit(self.storage.version().number)
            )
        self.storage.append(changes, batch)
        stored_changes = self.storage.read_last_load()
        self._compact_if_due()
        return stored_changes

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in `only`."""
        parts = self.storage.parts()
        df = self.storage.read_parts(parts)
        if only is not None:
            df = self._one_per_key(
                df.join(only, self._keys, "semi").select(*df.columns)
            )
        elif len(parts) > 1:
            df = self._with_changes_applied(
                df, changes=self.storage.read_parts(parts[1:])
            )
        if self._deleted:
            df = df.filter(~F.col(self._deleted)).drop(self._deleted)
        return df.drop(_MERGE_SEQ_COLUMN)

    def compact(self) -> None:
        """Compact all parts into one deduplicated part, so that reads need no shuffle."""
        if len(self.storage.parts()) > 1:
            self.storage.rewrite(0, self._one_per_key)

    def _with_changes_applied(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Combine rows by key. If few keys of a large table have changed, shuffle only their rows."""
        changed_keys = changes.select(F.struct(*self._keys).alias("_changed"))
        if fits_one_task(df) or not fits_broadcast(changed_keys):
            return self._one_per_key(df)
        join_condition = F.struct(*self._keys) == F.col("_changed")
        changed_df, unchanged_df = (
            df.join(changed_keys, join_condition, how) for how in ("semi", "anti")
        )
        return self._one_per_key(changed_df).unionByName(unchanged_df)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df)
            if self._combine
            else dedup_keep_first(df, self._keys, [F.desc(_MERGE_SEQ_COLUMN)])
        )

    def _compact_if_due(self) -> None:
        sizes = [part.size for part in self.storage.parts()]
        candidate_indices = [
            index for index, size in enumerate(sizes) if size < sum(sizes[index + 1 :])
        ]
        if len(sizes) > MAX_UNCOMPACTED_PARTS and candidate_indices:
            self.storage.rewrite(candidate_indices[0], self._one_per_key)
