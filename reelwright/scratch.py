"""Intermediate tables in the cluster's shared directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelwright.filesystem import FileSystem

SCRATCH_DIR_CONF = "spark.checkpoint.dir"
_ROW_GROUP_LIMIT_OPTION = "parquet.block.row.count.limit"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_stage_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _app_scratch_dirs:
        path = f"{shared_dir}/reelwright-{uuid4().hex}"
        FileSystem(spark, path).make_temporary_folder(path)
        _app_scratch_dirs[cache_key] = path
    return _app_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return f"{_get_app_scratch_dir(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a `new_scratch_path` for large temporary files, and delete it when the block exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        FileSystem(spark, path).remove(path)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the directory for a job's output tables: `out_dir` if given, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "tables")


def _observe_metrics(
    df: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in totals.items())
        ),
        observation,
    )


def materialize(df: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. This truncates its lineage and gives the planner its actual size.

    Parquet is written and read in batches of hundreds or thousands of rows, regardless of row size. If a row can
    take megabytes, set `group_rows` to cap the number of rows per row group, and therefore per batch.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.options(
        **({_ROW_GROUP_LIMIT_OPTION: group_rows} if group_rows else {})
    ).parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _stage_dirs[staged_df] = path
    return staged_df


def materialize_with_metrics(df: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute aggregate metrics over its rows in the same pass."""
    observed_df, observation = _observe_metrics(df, totals)
    return materialize(observed_df), observation.get


def checkpoint_with_metrics(df: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """Like `materialize_with_metrics`, but faster for iterative jobs. The planner gets no size statistics."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    observed_df, observation = _observe_metrics(df, totals)
    staged_df = observed_df.checkpoint()
    _stage_dirs[staged_df] = (
        staged_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return staged_df, observation.get


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that will not be read again. Ignore any not staged by this module."""
    for staged_df in staged_dfs:
        if path := _stage_dirs.pop(staged_df, None):
            FileSystem(staged_df.sparkSession, path).remove(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within a block, so that Spark deletes each query's shuffle files as soon as it ends."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors for the duration of a block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
