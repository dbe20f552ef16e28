"""Spark session setup and helpers for sizing and submitting jobs."""

import math
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Bounds on the number of rows per task when sorting or grouping narrow rows.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("reelwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def compute_task_count(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Return a task count of one per core, adjusted to keep the work per task within the given bounds."""
    usable_cores = min(spark.sparkContext.defaultParallelism, total_work / min_per_task)
    return math.ceil(max(usable_cores, total_work / max_per_task, 1))


def compute_task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps per-task sort and aggregation memory bounded as the table grows."""
    return compute_task_count(spark, n_rows, MIN_TASK_ROWS, MAX_TASK_ROWS)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so that their jobs share the cluster. All finish before any error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
