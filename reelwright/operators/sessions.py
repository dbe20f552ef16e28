"""Sessionization of timestamped events, with output that can be merged incrementally with new events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.skew import HotKeys, lookup_join
from reelwright.session import compute_task_count_for_rows

_SPAN = ("first_epoch", "last_epoch")


def _add_session_bounds(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Replace each interval's start and end with those of its session."""
    time_window = Window.partitionBy(key).orderBy("first_epoch")
    prev_max_end = F.max("last_epoch").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("first_epoch") - prev_max_end > gap, F.lit(True)
    )
    return (
        intervals.withColumn("_opening", F.when(is_session_start, F.col("first_epoch")))
        .withColumn("first_epoch", F.max("_opening").over(time_window))
        .withColumn(
            "last_epoch",
            F.max("last_epoch").over(Window.partitionBy(key, "first_epoch")),
        )
        .drop("_opening")
    )


def merge_into_sessions(events: DataFrame, key: str, item: str, gap: int) -> DataFrame:
    """Aggregate events to one row per session and item. A session ends after more than `gap` seconds of inactivity.

    Both input and output have the columns `key`, `first_epoch`, `last_epoch`, `item` and `n_rows`, so
    previous results can be merged with new events.
    """

    def count_items(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(key, *_SPAN, item).agg(F.sum("n_rows").alias("n_rows"))

    regular_df, hot_df = HotKeys(events, [key]).split(events)
    partitioned_df = regular_df.repartition(
        compute_task_count_for_rows(events.sparkSession, events.count()), key
    )
    sessions = count_items(_add_session_bounds(partitioned_df, key, gap))
    if hot_df is None:
        return sessions

    # Events that start in the same `gap`-second bucket share a session. Pre-aggregate each hot key to
    # these buckets, whose count is bounded by the time range, before a single task sorts them.
    bucketed_df = hot_df.withColumn("_slot", F.floor(F.col("first_epoch") / gap))
    bucket_bounds = (
        bucketed_df.groupBy(key, "_slot")
        .agg(F.min("first_epoch"), F.max("last_epoch"))
        .toDF(key, "_slot", *_SPAN)
    )
    sessionized_hot_df = lookup_join(
        bucketed_df.drop(*_SPAN),
        _add_session_bounds(bucket_bounds, key, gap),
        [key, "_slot"],
    )
    return sessions.union(count_items(sessionized_hot_df))
