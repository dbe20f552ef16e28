"""Candidate pair generation by blocking key, salted into tiles of bounded size to handle skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.skew import lookup_join
from reelwright.scratch import materialize, materialize_with_metrics, release
from reelwright.session import compute_task_count

# Target block size: on each side, the IDs that share a blocking key are hashed into blocks of about this many.
CROWD = 32
# Minimum and maximum number of pairs that a task should generate.
PAIRS_PER_TASK_RANGE = 50_000, 2_000_000


def _build_replicated_blocks(
    df: DataFrame, sizes: DataFrame, role: str, other: str
) -> DataFrame:
    """Group each blocking key's IDs into blocks, and replicate each block once per block on the other side."""
    n_blocks, n_other_blocks = (
        F.ceil(F.col(f"n_{side}s") / CROWD) for side in (role, other)
    )
    return (
        lookup_join(df, sizes, ["clue"])
        .groupBy(
            "clue",
            f"n_{other}s",
            F.pmod(F.xxhash64(role), n_blocks).alias(f"{role}_block"),
        )
        .agg(F.collect_list(role).alias(f"{role}s"))
        .withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
    )


def join_on_blocking_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the materialized, distinct pairs of left (`seeker`) and right (`holder`) IDs that share a blocking key.

    Both inputs have two columns: an ID and an array of bigint blocking keys. Per key, every left block is joined to
    every right block. These tiles are spread across tasks, but a key still costs its left count times its right count.
    """
    left_df, right_df = (
        materialize(
            df.toDF(role, "clues").select(
                role, F.explode(F.array_distinct("clues")).alias("clue")
            )
        )
        for role, df in (("seeker", left_df), ("holder", right_df))
    )
    left_counts = left_df.groupBy("clue").agg(F.count("*").alias("n_seekers"))
    right_counts = right_df.groupBy("clue").agg(F.count("*").alias("n_holders"))
    sizes, metrics = materialize_with_metrics(
        left_counts.join(right_counts, "clue"),
        n_pairs=F.sum(F.col("n_seekers") * F.col("n_holders")),
    )

    join_keys = ["clue", "seeker_block", "holder_block"]
    n_tasks = compute_task_count(
        sizes.sparkSession, metrics["n_pairs"] or 0, *PAIRS_PER_TASK_RANGE
    )
    left_blocks = _build_replicated_blocks(
        left_df, sizes, "seeker", "holder"
    ).repartition(n_tasks, *join_keys)
    right_blocks = _build_replicated_blocks(
        right_df, sizes, "holder", "seeker"
    ).repartition(n_tasks, *join_keys)
    # Force a sort-merge join: the planner can't estimate the replication factor and might broadcast the blocks.
    joined = left_blocks.join(right_blocks.hint("merge"), join_keys).select(
        F.explode("seekers").alias("seeker"), "holders"
    )
    pairs = materialize(
        joined.select("seeker", F.explode("holders").alias("holder")).distinct()
    )
    release(left_df, right_df, sizes)
    return pairs
