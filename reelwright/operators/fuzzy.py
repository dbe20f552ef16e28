"""Fuzzy join on strings within edit distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings up to this length get one segment per character, so the equi-join produces no false positives.
MAX_SEGMENTS = 64


def _with_segment_masks(
    df: DataFrame, column: str, target_lengths: Column
) -> DataFrame:
    """Explode to one row per candidate target length and segment, with the text `_before` and `_after` the segment."""
    length = F.col("_length").cast("bigint")
    segment_index = F.col("_segment")
    n_segments = F.greatest(F.least(length, F.lit(MAX_SEGMENTS)), F.lit(1))
    prefix_length = F.floor(segment_index * length / n_segments).cast("int")
    suffix_length = (length - F.floor((segment_index + 1) * length / n_segments)).cast(
        "int"
    )
    segment_text = F.substring(
        column, prefix_length + 1, F.length(column) - prefix_length - suffix_length
    )
    return (
        df.withColumn("_length", F.explode(target_lengths))
        .withColumn("_segment", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        .withColumns(
            {
                "_before": F.left(column, prefix_length),
                "_after": F.right(column, suffix_length),
                f"_in_{column}": segment_text,
            }
        )
        .drop("_segment")
    )


def join_within_one_edit(
    probes: DataFrame,
    targets: DataFrame,
    probe_col: str,
    target_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the `on` columns and whose strings are within edit distance 1, adding `edits`.

    A single edit changes one segment of the target and leaves its prefix and suffix intact, so an
    equi-join on prefix and suffix finds every pair and only the segment needs comparing. Deduplicate
    both sides first, since a string repeated on both sides causes a many-to-many join explosion.
    """
    probe_length = F.length(probe_col)
    masked_probes = _with_segment_masks(
        probes,
        probe_col,
        F.sequence(F.greatest(probe_length - 1, F.lit(0)), probe_length + 1),
    )
    masked_targets = _with_segment_masks(
        targets, target_col, F.array(F.length(target_col))
    )
    mask_keys = ["_length", "_before", "_after"]
    segment_cols = [f"_in_{probe_col}", f"_in_{target_col}"]
    return (
        masked_probes.join(masked_targets, [*on, *mask_keys])
        .withColumn("edits", F.levenshtein(*segment_cols, 1))
        .filter(F.col("edits") >= 0)
        .drop(*mask_keys, *segment_cols)
        .distinct()
    )
