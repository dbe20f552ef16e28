"""Convert, aggregate and validate the user ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import epoch_to_date
from reelwright.operators.aggregates import dedup_keep_first, group_count, pivot_counts
from reelwright.operators.columns import (
    iter_column_groups,
    column_group_table_name,
    prefix_columns,
    value_label,
)
from reelwright.operators.normalize import epoch_to_timestamp
from reelwright.operators.reshape import create_literal_df
from reelwright.operators.skew import HotKeys, union_with_group_aggregates, lookup_join
from reelwright.plans.rules import HIGHEST_RATING, LOWEST_RATING, RATING_LEVELS
from reelwright.scratch import cached, materialize, resolve_output_dir
from reelwright.sources.datasets import RATING_COLUMNS, read_table
from reelwright.sources.tables import FolderTable, Table

RATING_LEVEL_COLUMNS = {
    f"rating_{value_label(level)}": level for level in RATING_LEVELS
}

# 2100-01-01 in epoch seconds. Larger values are probably in milliseconds.
MAX_PLAUSIBLE_EPOCH = 4_102_444_800


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def is_half_star() -> Column:
    return F.col("rating").isin(*RATING_LEVELS)


def is_within_scale() -> Column:
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def is_incomplete() -> Column:
    return (
        F.isnull("user_id")
        | F.isnull("movie_id")
        | F.isnull("rating")
        | F.isnull("rated_epoch")
    )


def rating_day() -> Column:
    """Return the UTC date of a rating, or null if it falls outside the years 1970 to 9999."""
    return F.when(F.col("rated_epoch") >= 0, epoch_to_date(F.col("rated_epoch")))


def filter_half_star_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the ratings with non-null user and film ids and a half-star value. Duplicates are retained."""
    return ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("movie_id") & is_half_star()
    )


def count_ratings_by_level(ratings: DataFrame) -> DataFrame:
    """Return one row per rated film, with its rating count at each half-star level."""
    count_exprs = (
        F.count_if(F.col("rating") == level).alias(name)
        for name, level in RATING_LEVEL_COLUMNS.items()
    )
    return filter_half_star_ratings(ratings).groupBy("movie_id").agg(*count_exprs)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and film. Null timestamps count as oldest; ties go to the higher rating."""
    valid_df = ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("movie_id") & is_within_scale()
    )
    return dedup_keep_first(
        valid_df,
        ["user_id", "movie_id"],
        [F.desc_nulls_last("rated_epoch"), F.desc("rating")],
    )


def get_latest_ratings_with_user_stats(
    ratings: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return `current_ratings` with per-user aggregates over those ratings added to each row."""
    non_hot_df, hot_df = HotKeys(ratings, ["user_id"]).split(ratings)
    # With hot keys handled separately, one shuffle on user_id covers both deduplication and aggregation.
    latest_df = current_ratings(non_hot_df.repartition("user_id"))
    return union_with_group_aggregates(
        latest_df,
        None if hot_df is None else current_ratings(hot_df),
        ["user_id"],
        aggregates,
    )


def with_rating_timestamp(ratings: DataFrame) -> DataFrame:
    return epoch_to_timestamp(ratings, "rated_epoch", "rated_at")


def quarantine_ratings(
    ratings: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite `valid_table` with the deduplicated valid rows and `quarantine_table` with the rejected rows.

    Each quarantined row includes its rejection reason and the number of copies rejected.
    """
    rejection_reason = (
        F.when(is_incomplete(), "missing")
        .when(~is_half_star(), "off_scale")
        .when(~F.col("rated_epoch").between(1, MAX_PLAUSIBLE_EPOCH - 1), "bad_time")
        .when(F.col("count") > 1, "repeated")
    )
    has_valid_copy = F.col("reason").isNull() | (F.col("reason") == "repeated")
    n_rejected = F.col("count") - has_valid_copy.cast("int")
    with cached(ratings.groupBy(*RATING_COLUMNS).count()) as distinct_df:
        classified_df = distinct_df.withColumn("reason", rejection_reason)
        valid_table.replace(
            classified_df.filter(has_valid_copy).select(*RATING_COLUMNS)
        )
        quarantine_table.replace(
            classified_df.dropna(subset=["reason"])
            .withColumn("n_rejected", n_rejected)
            .drop("count")
        )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rating's epoch seconds with a UTC timestamp."""
    return with_rating_timestamp(read_ratings(spark, data_dir))


def rating_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `rating_crosstab` pivot table (films by distinct rating values) and return its cells in long format.

    Rating values beyond the first thousand overflow into `rating_crosstab_2` and so on. Each table holds only
    the films that have one of its rating values.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    counts_df = materialize(
        group_count(
            read_ratings(spark, data_dir), ["movie_id", "rating"], counted="user_id"
        )
    )
    column_index_df, n_columns = None, 0
    for group_no, column_group in enumerate(
        iter_column_groups(counts_df.select("rating").distinct(), "rating"), 1
    ):
        pivot_values = [row.rating for row in column_group]
        group_counts_df = (
            counts_df.filter(F.col("rating").between(pivot_values[0], pivot_values[-1]))
            if pivot_values
            else counts_df
        )
        pivoted_df = prefix_columns(
            pivot_counts(group_counts_df, "movie_id", "rating", pivot_values),
            "rating_",
            skip=["movie_id"],
        )
        FolderTable(
            spark, output_dir, column_group_table_name("rating_crosstab", group_no)
        ).replace(pivoted_df)
        group_index_df = create_literal_df(
            spark,
            list(enumerate(pivot_values, n_columns + 1)),
            "column_no int, rating double",
        )
        column_index_df = (
            group_index_df
            if column_index_df is None
            else materialize(column_index_df.union(group_index_df))
        )
        n_columns += len(pivot_values)
    indexed_df = lookup_join(counts_df, column_index_df, ["rating"])
    return indexed_df.select(
        "movie_id", "rating", "column_no", F.col("count").alias("n_ratings")
    )


def rating_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the ratings into the `sound_ratings` and `quarantined_ratings` tables, and return the quarantined rows."""
    output_dir = resolve_output_dir(spark, out_dir)
    quarantine_table = FolderTable(spark, output_dir, "quarantined_ratings")
    quarantine_ratings(
        read_ratings(spark, data_dir),
        FolderTable(spark, output_dir, "sound_ratings"),
        quarantine_table,
    )
    return quarantine_table.read()
