"""Streaming tables built from incoming ratings.

No watermark is set, because ratings must be counted however late they arrive. Each job ingests the
files added since its last run with the same `out_dir`. State bounded by the number of dates lives in
Spark's state store; state that grows with the data lives in the output table itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import MAX_EPOCH_SECONDS, read_date
from reelwright.operators.columns import fill_nulls
from reelwright.operators.joins import join_enrich
from reelwright.operators.sessions import merge_into_sessions
from reelwright.plans.metadata import deduplicate_films, read_metadata
from reelwright.plans.ratings import (
    RATING_LEVEL_COLUMNS,
    current_ratings,
    filter_half_star_ratings,
    is_half_star,
    is_incomplete,
    rating_day,
)
from reelwright.scratch import materialize, resolve_output_dir
from reelwright.session import compute_task_count_for_rows
from reelwright.sources.datasets import stream_table
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.tables import Batch, FolderTable
from reelwright.streaming.runner import merge_stream, create_empty_batch, run_stream

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 1800


def _sum_level_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in RATING_LEVEL_COLUMNS)
    )


def stream_rating_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each film's rating count per half-star level in the `rating_counts` table."""
    level_flags = (
        (F.col("rating") == level).cast("int").alias(name)
        for name, level in RATING_LEVEL_COLUMNS.items()
    )
    ratings = filter_half_star_ratings(stream_table(spark, data_dir, "ratings")).select(
        "movie_id", *level_flags
    )
    storage = FolderTable(spark, resolve_output_dir(spark, out_dir), "rating_counts")
    return merge_stream(
        ratings, KeyedTable(storage, ["movie_id"], combine=_sum_level_counts)
    )


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain rating volume and data quality metrics by event date in the `daily_ratings` table."""
    daily_stats = (
        stream_table(spark, data_dir, "ratings")
        .groupBy(rating_day().alias("rating_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_incomplete()).alias("n_incomplete"),
            F.count_if(~is_half_star()).alias("n_off_scale"),
            F.avg(F.when(is_half_star(), F.col("rating"))).alias("mean_rating"),
        )
    )
    table = KeyedTable(
        FolderTable(spark, resolve_output_dir(spark, out_dir), "daily_ratings"),
        ["rating_day"],
    )
    return merge_stream(daily_stats, table, state_partitions=16)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's latest rating of each film in the `latest_ratings` table."""
    storage = FolderTable(spark, resolve_output_dir(spark, out_dir), "latest_ratings")
    table = KeyedTable(storage, ["user_id", "movie_id"], combine=current_ratings)
    return merge_stream(stream_table(spark, data_dir, "ratings"), table)


def stream_enriched_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every incoming rating to the `enriched_ratings` table, with film metadata where available."""
    films = deduplicate_films(read_metadata(spark, data_dir))
    release_year = F.year(read_date(F.col("release_date"))).alias("release_year")
    film_lookup = materialize(
        films.select(
            "movie_id",
            F.lit(True).alias("known_film"),
            "imdb_id",
            "title",
            "original_language",
            release_year,
        )
    )
    table = FolderTable(spark, resolve_output_dir(spark, out_dir), "enriched_ratings")

    def write_batch(batch_df: DataFrame, batch: Batch | None = None) -> None:
        table.append(
            fill_nulls(
                join_enrich(batch_df, film_lookup, "movie_id", "movie_id"),
                ["known_film"],
                False,
            ),
            batch,
        )

    ratings = stream_table(spark, data_dir, "ratings")
    run_stream(ratings, table, write_batch)
    if not table.exists():
        write_batch(create_empty_batch(ratings))
    return table.read()


def _merge_sessions(visits: DataFrame) -> DataFrame:
    return merge_into_sessions(visits, "user_id", "movie_id", SESSION_GAP_SECONDS)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming ratings, which also exposes bursts of automated activity.

    The `session_films` table has one row per session and film, so that the distinct film count can be
    recomputed when a late rating merges two sessions.
    """
    visits = (
        stream_table(spark, data_dir, "ratings")
        .filter(
            F.isnotnull("user_id") & F.col("rated_epoch").between(0, MAX_EPOCH_SECONDS)
        )
        .select(
            "user_id", "rated_epoch", "rated_epoch", "movie_id", F.lit(1).cast("bigint")
        )
        .toDF("user_id", "first_epoch", "last_epoch", "movie_id", "n_rows")
    )
    storage = FolderTable(spark, resolve_output_dir(spark, out_dir), "session_films")
    session_films = merge_stream(
        visits, KeyedTable(storage, ["user_id"], combine=_merge_sessions)
    )
    return (
        session_films.repartition(
            compute_task_count_for_rows(spark, storage.read().count()),
            "user_id",
            "first_epoch",
        )
        .groupBy("user_id", "first_epoch", "last_epoch")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("movie_id").alias("n_films"))
    )
