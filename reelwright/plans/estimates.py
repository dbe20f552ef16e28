"""Approximate data profiles, computed in a single pass by shuffling sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import read_decimal
from reelwright.functions.json_values import as_texts
from reelwright.operators.filters import filter_not_null
from reelwright.operators.records import RECORD_COLUMN, explode_fields
from reelwright.operators.sketches import (
    approx_percentiles,
    distinct_sketch,
    approx_frequent_values,
)
from reelwright.plans.infoboxes import read_records
from reelwright.plans.metadata import filter_non_adult, read_metadata
from reelwright.plans.ratings import read_ratings

PERCENTILES = (1, 25, 50, 75, 99)
# Midpoint between the share at which a key must be reported (0.5%) and the share at which it must not be (0.4%).
HOT_KEY_MIN_SHARE = 0.0045


def approx_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per film, plus an overall row with a null `movie_id`."""
    film_sketches = (
        read_ratings(spark, data_dir)
        .dropna(subset=["user_id", "movie_id"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            distinct_sketch(F.col("user_id")).alias("users"),
        )
    )
    overall = film_sketches.agg(
        F.lit(None).cast("bigint"),
        F.zeroifnull(F.sum("n_rows")),
        F.hll_union_agg("users"),
    )
    return film_sketches.union(overall).select(
        "movie_id", "n_rows", F.hll_sketch_estimate("users").alias("approx_users")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each scraped field, to distinguish identifiers from categorical fields."""
    approx_distinct = F.hll_sketch_estimate(distinct_sketch(F.xxhash64("text")))
    return (
        explode_fields(read_records(spark, data_dir).select(RECORD_COLUMN))
        .select("field", F.explode(as_texts(F.col("value"))).alias("text"))
        .groupBy("field")
        .agg(F.count("*").alias("n_values"), approx_distinct.alias("approx_distinct"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of rating timestamps and metadata measures as a sanity check."""
    timestamp_percentiles = approx_percentiles(
        read_ratings(spark, data_dir),
        {"rated_epoch": F.col("rated_epoch")},
        PERCENTILES,
    )
    measures = {
        name: read_decimal(F.col(name))
        for name in ("budget", "revenue", "runtime", "popularity")
    }
    return timestamp_percentiles.union(
        approx_percentiles(
            filter_non_adult(read_metadata(spark, data_dir)), measures, PERCENTILES
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films and users that each account for roughly 0.5% or more of all ratings."""
    frequent_values = approx_frequent_values(
        read_ratings(spark, data_dir), ["movie_id", "user_id"], HOT_KEY_MIN_SHARE
    )
    return filter_not_null(frequent_values, "value").withColumnRenamed(
        "value", "id_value"
    )
