"""Analytical queries over the cleaned tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.functions.casts import read_decimal
from reelwright.functions.literals import extract_single_quoted_names
from reelwright.functions.text import (
    CITATION_PATTERN,
    distinct_non_empty,
    trim_whitespace,
)
from reelwright.operators.aggregates import dedup_keep_first, top_n_per_group
from reelwright.operators.filters import filter_not_null, filter_range
from reelwright.operators.ordering import summarize
from reelwright.operators.reshape import literal_map
from reelwright.operators.skew import lookup_join
from reelwright.plans.catalog import merge_catalog
from reelwright.plans.infoboxes import film_pages, read_records
from reelwright.plans.metadata import deduplicate_films, read_metadata, parse_metadata
from reelwright.plans.ratings import (
    current_ratings,
    filter_half_star_ratings,
    is_within_scale,
    rating_day,
    read_ratings,
)
from reelwright.scratch import materialize

CREDIT_ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)


def _clean_credit_names(credits: Column) -> Column:
    """Strip citation markers and surrounding whitespace from credited names, then deduplicate, preserving order."""
    return distinct_non_empty(
        F.transform(
            credits,
            lambda name: trim_whitespace(F.regexp_replace(name, CITATION_PATTERN, "")),
        )
    )


def _read_dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the first metadata row per `imdb_id`, keeping only titles with a release date."""
    metadata = dedup_keep_first(
        parse_metadata(read_metadata(spark, data_dir)), ["imdb_id"], ["row_pos"]
    )
    return filter_not_null(
        merge_catalog(film_pages(read_records(spark, data_dir)), metadata),
        "release_date",
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the credits into one row per film, role and person, with billing order and the person's film count."""
    names_by_role = literal_map(
        {role: _clean_credit_names(F.col(role)) for role in CREDIT_ROLES}
    )
    pages = filter_not_null(film_pages(read_records(spark, data_dir)), "imdb_id")
    films = materialize(pages.select("imdb_id", names_by_role.alias("people")))
    film_counts = (
        films.select(
            F.explode(
                F.array_distinct(F.flatten(F.array_compact(F.map_values("people"))))
            ).alias("person")
        )
        .groupBy("person")
        .agg(F.count("*").alias("n_films"))
    )
    credits = (
        films.select("imdb_id", F.explode("people").alias("credit_role", "names"))
        .select(
            "imdb_id", "credit_role", F.posexplode("names").alias("position", "person")
        )
        .withColumn("billing", F.col("position") + 1)
    )
    return lookup_join(credits, film_counts, ["person"]).select(
        "imdb_id", "credit_role", "person", "billing", "n_films"
    )


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each film's latest user ratings and compare their mean with the ten-point `vote_average`."""
    ratings = current_ratings(read_ratings(spark, data_dir))
    rating_stats = summarize(ratings, ["movie_id"], "rating", {"median_rating": 0.5})
    return (
        deduplicate_films(read_metadata(spark, data_dir))
        .join(rating_stats, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            F.zeroifnull("n_values").alias("n_users"),
            F.col("mean_value").alias("mean_rating"),
            "median_rating",
            F.col("std_value").alias("std_rating"),
            F.try_divide(
                2 * F.col("mean_value"), read_decimal(F.col("vote_average"))
            ).alias("vote_ratio"),
        )
    )


def top_films_per_genre(
    spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return the top `n` films per genre by mean rating, among films with at least `min_ratings` ratings."""
    rating_stats = (
        filter_half_star_ratings(read_ratings(spark, data_dir))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .filter(F.col("n_ratings") >= min_ratings)
    )
    films = deduplicate_films(read_metadata(spark, data_dir)).join(
        rating_stats, "movie_id"
    )
    film_genres = films.withColumn(
        "genre", F.explode(extract_single_quoted_names(F.col("genres")))
    )
    top_films = top_n_per_group(
        film_genres,
        ["genre"],
        [F.desc("mean_rating"), F.desc("n_ratings"), "movie_id"],
        n,
    )
    return top_films.select(
        "genre", "place", "movie_id", "title", "n_ratings", "mean_rating"
    )


def genre_decade_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget and revenue by genre and decade. A null key marks a rollup row, which counts each film once."""
    budget = F.col("budget")
    revenue = F.col("revenue")
    decade = F.year("release_date") - F.year("release_date") % 10
    films = (
        filter_range(
            _read_dated_titles(spark, data_dir),
            {"budget": (0, None), "revenue": (0, None)},
        )
        .withColumn(
            "genre",
            F.explode(
                F.array_append(
                    F.coalesce(extract_single_quoted_names(F.col("genres")), F.array()),
                    None,
                )
            ),
        )
        .withColumn("decade", F.explode(F.array(decade, F.lit(None))))
        .withColumn("return", revenue / budget)
    )
    sum_cols = {
        "n_profitable": (revenue - budget >= 1).cast("bigint"),
        "total_budget": budget,
        "total_revenue": revenue,
    }
    finance_stats = summarize(
        films, ["genre", "decade"], "return", {"median_return": 0.5}, sum_cols
    )
    return finance_stats.select(
        "genre",
        "decade",
        F.col("n_values").alias("n_films"),
        *sum_cols,
        "median_return",
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film and director, summarize the director's films released strictly before that release date."""
    credits = materialize(
        _read_dated_titles(spark, data_dir).select(
            F.explode(_clean_credit_names(F.col("director"))).alias("director"),
            "imdb_id",
            "release_date",
            F.when(F.col("revenue") > 0, F.col("revenue")).alias("revenue"),
        )
    )
    # Pre-aggregate by day so that window partition size is bounded by the date range, not the film count.
    daily_totals = credits.groupBy("director", "release_date").agg(
        F.count("*").alias("n_films"),
        F.count("revenue").alias("n_known"),
        F.sum("revenue").alias("earned"),
    )
    prior_window = (
        Window.partitionBy("director")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_cols = {
        "n_earlier": F.zeroifnull(F.sum("n_films").over(prior_window)),
        "earlier_mean_revenue": F.try_divide(
            F.sum("earned").over(prior_window), F.sum("n_known").over(prior_window)
        ),
        "days_since_last": F.datediff(
            "release_date", F.max("release_date").over(prior_window)
        ),
    }
    director_history = daily_totals.withColumns(history_cols).select(
        "director", "release_date", *history_cols
    )
    return lookup_join(credits, director_history, ["director", "release_date"]).select(
        *credits.columns, *history_cols
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's monthly rating count and mean, along with trailing 12-month and cumulative values."""
    monthly_totals = (
        read_ratings(spark, data_dir)
        .filter(F.isnotnull("movie_id") & is_within_scale() & rating_day().isNotNull())
        .groupBy("movie_id", F.trunc(rating_day(), "month").alias("month_start"))
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
        .withColumn("month_no", F.year("month_start") * 12 + F.month("month_start"))
    )
    month_window = Window.partitionBy("movie_id").orderBy("month_no")
    metric_cols = {"mean_rating": F.col("stars") / F.col("n_ratings")}
    for suffix, frame_start in (
        ("trailing", -11),
        ("to_date", Window.unboundedPreceding),
    ):
        frame = month_window.rangeBetween(frame_start, 0)
        metric_cols[f"n_{suffix}"] = F.sum("n_ratings").over(frame)
        metric_cols[f"mean_{suffix}"] = (
            F.sum("stars").over(frame) / metric_cols[f"n_{suffix}"]
        )
    return monthly_totals.withColumns(metric_cols).drop("stars", "month_no")
