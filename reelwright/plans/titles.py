"""Link pages that have no title id to the metadata by fuzzy title matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import read_date
from reelwright.functions.json_values import as_integer
from reelwright.functions.text import comparison_key, empty_to_null
from reelwright.operators.fuzzy import join_within_one_edit
from reelwright.operators.records import RECORD_COLUMN
from reelwright.operators.skew import lookup_join
from reelwright.plans.infoboxes import filter_film_records, read_records
from reelwright.plans.metadata import filter_non_adult, read_metadata
from reelwright.scratch import materialize


def normalize_title(column: str) -> Column:
    """Strip a trailing "(film)" from a title and return its `comparison_key`, or null if the result is empty."""
    return empty_to_null(
        comparison_key(F.regexp_replace(column, r"(?i) \(film\)\z", ""))
    )


def extract_record_year() -> Column:
    """Return the record's `year` if it is a JSON integer within one year of the valid date range, otherwise null."""
    year = as_integer(F.col(RECORD_COLUMN)["year"])
    return F.when(year.between(0, 10_000), year).cast("int")


def find_title_matches(records_df: DataFrame, raw_metadata_df: DataFrame) -> DataFrame:
    """Return the best metadata match and the candidate count for each film record without a title id.

    Candidates are ranked by edit distance, then year difference, then row position. Both sides are
    deduplicated by title and year before the join, so common titles do not cause skew.
    """
    unlinked_df = filter_film_records(records_df).filter(F.isnull("imdb_id"))
    unlinked_df = materialize(
        unlinked_df.select(
            "rec_pos",
            normalize_title("title").alias("key"),
            extract_record_year().alias("year"),
        )
    )
    probes_df = unlinked_df.select("key", "year").dropna().distinct()
    probes_df = probes_df.withColumn(
        "release_year", F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1))
    )
    targets_df = (
        filter_non_adult(raw_metadata_df)
        .groupBy(
            normalize_title("title").alias("target"),
            F.year(read_date(F.col("release_date"))).alias("release_year"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct("row_pos", "imdb_id")).alias("first_row"),
        )
        .dropna(subset=["target"])
    )
    ranking_key = F.struct(
        "edits",
        F.abs(F.col("year") - F.col("release_year")).alias("year_gap"),
        "first_row",
    )
    matches_df = (
        join_within_one_edit(
            probes_df, targets_df, "key", "target", on=["release_year"]
        )
        .groupBy("key", "year")
        .agg(F.min(ranking_key).alias("best"), F.sum("n_rows").alias("n_candidates"))
    )
    linked_df = lookup_join(unlinked_df, matches_df, ["key", "year"])
    return linked_df.select(
        "rec_pos", "best.first_row.*", "best.edits", "best.year_gap", "n_candidates"
    )


def link_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match film records without a title id to the metadata, allowing one title edit and a one-year difference."""
    return find_title_matches(
        read_records(spark, data_dir), read_metadata(spark, data_dir)
    )
