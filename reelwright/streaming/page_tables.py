"""Streaming tables built from scraped pages, which may arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.filters import filter_not_null
from reelwright.operators.records import parse_records
from reelwright.operators.reshape import stack
from reelwright.plans.deliveries import delivered_records
from reelwright.plans.infoboxes import (
    QUANTITY_TEXT_COLUMNS,
    filter_film_records,
    with_quantities,
)
from reelwright.scratch import resolve_output_dir
from reelwright.sources.datasets import stream_for_parsing
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.tables import FolderTable
from reelwright.streaming.runner import merge_stream


def _deduplicate_records(films: DataFrame) -> DataFrame:
    return films.groupBy("imdb_id").agg(
        F.min("rec_pos").alias("rec_pos"),
        F.min_by("rec_json", "rec_pos").alias("rec_json"),
        F.sum("n_records").alias("n_records"),
        F.max("last_rec_pos").alias("last_rec_pos"),
    )


def stream_first_film_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the earliest record for each IMDb ID in `first_film_records`, regardless of arrival order."""
    records = parse_records(
        stream_for_parsing(spark, data_dir, "infoboxes"), "rec_json"
    )
    film_records = filter_not_null(filter_film_records(records), "imdb_id").select(
        "imdb_id",
        "rec_pos",
        "rec_json",
        F.lit(1).alias("n_records"),
        F.col("rec_pos").alias("last_rec_pos"),
    )
    storage = FolderTable(
        spark, resolve_output_dir(spark, out_dir), "first_film_records"
    )
    return merge_stream(
        film_records, KeyedTable(storage, ["imdb_id"], combine=_deduplicate_records)
    )


def stream_parse_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the monthly parse failure rate of delivered amounts, dates and durations in `parse_failures`."""
    pages = with_quantities(
        delivered_records(stream_for_parsing(spark, data_dir, "infobox_files"))
    )
    pages = pages.withColumn("running_time", F.nullifzero("running_time"))
    parse_flags = {
        name: (F.isnotnull(text_col), F.isnull(name))
        for name, text_col in QUANTITY_TEXT_COLUMNS.items()
    }
    month_start = F.trunc(F.to_date("delivered_at"), "month").alias("month_start")
    monthly_stats = (
        pages.select(
            month_start, stack(["field", "is_given", "has_failed"], parse_flags)
        )
        .filter("is_given")
        .groupBy("month_start", "field")
        .agg(F.count("*").alias("n_values"), F.count_if("has_failed").alias("n_failed"))
        .withColumn("failed_share", F.col("n_failed") / F.col("n_values"))
    )
    storage = FolderTable(spark, resolve_output_dir(spark, out_dir), "parse_failures")
    return merge_stream(
        monthly_stats, KeyedTable(storage, ["month_start", "field"]), state_partitions=2
    )
