"""Data profiling reports on the raw sources, used to write and revise the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import read_decimal
from reelwright.functions.json_values import (
    as_array,
    as_text,
    as_texts,
    flatten_list,
    is_non_null,
    json_type,
)
from reelwright.functions.quantities import (
    GROUPED_MONEY_PATTERN,
    MONEY_FORMS,
    SCALED_MONEY_PATTERN,
    clean_money_text,
)
from reelwright.operators import profiling
from reelwright.operators.filters import filter_not_null, filter_unmatched
from reelwright.operators.records import (
    RECORD_COLUMN,
    filter_non_text,
    select_keys,
    profile_schema,
)
from reelwright.operators.reshape import stack
from reelwright.operators.sampling import sample_rows, slice_rows
from reelwright.plans.deliveries import delivered_records
from reelwright.plans.infoboxes import (
    QUANTITY_TEXT_COLUMNS,
    field,
    filter_film_records,
    first_per_film,
    is_film,
    read_records,
    with_quantity_texts,
)
from reelwright.plans.metadata import filter_non_adult, read_metadata
from reelwright.plans.ratings import read_ratings
from reelwright.scratch import materialize_with_metrics
from reelwright.sources.datasets import read_for_parsing, read_table

# Candidate regexes, from the strictest to the ones that the cleaning rules use.
MONEY_PATTERNS = {
    "scaled_strict": r"\$\d+\.?\d*\s*[mb]illion",
    "grouped_strict": r"\$\d{1,3}(?:,\d{3})+",
    "scaled": SCALED_MONEY_PATTERN,
    "grouped": GROUPED_MONEY_PATTERN,
}
MINUTES_PATTERNS = {"minutes_only": r"\A\d*\s*minutes\z", "minutes_start": r"\A\d*\s*m"}

METADATA_MEASURE_COLUMNS = (
    "vote_average",
    "popularity",
    "runtime",
    "budget",
    "revenue",
)


def _read_film_quantity_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed text of each quantity from each film's first record, in a column named after the quantity."""
    films_df = first_per_film(
        with_quantity_texts(filter_film_records(read_records(spark, data_dir)))
    )
    return films_df.select(
        "rec_pos",
        *(
            F.col(text_column).alias(name)
            for name, text_column in QUANTITY_TEXT_COLUMNS.items()
        ),
    )


def infobox_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each scraped field by JSON type, across all records and across film records."""
    records_df = read_records(spark, data_dir).select(
        "rec_pos", is_film().alias("is_film"), RECORD_COLUMN
    )
    return profile_schema(
        records_df,
        F.count_if("is_film").alias("n_film_records"),
        F.min("rec_pos").alias("first_rec_pos"),
    )


def infobox_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the initial scrape and the delivered records, to identify stale rules."""
    base_df = read_records(spark, data_dir).select(
        F.lit(True).alias("is_base"), RECORD_COLUMN
    )
    delivered_df = delivered_records(
        read_for_parsing(spark, data_dir, "infobox_files")
    ).select(F.lit(False), RECORD_COLUMN)
    # Flag one exploded row per record, including empty records, so that records are counted in the same pass.
    fields_df = filter_not_null(base_df.union(delivered_df), RECORD_COLUMN).select(
        "is_base", F.posexplode_outer(RECORD_COLUMN)
    )
    is_base = F.col("is_base")
    is_first = F.zeroifnull("pos") == 0
    profile_df, record_counts = materialize_with_metrics(
        fields_df.groupBy(
            F.col("key").alias("field"), json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count_if(is_base).alias("n_base"),
            F.count_if(~is_base).alias("n_delivered"),
            F.count_if(is_base & is_first).alias("base_records"),
            F.count_if(~is_base & is_first).alias("delivered_records"),
        ),
        base=F.zeroifnull(F.sum("base_records")),
        delivered=F.zeroifnull(F.sum("delivered_records")),
    )
    share_exprs = [
        F.try_divide(f"n_{source}", F.lit(record_counts[source])).alias(
            f"{source}_share"
        )
        for source in record_counts
    ]
    drift_status = (
        F.when(F.col("n_base") == 0, "new")
        .when(F.col("n_delivered") == 0, "gone")
        .otherwise("both")
    )
    return filter_not_null(profile_df, "field").select(
        "field",
        "json_type",
        "n_base",
        "n_delivered",
        *share_exprs,
        drift_status.alias("drift"),
    )


def records_with_field(
    spark: SparkSession, data_dir: str, key: str = "Arabic"
) -> DataFrame:
    """List the pages with a non-null value for `key`, to inspect how a rare field is used."""
    value = F.col(RECORD_COLUMN)[key]
    pages_df = read_records(spark, data_dir).filter(is_non_null(value))
    return pages_df.select(
        "rec_pos", as_text(field("url")).alias("url"), as_texts(value).alias("texts")
    )


def record_slices(
    spark: SparkSession, data_dir: str, n: int = 5, middle_from: int = 3600
) -> DataFrame:
    """Return head, middle and tail slices of the scraped pages, by input order."""
    pages_df = read_table(spark, data_dir, "infoboxes")

    def take_slice(slice_name: str, **slice_options: object) -> DataFrame:
        slice_df = slice_rows(pages_df, "rec_pos", n, **slice_options)
        return slice_df.select(
            F.lit(slice_name).alias("slice_name"), "row_no", "rec_pos", "rec_json"
        )

    return (
        take_slice("head")
        .union(take_slice("middle", offset=middle_from))
        .union(take_slice("tail", from_end=True))
    )


def non_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films' non-string box office and budget values, along with their flattened text."""
    keys = ["Box office", "Budget"]
    value = F.col("value")
    films_df = first_per_film(
        filter_film_records(read_records(spark, data_dir)).withColumn(
            RECORD_COLUMN, select_keys(keys)
        )
    )
    return filter_non_text(films_df, keys).select(
        "rec_pos",
        "field",
        json_type(value).alias("json_type"),
        F.array_size(as_array(value)).alias("n_elements"),
        flatten_list(value).alias("joined_text"),
    )


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the films' money and running-time strings each candidate regex matches."""
    patterns = {
        "box_office": MONEY_PATTERNS,
        "budget": MONEY_PATTERNS,
        "running_time": MINUTES_PATTERNS,
    }
    return profiling.pattern_coverage(
        _read_film_quantity_texts(spark, data_dir), patterns
    )


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films' money and running-time strings that match no expected format after the rules' preprocessing."""
    text_exprs = {
        "box_office": ("box_office", clean_money_text(F.col("box_office"))),
        "budget": ("budget", clean_money_text(F.col("budget"), citations=True)),
        "running_time": ("running_time", "running_time"),
    }
    is_duration = F.col("field") == "running_time"
    return (
        _read_film_quantity_texts(spark, data_dir)
        .select("rec_pos", stack(["field", "raw_text", "checked_text"], text_exprs))
        .transform(filter_unmatched, "checked_text", MONEY_FORMS, among=~is_duration)
        .transform(
            filter_unmatched,
            "checked_text",
            [MINUTES_PATTERNS["minutes_start"]],
            among=is_duration,
        )
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-null values in every column of the raw metadata and ratings."""

    def profile_table(table_name: str) -> DataFrame:
        counts_df = profiling.null_profile(
            read_table(spark, data_dir, table_name).drop("row_pos")
        )
        return counts_df.select(F.lit(table_name).alias("table_name"), "*")

    return profile_table("film_metadata").union(profile_table("ratings"))


def metadata_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw values by frequency: the adult flag over all rows, the video flag and language over non-adult rows."""
    raw_df = read_metadata(spark, data_dir)
    values_df = raw_df.unpivot([], ["adult"], "column_name", "raw_value").union(
        filter_non_adult(raw_df).unpivot(
            [], ["video", "original_language"], "column_name", "raw_value"
        )
    )
    counts_df = profiling.value_counts(
        values_df, "raw_value", dropna=False, by=["column_name"]
    )
    return profiling.with_frequency_rank(counts_df, by=["column_name"])


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, range and quartiles of the ratings and numeric metadata."""
    ratings_df = read_ratings(spark, data_dir).unpivot(
        [], ["rating"], "measure", "value"
    )
    metadata_df = filter_non_adult(read_metadata(spark, data_dir)).unpivot(
        [], list(METADATA_MEASURE_COLUMNS), "measure", "value"
    )
    values_df = ratings_df.union(
        metadata_df.withColumn("value", read_decimal(F.col("value")))
    )
    return profiling.describe_numeric(values_df, ["rating", *METADATA_MEASURE_COLUMNS])


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings in ten equal-width bins between the minimum and maximum rating."""
    return profiling.histogram(
        read_ratings(spark, data_dir), "rating"
    ).withColumnRenamed("n_rows", "n_ratings")


def sample_ratings(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of rating rows for inspection."""
    return sample_rows(read_ratings(spark, data_dir), n, seed)
