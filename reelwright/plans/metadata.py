"""Clean, repair and normalize the film metadata export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import read_integer
from reelwright.functions.literals import extract_entry_names
from reelwright.functions.text import empty_to_null
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.columns import drop_columns, select_ordered
from reelwright.operators.filters import (
    filter_equals,
    filter_not_null,
    filter_out_of_domain,
)
from reelwright.operators.normalize import cast_lenient, cast_strict, flag_to_boolean
from reelwright.operators.ordering import OrderedGroups
from reelwright.plans.rules import FALSE, METADATA_TYPES, TRUE
from reelwright.sources.datasets import (
    METADATA_COLUMNS,
    FIELD_BYTES_PER_TASK,
    read_for_parsing,
)

LIST_LITERAL_COLUMNS = (
    "belongs_to_collection",
    "genres",
    "spoken_languages",
    "production_companies",
    "production_countries",
)
TEXT_COLUMNS = (
    "imdb_id",
    "title",
    "original_title",
    "tagline",
    "overview",
    "original_language",
    *LIST_LITERAL_COLUMNS,
)
CLEAN_COLUMNS = (
    "row_pos",
    "id",
    *TEXT_COLUMNS,
    "video",
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
    "release_date",
)


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "film_metadata", FIELD_BYTES_PER_TASK)


def filter_non_adult(raw_df: DataFrame) -> DataFrame:
    """Keep the rows flagged as non-adult. The exact match also drops rows with shifted columns."""
    return filter_equals(raw_df, "adult", FALSE)


def cast_metadata_columns(df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the columns to their target types. Unparseable values become null, or fail immediately if `strict`."""
    typed_df = (
        cast_strict(df, METADATA_TYPES) if strict else cast_lenient(df, METADATA_TYPES)
    )
    text_exprs = {name: empty_to_null(F.col(name)) for name in TEXT_COLUMNS}
    return flag_to_boolean(typed_df, "video", TRUE).withColumns(text_exprs)


def parse_metadata(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Filter to non-adult rows and cast their columns. Films are not deduplicated."""
    return cast_metadata_columns(
        drop_columns(filter_non_adult(raw_df), ["adult"]), strict
    )


def deduplicate_films(raw_df: DataFrame) -> DataFrame:
    """Return the first non-adult row per integer id, with that id as `movie_id`. Other columns are not cast."""
    keyed_df = filter_not_null(
        filter_non_adult(raw_df).withColumn("movie_id", read_integer(F.col("id"))),
        "movie_id",
    )
    return dedup_keep_first(keyed_df, ["movie_id"], ["row_pos"])


def _all_null(columns: tuple[str, ...]) -> Column:
    return F.coalesce(*columns).isNull()


def rejoin_split_rows(raw_df: DataFrame) -> DataFrame:
    """Return one merged row, with `tail_pos`, for each record split in two by a line break in its overview.

    The head row ends at the overview column. The tail is the row immediately after it: its first column
    holds the rest of the overview, and the remaining fields follow from the second column onward.
    """
    overview_index = METADATA_COLUMNS.index("overview")
    trailing_columns = METADATA_COLUMNS[overview_index + 1 :]
    tail_width = 1 + len(trailing_columns)
    has_valid_flag = F.col("adult").isin(TRUE, FALSE)

    heads_df = raw_df.filter(has_valid_flag & _all_null(trailing_columns)).select(
        "row_pos", *METADATA_COLUMNS[: overview_index + 1]
    )
    tails_df = raw_df.filter(~has_valid_flag & _all_null(METADATA_COLUMNS[tail_width:]))
    tails_df = tails_df.select("row_pos", *METADATA_COLUMNS[:tail_width]).toDF(
        "tail_pos", "overview_rest", *trailing_columns
    )
    adjacent_df = (
        OrderedGroups.of(raw_df.select("row_pos"), [], ["row_pos"])
        .with_next("next", "row_pos")
        .rows
    )
    return (
        adjacent_df.select("row_pos", F.col("next.row_pos").alias("tail_pos"))
        .join(heads_df, "row_pos")
        .join(tails_df, "tail_pos")
        .withColumn(
            "overview",
            F.concat(F.coalesce("overview", F.lit("")), F.lit("\n"), "overview_rest"),
        )
        .select("row_pos", "tail_pos", *METADATA_COLUMNS)
    )


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop adult and corrupt rows and cast the rest. An unparseable value in a remaining row fails the job."""
    return select_ordered(
        parse_metadata(read_metadata(spark, data_dir), strict=True), CLEAN_COLUMNS
    )


def corrupt_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose adult flag is neither True nor False, which indicates shifted columns."""
    return filter_out_of_domain(read_metadata(spark, data_dir), "adult", [TRUE, FALSE])


def repair_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin the records split across two rows by an unquoted line break in the overview."""
    return rejoin_split_rows(read_metadata(spark, data_dir))


def film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film's genres, companies, countries, languages and collection into one row per name."""
    return (
        deduplicate_films(read_metadata(spark, data_dir))
        .unpivot("movie_id", list(LIST_LITERAL_COLUMNS), "attribute", "literal")
        .select(
            "movie_id",
            "attribute",
            F.posexplode(extract_entry_names(F.col("literal"))).alias(
                "position", "entry_name"
            ),
        )
        .select(
            "movie_id",
            "attribute",
            "entry_name",
            (F.col("position") + 1).alias("entry_no"),
        )
    )
