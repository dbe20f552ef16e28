"""Merge infobox pages and metadata into a single film catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.columns import fill_nulls, rename_columns, select_ordered
from reelwright.operators.filters import drop_implausible, within
from reelwright.operators.joins import (
    join_enrich,
    join_with_suffixes,
    reconcile_sources,
    replace_zero,
)
from reelwright.operators.reshape import stack
from reelwright.operators.skew import HotKeys
from reelwright.plans import rules
from reelwright.plans.infoboxes import film_pages, read_records
from reelwright.plans.metadata import read_metadata, parse_metadata
from reelwright.plans.ratings import (
    RATING_LEVEL_COLUMNS,
    count_ratings_by_level,
    read_ratings,
)
from reelwright.scratch import resolve_output_dir
from reelwright.sources.tables import FolderTable


def join_pages_to_metadata(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join pages to typed metadata on `imdb_id`, returning one row per matched metadata row."""
    return join_with_suffixes(pages, metadata, "imdb_id", rules.SOURCE_SUFFIXES)


def read_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and join both sources for reporting, treating unparseable metadata values as null."""
    return join_pages_to_metadata(
        film_pages(read_records(spark, data_dir)),
        parse_metadata(read_metadata(spark, data_dir)),
    )


def merge_catalog(
    pages: DataFrame,
    metadata: DataFrame,
    drop_false_matches: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Merge typed pages and metadata into catalog rows, including any `extra` columns from either source."""
    pairs = join_pages_to_metadata(pages, metadata)
    if drop_false_matches:
        pairs = drop_implausible(pairs, within(rules.FALSE_MATCH_DATE_RANGES))
    return (
        reconcile_sources(pairs, rules.PRECEDENCE_RULES)
        .transform(rename_columns, {"id": "kaggle_id", "url": "wikipedia_url"})
        .transform(select_ordered, [*rules.CATALOG_COLUMNS, *extra])
    )


def build_validated_catalog(
    records: DataFrame, raw_metadata: DataFrame, drop_false_matches: bool = False
) -> DataFrame:
    """Build the catalog from raw inputs, failing on unparseable metadata before anything is written."""
    return merge_catalog(
        film_pages(records),
        parse_metadata(raw_metadata, strict=True),
        drop_false_matches,
    )


def with_rating_level_counts(
    catalog: DataFrame, ratings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each film's rating count per half-star level, defaulting to 0."""
    enriched = join_enrich(
        catalog, count_ratings_by_level(ratings), "kaggle_id", "movie_id", hot_keys
    )
    return fill_nulls(enriched, list(RATING_LEVEL_COLUMNS))


def unpivot_measures(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into three rows, one per `measure`, with its `metadata_value` and `infobox_value`."""
    measure_columns = {
        rule.out: (F.col(rule.primary).cast("double"), rule.secondary)
        for rule in rules.MEASURE_RULES
    }
    return pairs.select(
        "row_pos",
        "imdb_id",
        stack(["measure", "metadata_value", "infobox_value"], measure_columns),
    )


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven overlapping columns from both sources side by side for every matched film."""
    overlapping_columns = [
        name
        for rule in rules.PRECEDENCE_RULES
        for name in (rule.secondary, rule.primary)
    ]
    return select_ordered(
        read_matched_pairs(spark, data_dir),
        ["row_pos", "rec_pos", "imdb_id", *overlapping_columns],
    )


def reconcile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each matched film's runtime, budget and revenue, recording the source of each final value."""
    origin = (
        F.when(F.isnull("final_value"), "none")
        .when(F.col("metadata_value") == 0, "infobox")
        .otherwise("metadata")
    )
    return (
        unpivot_measures(read_matched_pairs(spark, data_dir))
        .withColumn(
            "final_value", replace_zero(F.col("metadata_value"), F.col("infobox_value"))
        )
        .withColumn("origin", origin)
    )


def build_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the `movies` table with the 31-column catalog and return it. Ratings are not modified."""
    movies_table = FolderTable(spark, resolve_output_dir(spark, out_dir), "movies")
    movies_table.replace(
        build_validated_catalog(
            read_records(spark, data_dir), read_metadata(spark, data_dir)
        )
    )
    return movies_table.read()


def catalog_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with each film's rating count per half-star level."""
    metadata = parse_metadata(read_metadata(spark, data_dir), strict=True)
    catalog = merge_catalog(film_pages(read_records(spark, data_dir)), metadata)
    hot_keys = HotKeys(metadata.withColumnRenamed("id", "kaggle_id"), ["kaggle_id"])
    return with_rating_level_counts(catalog, read_ratings(spark, data_dir), hot_keys)
