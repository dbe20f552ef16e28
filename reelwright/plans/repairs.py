"""Build a catalog that recovers the films dropped from the standard one due to corrupt rows or missing links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.text import fold_to_ascii
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.plans.catalog import merge_catalog
from reelwright.plans.infoboxes import PAGE_COLUMNS, read_records, parse_film_records
from reelwright.plans.metadata import read_metadata, rejoin_split_rows, parse_metadata
from reelwright.plans.titles import find_title_matches
from reelwright.scratch import materialize, resolve_output_dir
from reelwright.sources.tables import FolderTable


def repair_metadata(raw_df: DataFrame) -> DataFrame:
    """Rejoin the split records in the metadata export, and trim and lowercase its title ids."""
    rejoined_df = materialize(rejoin_split_rows(raw_df))
    split_positions_df = rejoined_df.select(
        F.explode(F.array("row_pos", "tail_pos")).alias("row_pos")
    )
    repaired_df = raw_df.join(split_positions_df, "row_pos", "anti").unionByName(
        rejoined_df.drop("tail_pos")
    )
    return repaired_df.withColumn("imdb_id", fold_to_ascii(F.trim("imdb_id")))


def backfill_page_title_ids(
    records_df: DataFrame, raw_metadata_df: DataFrame
) -> DataFrame:
    """Parse the film pages and backfill missing title ids where exactly one film matches on title and year.

    When deduplicating by title id, a page whose own link contains the id takes precedence over a backfilled page.
    """
    unique_matches_df = find_title_matches(records_df, raw_metadata_df).filter(
        F.col("n_candidates") == 1
    )
    pages_df = (
        parse_film_records(records_df)
        .select(*PAGE_COLUMNS)
        .join(
            materialize(
                unique_matches_df.select(
                    "rec_pos", F.col("imdb_id").alias("guessed_id")
                )
            ),
            "rec_pos",
            "left",
        )
        .withColumn("imdb_id", F.coalesce("imdb_id", "guessed_id"))
    )
    return dedup_keep_first(
        pages_df, ["imdb_id"], [F.isnotnull("guessed_id"), "rec_pos"]
    ).drop("guessed_id")


def build_repaired_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair split rows, malformed ids and missing links, then write the catalog to the `repaired_movies` table."""
    metadata_df = repair_metadata(read_metadata(spark, data_dir))
    pages_df = backfill_page_title_ids(read_records(spark, data_dir), metadata_df)
    table = FolderTable(spark, resolve_output_dir(spark, out_dir), "repaired_movies")
    table.replace(merge_catalog(pages_df, parse_metadata(metadata_df)))
    return table.read()
