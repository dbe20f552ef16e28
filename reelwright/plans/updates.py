"""Incremental updates of the stored film tables from delivered files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.text import empty_to_null
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.filters import filter_not_null
from reelwright.operators.joins import diff_tables
from reelwright.operators.normalize import first_unparseable_value_error
from reelwright.operators.ordering import OrderedGroups
from reelwright.operators.records import RECORD_COLUMN
from reelwright.operators.skew import lookup_join
from reelwright.plans.catalog import merge_catalog
from reelwright.plans.deliveries import (
    DELIVERY_ORDER_COLUMNS,
    parse_metadata_deliveries,
    delivered_records,
)
from reelwright.plans.infoboxes import film_pages, first_per_film, read_records
from reelwright.plans.metadata import read_metadata, cast_metadata_columns
from reelwright.plans.rules import CATALOG_COLUMNS, FALSE, METADATA_TYPES, TRUE
from reelwright.scratch import materialize, resolve_output_dir
from reelwright.session import run_concurrently
from reelwright.sources.datasets import METADATA_COLUMNS, read_for_parsing
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.ledger import DeliveryLedger
from reelwright.sources.tables import FolderTable

# A change in any of these columns creates a new row in a film's SCD Type 2 history.
TRACKED_COLUMNS = ("is_adult", "title", "budget", "revenue", "runtime")

MID_YEAR = date(2020, 7, 1)


def _with_initial_delivery_order(df: DataFrame, position_col: str) -> DataFrame:
    """Add `DELIVERY_ORDER_COLUMNS` to rows of the initial load so that they sort before all deliveries."""
    null_columns = {
        "delivered_at": F.lit(None).cast("timestamp_ntz"),
        "file_id": F.lit(None).cast("bigint"),
    }
    return df.withColumns(null_columns).withColumnRenamed(position_col, "record_no")


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add `rejection`: the reason a metadata record fails validation, or null if it is valid."""
    rejection_reason = (
        F.when(
            ~F.coalesce(F.col("adult").isin(TRUE, FALSE), F.lit(False)), "corrupt_flag"
        )
        .when(empty_to_null(F.col("id")).isNull(), "no_id")
        .when(empty_to_null(F.col("title")).isNull(), "no_title")
        .when(
            first_unparseable_value_error(METADATA_TYPES).isNotNull(),
            "unreadable_value",
        )
    )
    record_no = F.col("record_no").cast("bigint")
    return records.select(
        "delivered_at",
        "file_id",
        record_no,
        *METADATA_COLUMNS,
        rejection_reason.alias("rejection"),
    )


def _to_valid_versions(checked_df: DataFrame) -> DataFrame:
    valid_df = checked_df.filter(F.isnull("rejection")).withColumn(
        "is_adult", F.col("adult") == TRUE
    )
    return cast_metadata_columns(valid_df.drop("rejection", "adult"))


def get_initial_versions(raw_metadata: DataFrame) -> DataFrame:
    """Return the first valid non-adult row for each film in the export."""
    versions = _to_valid_versions(
        _with_rejection_reason(_with_initial_delivery_order(raw_metadata, "row_pos"))
    )
    return dedup_keep_first(versions.filter(~F.col("is_adult")), ["id"], ["record_no"])


def get_delivered_versions(metadata_files: DataFrame) -> DataFrame:
    return _to_valid_versions(
        _with_rejection_reason(parse_metadata_deliveries(metadata_files))
    )


def _deduplicate_pages(records: DataFrame) -> DataFrame:
    """Return the first page for each IMDb ID. The records must include `DELIVERY_ORDER_COLUMNS`."""
    position = F.struct(
        "delivered_at", "file_id", F.col("record_no").cast("bigint").alias("record_no")
    )
    return filter_not_null(
        film_pages(records.select(position.alias("rec_pos"), RECORD_COLUMN)), "imdb_id"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return dedup_keep_first(
        versions, ["id"], [F.desc_nulls_last(name) for name in DELIVERY_ORDER_COLUMNS]
    )


def build_version_history(
    raw_metadata: DataFrame, metadata_files: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history: one row per film version, with its version number and validity interval."""
    versions = get_initial_versions(raw_metadata).unionByName(
        get_delivered_versions(metadata_files)
    )
    changes = (
        OrderedGroups.of(
            materialize(
                versions.select("id", *DELIVERY_ORDER_COLUMNS, *TRACKED_COLUMNS)
            ),
            ["id"],
            DELIVERY_ORDER_COLUMNS,
        )
        .with_previous("previous", *TRACKED_COLUMNS)
        .filter(~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous")))
        .with_sums({"version_no": F.lit(1)})
        .with_next("next", "delivered_at")
    )
    return changes.rows.select(
        "id",
        F.col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        F.col("delivered_at").alias("valid_from"),
        F.col("next.delivered_at").alias("valid_to"),
    )


class MetadataStore:
    """Stores the current metadata of every film.

    Each row keeps its delivery order, including the tombstone of a film deleted after being flagged
    as adult. Files can therefore be applied out of order, or replayed, with the same result.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.films = KeyedTable(
            FolderTable(spark, base_dir, "films"),
            ["id"],
            _get_latest_versions,
            deleted="is_adult",
        )
        self.rejected = KeyedTable(
            FolderTable(spark, base_dir, "rejected_metadata"), ["file_id", "record_no"]
        )

    def start(self, raw_metadata: DataFrame) -> None:
        """Initialize the table from the export if it does not exist yet."""
        if not self.films.storage.exists():
            self.films.merge(get_initial_versions(raw_metadata))

    def apply(self, metadata_files: DataFrame) -> DataFrame:
        """Upsert valid delivered records, quarantine rejected ones, and return the upserted `id`s."""
        checked_df = materialize(
            _with_rejection_reason(parse_metadata_deliveries(metadata_files))
        )
        self.rejected.merge(filter_not_null(checked_df, "rejection"))
        return self.films.merge(_to_valid_versions(checked_df)).select("id")


class IncrementalCatalog:
    """A stored catalog that always matches a full rebuild while recomputing only the affected films.

    The cleaned rows of both sources are kept even if unmatched, since their match may arrive later.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.pages = KeyedTable(
            FolderTable(spark, base_dir, "pages"), ["imdb_id"], first_per_film
        )
        self.metadata = MetadataStore(spark, base_dir)
        self.catalog = KeyedTable(
            FolderTable(spark, base_dir, "catalog"), ["kaggle_id"], deleted="removed"
        )
        self.infobox_ledger = DeliveryLedger(spark, base_dir, "catalog_infobox_files")
        self.metadata_ledger = DeliveryLedger(spark, base_dir, "catalog_metadata_files")

    def start(self, records: DataFrame, raw_metadata: DataFrame) -> None:
        """Initialize the tables from the initial scrape and export if the catalog does not exist yet."""
        if self.catalog.storage.exists():
            return
        run_concurrently(
            self.spark,
            lambda: self.pages.merge(
                _deduplicate_pages(_with_initial_delivery_order(records, "rec_pos"))
            ),
            lambda: self.metadata.start(raw_metadata),
        )
        catalog_df = merge_catalog(self.pages.read(), self.metadata.films.read())
        self.catalog.merge(catalog_df.withColumn("removed", F.lit(False)))

    def apply(self, infobox_files: DataFrame, metadata_files: DataFrame) -> None:
        """Ingest the files that have not been processed yet.

        Files are recorded in the ledgers last, so the next run retries them after an interruption.
        This is safe because every merge is idempotent.
        """
        infobox_files = self.infobox_ledger.unseen(infobox_files)
        metadata_files = self.metadata_ledger.unseen(metadata_files)
        scraped_pages, delivered_ids = run_concurrently(
            self.spark,
            lambda: self.pages.merge(
                _deduplicate_pages(delivered_records(infobox_files))
            ),
            lambda: self.metadata.apply(metadata_files),
        )
        known_ids = self.metadata.films.storage.read().select("id", "imdb_id")
        scraped_ids = lookup_join(
            known_ids, scraped_pages.select("imdb_id"), ["imdb_id"], "semi"
        ).select("id")
        self._merge_again(materialize(delivered_ids.union(scraped_ids).distinct()))
        self.infobox_ledger.record(infobox_files)
        self.metadata_ledger.record(metadata_files)

    def _merge_again(self, film_ids: DataFrame) -> None:
        """Recompute the catalog rows of the given films, deleting those no longer present in both sources."""
        metadata = materialize(self.metadata.films.read(only=film_ids))
        catalog_df = merge_catalog(
            self.pages.read(only=metadata.select("imdb_id").distinct()), metadata
        )
        changes = film_ids.toDF("kaggle_id").join(catalog_df, "kaggle_id", "left")
        self.catalog.merge(
            changes.select(*CATALOG_COLUMNS, F.isnull("imdb_id").alias("removed"))
        )


def upsert_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the `films` table, deleting films that are now flagged as adult."""
    store = MetadataStore(spark, resolve_output_dir(spark, out_dir))
    store.start(read_metadata(spark, data_dir))
    store.apply(read_for_parsing(spark, data_dir, "metadata_files"))
    return store.films.read().select(
        "id",
        "imdb_id",
        "title",
        "tagline",
        "budget",
        "revenue",
        "runtime",
        "popularity",
        "vote_count",
        "release_date",
        "file_id",
    )


def metadata_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the change history of each film's `TRACKED_COLUMNS` to the `metadata_history` table."""
    table = FolderTable(spark, resolve_output_dir(spark, out_dir), "metadata_history")
    table.replace(
        build_version_history(
            read_metadata(spark, data_dir),
            read_for_parsing(spark, data_dir, "metadata_files"),
        )
    )
    return table.read()


def refresh_catalog_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_at: date = MID_YEAR,
) -> DataFrame:
    """Refresh the `catalog` table in two batches: the files delivered before `split_at`, then the rest."""
    incremental_catalog = IncrementalCatalog(spark, resolve_output_dir(spark, out_dir))
    incremental_catalog.start(
        read_records(spark, data_dir), read_metadata(spark, data_dir)
    )
    infobox_files = read_for_parsing(spark, data_dir, "infobox_files")
    metadata_files = read_for_parsing(spark, data_dir, "metadata_files")
    is_before_split = F.col("delivered_at") < F.lit(split_at.isoformat()).cast(
        "timestamp_ntz"
    )
    for batch_filter in (is_before_split, ~is_before_split):
        incremental_catalog.apply(
            infobox_files.filter(batch_filter), metadata_files.filter(batch_filter)
        )
    return incremental_catalog.catalog.read()


def preview_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog inserts, updates and deletes that the deliveries would cause, without applying them."""
    records = _with_initial_delivery_order(
        read_records(spark, data_dir).drop("rec_json"), "rec_pos"
    )
    versions = get_initial_versions(read_metadata(spark, data_dir))
    pages = materialize(_deduplicate_pages(records))
    versions = materialize(versions)
    new_pages = _deduplicate_pages(
        delivered_records(read_for_parsing(spark, data_dir, "infobox_files"))
    )
    new_versions = get_delivered_versions(
        read_for_parsing(spark, data_dir, "metadata_files")
    )

    latest_versions = _get_latest_versions(versions.unionByName(new_versions)).filter(
        ~F.col("is_adult")
    )
    updated_catalog = merge_catalog(
        first_per_film(pages.unionByName(new_pages)), latest_versions
    )
    return diff_tables(merge_catalog(pages, versions), updated_catalog, "kaggle_id")
