"""Read, validate and incrementally load the files delivered after the initial load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.json_values import as_texts, json_type
from reelwright.operators.normalize import fault, unparseable_value_errors
from reelwright.operators.ordering import OrderedGroups
from reelwright.operators.records import explode_fields, explode_objects, parse_arrays
from reelwright.operators.skew import with_group_aggregates
from reelwright.plans.metadata import parse_metadata
from reelwright.plans.ratings import read_ratings
from reelwright.plans.rules import FALSE, METADATA_TYPES, TRUE
from reelwright.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    resolve_output_dir,
)
from reelwright.sources import csv_files
from reelwright.sources.datasets import (
    METADATA_TEXT_SCHEMA,
    RATING_COLUMNS,
    RATING_SCHEMA,
    read_for_parsing,
)
from reelwright.sources.json_files import scan_json_records
from reelwright.sources.landing import unpack_deliveries, with_file_id
from reelwright.sources.ledger import DeliveryLedger
from reelwright.sources.tables import Batch, FolderTable, Table

# Delivered records are applied in this order.
DELIVERY_ORDER_COLUMNS = ("delivered_at", "file_id", "record_no")


def delivered_records(infobox_files: DataFrame) -> DataFrame:
    """Parse delivered infobox files into one row per page, with `record` and the `DELIVERY_ORDER_COLUMNS`."""
    return explode_objects(parse_arrays(infobox_files, "body"), "body")


def parse_metadata_deliveries(metadata_files: DataFrame) -> DataFrame:
    """Parse delivered metadata files into string-typed records with the `DELIVERY_ORDER_COLUMNS`."""
    return csv_files.explode_csv_records(metadata_files, "body", METADATA_TEXT_SCHEMA)


def parse_rating_deliveries(rating_files: DataFrame) -> DataFrame:
    """Parse each line of the delivered rating files as a rating, or as a `bad_line` if malformed."""
    return csv_files.parse_numeric_lines(
        csv_files.explode_csv_lines(rating_files, "body"), RATING_SCHEMA
    )


def quarantine_metadata(
    records: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite `valid_table` with typed non-adult records and `quarantine_table` with invalid records.

    Validation errors are stored in `faults`. A corrupt adult flag usually means that the record's
    columns are shifted, so its other fields are not validated.
    """
    errors = (
        F.when(F.col("adult") == FALSE, unparseable_value_errors(METADATA_TYPES))
        .when(F.col("adult") == TRUE, F.array())
        .otherwise(F.array(fault("adult")))
    )
    validated = materialize(records.withColumn("faults", errors))
    quarantine_table.replace(validated.filter(F.size("faults") > 0))
    valid_table.replace(
        parse_metadata(validated.filter(F.size("faults") == 0).drop("faults"))
    )


class RatingFileLoader:
    """Appends delivered files to a ratings table, loading each `file_id` exactly once.

    New files are first recorded in the ledger under the next batch number. The ratings and rejected
    lines tables each track their last committed batch, so the next run completes an interrupted
    load, provided that its files are still among the deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ratings = FolderTable(spark, folder, "ratings")
        self.rejected = FolderTable(spark, folder, "rejected_rating_lines")
        self.ledger = DeliveryLedger(spark, folder, "loaded_rating_files")

    def load(self, rating_files: DataFrame) -> None:
        batch = self.ledger.next_batch("rating_files")
        if self.ledger.exists():
            self._finish(rating_files, Batch(batch.writer, batch.number - 1))
            rating_files = self.ledger.unseen(rating_files)
            if rating_files.isEmpty():
                return

        lines = materialize(parse_rating_deliveries(rating_files))
        self.ledger.append(
            self._ledger_entries(rating_files, lines, batch.number), batch
        )
        self._store(lines, batch)

    def account(self) -> DataFrame:
        """Return one row per loaded file, with the `running_total` of ratings table rows in delivery order."""
        files, metrics = materialize_with_metrics(
            self.ledger.read().drop("load_no"),
            loaded=F.zeroifnull(F.sum("rows_loaded")),
        )
        initial_row_count = self.ratings.count() - metrics["loaded"]
        ordered_files = OrderedGroups.of(files, [], ["delivered_at", "file_id"])
        running_totals = ordered_files.with_sums(
            {"running_total": F.col("rows_loaded")}
        ).rows
        return running_totals.withColumn(
            "running_total", initial_row_count + F.col("running_total")
        )

    @staticmethod
    def _ledger_entries(
        files: DataFrame, lines: DataFrame, batch_number: int
    ) -> DataFrame:
        counts = lines.groupBy("file_id").agg(
            F.count_if(F.isnull("bad_line")).alias("rows_loaded"),
            F.count("bad_line").alias("rows_rejected"),
        )
        return (
            files.drop("body")
            .join(counts, "file_id", "left")
            .fillna(0)
            .withColumn("load_no", F.lit(batch_number))
        )

    def _finish(self, rating_files: DataFrame, batch: Batch) -> None:
        if not (self.ratings.has_batch(batch) and self.rejected.has_batch(batch)):
            batch_entries = self.ledger.read().filter(F.col("load_no") == batch.number)
            self._store(
                materialize(
                    parse_rating_deliveries(
                        rating_files.join(batch_entries, "file_id", "semi")
                    )
                ),
                batch,
            )

    def _store(self, lines: DataFrame, batch: Batch) -> None:
        self.ratings.append(
            lines.filter(F.isnull("bad_line")).select(*RATING_COLUMNS), batch
        )
        self.rejected.append(
            lines.filter(F.isnotnull("bad_line")).select("file_id", "bad_line"), batch
        )


def _unpack_deliveries(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = new_scratch_path(spark, table_name)
    unpack_deliveries(read_for_parsing(spark, data_dir, table_name), path)
    return path


def scan_infobox_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the delivered JSON files into one row per record and key.

    Corrupt files don't fail the job; they are listed in the `unreadable_infobox_files` table.
    """
    records, corrupt_files = scan_json_records(
        spark, _unpack_deliveries(spark, data_dir, "infobox_files")
    )
    FolderTable(
        spark, resolve_output_dir(spark, out_dir), "unreadable_infobox_files"
    ).replace(with_file_id(corrupt_files))
    fields = explode_fields(with_file_id(records))
    return fields.withColumns(
        {"json_type": json_type(F.col("value")), "texts": as_texts(F.col("value"))}
    ).drop("value")


def scan_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record of the delivered metadata files as strings, including malformed records."""
    folder = _unpack_deliveries(spark, data_dir, "metadata_files")
    return with_file_id(csv_files.scan_csv_dirty(spark, folder, METADATA_TEXT_SCHEMA))


def scan_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the delivered rating files as a rating, or as a `bad_line` if malformed."""
    lines = csv_files.scan_csv_lines(
        spark, _unpack_deliveries(spark, data_dir, "rating_files")
    )
    return csv_files.parse_numeric_lines(with_file_id(lines), RATING_SCHEMA)


def validate_metadata_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split delivered metadata into the `sound_metadata` and `quarantined_metadata` tables and return the errors."""
    folder = resolve_output_dir(spark, out_dir)
    quarantine_table = FolderTable(spark, folder, "quarantined_metadata")
    records = parse_metadata_deliveries(
        read_for_parsing(spark, data_dir, "metadata_files")
    )
    quarantine_metadata(
        records, FolderTable(spark, folder, "sound_metadata"), quarantine_table
    )
    return quarantine_table.read().select("file_id", "record_no", F.inline("faults"))


def append_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append delivered files to `ratings`, loading twice to demonstrate idempotency, and return per-file counts."""
    loader = RatingFileLoader(spark, resolve_output_dir(spark, out_dir))
    if not loader.ratings.exists():
        loader.ratings.create(read_ratings(spark, data_dir))
    rating_files = read_for_parsing(spark, data_dir, "rating_files")
    loader.load(rating_files)
    loader.load(rating_files)
    return loader.account()


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that duplicate an earlier file's content under a new id. Such rating files are loaded twice."""

    def read_file_hashes(table_name: str) -> DataFrame:
        files = read_for_parsing(spark, data_dir, table_name).filter(
            F.col("body") != ""
        )
        return files.withColumns(
            {"table_name": F.lit(table_name), "digest": F.sha2("body", 256)}
        ).drop("body")

    files = materialize(
        reduce(
            DataFrame.union,
            map(read_file_hashes, ("infobox_files", "metadata_files", "rating_files")),
        )
    )
    aggregates = {
        "first_file_id": F.min_by("file_id", F.struct("delivered_at", "file_id"))
    }
    duplicates = with_group_aggregates(
        files, ["table_name", "digest"], aggregates
    ).filter("file_id <> first_file_id")
    return duplicates.select("table_name", "file_id", "delivered_at", "first_file_id")
