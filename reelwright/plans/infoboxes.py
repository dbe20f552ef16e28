"""Transform scraped infobox pages into one typed row per film."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.json_values import as_text, as_texts, get_first_present
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.columns import iter_column_groups, column_group_table_name
from reelwright.operators.normalize import (
    extract_id,
    flatten_lists,
    normalize_dates,
    normalize_durations,
    normalize_money,
    to_text_lists,
)
from reelwright.operators.records import (
    RECORD_COLUMN,
    build_column_mapping,
    drop_sparse_fields,
    compute_field_stats,
    filter_by_keys,
    fold_keys_to_map,
    has_keys,
    merge_synonyms,
    assign_column_names,
    parse_records,
    records_to_table,
    with_fields,
    drop_keys,
)
from reelwright.plans import rules
from reelwright.scratch import materialize, resolve_output_dir, release
from reelwright.sources.datasets import read_for_parsing
from reelwright.sources.tables import FolderTable

IDENTITY_COLUMNS = ("rec_pos", "imdb_id", "imdb_link", "url", "title")
LIST_COLUMNS = (
    "director",
    "writers",
    "composers",
    "producers",
    "companies",
    "country",
    "distributor",
    "editors",
    "starring",
    "cinematography",
    "based_on",
    "languages",
)
# Maps each quantity column to the free-text column it is parsed from.
QUANTITY_TEXT_COLUMNS = {
    "box_office": "box_office_text",
    "budget": "budget_text",
    "release_date": "release_text",
    "running_time": "running_text",
}
PAGE_COLUMNS = (*IDENTITY_COLUMNS, *LIST_COLUMNS, *QUANTITY_TEXT_COLUMNS)


@cache
def field(name: str) -> Column:
    """Look up a `record` field by column name, using the highest-priority synonym key present."""
    return get_first_present(F.col(RECORD_COLUMN), rules.FIELD_KEYS[name])


def _with_fields_as_columns(
    records: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    return records.withColumns({name: field(name) for name in field_names})


def is_film() -> Column:
    return has_keys(**rules.FILM_PAGE_FILTER)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scraped pages as `rec_pos`, `rec_json` and the parsed `record`."""
    return parse_records(read_for_parsing(spark, data_dir, "infoboxes"), "rec_json")


def with_identity_columns(records: DataFrame) -> DataFrame:
    """Add `imdb_link`, `url` and `title` (null unless strings), and extract `imdb_id` from the link."""
    extracted = records.withColumns(
        {name: as_text(field(name)) for name in ("imdb_link", "url", "title")}
    )
    return extract_id(extracted, "imdb_link", rules.TITLE_ID_PATTERN, "imdb_id")


def filter_film_records(records: DataFrame) -> DataFrame:
    """Filter to film pages and add the identity columns, without deduplicating."""
    return with_identity_columns(filter_by_keys(records, **rules.FILM_PAGE_FILTER))


def first_per_film(films: DataFrame) -> DataFrame:
    """Deduplicate by title id, keeping the earliest row. Derive columns first so that only they are shuffled."""
    return dedup_keep_first(films, ["imdb_id"], ["rec_pos"])


def with_list_columns(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given fields as string array columns."""
    return to_text_lists(_with_fields_as_columns(records, field_names), field_names)


def with_quantity_texts(records: DataFrame) -> DataFrame:
    """Add the free-text column for each quantity, joining list values with spaces."""
    text_columns = list(QUANTITY_TEXT_COLUMNS.values())
    return flatten_lists(_with_fields_as_columns(records, text_columns), text_columns)


def with_quantities(records: DataFrame) -> DataFrame:
    """Add `box_office`, `budget`, `release_date` and `running_time`, along with their source text columns."""
    return (
        with_quantity_texts(records)
        .transform(normalize_money, "box_office_text", "box_office")
        .transform(normalize_money, "budget_text", "budget", citations=True)
        .transform(
            normalize_dates, "release_text", "release_date", form_out="date_form"
        )
        .transform(normalize_durations, "running_text", "running_time")
    )


def parse_film_records(records: DataFrame) -> DataFrame:
    """Filter to film records and add all `PAGE_COLUMNS`."""
    return with_quantities(
        with_list_columns(filter_film_records(records), LIST_COLUMNS)
    )


def film_pages(records: DataFrame) -> DataFrame:
    """Return one typed row per film, using only its first record."""
    return first_per_film(parse_film_records(records).select(*PAGE_COLUMNS))


def build_wide_film_pages(records: DataFrame) -> DataFrame:
    """Return `film_pages` plus the `alt_titles` map and a column for every other field that is under 90% null."""
    mapped_keys = [key for keys in rules.FIELD_KEYS.values() for key in keys]
    pages = fold_keys_to_map(
        parse_film_records(records), rules.ALTERNATE_TITLE_KEYS, "alt_titles"
    ).select(
        *PAGE_COLUMNS,
        F.transform_values("alt_titles", lambda _, value: as_texts(value)).alias(
            "alt_titles"
        ),
        drop_keys(mapped_keys).alias(RECORD_COLUMN),
    )
    return drop_sparse_fields(first_per_film(pages)).table


def harmonize_film_records(records: DataFrame) -> DataFrame:
    """Return each film's first record with synonym keys merged and the `alt_titles` and `imdb_id` fields added."""
    title_id = F.coalesce(F.col("imdb_id").cast("variant"), F.parse_json(F.lit("null")))
    return (
        first_per_film(filter_film_records(records))
        .transform(fold_keys_to_map, rules.ALTERNATE_TITLE_KEYS, "alt_titles")
        .transform(
            merge_synonyms, {keys[-1]: keys for keys in rules.FIELD_SYNONYMS.values()}
        )
        .transform(
            with_fields,
            {"alt_titles": F.to_variant_object("alt_titles"), "imdb_id": title_id},
        )
    )


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first film record and the record count for each title id.

    Film records without a title id form one group.
    """
    first_record = F.min_by(F.struct(*IDENTITY_COLUMNS), "rec_pos")
    return (
        filter_film_records(read_records(spark, data_dir))
        .groupBy("imdb_id")
        .agg(first_record.alias("first"), F.count("*").alias("n_records"))
        .select("first.*", "n_records")
    )


def harmonize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page with one string array column for each of the ten fields that have synonym keys."""
    return with_list_columns(
        read_records(spark, data_dir), list(rules.FIELD_SYNONYMS)
    ).select("rec_pos", *rules.FIELD_SYNONYMS)


def alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alternate and foreign titles of every film record. The catalog excludes these."""
    films = fold_keys_to_map(
        filter_film_records(read_records(spark, data_dir)),
        rules.ALTERNATE_TITLE_KEYS,
        "alt_titles",
    )
    titles = films.select(
        "rec_pos", F.explode("alt_titles").alias("title_kind", "titles")
    )
    return titles.withColumn("titles", as_texts(F.col("titles")))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every page's box office and budget in dollars. For a range, the last bound is used."""
    return with_quantities(read_records(spark, data_dir)).select(
        "rec_pos", "box_office", "budget"
    )


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every page's release date two ways: with the catalog's rules, and also accepting days 1-9."""
    return (
        with_quantities(read_records(spark, data_dir))
        .transform(
            normalize_dates, "release_text", "release_date_all_days", all_days=True
        )
        .select("rec_pos", "date_form", "release_date", "release_date_all_days")
    )


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every page's running time in minutes. Text with no recognizable duration yields 0."""
    return with_quantities(read_records(spark, data_dir)).select(
        "rec_pos", "running_text", "running_time"
    )


def clean_infoboxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per film to the `film_pages` table and return its fixed `PAGE_COLUMNS`."""
    table = FolderTable(spark, resolve_output_dir(spark, out_dir), "film_pages")
    table.replace(build_wide_film_pages(read_records(spark, data_dir)))
    return table.read().select(*PAGE_COLUMNS)


def prune_sparse_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report null counts for every film field and write the fields under 90% null to the `dense_fields` table.

    Synonym keys are merged and alternate titles collected into a map first, so neither makes a field look sparse.
    """
    pruned = drop_sparse_fields(
        harmonize_film_records(read_records(spark, data_dir)).select(RECORD_COLUMN)
    )
    if pruned.table.columns:
        FolderTable(spark, resolve_output_dir(spark, out_dir), "dense_fields").replace(
            pruned.table
        )
    return pruned.report


def widen_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the scraped records in wide format, one column per key, and report each column's non-null count.

    Rows are written to `wide_infoboxes`; keys beyond the first thousand overflow into `wide_infoboxes_2` and so
    on. The `wide_infobox_columns` table maps each column to its source key and the table that contains it.
    """
    folder = resolve_output_dir(spark, out_dir)
    mapping_table = FolderTable(spark, folder, "wide_infobox_columns")
    records = materialize(
        read_records(spark, data_dir).select("rec_pos", RECORD_COLUMN)
    )
    field_stats = materialize(compute_field_stats(records))
    for group_number, fields in enumerate(
        iter_column_groups(field_stats.select("field", "is_list"), "field"), 1
    ):
        table_name = column_group_table_name("wide_infoboxes", group_number)
        is_first_group = group_number == 1
        columns = assign_column_names(
            fields,
            reserved=["rec_pos"],
            prefix="" if is_first_group else f"g{group_number}__",
        )
        FolderTable(spark, folder, table_name).replace(
            records_to_table(records, columns)
        )
        write_mapping = (
            mapping_table.replace if is_first_group else mapping_table.append
        )
        write_mapping(
            build_column_mapping(spark, columns).withColumn(
                "table_name", F.lit(table_name)
            )
        )
    release(records)
    return (
        mapping_table.read()
        .join(field_stats, "field")
        .select("field", "column_name", "column_type", "n_filled")
    )
