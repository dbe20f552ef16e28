"""Audit reports on data dropped, duplicated or overwritten by the merge, and on agreement between its sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.casts import read_date, read_integer
from reelwright.functions.json_values import as_texts, canonical_json, is_non_null
from reelwright.operators import profiling
from reelwright.operators.columns import is_dense
from reelwright.operators.filters import filter_mismatched, filter_missing, filter_range
from reelwright.operators.records import (
    RECORD_COLUMN,
    explode_fields,
    compute_field_stats,
    has_keys,
    drop_keys,
)
from reelwright.operators.reshape import create_literal_df, stack
from reelwright.operators.skew import lookup_join
from reelwright.plans import rules
from reelwright.plans.catalog import unpivot_measures, merge_catalog, read_matched_pairs
from reelwright.plans.infoboxes import (
    film_pages,
    filter_film_records,
    harmonize_film_records,
    is_film,
    read_records,
    with_identity_columns,
)
from reelwright.plans.metadata import (
    deduplicate_films,
    filter_non_adult,
    read_metadata,
    parse_metadata,
)
from reelwright.plans.ratings import rating_day, read_ratings
from reelwright.scratch import materialize, materialize_with_metrics

PAIR_KEYS = ("row_pos", "rec_pos", "imdb_id")
TITLE_COLUMNS = ("title_wiki", "title_kaggle")
RELEASE_DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")


def _distinct_title_ids(films: DataFrame) -> DataFrame:
    return films.select("imdb_id").distinct()


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage to show where films are dropped."""
    has_credits = has_keys(**rules.CREDITED_PAGE_FILTER)
    records = with_identity_columns(read_records(spark, data_dir))
    pages = materialize(
        records.select(
            has_credits.alias("has_credits"), is_film().alias("is_film"), "imdb_id"
        )
    )
    title_ids = _distinct_title_ids(pages.filter("is_film"))
    metadata = read_metadata(spark, data_dir)
    return profiling.row_counts(
        {
            "infobox_raw": pages,
            "with_director_and_link": pages.filter("has_credits"),
            "without_episodes": pages.filter("is_film"),
            "deduplicated": title_ids,
            "metadata_raw": metadata,
            "metadata_kept": filter_non_adult(metadata),
            "joined": lookup_join(
                filter_non_adult(metadata).select("imdb_id"),
                title_ids,
                ["imdb_id"],
                "semi",
            ),
            "ratings_raw": read_ratings(spark, data_dir),
        }
    )


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating by title id drops, including pages that collide on a truncated id."""
    next_digit = F.regexp_extract("imdb_link", rules.TITLE_ID_PATTERN + r"(\d?)", 1)
    # Records with identical JSON share a URL, so a single groupBy on the hash yields one row per version.
    versions = (
        filter_film_records(read_records(spark, data_dir))
        .groupBy("imdb_id", "url", F.sha2("rec_json", 256))
        .agg(
            F.count("*").alias("n"),
            F.min("rec_pos").alias("rec_pos"),
            F.count_if(next_digit != "").alias("n_cut"),
        )
    )
    summary = versions.groupBy("imdb_id").agg(
        F.sum("n").alias("n_records"),
        F.min("rec_pos").alias("kept_rec_pos"),
        F.count_distinct("url").alias("n_urls"),
        F.count("*").alias("n_versions"),
        F.sum("n_cut").alias("n_shortened"),
    )
    return summary.filter(F.col("n_records") > 1)


def synonym_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often merging overwrites a value, for each pair of synonym keys found in the same record."""
    record = F.col(RECORD_COLUMN)
    present_keys = {
        name: [F.array_intersect(F.lit(list(keys)), F.col("keys"))]
        for name, keys in rules.FIELD_SYNONYMS.items()
    }
    is_overwritten = F.isnotnull("losing") & ~F.col("losing").eqNullSafe(
        F.col("winning")
    )
    return (
        read_records(spark, data_dir)
        .withColumn("keys", F.map_keys(record))
        .select(record, stack(["field", "present"], present_keys))
        .filter(F.size("present") > 1)
        .withColumn("winning_key", F.get("present", 0))
        .withColumn("losing_key", F.explode(F.slice("present", 2, F.size("present"))))
        .withColumns(
            {
                side: as_texts(record[F.col(f"{side}_key")])
                for side in ("winning", "losing")
            }
        )
        .groupBy("field", "winning_key", "losing_key")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_overwritten).alias("n_lost"),
            F.count_if(is_overwritten & F.isnull("winning")).alias("n_blanked"),
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each title id by join outcome: matched, duplicated by the join, or dropped and why."""
    infobox_ids = filter_film_records(read_records(spark, data_dir)).select(
        "imdb_id", F.lit(True).alias("is_record")
    )
    metadata_ids = read_metadata(spark, data_dir).select(
        "imdb_id", F.lit(False).alias("is_record"), "adult"
    )
    outcome = (
        F.when(F.col("n_records") == 0, "no_infobox")
        .when(F.col("n_metadata") == 0, "no_metadata")
        .when(F.col("n_kept") == 0, "filtered")
        .when(F.col("n_kept") == 1, "matched")
        .otherwise("multiplied")
    )
    return (
        infobox_ids.unionByName(metadata_ids, allowMissingColumns=True)
        .filter(F.col("imdb_id") != "")
        .groupBy("imdb_id")
        .agg(
            F.count_if("is_record").alias("n_records"),
            F.count_if(~F.col("is_record")).alias("n_metadata"),
            F.count_if(F.col("adult") == rules.FALSE).alias("n_kept"),
        )
        .withColumn("outcome", outcome)
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated films that are missing from the catalog, with the reason and their rating and user counts."""
    infobox_ids = _distinct_title_ids(
        filter_film_records(read_records(spark, data_dir))
    ).withColumn("is_scraped", F.lit(True))
    metadata = read_metadata(spark, data_dir).select(
        read_integer(F.col("id")).alias("movie_id"),
        F.col("adult").eqNullSafe(rules.FALSE).alias("is_kept"),
        "imdb_id",
    )
    match_status = (
        lookup_join(metadata, infobox_ids, ["imdb_id"], "left")
        .groupBy("movie_id")
        .agg(
            F.max("is_kept").alias("is_kept"),
            F.max(F.col("is_kept") & F.isnotnull("is_scraped")).alias("is_matched"),
        )
    )
    reason = (
        F.when(F.isnull("movie_id"), "null_id")
        .when(F.isnull("is_kept"), "no_metadata")
        .when(~F.col("is_kept"), "filtered")
        .when(~F.col("is_matched"), "no_infobox")
    )
    return (
        read_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .join(match_status, "movie_id", "left")
        .select("movie_id", reason.alias("reason"), "n_ratings", "n_users")
        .dropna(subset=["reason"])
    )


def ratings_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films rated before their release date, with the share of their dated ratings that precede it.

    The catalog assumes that ratings and metadata use the same film ids. A high share suggests
    that an id refers to different films in the two datasets, or that the release date is wrong.
    """
    films = deduplicate_films(read_metadata(spark, data_dir))
    release_dates = materialize(
        films.select(
            "movie_id", read_date(F.col("release_date")).alias("release_date")
        ).dropna()
    )
    ratings = (
        read_ratings(spark, data_dir)
        .select("movie_id", rating_day().alias("day"))
        .dropna()
    )
    return (
        lookup_join(ratings, release_dates, ["movie_id"])
        .groupBy("movie_id", "release_date")
        .agg(
            F.count("*").alias("n_dated"),
            F.count_if(F.col("day") < F.col("release_date")).alias("n_early"),
        )
        .filter(F.col("n_early") > 0)
        .withColumn("early_share", F.col("n_early") / F.col("n_dated"))
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the metadata columns that are constant across all matched films."""
    title_ids = _distinct_title_ids(filter_film_records(read_records(spark, data_dir)))
    matched = lookup_join(
        filter_non_adult(read_metadata(spark, data_dir)), title_ids, ["imdb_id"], "semi"
    )
    return profiling.constant_columns(matched.drop("row_pos"))


def _count_unmapped_field_values(records: DataFrame, merged: DataFrame) -> DataFrame:
    """Count distinct values among the merged films for each dense field not mapped to a catalog column."""
    mapped_keys = [
        keys[-1]
        for name, keys in rules.FIELD_KEYS.items()
        if name not in ("budget_text", "release_text")
    ]
    films = harmonize_film_records(records).select(
        "imdb_id", drop_keys(["imdb_id", *mapped_keys]).alias(RECORD_COLUMN)
    )
    flagged = films.join(
        _distinct_title_ids(merged).withColumn("is_merged", F.lit(True)),
        "imdb_id",
        "left",
    )
    films, metrics = materialize_with_metrics(
        flagged, n_films=F.count("*"), n_merged=F.count("is_merged")
    )
    n_films = F.lit(metrics["n_films"]).cast("bigint")
    dense_fields = materialize(
        compute_field_stats(films)
        .filter(is_dense(n_films - F.col("n_filled"), n_films))
        .select("field")
    )

    field_values = explode_fields(
        films.filter("is_merged").select(RECORD_COLUMN)
    ).filter(is_non_null(F.col("value")))
    canonical_values = field_values.join(dense_fields, "field", "semi").withColumn(
        "value", canonical_json(F.col("value"))
    )
    counts = canonical_values.groupBy("field").agg(
        F.count_distinct("value").alias("n_values"), F.count("*").alias("n_filled")
    )
    has_nulls = F.zeroifnull("n_filled") < metrics["n_merged"]
    return dense_fields.join(counts, "field", "left").select(
        "field", F.zeroifnull("n_values") + has_nulls.cast("int")
    )


def merged_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each column of the merged films and flag the constant columns.

    Covers the catalog columns, the metadata video flag and the remaining dense infobox fields.
    Null counts as one value, as does a whole list. Runtime, budget and revenue are rounded to three decimals.
    """
    records = read_records(spark, data_dir)
    merged = merge_catalog(
        film_pages(records),
        parse_metadata(read_metadata(spark, data_dir)),
        extra=["video"],
    )
    merged = materialize(
        merged.withColumns(
            {rule.out: F.round(rule.out, 3) for rule in rules.MEASURE_RULES}
        )
    )
    origin = (
        F.when(F.col("column_name") == "video", "metadata")
        .otherwise("catalog")
        .alias("origin")
    )
    field_counts = _count_unmapped_field_values(records, merged).select(
        F.lit("infobox"), "*"
    )
    counts = profiling.distinct_counts(merged).select(origin, "*").union(field_counts)
    return counts.withColumn("is_constant", F.col("n_values") == 1)


def language_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched films by their infobox language list, treating the whole list as one value."""
    return profiling.value_counts(
        read_matched_pairs(spark, data_dir), "languages", dropna=False
    )


def missing_titles_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles and release dates that are missing from either source for matched films."""
    string_columns = {
        name: [F.col(name).cast("string")]
        for name in (*TITLE_COLUMNS, *RELEASE_DATE_COLUMNS)
    }
    values = read_matched_pairs(spark, data_dir).select(
        *PAIR_KEYS, stack(["column_name", "value"], string_columns)
    )
    return filter_missing(values, "value").drop("value")


def title_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matched films whose two titles are not exactly equal."""
    return filter_mismatched(
        read_matched_pairs(spark, data_dir), *TITLE_COLUMNS
    ).select(*PAIR_KEYS, *TITLE_COLUMNS)


def false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs that join a recent film's page to a much older film. The initial load excludes them."""
    return filter_range(
        read_matched_pairs(spark, data_dir), rules.FALSE_MATCH_DATE_RANGES
    ).select(*PAIR_KEYS, *TITLE_COLUMNS, *RELEASE_DATE_COLUMNS)


def _round_or_zero(column: str) -> Column:
    """Round a measure to a whole number, replacing null with 0."""
    return F.round(F.coalesce(F.col(column).cast("double"), F.lit(0.0)))


def source_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin infobox values (x) against metadata values (y) on a 2D grid to show outliers and missing values."""
    xy_columns = {
        rule.out: (_round_or_zero(rule.secondary), _round_or_zero(rule.primary))
        for rule in rules.MEASURE_RULES
    }
    xy_columns["revenue_under_billion"] = (
        F.when(F.col("box_office") < 1e9, _round_or_zero("box_office")),
        _round_or_zero("revenue"),
    )
    xy_columns["release_date"] = tuple(
        F.unix_date(name).cast("double") for name in RELEASE_DATE_COLUMNS
    )
    points = read_matched_pairs(spark, data_dir).select(
        stack(["pair_name", "x", "y"], xy_columns)
    )
    return profiling.pair_density(points, "pair_name")


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and agreement metrics for runtime, budget and revenue across the two sources."""
    infobox = F.col("infobox")
    metadata = F.col("metadata")
    both_present = (infobox != 0) & (metadata != 0)
    x = F.when(both_present, infobox)
    y = F.when(both_present, metadata)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

    values = unpivot_measures(read_matched_pairs(spark, data_dir)).select(
        "measure",
        _round_or_zero("infobox_value").alias("infobox"),
        _round_or_zero("metadata_value").alias("metadata"),
    )
    # Null placeholder rows don't affect the aggregates, but keep every measure in the report when no films match.
    placeholder_rows = create_literal_df(
        spark, [(rule.out,) for rule in rules.MEASURE_RULES], "measure string"
    )
    return (
        values.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            F.count_if(both_present).alias("n_both"),
            F.count_if((infobox != 0) & (metadata == 0)).alias("n_infobox_only"),
            F.count_if((infobox == 0) & (metadata != 0)).alias("n_metadata_only"),
            F.count_if((infobox == 0) & (metadata == 0)).alias("n_neither"),
            F.count_if(x == y).alias("n_equal"),
            F.avg(F.abs(x - y)).alias("mean_abs_gap"),
            F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), correlation).alias(
                "correlation"
            ),
        )
    )
