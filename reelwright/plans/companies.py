"""Resolve free-text company names from infobox pages to metadata company ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.literals import parse_entries
from reelwright.functions.text import (
    distinct_non_empty,
    empty_to_null,
    fold_to_ascii,
    strip_citations,
)
from reelwright.operators.fuzzy import join_within_one_edit
from reelwright.operators.skew import HotKeys
from reelwright.plans.infoboxes import film_pages, read_records
from reelwright.plans.metadata import deduplicate_films, read_metadata
from reelwright.scratch import materialize

# Generic legal and industry suffixes that don't help identify a company.
COMPANY_SUFFIXES = (
    "co",
    "company",
    "corp",
    "corporation",
    "entertainment",
    "film",
    "films",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "media",
    "pictures",
    "plc",
    "production",
    "productions",
    "studio",
    "studios",
)
# At this name length, a match at edit distance 1 is as likely to be a different company as a typo.
AMBIGUOUS_NAME_LENGTH = 8


def _with_match_keys(df: DataFrame, column: str) -> DataFrame:
    """Add the join keys `name` (the normalized name) and `core` (`name` without trailing `COMPANY_SUFFIXES`)."""
    cleaned_name = F.replace(
        fold_to_ascii(strip_citations(F.col(column))), F.lit("&"), F.lit(" and ")
    )
    normalized_name = empty_to_null(
        F.trim(F.regexp_replace(cleaned_name, r"[^\p{L}\p{N}]+", " "))
    )
    suffix_pattern = rf"(?: (?:{'|'.join(COMPANY_SUFFIXES)})\b)++\z"
    return df.withColumn("name", normalized_name).withColumn(
        "core", F.regexp_replace("name", suffix_pattern, "")
    )


def _count_page_companies(pages: DataFrame) -> DataFrame:
    """Count the films produced and distributed by each distinct company name (`page_name`)."""
    return (
        pages.unpivot([], ["companies", "distributor"], "role", "names")
        .select(
            "role", F.explode(distinct_non_empty(F.col("names"))).alias("page_name")
        )
        .groupBy("page_name")
        .agg(
            F.count_if(F.col("role") == "companies").alias("n_produced"),
            F.count_if(F.col("role") == "distributor").alias("n_distributed"),
        )
    )


def _extract_metadata_companies(films: DataFrame) -> DataFrame:
    """Return one row per metadata company, with a `company` struct that sorts by film count."""
    companies = films.select(
        F.inline(parse_entries(F.col("production_companies")))
    ).toDF("company_id", "company_name")
    film_counts = companies.dropna().groupBy("company_id", "company_name").count()
    return film_counts.select(
        "company_name", F.struct("count", "company_id", "company_name").alias("company")
    )


def _get_top_company_by(companies: DataFrame, key: str) -> DataFrame:
    return companies.groupBy(key).agg(
        F.max("company").alias("company"), F.count("*").alias("n_candidates")
    )


def unify_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company name on the film pages to a metadata company id.

    `matched_by` is the first rule that matched: "name" (equal ignoring case, accents and punctuation),
    "core" (also ignoring suffixes such as Films or Ltd.) or "typo" (core names at edit distance 1).
    Of the `n_candidates` companies that match, the one with the most films is selected. `confidence`
    ranges from 0 to 1, is divided by the number of candidates, and is lower for typo matches on shorter names.
    Unmatched names are returned with null match columns.
    """
    page_companies = materialize(
        _with_match_keys(
            _count_page_companies(film_pages(read_records(spark, data_dir))),
            "page_name",
        )
    )
    companies = _extract_metadata_companies(
        deduplicate_films(read_metadata(spark, data_dir))
    )
    companies = materialize(
        _with_match_keys(companies, "company_name").dropna(subset=["name"])
    )

    core_lookup = _get_top_company_by(companies, "core")
    unmatched_cores = (
        page_companies.select("core")
        .dropna()
        .distinct()
        .join(core_lookup, "core", "anti")
    )
    typo_lookup = (
        join_within_one_edit(
            unmatched_cores,
            core_lookup.withColumnRenamed("core", "known"),
            "core",
            "known",
        )
        .groupBy("core")
        .agg(
            F.max("company").alias("company"),
            F.sum("n_candidates").alias("n_candidates"),
        )
    )

    lookups = {
        "name": _get_top_company_by(companies, "name"),
        "core": core_lookup,
        "typo": typo_lookup,
    }
    matched = page_companies
    for match_rule, lookup in lookups.items():
        join_key = lookup.columns[0]
        match = F.struct(
            "company", F.lit(match_rule).alias("matched_by"), "n_candidates"
        ).alias(f"by_{match_rule}")
        matched = HotKeys(page_companies, [join_key]).join(
            matched, lookup.select(join_key, match), "left"
        )
    is_typo = F.col("match.matched_by") == "typo"
    core_length = F.length("core")
    match_score = F.when(
        is_typo, core_length**2 / (core_length**2 + AMBIGUOUS_NAME_LENGTH**2)
    ).otherwise(1)
    confidence = match_score / F.col("match.n_candidates")
    return matched.withColumn(
        "match", F.coalesce(*(f"by_{match_rule}" for match_rule in lookups))
    ).select(
        "page_name",
        "n_produced",
        "n_distributed",
        "match.company.company_id",
        "match.company.company_name",
        "match.matched_by",
        "match.n_candidates",
        confidence.alias("confidence"),
    )
