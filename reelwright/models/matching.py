"""Probabilistic record linkage between pages and film metadata, trained on the pages that have links.

Each attribute comparison maps to an agreement level. The match probability is the share of true matches
among the labelled pairs with the same agreement pattern. Rare patterns are smoothed towards a
Fellegi-Sunter prior, which treats the attributes as conditionally independent.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelwright.models.evaluation import FOLDS, fold_of, report_score, share_of_rows
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.blocking import join_on_blocking_keys
from reelwright.operators.reshape import create_literal_df
from reelwright.operators.skew import lookup_join
from reelwright.plans.infoboxes import (
    filter_film_records,
    read_records,
    with_quantities,
)
from reelwright.plans.metadata import read_metadata, parse_metadata
from reelwright.plans.titles import extract_record_year, normalize_title
from reelwright.scratch import materialize

AGREEMENT_LEVELS = UNKNOWN, EQUAL, CLOSE, DIFFERENT = range(4)
# Maximum difference that counts as CLOSE, in edits, years, days, minutes and relative difference for amounts.
CLOSE_TOLERANCES = {
    "title": 2,
    "year": 1,
    "date": 31,
    "minutes": 5,
    "budget": 0.25,
    "revenue": 0.25,
}
# Weight of the Fellegi-Sunter prior, as a pseudo-count of pairs with the same pattern.
PRIOR_PAIRS = 3
# Incorrect links label some true matches as non-matches, so the threshold is below 0.5.
MIN_CONFIDENCE = 0.25

AgreementPattern = tuple[int, ...]


def _build_match_attributes(year: Column, minutes_col: str, revenue_col: str) -> Column:
    numeric_columns = {
        "minutes": minutes_col,
        "budget": "budget",
        "revenue": revenue_col,
    }
    return F.struct(
        normalize_title("title").alias("title"),
        year.alias("year"),
        F.col("release_date").alias("date"),
        *(
            F.nullifzero(F.rint(column)).alias(name)
            for name, column in numeric_columns.items()
        ),
    )


def _build_blocking_keys(
    title: Column, attributes: Column, year_offsets: Sequence[int]
) -> Column:
    """Hash each blocking rule whose attributes are all non-null. Rules that use the year get one key per offset."""
    year, date, minutes, budget = (
        attributes[name] for name in ("year", "date", "minutes", "budget")
    )
    half_length = F.ceil(F.length(title) / 2).cast("int")
    base_rules = (
        (title,),
        (title, date, minutes, budget),
        (date, minutes),
        (date, budget),
    )
    # A single typo leaves one half of the title unchanged.
    year_rules = (
        (minutes, budget),
        (F.left(title, half_length),),
        (F.right(title, half_length),),
    )
    rules = list(enumerate(base_rules))
    for rule_id, parts in enumerate(year_rules, len(base_rules)):
        rules += [(rule_id, (year + offset, *parts)) for offset in year_offsets]
    keys = (
        F.when(
            reduce(and_, map(F.isnotnull, parts)), F.xxhash64(F.lit(rule_id), *parts)
        )
        for rule_id, parts in rules
    )
    return F.array_compact(F.array(*keys))


def _bounded_edit_distance(title: Column, other_title: Column) -> Column:
    # levenshtein returns -1 above the threshold, which pmod maps to threshold + 1.
    distance = F.pmod(
        F.levenshtein(title, other_title, CLOSE_TOLERANCES["title"]),
        F.lit(CLOSE_TOLERANCES["title"] + 2),
    )
    return F.when(title == other_title, 0).otherwise(distance)


def _build_comparison_vector() -> Column:
    """Return an array with the agreement level of each attribute of the `page` and `film` structs."""
    page, film = F.col("page"), F.col("film")
    diffs = {
        "title": F.least(
            _bounded_edit_distance(page["title"], film["title"]),
            _bounded_edit_distance(page["title"], F.col("original_title")),
        ),
        "date": F.abs(F.datediff(page["date"], film["date"])),
        **{name: F.abs(page[name] - film[name]) for name in ("year", "minutes")},
        **{name: F.abs(page[name] / film[name] - 1) for name in ("budget", "revenue")},
    }
    levels = (
        F.when(diff.isNull(), UNKNOWN)
        .when(diff == 0, EQUAL)
        .when(diff <= CLOSE_TOLERANCES[name], CLOSE)
        .otherwise(DIFFERENT)
        for name, diff in diffs.items()
    )
    return F.array(*levels)


def _generate_candidate_pairs(pages: DataFrame, films: DataFrame) -> DataFrame:
    """Pair pages and films that share a blocking key. Films with equal attributes are deduplicated to the first row."""
    film = F.col("film")
    page = F.col("page")
    exact_offsets = [0]
    near_offsets = [-1, 0, 1]
    distinct_films = films.groupBy("film", "original_title").agg(
        F.min("row_pos").alias("row_pos")
    )
    film_keys = F.array_union(
        *(
            _build_blocking_keys(title, film, exact_offsets)
            for title in (film["title"], F.col("original_title"))
        )
    )
    keyed_pages = pages.select(
        "rec_pos", _build_blocking_keys(page["title"], page, near_offsets)
    )
    pairs = join_on_blocking_keys(
        keyed_pages, distinct_films.select("row_pos", film_keys)
    )
    return lookup_join(pairs.toDF("rec_pos", "row_pos"), films, ["row_pos"]).join(
        pages, "rec_pos"
    )


def _estimate_match_probabilities(
    pair_counts: Sequence[Row], patterns: Iterable[AgreementPattern]
) -> Iterator[tuple[AgreementPattern, float]]:
    """Yield each pattern with its match probability, estimated from pair counts by `levels` and `is_match`."""
    by_pattern = Counter()
    by_attribute = Counter()
    by_label = Counter()
    for row in pair_counts:
        by_pattern[tuple(row.levels), row.is_match] += row.n_pairs
        by_attribute.update(
            {
                (agreement, row.is_match): row.n_pairs
                for agreement in enumerate(row.levels)
            }
        )
        by_label[row.is_match] += row.n_pairs

    def likelihood(pattern: AgreementPattern, is_match: bool) -> float:
        n_pairs = by_label[is_match] + len(AGREEMENT_LEVELS)
        return n_pairs * math.prod(
            (by_attribute[agreement, is_match] + 1) / n_pairs
            for agreement in enumerate(pattern)
        )

    for pattern in patterns:
        prior = likelihood(pattern, True) / (
            likelihood(pattern, True) + likelihood(pattern, False)
        )
        n_matches = by_pattern[pattern, True]
        n_non_matches = by_pattern[pattern, False]
        yield pattern, (n_matches + PRIOR_PAIRS * prior) / (
            n_matches + n_non_matches + PRIOR_PAIRS
        )


def _with_confidence(pairs: DataFrame) -> DataFrame:
    """Add `confidence`, the match probability estimated from the labelled pairs in the other folds.

    Six attributes with four levels give at most 4,096 patterns, which bounds the collect and the broadcast.
    """
    pair_counts = (
        pairs.groupBy("fold", "levels", "is_match")
        .agg(F.count("*").alias("n_pairs"))
        .collect()
    )
    model_rows = []
    for fold in range(FOLDS):
        train_counts = [
            row for row in pair_counts if row.fold != fold and row.is_match is not None
        ]
        patterns = {tuple(row.levels) for row in pair_counts if row.fold == fold}
        model_rows += [
            (fold, *estimate)
            for estimate in _estimate_match_probabilities(train_counts, patterns)
        ]
    probabilities = create_literal_df(
        pairs.sparkSession, model_rows, "fold int, levels array<int>, confidence double"
    )
    return pairs.join(F.broadcast(probabilities), ["fold", "levels"])


def learned_film_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each film record to a metadata row by title, dates, runtime, budget and revenue, never by link or URL.

    `known_id` is the linked IMDb ID if it exists in the metadata. It is used only for training and evaluation.
    """
    films = materialize(
        parse_metadata(read_metadata(spark, data_dir)).select(
            "row_pos",
            "imdb_id",
            normalize_title("original_title").alias("original_title"),
            _build_match_attributes(F.year("release_date"), "runtime", "revenue").alias(
                "film"
            ),
        )
    )
    records = with_quantities(filter_film_records(read_records(spark, data_dir)))
    attributes = _build_match_attributes(
        F.coalesce(extract_record_year(), F.year("release_date")),
        "running_time",
        "box_office",
    )
    pages = materialize(records.select("rec_pos", "imdb_id", attributes.alias("page")))
    known_ids = films.select("imdb_id", F.col("imdb_id").alias("known_id")).distinct()
    pages = materialize(
        lookup_join(pages, known_ids, ["imdb_id"], "left").drop("imdb_id")
    )

    is_match = F.when(
        F.isnotnull("known_id"), F.col("known_id").eqNullSafe(F.col("imdb_id"))
    )
    # Assign all pages of a film to the same fold, so that duplicates cannot leak into the training data.
    fold = F.when(F.isnull("known_id"), fold_of("rec_pos")).otherwise(
        fold_of("known_id")
    )
    pair_columns = {
        "fold": fold,
        "levels": _build_comparison_vector(),
        "is_match": is_match,
    }
    pairs = materialize(
        _generate_candidate_pairs(pages, films)
        .withColumns(pair_columns)
        .select("rec_pos", "row_pos", *pair_columns)
    )
    likely_matches = _with_confidence(pairs).filter(
        F.col("confidence") >= MIN_CONFIDENCE
    )
    matched = pages.join(
        dedup_keep_first(
            likely_matches, ["rec_pos"], [F.desc("confidence"), "row_pos"]
        ),
        "rec_pos",
        "left",
    )

    no_baseline = F.lit(None).cast("double")
    score = matched.dropna(subset=["known_id"]).agg(
        F.count("*"), share_of_rows(F.col("is_match")), no_baseline
    )
    report_score("learned_film_matching", "share_recovered", score, out_dir)
    return matched.select(
        "rec_pos", "known_id", F.col("row_pos").alias("predicted_row_pos"), "confidence"
    )
