"""Suggest which scraped keys are synonyms for the same field, so that the merge rules can be extended."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.json_values import as_texts
from reelwright.functions.text import comparison_key, fold_to_ascii
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.blocking import join_on_blocking_keys
from reelwright.operators.filters import filter_not_null
from reelwright.operators.records import RECORD_COLUMN
from reelwright.operators.reshape import literal_map
from reelwright.operators.skew import lookup_join, with_group_aggregates
from reelwright.plans.deliveries import delivered_records
from reelwright.plans.infoboxes import read_records
from reelwright.plans.rules import FIELD_SYNONYMS
from reelwright.scratch import materialize, materialize_with_metrics
from reelwright.sources.datasets import read_for_parsing

# Minimum relative frequency for a value to be typical of a field. This caps typical values at ten per field.
TYPICAL_SHARE = 0.1
SIGNAL_WEIGHTS = {"name_similarity": 0.4, "value_overlap": 0.4, "avoidance": 0.2}
# No single signal can exceed the threshold on its own.
SCORE_THRESHOLD = max(SIGNAL_WEIGHTS.values())


def _compute_value_frequencies(records_df: DataFrame) -> DataFrame:
    """Return one row per `field` and hashed `value`, with its `count` and its `share` of the field's values."""
    # Mask digits so that dates, amounts and durations match by format.
    counts_df = materialize(
        records_df.select(F.explode(RECORD_COLUMN).alias("field", "texts"))
        .select("field", F.explode("texts").alias("text"))
        .groupBy(
            "field", F.xxhash64(F.regexp_replace("text", r"\d", "0")).alias("value")
        )
        .count()
    )
    with_totals_df = with_group_aggregates(
        counts_df, ["field"], {"total": F.sum("count")}
    )
    return materialize(
        with_totals_df.select(
            "field", "value", "count", (F.col("count") / F.col("total")).alias("share")
        )
    )


def _candidates(fields_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Generate candidate (`field`, `suggested_field`) pairs that share a word, a trigram or a typical value.

    To cover fields that have only rare values, each value is assigned to the field where it occurs most often.
    A field is also paired with any field to which at least a tenth of its values are assigned.
    """
    typical_values = F.collect_list(
        F.when(F.col("share") >= TYPICAL_SHARE, F.col("value"))
    ).alias("typical")
    signatures_df = frequencies_df.groupBy("field").agg(typical_values)
    normalized_name = fold_to_ascii(F.col("field"))
    tokens = F.concat(
        *(
            F.regexp_extract_all(normalized_name, F.lit(pattern), 1)
            for pattern in (r"(\p{L}+)", r"(?=(\p{L}{3}))")
        )
    )
    token_hashes = F.transform(tokens, lambda token: F.xxhash64(token, F.lit(-1)))
    blocking_keys = F.array_union(token_hashes, F.coalesce("typical", F.array()))
    keyed_df = fields_df.join(signatures_df, "field", "left").select(
        "field", blocking_keys
    )
    blocking_pairs_df = join_on_blocking_keys(keyed_df, keyed_df)

    top_fields_df = with_group_aggregates(
        frequencies_df, ["value"], {"home": F.max(F.struct("count", "field"))}
    )
    top_field_shares_df = top_fields_df.groupBy(
        "field", F.col("home.field").alias("suggested_field")
    ).agg(F.sum("share").alias("share"))
    pairs_df = (
        top_field_shares_df.filter(F.col("share") >= TYPICAL_SHARE)
        .drop("share")
        .union(blocking_pairs_df)
    )
    return pairs_df.filter("field <> suggested_field").distinct()


def _with_value_overlap(pairs_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Add `value_overlap`, the fraction of the field's values that also occur in the suggested field."""
    suggested_values_df = frequencies_df.select(
        F.col("field").alias("suggested_field"), "value"
    )
    shared_values_df = pairs_df.join(frequencies_df, "field").join(
        suggested_values_df, ["suggested_field", "value"], "semi"
    )
    overlaps_df = shared_values_df.groupBy("field", "suggested_field").agg(
        F.round(F.sum("share"), 9).alias("value_overlap")
    )
    return pairs_df.join(overlaps_df, ["field", "suggested_field"], "left").fillna(
        {"value_overlap": 0.0}
    )


def _with_cooccurrence_counts(
    pairs_df: DataFrame, occurrences_df: DataFrame
) -> DataFrame:
    """Add `n_together`, the number of records that contain both fields of a pair."""
    # The collected list holds only field names, so its size is bounded by the number of distinct keys.
    candidate_lists_df = pairs_df.groupBy("field").agg(
        F.collect_list("suggested_field").alias("partners")
    )
    cooccurrences_df = (
        lookup_join(occurrences_df, candidate_lists_df, ["field"])
        .select(
            "field",
            F.explode(F.array_intersect("partners", "keys")).alias("suggested_field"),
        )
        .groupBy("field", "suggested_field")
        .agg(F.count("*").alias("n_together"))
    )
    return pairs_df.join(cooccurrences_df, ["field", "suggested_field"], "left").fillna(
        {"n_together": 0}
    )


def _name_similarity() -> Column:
    name = comparison_key(F.col("field"))
    other_name = comparison_key(F.col("suggested_field"))
    return F.zeroifnull(
        1
        - F.try_divide(
            F.levenshtein(name, other_name),
            F.greatest(F.length(name), F.length(other_name)),
        )
    )


def _is_known_synonym() -> Column:
    canonical_keys = literal_map(
        {key: keys[-1] for keys in FIELD_SYNONYMS.values() for key in keys}
    )
    return F.coalesce(
        canonical_keys[F.col("field")] == canonical_keys[F.col("suggested_field")],
        F.lit(False),
    )


def suggest_field_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely synonym for each scraped key, among the keys that are at least as frequent.

    `score` is a weighted sum of three signals in [0, 1]: `name_similarity`, `value_overlap` and `avoidance`,
    which measures how much less often the two keys co-occur in a record than expected by chance.
    `already_merged` flags the pairs that the cleaning rules already cover.
    """
    delivered_df = delivered_records(read_for_parsing(spark, data_dir, "infobox_files"))
    records_df = filter_not_null(
        read_records(spark, data_dir)
        .select(RECORD_COLUMN)
        .union(delivered_df.select(RECORD_COLUMN)),
        RECORD_COLUMN,
    )
    texts_by_field = F.transform_values(RECORD_COLUMN, lambda _, value: as_texts(value))
    records_df, metrics = materialize_with_metrics(
        records_df.select(texts_by_field.alias(RECORD_COLUMN)), n_records=F.count("*")
    )

    occurrences_df = records_df.select(
        F.map_keys(RECORD_COLUMN).alias("keys")
    ).withColumn("field", F.explode("keys"))
    fields_df = materialize(
        occurrences_df.groupBy("field").agg(F.count("*").alias("n_records"))
    )
    frequencies_df = _compute_value_frequencies(records_df)
    pairs_df = materialize(
        _candidates(fields_df, frequencies_df).join(fields_df, "field")
    )
    pairs_df = lookup_join(
        pairs_df, fields_df.toDF("suggested_field", "n_suggested"), ["suggested_field"]
    )
    pairs_df = materialize(
        _with_value_overlap(
            pairs_df.filter(F.col("n_suggested") >= F.col("n_records")), frequencies_df
        )
    )

    expected_cooccurrences = F.col("n_records") * (
        F.col("n_suggested") / max(metrics["n_records"], 1)
    )
    avoidance = F.greatest(
        1 - (F.col("n_together") + 1) / (expected_cooccurrences + 1), F.lit(0.0)
    )
    scored_df = (
        _with_cooccurrence_counts(pairs_df, occurrences_df)
        .withColumns({"name_similarity": _name_similarity(), "avoidance": avoidance})
        .withColumn(
            "score",
            sum(weight * F.col(signal) for signal, weight in SIGNAL_WEIGHTS.items()),
        )
        .filter(F.col("score") > SCORE_THRESHOLD)
        .select(
            "field",
            "suggested_field",
            "n_records",
            "n_together",
            *SIGNAL_WEIGHTS,
            "score"
        )
    )
    best_matches_df = dedup_keep_first(
        scored_df, ["field"], [F.desc("score"), "suggested_field"]
    )
    return best_matches_df.withColumn("already_merged", _is_known_synonym())
