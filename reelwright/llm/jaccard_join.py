"""Exact, size-aware similarity self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: with shingles sorted by ascending frequency, two sets that meet the threshold share two
shingles in their prefixes. Small sets generate candidates by enumerating every two-shingle subset of their prefixes.
That is too expensive for large sets, which scan the inverted lists of their prefixes instead. The size boundary is
chosen to minimize the sum of both costs (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018).

Before the join, identical sets are deduplicated, and sets with too many shingles that occur in no other set are
pruned. Shingles are compared by their 64-bit hashes.

A document's set contains its distinct `ngram`-word shingles, with A-Z lowercased. A text with fewer words is a single
shingle. A null or empty text has no shingles and matches nothing. Texts are never truncated, and the threshold is
inclusive. Rows with a null id are ignored. Rows with the same id are treated as one document; if their texts differ,
the text with the lowest hash is used. Other columns are never read, and empty input produces empty results.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelwright.llm.batches import (
    make_list_array,
    make_struct_array,
    sliced_udf,
    expand_struct,
)
from reelwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    doc_key_exprs,
    filter_by_doc_keys,
    materialize_and_clean_shuffle,
)
from reelwright.llm.links import CROWD, verify_candidate_pairs
from reelwright.llm.words import WordBatch, sorted_distinct
from reelwright.operators.columns import named
from reelwright.operators.graphs import find_connected_components
from reelwright.scratch import release

NGRAM, THRESHOLD = 5, 0.8
# Costs are aggregated into logarithmic size buckets, with this many buckets per doubling.
_SIZE_BUCKETS_PER_DOUBLING = 4


def _build_shingle_sets(ngram: int, highest_item: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    hashes, counts = words.shingles(words.bounds[:-1], words.bounds[1:], ngram)
    sets = [
        sorted_distinct(doc_hashes)
        for doc_hashes in np.split(hashes, np.cumsum(counts[:-1]))
    ]
    sampled_sets = [
        items[: items.searchsorted(highest_item, "right")] for items in sets
    ]
    return make_struct_array(
        size=np.array([len(items) for items in sets]),
        digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
        items=make_list_array(
            [len(items) for items in sampled_sets], np.concatenate(sampled_sets)
        ),
    )


def _with_shingle_sets(
    texts: DataFrame, ngram: int, hash_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, `digest` and `items` in the lowest `hash_fraction` of hashes."""
    build_sets = partial(
        _build_shingle_sets, ngram, int(hash_fraction * (2**64 - 1)) - 2**63
    )
    shingle_udf = sliced_udf(
        build_sets, "struct<size: bigint, digest: binary, items: array<bigint>>"
    )
    return expand_struct(texts, shingle_udf("text")).drop("text")


def _min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to meet the threshold."""
    return F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _dedup_and_prefilter_sets(
    texts: DataFrame, ngram: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its `set_id`, and the key of the first document of each set that may have a match.

    A set cannot match if more than 1 - `threshold` of its shingles are unique to it. For most sets, exact counts over
    1.5 times that fraction of the hash space are enough to prove this. The remaining sets enter the join in full.
    """
    sampled_sets = materialize_and_clean_shuffle(
        _with_shingle_sets(texts, ngram, min((1 - threshold) * 3 / 2, Fraction(1)))
    )
    min_version = F.min(F.struct("version", "digest", "size")).alias("chosen")
    documents = materialize_and_clean_shuffle(
        sampled_sets.groupBy("doc_id").agg(min_version).select("doc_id", "chosen.*")
    )
    min_doc_key = F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
    by_set = documents.filter("size > 0").groupBy("digest", "size")
    canonical_docs = materialize_and_clean_shuffle(
        by_set.agg(min_doc_key).select("digest", "size", "first.*")
    )
    set_ids = canonical_docs.select("digest", F.col("doc_id").alias("set_id"))
    members = materialize_and_clean_shuffle(
        documents.join(set_ids, "digest", "left").drop("digest")
    )

    excluded_keys = materialize_and_clean_shuffle(
        sampled_sets.select(*DOC_KEY_COLUMNS).join(
            canonical_docs, DOC_KEY_COLUMNS, "anti"
        )
    )
    shingles = filter_by_doc_keys(sampled_sets, excluded_keys, "anti").select(
        "doc_id", F.explode("items").alias("item")
    )
    shingle_counts = shingles.groupBy("item").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders")
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    may_match = F.col("size") - F.zeroifnull("n_private") >= _min_required_overlap(
        threshold
    )
    candidate_keys = materialize_and_clean_shuffle(
        canonical_docs.join(unique_counts, "doc_id", "left")
        .filter(may_match)
        .select(*DOC_KEY_COLUMNS)
    )
    release(sampled_sets, documents, canonical_docs, excluded_keys)
    return members, candidate_keys


def _build_prefix_sets(texts: DataFrame, ngram: int, threshold: Fraction) -> DataFrame:
    """Return each set's shared `items` by ascending frequency, its `prefix` length and the prefix's `scan_cost`."""
    full_sets = materialize_and_clean_shuffle(
        _with_shingle_sets(texts, ngram).select(
            F.col("doc_id").alias("set_id"), "size", "items"
        )
    )
    shingles = full_sets.select("set_id", "size", F.explode("items").alias("item"))
    # Materializing both sides of the join lets AQE split the skewed partitions of very frequent shingles.
    shared_shingles = materialize_and_clean_shuffle(
        shingles.groupBy("item").count().filter("count > 1")
    )
    items_by_frequency = F.sort_array(F.collect_list(F.struct("count", "item"))).alias(
        "ranked"
    )
    ranked = (
        shingles.join(shared_shingles, "item")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(items_by_frequency)
    )

    slack = F.size("ranked") - _min_required_overlap(threshold)
    prefix_length = F.least(slack + 2, F.size("ranked")).cast("int")
    # The inverted lists of hot keys are packed into blocks, which caps their scan cost.
    list_lengths = F.slice("ranked.count", 1, prefix_length)
    scan_cost = F.aggregate(
        list_lengths,
        F.lit(0.0),
        lambda acc, length: acc + F.least(length, F.lit(CROWD)),
    )
    columns = [
        F.col("ranked.item").alias("items"),
        prefix_length.alias("prefix"),
        scan_cost.alias("scan_cost"),
    ]
    sets = materialize_and_clean_shuffle(
        ranked.filter(slack >= 0).select("set_id", "size", *columns)
    )
    release(full_sets, shared_shingles)
    return sets


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the size boundary with the lowest total cost. Sets up to it enumerate subsets; larger sets scan lists."""
    size_bucket = F.floor(F.log2("size") * _SIZE_BUCKETS_PER_DOUBLING)
    saving = F.col("scan_cost") - F.col("prefix") / 2 * (F.col("prefix") - 1)
    buckets = sorted(
        sets.groupBy(size_bucket)
        .agg(F.max("size").alias("size"), F.sum(saving).alias("saving"))
        .collect()
    )
    savings = dict(
        zip(
            [0, *(row.size for row in buckets)],
            accumulate((row.saving for row in buckets), initial=0),
        )
    )
    return max(savings, key=savings.get)


def _postings(sets: DataFrame, boundary: int, threshold: Fraction) -> DataFrame:
    items, size = F.col("items"), F.col("size")
    # A set that can match on a single shingle may share no two-shingle subset, so it is always treated as large.
    can_match_on_one = _min_required_overlap(threshold) < 2
    is_large = (size > boundary) | can_match_on_one

    def make_posting(
        key: Column, position: Column, scans: Column, decisive: Column
    ) -> Column:
        # Positional filter: if this is the second shared shingle, the overlap is at most 1 + the items from here on.
        max_overlap = (F.size(items) - position + 1).cast("bigint")
        max_match_size = (
            F.floor(
                max_overlap
                * (threshold.numerator + threshold.denominator)
                / threshold.numerator
            )
            - size
        )
        return F.struct(
            key.alias("key"),
            max_match_size.alias("reach"),
            scans.alias("scans"),
            decisive.alias("decisive"),
        )

    def make_subset_postings(item: Column, position: Column) -> Column:
        true_lit = F.lit(True)
        return F.transform(
            F.slice(items, 1, position),
            lambda first: make_posting(
                F.xxhash64(first, item), position, true_lit, true_lit
            ),
        )

    prefix = F.slice(items, 1, F.col("prefix"))
    item_postings = F.transform(
        prefix,
        lambda item, position: make_posting(item, position, is_large, can_match_on_one),
    )
    all_postings = F.concat(
        item_postings, F.flatten(F.transform(prefix, make_subset_postings))
    )
    return sets.select(
        "set_id",
        "size",
        F.inline(F.when(is_large, item_postings).otherwise(all_postings)),
    )


def _similarity_join(
    texts: DataFrame,
    ngram: int,
    threshold: float,
    boundary: int | None,
    every_link: bool,
) -> tuple[DataFrame, DataFrame]:
    exact_threshold = Fraction(str(threshold))
    if not 0 < exact_threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    members, candidate_keys = _dedup_and_prefilter_sets(texts, ngram, exact_threshold)
    sets = _build_prefix_sets(
        filter_by_doc_keys(texts, candidate_keys, "semi").dropDuplicates(
            DOC_KEY_COLUMNS
        ),
        ngram,
        exact_threshold,
    )
    postings = _postings(
        sets,
        choose_size_boundary(sets) if boundary is None else boundary,
        exact_threshold,
    )
    links = verify_candidate_pairs(sets, postings, exact_threshold, every_link)
    release(candidate_keys, sets)
    return members, links


def _assign_components(
    texts: DataFrame, ngram: int, threshold: float, boundary: int | None
) -> DataFrame:
    members, links = _similarity_join(
        texts, ngram, threshold, boundary, every_link=False
    )
    nodes = find_connected_components(links.select("left_id", "right_id"))
    min_ids = materialize_and_clean_shuffle(
        nodes.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    labels = materialize_and_clean_shuffle(
        nodes.join(min_ids, "component").select(F.col("node").alias("set_id"), "lowest")
    )
    release(links, min_ids)
    return members.join(labels, "set_id", "left").withColumn(
        "component_id", F.coalesce("lowest", "set_id", "doc_id")
    )


def find_jaccard_pairs(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has `left_id` < `right_id` and their `similarity`. The second maps each `doc_id` to its
    `set_id`: the lowest id with an identical set, or null for an empty set. A cluster of n near duplicates produces
    about n * n / 2 pairs; `find_jaccard_components` finds such clusters without enumerating them. `boundary` overrides
    the cost-based size boundary.
    """
    members, links = _similarity_join(
        select_keyed_texts(docs, id_column, text),
        ngram,
        threshold,
        boundary,
        every_link=True,
    )
    ordered_ids = {
        "left_id": F.least("left_id", "right_id"),
        "right_id": F.greatest("left_id", "right_id"),
    }
    return links.withColumns(ordered_ids), members.select("doc_id", "set_id")


def find_jaccard_components(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
    boundary: int | None = None,
) -> DataFrame:
    """Return each `doc_id` with its set size (`n_shingles`) and its connected component's lowest id (`component_id`)."""
    components = _assign_components(
        select_keyed_texts(docs, id_column, text), ngram, threshold, boundary
    )
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per connected component, the one with the lowest id, plus all rows with a null id."""
    components = _assign_components(
        select_keyed_texts(docs, id_column, text), ngram, threshold, boundary=None
    )
    canonical_keys = components.filter("doc_id = component_id").select(*DOC_KEY_COLUMNS)
    keyed_rows = docs.select(
        *doc_key_exprs(id_column, text), F.struct("*").alias("row")
    )
    deduplicated = (
        keyed_rows.join(canonical_keys, DOC_KEY_COLUMNS, "semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )
    return deduplicated.union(docs.filter(named(id_column).isNull()))
