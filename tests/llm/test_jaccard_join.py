from fractions import Fraction
from itertools import combinations

import pytest

from reelwright.llm import links
from reelwright.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from reelwright.llm.queries import near_duplicate_groups, get_reference_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    apply_random_edits,
    ascii_lower,
    find_connected_components,
    generate_text,
    run_sql,
    shingles,
    split_words,
)
from tests.support.compare import assert_same_rows


def generate_near_duplicate_texts():
    """Generate a test corpus for near-duplicate detection.

    It includes a large cluster with similarities above and below the threshold, several small clusters,
    a transitive chain, and short texts made of frequent words.
    """
    large_cluster = [
        apply_random_edits(generate_text(0, 90), seed, seed % 5) for seed in range(90)
    ]
    small_clusters = [
        apply_random_edits(generate_text(size, size), seed, 1)
        for size in (6, 12, 25, 45, 70, 400)
        for seed in range(4)
    ]
    chain = [" ".join(VOCABULARY[start : start + 49]) for start in range(0, 60, 5)]
    short_texts = [
        generate_text(seed, 1 + seed % 9, VOCABULARY[:9]) for seed in range(120)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *large_cluster,
        *small_clusters,
        *chain[::-1],
        *short_texts,
        generate_text(0, 90).upper(),
    ]


def brute_force_similar_pairs(texts, ngram, threshold):
    shingle_sets = [shingles(split_words(ascii_lower(text)), ngram) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return shingle_sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@pytest.mark.parametrize(
    ("ngram", "threshold", "boundary"), [(5, 0.8, None), (5, 0.8, 100), (1, 0.5, 0)]
)
def test_components_match_brute_force(spark, monkeypatch, ngram, threshold, boundary):
    monkeypatch.setattr(links, "BLOCK_SETS", 8)
    texts = generate_near_duplicate_texts()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, ngram, threshold)
    component_ids = find_connected_components(range(len(texts)), similar_pairs)
    result_df = find_jaccard_components(
        documents(spark, texts), ngram, threshold, boundary=boundary
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(shingle_set), component_ids[doc_id])
            for doc_id, shingle_set in enumerate(shingle_sets)
        ],
    )


@pytest.mark.parametrize(
    ("ngram", "threshold", "boundary", "crowd"), [(5, 0.8, 44, 16), (1, 0.5, 4, 10**6)]
)
def test_finds_all_similar_pairs_of_distinct_sets(
    spark, monkeypatch, ngram, threshold, boundary, crowd
):
    monkeypatch.setattr(links, "BLOCK_SETS", 8)
    monkeypatch.setattr(links, "CROWD", crowd)
    texts = generate_near_duplicate_texts()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, ngram, threshold)
    pairs_df, members_df = find_jaccard_pairs(
        documents(spark, texts), ngram, threshold, boundary=boundary
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, shingle_sets.index(shingle_set) if shingle_set else None)
            for doc_id, shingle_set in enumerate(shingle_sets)
        ],
    )
    canonical_ids = set(map(shingle_sets.index, shingle_sets))
    assert_same_rows(
        pairs_df,
        [
            (*pair, float(similarity))
            for pair, similarity in similar_pairs.items()
            if canonical_ids.issuperset(pair)
        ],
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    find_candidates = links._candidates
    candidate_counts = []

    def spy_candidates(postings):
        candidates_df = find_candidates(postings)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(links, "_candidates", spy_candidates)
    texts = [apply_random_edits(generate_text(0, 120), seed, 2) for seed in range(3000)]
    assert (
        find_jaccard_components(documents(spark, texts))
        .filter("component_id = 0")
        .count()
        == 3000
    )
    assert sum(candidate_counts) < 30


def test_size_boundary_minimizes_cost(spark):
    schema = "size bigint, prefix int, scan_cost double"
    sets_df = spark.createDataFrame(
        [(5, 3, 2.0), (20, 6, 60.0), (50, 12, 60.0), (500, 102, 1600.0)], schema
    )
    assert choose_size_boundary(sets_df) == 20
    assert choose_size_boundary(sets_df.filter("size <> 20")) == 0


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 150_000)
    short_text = generate_text(2, 30)
    rows = [
        (9, long_text),
        (-4, apply_random_edits(long_text, 0, 40)),
        (5, short_text),
        (5, short_text),
        (6, short_text),
    ]
    rows += [
        (None, short_text),
        (7, None),
        (8, None),
        (3, "two texts"),
        (3, "under one id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 AS version", "2 AS row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.drop("text"),
        [(doc_id, 1, 2) for doc_id in (-4, 3, 5, 7, 8, None)],
    )


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        near_duplicate_groups(spark, corpus),
        run_sql(corpus, get_reference_sql("near_duplicate_groups")),
    )
