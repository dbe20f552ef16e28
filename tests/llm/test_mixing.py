from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm.corpus import sample_training_rows
from reelwright.llm.mixing import fit_domain_classifier, fit_rates, plan_mix, resample
from reelwright.llm.queries import mixing_rates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_sorted,
    generate_text,
    read_table_rows,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
VOCABULARY_BY_SOURCE = {
    "code": VOCABULARY[:50],
    "news": VOCABULARY[40:90],
    "web": VOCABULARY[80:130],
}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 700 + ["news"] * 200 + ["code"] * 100
    rows = [
        (i, generate_text(i, 20 + i % 40, VOCABULARY_BY_SOURCE[source]), source)
        for i, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, "source", max_documents=300)


def expected_tokens(rows):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: row["rate"] * row["n_tokens"] * posterior
                for domain, posterior in row["posteriors"]
            }
        )
    return totals


def fit_sampling_rates(spark, token_counts, posteriors, targets, max_rate):
    rows = zip(range(len(token_counts)), token_counts.tolist(), posteriors.tolist())
    memberships_df = spark.createDataFrame(
        rows, "doc_id bigint, n_tokens bigint, posteriors array<double>"
    )
    return np.array(
        [
            row["rate"]
            for row in collect_sorted(fit_rates(memberships_df, targets, max_rate))
        ]
    )


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 400)
    targets = np.where(posteriors[:, 0] < 0.4, 1.8, 0.1) * token_counts @ posteriors
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, targets.tolist(), max_rate=2.0
    )
    assert rates * token_counts @ posteriors == pytest.approx(
        targets, abs=1e-3 * targets.sum()
    )
    assert (rates.min(), rates.max()) == (0, 2)


def test_infeasible_targets_return_closest_mix(spark, caplog):
    rates = fit_sampling_rates(
        spark,
        np.array([100, 100]),
        np.array([[0.8, 0.2], [0.2, 0.8]]),
        [100.0, 0.0],
        max_rate=4.0,
    )
    assert rates == pytest.approx([0.8 / (0.8**2 + 0.2**2), 0], abs=0.01)
    assert "against targets" in caplog.text


def test_sample_matches_target_weights(docs, classifier):
    plan_df = plan_mix(
        docs,
        classifier,
        {"code": 3, "news": 5, "web": 2, "unknown": 9},
        total_tokens=30_000,
    )
    targets = {"code": 9000, "news": 15_000, "web": 6000}
    assert expected_tokens(collect_sorted(plan_df)) == pytest.approx(targets, abs=30)
    sampled_tokens = Counter(
        row.source
        for row in resample(docs, plan_df).collect()
        for _ in row.text.split()
    )
    assert sampled_tokens == pytest.approx(targets, rel=0.15)


def test_rare_domain_is_learned_and_meets_target_weight(spark, docs):
    rare_df = spark.createDataFrame(
        [(-i, generate_text(i, 400, VOCABULARY[200:220]), "law") for i in (1, 2)],
        SCHEMA,
    )
    corpus_df = docs.union(rare_df)
    classifier = fit_domain_classifier(corpus_df, "source", max_documents=40)
    assert classifier.domains == ("code", "law", "news", "web")
    plan_df = plan_mix(corpus_df, classifier, {"law": 1, "web": 9}, total_tokens=20_000)
    assert expected_tokens(collect_sorted(plan_df)) == pytest.approx(
        {"code": 0, "law": 2000, "news": 0, "web": 18_000}, abs=20
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(docs):
    stratum_size = F.expr("map('code', 100, 'news', 200, 'web', 700)[source]")
    sample, coalesced_sample = (
        set(sample_training_rows(df, "doc_id", 400, stratum_size).collect())
        for df in (docs, docs.coalesce(1))
    )
    counts = Counter(row.source for row in sample)
    assert sample == coalesced_sample and len(sample) == 400
    assert counts["code"] == 100 and counts["web"] == pytest.approx(150, abs=25)
    with pytest.raises(ValueError, match="cannot cover"):
        fit_domain_classifier(docs, "source", max_documents=2)


def test_classifier_assigns_mixed_text_to_both_domains_without_python_udfs(
    spark, classifier
):
    text = " ".join(
        VOCABULARY_BY_SOURCE["code"][:40]
        + VOCABULARY_BY_SOURCE["news"][10:40]
        + VOCABULARY_BY_SOURCE["news"][10:20]
    )
    memberships_df = classifier.memberships(
        spark.createDataFrame([(0, text, None)], SCHEMA)
    )
    code, news, web = memberships_df.first().posteriors
    assert (
        min(code, news) > 0.05 and web < 0.001 and code + news + web == pytest.approx(1)
    )
    assert (
        "Python" not in memberships_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mixing_handles_edge_case_rows(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000, VOCABULARY_BY_SOURCE["web"])]
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
        *[(-1, "a b", None)] * 2,
        (None, "c", None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS rate", "2 AS key", "3 AS n_copies", "4 AS id"
    )
    plan_by_id = {row.doc_id: row for row in plan_mix(docs, classifier).collect()}
    n_tokens = {doc_id: len(split_words(text)) for doc_id, text in enumerate(texts)}
    assert {doc_id: row.n_tokens for doc_id, row in plan_by_id.items()} == n_tokens | {
        -1: 4,
        None: 1,
    }
    assert plan_by_id[0].posteriors == pytest.approx(
        {"code": 0.1, "news": 0.2, "web": 0.7}, abs=0.06
    )
    assert plan_by_id[0].rate == plan_by_id[1].rate

    resampled_df = resample(docs, plan_mix(docs, fit_domain_classifier(docs, "source")))
    assert Counter(resampled_df.collect()) == Counter(docs.collect())


def test_job_downsamples_dominant_source_with_shared_vocabulary(spark, tmp_path):
    sources = ["hot"] * 200 + [f"small{i % 10}" for i in range(400)]
    rows = [
        (i, generate_text(i, 30, VOCABULARY_BY_SOURCE["web"]), source)
        for i, source in enumerate([*sources, None])
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit("en"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    *labeled_rows, unlabeled_row = collect_sorted(mixing_rates(spark, str(tmp_path)))
    dominant_share = sum(row["rate"] for row in labeled_rows[:200]) / sum(
        row["rate"] for row in labeled_rows
    )
    assert dominant_share == pytest.approx(
        200**0.7 / (200**0.7 + 10 * 40**0.7), abs=0.005
    )
    assert all(
        dict(row["posteriors"])[source] == 1
        for row, source in zip(labeled_rows, sources)
    )
    posteriors = dict(unlabeled_row["posteriors"]).values()
    assert sum(posteriors) == pytest.approx(1) and max(posteriors) < 1


def test_job_rebalances_languages(spark, corpus):
    token_counts = Counter()
    for row in read_table_rows(corpus, "documents"):
        token_counts[row["lang"]] += len(split_words(row["text"]))
    weights = {
        language: count**0.7 for language, count in token_counts.items() if language
    }
    targets = {
        language: token_counts.total() * weight / sum(weights.values())
        for language, weight in weights.items()
    }
    assert expected_tokens(
        collect_sorted(mixing_rates(spark, corpus, "lang"))
    ) == pytest.approx(targets, rel=0.05)
