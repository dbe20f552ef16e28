import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm import passage_attention
from reelwright.llm.passage_attention import (
    N_FEATURES,
    PASSAGE_WORDS,
    AttentionForwardPass,
    fit_quality_model,
    init_parameters,
    extract_passage_features,
)
from reelwright.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_document(seed, n_passages, corrupt_index=None):
    """Generate a synthetic document, optionally corrupting the passage at `corrupt_index`."""
    passages = [generate_text(f"{seed} {i}", PASSAGE_WORDS) for i in range(n_passages)]
    return " ".join(
        text.replace(" ", "### ") if i == corrupt_index else text
        for i, text in enumerate(passages)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: values.shape for name, values in init_parameters(rng).items()}
    parameters = {
        name: rng.normal(scale=0.3, size=shape) for name, shape in shapes.items()
    }
    features = rng.normal(size=(8, N_FEATURES))
    counts = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides):
        scores = AttentionForwardPass(parameters | overrides, features, counts).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        AttentionForwardPass(parameters, features, counts).gradients(labels).items()
    ):
        step = rng.normal(scale=1e-6, size=gradient.shape)
        loss_delta = compute_loss({name: parameters[name] + step}) - compute_loss(
            {name: parameters[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c", "c a b c", "c a b c", generate_document(0, 3)]
    unbatched_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], np.vstack(unbatched_features)
    )


def test_attention_locates_corrupted_passage_late_in_document(spark):
    texts = [
        generate_document(seed, 8, None if seed % 2 else seed % 7)
        for seed in range(200)
    ]
    labels_df = spark.createDataFrame(
        [*((seed, seed % 2) for seed in range(200)), (0, 0), (1, None), (None, 1)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(documents(spark, texts), labels_df)
    clean_row, corrupted_row, *edge_case_rows = collect_sorted(
        model.score(
            documents(
                spark,
                [
                    generate_document(-1, 100),
                    generate_document(-2, 100, 98),
                    *EDGE_CASE_TEXTS,
                ],
            )
        )
    )
    assert clean_row["score"] > 0.9 and corrupted_row["score"] < 0.5
    assert np.argmax(corrupted_row["attention"]) == 98
    assert all(
        0 <= row["score"] <= 1 and row["attention"] == [1] for row in edge_case_rows
    )


@pytest.mark.parametrize(
    ("bounds", "n_documents"), [({"max_documents": 25}, 25), ({"max_passages": 31}, 10)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, n_documents):
    passage_counts = []
    monkeypatch.setattr(
        passage_attention,
        "_train",
        lambda features, counts, labels, seed: passage_counts.extend(counts),
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(500)], LABEL_SCHEMA
    )
    fit_quality_model(
        documents(spark, [generate_document(seed, 3) for seed in range(300)]),
        labels_df,
        **bounds,
    )
    assert passage_counts == [3] * n_documents


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, generate_document(0, 5000)])
    model = fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert {row["score"] for row in collect_sorted(model.score(docs))} == {0.5}


def test_held_out_accuracy(spark, corpus):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus, "labels")
    }
    held_out = quality_scores(spark, corpus).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > 0.93
        )
