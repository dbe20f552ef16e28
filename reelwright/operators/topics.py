"""Topic modeling by non-negative matrix factorization (NMF) of a document-term matrix.

Documents stay on the executors as sparse vectors, with vocabulary positions in `indices` and term
counts in `values`. Only the model, one weight per topic and term, is sent over the network.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Keeps the Gram matrix invertible when a topic's weights collapse to zero.
_RIDGE_PENALTY = 1e-3


def _solve_ridge(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    # Avoid `solve`: with many columns it can deadlock OpenBLAS after a fork, and starting Spark forks the process.
    return np.linalg.inv(gram + _RIDGE_PENALTY * np.eye(len(gram))) @ rhs


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)


@dataclass(frozen=True)
class TopicModel:
    """An NMF model. `topics` is the topic-term weight matrix; `rarity` is each term's inverse document frequency."""

    topics: np.ndarray
    rarity: np.ndarray

    def top_words(self, n: int) -> list[list[int]]:
        return np.argsort(-self.topics, axis=1, kind="stable")[:, :n].tolist()

    def with_mixes(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Replace each sparse vector with its topic distribution, or null if all of its topic weights are zero."""
        passthrough_schema = StructType(
            [
                field
                for field in documents.schema
                if field.name not in ("indices", "values")
            ]
        )

        def infer_distributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                topic_weights = self._strengths(batch, *self._cells(batch)).T
                distributions = [
                    row / total if total else None
                    for row, total in zip(topic_weights, topic_weights.sum(axis=1))
                ]
                yield batch.select(passthrough_schema.names).append_column(
                    output_col, pa.array(distributions, pa.list_(pa.float64()))
                )

        return documents.mapInArrow(
            infer_distributions,
            StructType(
                [*passthrough_schema, StructField(output_col, ArrayType(DoubleType()))]
            ),
        )

    def improved(self, documents: DataFrame) -> "TopicModel":
        """Return the model after one alternating least squares iteration, using a single pass over the documents."""
        n_topics, n_terms = self.topics.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_topics, n_topics + n_terms))
            for batch in batches:
                doc_indices, term_indices, tfidf = self._cells(batch)
                topic_weights = self._strengths(batch, doc_indices, term_indices, tfidf)
                sums[:, :n_topics] += topic_weights @ topic_weights.T
                sums[:, n_topics:] += [
                    np.bincount(term_indices, tfidf * topic[doc_indices], n_terms)
                    for topic in topic_weights
                ]
            yield pa.record_batch({"topic": np.arange(n_topics), "sums": list(sums)})

        partial_sums = documents.mapInArrow(
            compute_partial_sums, "topic bigint, sums array<double>"
        )
        totals = dict(
            partial_sums.groupBy("topic")
            .agg(Summarizer.sum(array_to_vector("sums")))
            .collect()
        )
        gram, rhs = np.hsplit(
            np.array([totals[topic].toArray() for topic in range(n_topics)]), [n_topics]
        )
        return TopicModel(
            _normalize_rows(_solve_ridge(gram, rhs).clip(min=0)), self.rarity
        )

    def _cells(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, term index and TF-IDF weight of each non-zero entry, L2-normalized per document."""
        doc_indices = batch["indices"].value_parent_indices().to_numpy()
        term_indices = batch["indices"].flatten().to_numpy()
        tfidf = (
            np.log1p(batch["values"].flatten().to_numpy()) * self.rarity[term_indices]
        )
        return (
            doc_indices,
            term_indices,
            tfidf / np.sqrt(np.bincount(doc_indices, tfidf**2))[doc_indices],
        )

    def _strengths(
        self,
        batch: pa.RecordBatch,
        doc_indices: np.ndarray,
        term_indices: np.ndarray,
        tfidf: np.ndarray,
    ) -> np.ndarray:
        dot_products = [
            np.bincount(doc_indices, tfidf * topic[term_indices], len(batch))
            for topic in self.topics
        ]
        return _solve_ridge(
            self.topics @ self.topics.T, np.array(dot_products, dtype=float)
        ).clip(min=0)


def fit_topics(
    documents: DataFrame, idf: np.ndarray, n_topics: int, iterations: int, seed: int = 0
) -> TopicModel:
    """Fit a topic model. `documents` is scanned on every iteration, so it should be materialized."""
    model = TopicModel(
        _normalize_rows(np.random.default_rng(seed).random((n_topics, len(idf)))), idf
    )
    for _ in range(iterations):
        model = model.improved(documents)
    return model
