"""Scoring the quality of documents by gated attention over their passages.

Only documents have labels, though a bad one may be bad in only a few places. Every passage is encoded, attention
learns which passages decide, and the weighted mean of the encodings is scored (Ilse, Tomczak and Welling,
"Attention-based deep multiple instance learning", 2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    make_struct_array,
    sliced_udf,
    as_string_column,
    expand_struct,
)
from reelwright.llm.corpus import hash_uniform, sample_training_rows
from reelwright.llm.words import WordBatch
from reelwright.operators.columns import named
from reelwright.scratch import materialize, release

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 150_000

# The kinds of byte whose shares describe a passage. All other bytes are one more kind.
BYTE_CLASSES = (
    b" ",
    b"\t\n\v\f\r",
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32
_N_MEASURES = 4
N_FEATURES = len(BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + _N_MEASURES

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_STEPS = 1500
_BATCH_DOCUMENTS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4

Parameters = dict[str, np.ndarray]


def _is_repeat(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurred before: dictionary codes count up, so only a new key sets a record."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage, and the number of passages per text.

    A text is cut into passages of equal length, up to `PASSAGE_WORDS`. One without words is one blank passage.
    """
    words = WordBatch(texts)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    owners, n_passages = words.owners, counts.sum()
    places = np.arange(len(words)) - words.bounds[owners]
    passages = (
        sizes_to_offsets(counts)[owners]
        + places * counts[owners] // words.counts[owners]
    )
    sizes = np.bincount(passages, minlength=n_passages)

    def shares(homes: np.ndarray, kinds: np.ndarray, n_kinds: int) -> np.ndarray:
        table = np.bincount(
            homes * n_kinds + kinds, minlength=n_passages * n_kinds
        ).reshape(n_passages, n_kinds)
        return table / table.sum(axis=1, keepdims=True).clip(min=1)

    byte_kinds = np.full(256, len(BYTE_CLASSES), np.uint8)
    for kind, members in enumerate(BYTE_CLASSES):
        byte_kinds[list(members)] = kind
    filled = np.flatnonzero(sizes)
    bounds = sizes_to_offsets(sizes)
    starts = words.starts[bounds[filled]]
    ends = words.ends[bounds[filled + 1] - 1]
    data = words.data[concat_ranges(starts, ends - starts)]

    firsts = np.arange(len(words))
    triples = words.span_hashes(
        firsts, np.minimum(firsts + 3, words.bounds[1:][owners])
    )
    repeats = (
        (places > 0) & (words.ids == np.roll(words.ids, 1)),
        _is_repeat(passages << 32 | words.ids),
        _is_repeat(triples + owners),
    )
    features = [
        shares(
            np.repeat(filled, ends - starts), byte_kinds[data], len(BYTE_CLASSES) + 1
        ),
        shares(
            passages,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        shares(
            passages, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        *(shares(passages, is_repeat, 2)[:, 1:] for is_repeat in repeats),
        sizes[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features)).astype(np.float32), counts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionForwardPass:
    """The network applied to some documents, given the features of their passages and how many each has."""

    def __init__(
        self, parameters: Parameters, features: np.ndarray, counts: np.ndarray
    ):
        self._parameters = parameters
        self._features = features
        self._owners = sizes_to_segment_ids(counts)
        firsts = sizes_to_offsets(counts)[:-1]
        self._encoded = np.tanh(
            features @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = _sigmoid(self._encoded @ parameters["gate"])
        energies = (self._content * self._gate) @ parameters["energy"]
        odds = np.exp(energies - np.maximum.reduceat(energies, firsts)[self._owners])
        self.attention = odds / np.add.reduceat(odds, firsts)[self._owners]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, firsts)
        self.scores = _sigmoid(
            self._pooled @ parameters["scorer"] + parameters["scorer_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """The gradients of the mean log loss."""
        parameters = self._parameters
        encoded = self._encoded
        content = self._content
        gate = self._gate
        by_logit = (self.scores - labels) / len(labels)
        by_pooled = np.outer(by_logit, parameters["scorer"])[self._owners]
        by_energy = self.attention * (
            by_pooled * (encoded - self._pooled[self._owners])
        ).sum(axis=1)
        by_product = np.outer(by_energy, parameters["energy"])
        by_content = by_product * gate * (1 - content**2)
        by_gate = by_product * content * gate * (1 - gate)
        through_attention = (
            by_content @ parameters["content"].T + by_gate @ parameters["gate"].T
        )
        by_encoder = (self.attention[:, None] * by_pooled + through_attention) * (
            1 - encoded**2
        )
        return {
            "encoder": self._features.T @ by_encoder,
            "encoder_bias": by_encoder.sum(axis=0),
            "content": encoded.T @ by_content,
            "gate": encoded.T @ by_gate,
            "energy": by_energy @ (content * gate),
            "scorer": by_logit @ self._pooled,
            "scorer_bias": by_logit.sum(keepdims=True),
        }


def init_parameters(random: np.random.Generator) -> Parameters:
    """Random weights under a scorer of zeros, so that an untrained model gives every text 0.5."""
    shapes = {
        "encoder": (N_FEATURES, _ENCODING_WIDTH),
        "content": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "energy": (_ATTENTION_WIDTH,),
    }
    zeros = {
        "encoder_bias": _ENCODING_WIDTH,
        "scorer": _ENCODING_WIDTH,
        "scorer_bias": 1,
    }
    weights = {
        name: random.normal(scale=shape[0] ** -0.5, size=shape)
        for name, shape in shapes.items()
    }
    return weights | {name: np.zeros(width) for name, width in zeros.items()}


def _train(
    features: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int
) -> Parameters:
    """Adam on random batches of documents, with a learning rate that falls to zero."""
    random = np.random.default_rng(seed)
    firsts = sizes_to_offsets(counts)[:-1]
    parameters = init_parameters(random)
    if not len(labels):
        return parameters
    centre = features.mean(axis=0, dtype=float)
    means = dict.fromkeys(parameters, 0.0)
    squares = dict.fromkeys(parameters, 0.0)
    for step in range(1, _STEPS + 1):
        batch = random.integers(len(labels), size=_BATCH_DOCUMENTS)
        applied = AttentionForwardPass(
            parameters,
            features[concat_ranges(firsts[batch], counts[batch])] - centre,
            counts[batch],
        )
        rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in applied.gradients(labels[batch]).items():
            gradient += _WEIGHT_DECAY * parameters[name]
            means[name] = 0.9 * means[name] + 0.1 * gradient
            squares[name] = 0.999 * squares[name] + 0.001 * gradient**2
            parameters[name] -= rate * means[name] / (np.sqrt(squares[name]) + 1e-8)
    parameters["encoder_bias"] -= centre @ parameters["encoder"]
    return parameters


@dataclass(frozen=True)
class QualityModel:
    parameters: Parameters

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1, and the `attention` that each passage got. Nothing is shuffled.

        Only the text counts, and all of it however long. A null or empty text is scored as one blank passage.
        Equal passages get equal attention, and repeated rows the same score. Other columns pass through whether
        null or not, and columns with the new names are replaced.
        """
        score = sliced_udf(
            self._score, "struct<score: double, attention: array<double>>"
        )
        return expand_struct(docs, score(as_string_column(text)))

    def _score(self, texts: pa.Array) -> pa.Array:
        features, counts = extract_passage_features(texts)
        applied = AttentionForwardPass(self.parameters, features, counts)
        return make_struct_array(
            score=applied.scores, attention=make_list_array(counts, applied.attention)
        )


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    features, counts = extract_passage_features(texts)
    return make_list_array(counts * N_FEATURES, features.ravel())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> QualityModel:
    """Learn from a repeatable sample of the documents to which `labels` gives a 0 or a 1.

    The sample holds whole documents: at most `max_documents`, with at most `max_passages` passages in all. Executors
    encode it, and only its features, about 250 bytes per passage, are collected for the fit. Null ids and null labels
    are ignored, and a document with several labels counts with their mean. Without labels, every score is 0.5.
    """
    texts = docs.select(
        named(id_column).alias("id"), as_string_column(text).alias("text")
    )
    marks = labels.select(
        named(id_column).alias("id"), named(label).cast("double").alias("label")
    ).dropna()
    marks = materialize(
        marks.groupBy("id").agg(F.avg("label").alias("label")).join(texts, "id", "semi")
    )
    sample = texts.join(
        F.broadcast(sample_training_rows(marks, "id", max_documents)), "id"
    )
    describe = sliced_udf(_extract_flat_features, "array<float>")
    bags = materialize(sample.select("id", "label", describe("text").alias("features")))

    n_passages = F.sum(F.size("features") / N_FEATURES).alias("size")
    sizes = bags.groupBy("id").agg(n_passages).filter(F.col("size") <= max_passages)
    so_far = F.sum("size").over(Window.orderBy(hash_uniform(F.col("id"), "passages")))
    fitting = (
        sizes.withColumn("so_far", so_far)
        .filter(F.col("so_far") <= max_passages)
        .select("id")
    )
    table = bags.join(F.broadcast(fitting), "id").toArrow().sort_by("id")
    release(marks, bags)

    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, N_FEATURES)
    counts = pc.list_value_length(table["features"]).to_numpy() // N_FEATURES
    return QualityModel(_train(features, counts, table["label"].to_numpy(), seed))
