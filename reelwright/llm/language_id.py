"""Language identification for texts that may mix languages.

Each word's script determines its candidate languages, which are then scored on the word's character n-grams.
Viterbi decoding assigns a language to every word of a text, applying a penalty for each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    flatten_code_points,
    dictionary_encode_segments,
    make_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    make_struct_array,
    find_runs,
    sliced_udf,
    iter_slices,
    as_string_column,
    expand_struct,
)

UNDETERMINED = "und"

# Inclusive code point ranges of the major scripts. All other letters are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
MAX_NGRAM = 4
# N-grams are hashed into MAX_FEATURES features, or fewer if the model would otherwise exceed MAX_WEIGHTS.
MAX_FEATURES, MAX_WEIGHTS = 2**17, 2**23
# A language is a candidate for a script if at least this share of its training words is in that script.
MIN_SCRIPT_SHARE = 0.01
# Both are in nats. A word's evidence against a candidate is capped so that a single outlier cannot start a span.
MAX_WORD_EVIDENCE, SWITCH_PENALTY = 6.0, 12.0

_NO_SCRIPT = 0
_OTHER_SCRIPT = 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
# Exclusive upper bound on the code points of letters.
_CODE_POINT_LIMIT = 0x33480
_EXCLUDED_SCORE = -1e6
_SMOOTHING = 1e-7
_MAX_SCORES_PER_SLICE = 2**24
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


@dataclass(frozen=True)
class _UnicodeTables:
    """Lookup tables indexed by code point: script (for letters and combining marks), letter flag and lowercase form."""

    scripts: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray


def _get_unicode_tables() -> _UnicodeTables:
    chars = [chr(code_point) for code_point in range(_CODE_POINT_LIMIT + 1)]
    categories = np.array([unicodedata.category(char)[0] for char in chars])
    scripts = np.full(len(chars), _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            scripts[first : last + 1] = script
    scripts[(categories != "L") & (categories != "M")] = _NO_SCRIPT
    return _UnicodeTables(
        scripts,
        categories == "L",
        np.array([ord(char.lower()[0]) for char in chars], np.uint32),
    )


class _ScriptWords:
    """A batch of texts tokenized into same-script runs of letters. Each distinct word form is analysed only once."""

    def __init__(self, alphabet: _UnicodeTables, texts: pa.Array):
        code_points, self.text_offsets = flatten_code_points(texts)
        scripts = alphabet.scripts.take(code_points, mode="clip")
        self.starts, self.ends = find_runs(scripts, self.text_offsets)
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        vocabulary, self.forms = dictionary_encode_segments(
            code_points[scripts != _NO_SCRIPT],
            sizes_to_offsets(self.ends - self.starts),
        )

        data, offsets = flatten_bytes(vocabulary)
        code_points = data.view(np.uint32)
        starts = offsets[:-1] // 4
        sizes = np.diff(offsets) // 4
        self.form_scripts = alphabet.scripts[code_points[starts]]
        self.form_letters = np.add.reduceat(
            alphabet.is_letter[code_points], starts, dtype=np.int64
        )
        # Pad each form with a space on both sides so that n-grams capture word boundaries.
        self.padded_sizes = sizes + 2
        self.padded_starts = sizes_to_offsets(self.padded_sizes)[:-1]
        self._padded = np.full(self.padded_sizes.sum(), ord(" "), np.uint32)
        self._padded[concat_ranges(self.padded_starts + 1, sizes)] = alphabet.lower[
            code_points
        ]

    def ngrams(self, n_features: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the feature index at each padded position, or `n_features` if none fits."""
        remaining = np.repeat(
            self.padded_starts + self.padded_sizes, self.padded_sizes
        ) - np.arange(len(self._padded))
        hashes = np.zeros(len(self._padded), np.uint32)
        for shift in range(MAX_NGRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ np.roll(self._padded, -shift)
            ) * np.uint32(0x9E3779B1)
            yield np.where(
                remaining > shift,
                hashes.astype(np.int64) * n_features >> 32,
                n_features,
            )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximize each text's total score, minus `penalty` for each label switch.

    `scores` has one row per label and one column per word. Decoding is vectorized across texts, one word position at
    a time. Ties resolve to the next word's label if possible, and otherwise to the lowest label.
    """
    word_counts = np.diff(bounds)
    # Rank texts by descending length so that those active at each step are a prefix of those active at the previous one.
    length_ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    steps = concat_ranges(np.zeros_like(word_counts), word_counts)
    offsets = sizes_to_offsets(np.bincount(steps))
    packed_indices = offsets[steps] + np.repeat(length_ranks, word_counts)
    transitions = list(
        zip(
            offsets[:-2].tolist(), offsets[1:-1].tolist(), np.diff(offsets)[1:].tolist()
        )
    )

    forward = np.empty_like(scores)
    forward[:, packed_indices] = scores
    for prev_start, curr_start, width in transitions:
        prev_scores = forward[:, prev_start : prev_start + width]
        forward[:, curr_start : curr_start + width] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    labels = forward.argmax(axis=0)
    columns = np.arange(len(packed_indices))
    keeps_label = forward >= forward.max(axis=0) - penalty
    for prev_start, curr_start, width in reversed(transitions):
        curr_labels = labels[curr_start : curr_start + width]
        np.copyto(
            labels[prev_start : prev_start + width],
            curr_labels,
            where=keeps_label[curr_labels, columns[prev_start : prev_start + width]],
        )
    return labels[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with one row per language of feature log probabilities and script usage flags."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray
    alphabet: _UnicodeTables

    def identify(
        self,
        docs: DataFrame,
        text: str = "text",
        switch_penalty: float = SWITCH_PENALTY,
    ) -> DataFrame:
        """Add `spans`, `lang_pred` and `score` columns, computed from the text alone and without a shuffle.

        `spans` lists the single-language segments as half-open code point ranges. `lang_pred` is the language whose
        spans contain the most letters, with ties broken alphabetically. `score` is the mean probability of that
        language over the text's letters, with each word scored independently.

        A text that is null or has no letters gets `und`, a score of 0 and no spans, as does every text if the model
        has no languages. Texts are never truncated. Duplicate rows get the same result, other columns pass through
        whether null or not, and existing columns with the output names are overwritten.
        """
        slice_bytes = _MAX_SCORES_PER_SLICE // max(len(self.languages), 4)
        predict_udf = sliced_udf(
            partial(self._predict, switch_penalty), _PREDICTION_SCHEMA, slice_bytes
        )
        return expand_struct(
            docs, predict_udf(as_string_column(text) if self.languages else F.lit(""))
        )

    def _form_scores(self, words: _ScriptWords) -> np.ndarray:
        scores = np.zeros((len(self.weights), len(words.form_scripts)), np.float32)
        for features in words.ngrams(self.weights.shape[1] - 1):
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.add.reduceat(
                    weights[features], words.padded_starts
                )
        # If no language is known to use a script, every language is a candidate for it.
        is_candidate = (self.uses_script | ~self.uses_script.any(axis=0))[
            :, words.form_scripts
        ]
        scores = np.where(is_candidate, scores / MAX_NGRAM, -np.inf)
        return np.where(
            is_candidate,
            np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE),
            _EXCLUDED_SCORE,
        )

    def _predict(self, penalty: float, texts: pa.Array) -> pa.Array:
        words = _ScriptWords(self.alphabet, texts)
        n_texts = len(texts)
        n_labels = len(self.weights)
        scores = self._form_scores(words)
        labels = viterbi_decode(scores.take(words.forms, axis=1), words.bounds, penalty)

        text_indices = sizes_to_segment_ids(np.diff(words.bounds))
        letter_counts = words.form_letters[words.forms]
        letters_by_label = np.bincount(
            text_indices * n_labels + labels, letter_counts, n_texts * n_labels
        ).reshape(n_texts, n_labels)
        top_labels = letters_by_label.argmax(axis=1)
        n_letters = letters_by_label.sum(axis=1)
        probs = np.exp(scores) / np.exp(scores).sum(axis=0)
        weighted_prob_sums = np.bincount(
            text_indices,
            letter_counts * probs[top_labels[text_indices], words.forms],
            n_texts,
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        run_starts, run_ends = find_runs(
            np.where(n_letters[text_indices] > 0, labels + 1, 0), words.bounds
        )
        text_starts = words.text_offsets[text_indices[run_starts]]
        spans = make_struct_array(
            start=words.starts[run_starts] - text_starts,
            end=words.ends[run_ends - 1] - text_starts,
            lang=label_names.take(labels[run_starts]),
        )
        return make_struct_array(
            lang_pred=label_names.take(
                np.where(n_letters > 0, top_labels, len(self.languages))
            ),
            score=weighted_prob_sums / np.maximum(n_letters, 1),
            spans=make_list_array(
                np.bincount(text_indices[run_starts], minlength=n_texts), spans
            ),
        )


def _count_features(
    alphabet: _UnicodeTables, n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams by language. Per-script word counts are appended as additional features."""
    totals = defaultdict(lambda: np.zeros(n_features + _N_SCRIPTS))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            feature_counts = totals[language.as_py()]
            for row_slice in iter_slices(texts, 2 * SLICE_BYTES):
                words = _ScriptWords(alphabet, texts[row_slice])
                form_counts = np.bincount(words.forms)
                weights = np.repeat(form_counts.astype(float), words.padded_sizes)
                for features in words.ngrams(n_features):
                    feature_counts[:n_features] += np.bincount(
                        features, weights, n_features
                    )[:n_features]
                feature_counts[n_features:] += np.bincount(
                    words.form_scripts, form_counts, _N_SCRIPTS
                )
    for language, feature_counts in totals.items():
        seen = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "feature": seen,
                "n": feature_counts[seen],
            }
        )


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Fit a model on all rows with a non-null text and language. Duplicate rows are counted once per occurrence.

    Counts are pre-aggregated per partition before the shuffle, and at most about `MAX_WEIGHTS` totals are collected
    to the driver.
    """
    labelled = docs.select(
        as_string_column(language).alias("language"),
        as_string_column(text).alias("text"),
    )
    n_features = min(
        MAX_FEATURES,
        MAX_WEIGHTS // max(labelled.select("language").distinct().count(), 1),
    )
    alphabet = _get_unicode_tables()
    count_partition = partial(_count_features, alphabet, n_features)
    partial_counts = labelled.dropna().mapInArrow(
        count_partition, "language string, feature bigint, n double"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    languages = totals["language"].unique().sort()
    counts = np.zeros((max(len(languages), 1), n_features + _N_SCRIPTS))
    counts[
        pc.index_in(totals["language"], languages).to_numpy(),
        totals["feature"].to_numpy(),
    ] = totals["n"].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True).clip(min=1)
        for part in np.hsplit(counts, [n_features])
    )
    weights = np.pad(np.log(ngram_probs + _SMOOTHING), [(0, 0), (0, 1)]).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages.to_pylist()),
        weights,
        script_shares >= MIN_SCRIPT_SHARE,
        alphabet,
    )
