"""Quality filters for repetitive text, using metrics computed from a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.batches import (
    spans_to_mask,
    make_list_array,
    make_struct_array,
    find_runs,
    sliced_udf,
    as_string_column,
    expand_struct,
)
from reelwright.llm.words import WordBatch

SYMBOLS = b"#*$%&|<>"

_REPORT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
    " n_covered_words: bigint, longest_repeat: bigint, repeat_spans: array<struct<start: bigint, end: bigint>>,"
    " base_failed: boolean, kept: boolean>"
)
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    The base rules require at least `min_words` words, with at most `max_window_percent` percent of them in repeated
    n-grams of length `window_words`. The stricter rules count every repeat of at least `min_repeat_words` words:
    together these may cover at most `max_covered_fraction` of the words, and none may exceed `max_repeat_words`.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_fraction: float = 0.5
    max_repeat_words: int = 200


def build_suffix_array(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of each text, ordered by word id.

    Uses prefix doubling, re-sorting only the suffixes that are still tied at each step (Larsson and Sadakane,
    "Faster suffix sorting", 2007). The LCP array is then derived from the ranks of each step by binary lifting.
    """
    n = len(words)
    text_ends = words.bounds[1:][words.owners]
    suffix_array, tied = np.arange(n), np.arange(n)
    keys = words.owners * n + words.ids
    ranks = np.zeros(n, np.int32)
    levels = []
    while len(tied):
        order = np.argsort(keys)
        keys, suffix_array[tied] = keys[order], suffix_array[tied][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        levels.append((ranks, tied[~is_group_start]))

        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffix_array[tied]
        next_starts = starts + 2 ** (len(levels) - 1)
        next_ranks = np.where(
            next_starts < text_ends[starts], ranks.take(next_starts, mode="clip") + 1, 0
        )
        keys = ranks[starts].astype(np.int64) * (n + 1) + next_ranks

    lcp = np.zeros(n, np.int64)
    for level, (ranks, indices) in reversed(list(enumerate(levels))):
        curr_pos = suffix_array[indices] + lcp[indices]
        prev_pos = suffix_array[indices - 1] + lcp[indices]
        in_bounds = np.maximum(curr_pos, prev_pos) < text_ends[suffix_array[indices]]
        lcp[
            indices[
                in_bounds
                & (
                    ranks.take(curr_pos, mode="clip")
                    == ranks.take(prev_pos, mode="clip")
                )
            ]
        ] += (2**level)
    return suffix_array, lcp


def find_maximal_repeats(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word span that repeats within its text and is not inside a longer repeat."""
    suffix_array, lcp = build_suffix_array(words)
    # The innermost LCP interval containing a suffix gives the longest repeat starting at that position.
    lengths = np.zeros(len(words), np.int64)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((lengths > 0) & (np.roll(lengths, 1) <= lengths))
    return starts, lengths[starts]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    keys = np.sort(text_indices << 32 | line_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _build_repetition_report(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    starts, lengths = find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    in_window, in_repeat = (
        spans_to_mask(
            starts[lengths >= min_length],
            (starts + lengths)[lengths >= min_length],
            len(words),
        )
        for min_length in (rules.window_words, rules.min_repeat_words)
    )
    n_words = words.counts
    n_in_window = words.count_words(in_window)
    n_in_repeat = words.count_words(in_repeat)
    base_failed = (n_words < rules.min_words) | (
        100 * n_in_window > rules.max_window_percent * n_words
    )
    is_repetitive = (n_in_repeat > rules.max_covered_fraction * n_words) | (
        longest_repeat > rules.max_repeat_words
    )

    span_starts, span_ends = find_runs(in_repeat, words.bounds)
    text_indices = words.owners[span_starts]
    spans = make_struct_array(
        start=span_starts - words.bounds[text_indices],
        end=span_ends - words.bounds[text_indices],
    )
    return make_struct_array(
        n_words=n_words,
        word_chars=pc.utf8_length(texts).fill_null(0).to_numpy()
        - words.count_bytes(~words.in_word),
        n_symbols=words.count_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_in_window,
        n_covered_words=n_in_repeat,
        longest_repeat=longest_repeat,
        repeat_spans=make_list_array(
            np.bincount(text_indices, minlength=len(texts)), spans
        ),
        base_failed=base_failed,
        kept=~base_failed & ~is_repetitive,
    )


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and a `kept` flag for each text. Requires no shuffle.

    The output columns, which replace existing columns of the same name, are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words` and `n_covered_words`: words in repeats of at least `window_words` and `min_repeat_words`
      respectively, including first and overlapping occurrences;
    - `repeat_spans`: the covered words as half-open ranges of word indices, and `longest_repeat`, in words;
    - `base_failed` and `kept`: see `RepetitionRules`. A metric exactly at its threshold passes.

    Null and empty texts have zero for every metric, so they fail the minimum word count. Texts are never truncated.
    Rows are evaluated independently, so duplicate rows get the same result. Nulls in other columns pass through.
    """
    return expand_struct(
        docs,
        sliced_udf(
            partial(_build_repetition_report, rules), _REPORT_SCHEMA, _SLICE_BYTES
        )(as_string_column(text)),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass `judge_repetition`, preserving the input schema."""
    rows = docs.select(F.struct("*").alias("row"), as_string_column(text).alias("text"))
    return judge_repetition(rows, rules).filter("kept").select("row.*")
