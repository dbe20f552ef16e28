"""Seed-and-extend matching: extend a match between two texts into surrounding runs of lines that are similar overall."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.batches import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from reelwright.llm.words import WordBatch

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_STEPS = 100


class _ShingledText:
    """A text's line boundaries (`lines`) and the shingle starting at each word. Shingles may cross line breaks."""

    def __init__(
        self,
        lines: np.ndarray,
        line_hashes: np.ndarray,
        shingles: np.ndarray,
        ngram: int,
    ):
        self.lines = lines.tolist()
        self.line_hashes = line_hashes
        self.shingles = shingles
        self.ngram = ngram

    @cached_property
    def places(self) -> dict[int, list[int]]:
        """Map each shingle to the word positions where it starts, in ascending order."""
        positions = defaultdict(list)
        for position, shingle in enumerate(self.shingles.tolist()):
            positions[shingle].append(position)
        return positions

    def between(self, start: int, stop: int) -> list[int]:
        return self.shingles[max(start, 0) : max(stop, 0)].tolist()

    def within(self, line: int) -> list[int]:
        """Return the shingles of a line. A line with fewer than `ngram` words is treated as a single shingle."""
        return self.between(
            self.lines[line], self.lines[line + 1] - self.ngram + 1
        ) or [int(self.line_hashes[line])]


class _ShingledBatch:
    """The lines and shingles of a batch of texts, indexed by word offset from the start of the batch."""

    def __init__(self, texts: pa.Array, ngram: int):
        self.words = WordBatch(pc.ascii_lower(texts))
        self.ngram = ngram
        self.lines, shingle_starts = self.words.line_bounds(), np.arange(
            max(len(self.words) - ngram + 1, 0)
        )
        self.line_hashes = self.words.span_hashes(self.lines[:-1], self.lines[1:])
        self.shingles = self.words.span_hashes(shingle_starts, shingle_starts + ngram)

    def __getitem__(self, index: int) -> _ShingledText:
        start, end = self.words.bounds[index : index + 2]
        first, last = np.searchsorted(self.lines, [start, end])
        text_shingles = self.shingles[start : max(end - self.ngram + 1, start)]
        return _ShingledText(
            self.lines[first : last + 1] - start,
            self.line_hashes[first:last],
            text_shingles,
            self.ngram,
        )


def _compute_overlap_surplus(
    texts: _ShingledBatch,
    sources: _ShingledBatch,
    source_indices: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a score per word whose sum is non-negative over the shingles of any run that is similar to its source.

    A shingle present in the source may increase the overlap, while each distinct absent shingle only increases the
    union. Shingles are identified by hash table slot. A collision can only increase a sum, so it causes no false
    negatives.
    """
    sizes = np.maximum(sources.words.counts[source_indices] - sources.ngram + 1, 0)
    source_keys = sources.shingles[
        concat_ranges(sources.words.bounds[source_indices], sizes)
    ] + sizes_to_segment_ids(sizes)
    text_keys = texts.shingles + texts.words.owners[: len(texts.shingles)]
    in_source = np.zeros(8 << len(source_keys).bit_length(), bool)
    in_source[source_keys & (len(in_source) - 1)] = True
    position_by_slot = np.empty(2 << len(text_keys).bit_length(), np.int32)
    positions = np.arange(len(text_keys), dtype=np.int32)
    slots = text_keys & (len(position_by_slot) - 1)
    position_by_slot[slots] = positions
    gain = threshold.denominator - threshold.numerator
    loss = threshold.numerator
    # Quantize so that sums stay small at any threshold precision. Round the gain up and the loss down to lose no runs.
    gain = -(-gain * _STEPS // threshold.denominator)
    loss = loss * _STEPS // threshold.denominator
    surplus = np.where(
        in_source[text_keys & (len(in_source) - 1)],
        gain,
        -loss * (position_by_slot[slots] == positions),
    )
    return np.pad(surplus, (0, len(texts.words) - len(text_keys)))


def _compute_run_end_bounds(
    texts: _ShingledBatch, surplus: np.ndarray, min_words: int
) -> np.ndarray:
    """For each line, return an upper bound on the end of any similar run of `min_words` or more that starts by then."""
    starts = texts.lines[:-1]
    ends = texts.lines[1:]
    text_indices = texts.words.owners[texts.lines[:-1]]
    if min_words < texts.ngram:
        return texts.words.bounds[text_indices + 1]
    # Shift each text's prefix sums far below those of the previous text so that no run crosses a text boundary.
    prefix_sums = sizes_to_offsets(surplus)
    text_shifts = text_indices * (np.abs(surplus).sum() + 1)
    suffix_max = np.maximum.accumulate(
        (prefix_sums[np.maximum(ends - texts.ngram + 1, 0)] - text_shifts)[::-1]
    )[::-1]
    max_ends = texts.lines[
        np.searchsorted(-suffix_max, text_shifts - prefix_sums[starts], "right")
    ]
    return np.maximum.accumulate(np.where(max_ends - starts >= min_words, max_ends, 0))


def _filter_viable_seeds(
    texts: _ShingledBatch, seeds: pa.Array, run_end_bounds: np.ndarray
) -> dict[int, list[list[int]]]:
    """Return the seeds that could be part of a similar run, grouped by text index."""
    text_indices = sizes_to_segment_ids(pc.list_value_length(seeds).to_numpy())
    seed_rows = seeds.flatten().flatten().to_numpy().reshape(-1, 5)
    text_starts = texts.words.bounds[text_indices]
    is_viable = (
        run_end_bounds[np.searchsorted(texts.lines, text_starts + seed_rows[:, 0])]
        >= text_starts + seed_rows[:, 1]
    )
    seeds_by_text = defaultdict(list)
    for text_index, seed in zip(
        text_indices[is_viable].tolist(), seed_rows[is_viable].tolist()
    ):
        seeds_by_text[text_index].append(seed)
    return seeds_by_text


def _find_alignment_offset(
    text: _ShingledText,
    source: _ShingledText,
    line: int,
    step: int,
    expected: int,
    reach: int,
) -> int | None:
    """Return the text-to-source word offset of the line's outermost shingle matching within `reach` of `expected`."""
    line_start = text.lines[line]
    last_shingle_start = text.lines[line + 1] - text.ngram
    # For a line shorter than a shingle, include adjacent words from the side facing the seed.
    first, stop = (
        (max(min(line_start, last_shingle_start), 0), last_shingle_start + 1)
        if step > 0
        else (line_start, max(line_start, last_shingle_start) + 1)
    )
    for position, shingle in list(enumerate(text.between(first, stop), first))[::-step]:
        if source_positions := source.places.get(shingle):
            index = bisect_left(source_positions, position + expected)
            nearest = min(
                source_positions[max(index - 1, 0) : index + 1],
                key=lambda candidate: abs(candidate - position - expected),
            )
            if abs(nearest - position - expected) <= reach:
                return nearest - position
    return None


class _Alignment:
    """Line alignment between a text and its source. Lookups are cached because neighbouring seeds repeat them."""

    def __init__(self, text: _ShingledText, source: _ShingledText, reach: int):
        self.text = text
        self.source = source
        self.reach = reach
        self.shift = cache(partial(_find_alignment_offset, text, source, reach=reach))
        self.are_akin = cache(
            lambda line, source_line: not set(text.within(line)).isdisjoint(
                source.within(source_line)
            )
        )


def _find_candidate_boundaries(
    alignment: _Alignment, word: int, source_word: int, step: int
) -> np.ndarray:
    """Return candidate (text, source) run boundaries, farthest first: at the seed or past any aligned line."""
    text, source = alignment.text, alignment.source
    index = bisect_left(text.lines, word)
    source_index = bisect_left(source.lines, source_word)
    boundaries = {(word, source_word)}
    while (
        0 <= index + step < len(text.lines)
        and abs(text.lines[index] - word) < alignment.reach
    ):
        line = min(index, index + step)
        source_line = min(source_index, source_index + step)
        index = index + step
        source_index = source_index + step
        if 0 <= source_index < len(source.lines) and alignment.are_akin(
            line, source_line
        ):
            boundaries.add((text.lines[index], source.lines[source_index]))
        if (offset := alignment.shift(line, step, source_word - word)) is not None:
            source_boundary = min(max(text.lines[index] + offset, 0), source.lines[-1])
            if (source_boundary - source_word) * step > 0:
                boundaries.add((text.lines[index], source_boundary))
    return np.array(sorted(boundaries, reverse=step > 0))


def _iter_unresolved_seeds(
    seeds: list[list[int]], lines: list[int], is_covered: np.ndarray, reach: int
) -> Iterator[list[int]]:
    """Yield seeds that can still extend `is_covered` as the caller updates it. Seeds in covered runs are deferred."""
    deferred = []
    for seed in sorted(seeds):
        if is_covered[seed[0]]:
            deferred.append(seed)
        else:
            yield seed
    for seed in reversed(deferred):
        start = lines[max(bisect_right(lines, seed[0] - reach) - 1, 0)]
        stop = lines[min(bisect_left(lines, seed[1] + reach), len(lines) - 1)]
        if not is_covered[start:stop].all():
            yield seed


def _is_first_occurrence(values: list[int]) -> np.ndarray:
    return np.bincount(np.unique(values, return_index=True)[1], minlength=len(values))


def _verify_runs(
    pair: tuple[_ShingledText, _ShingledText],
    starts: np.ndarray,
    ends: np.ndarray,
    is_eligible: np.ndarray,
    ngram: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield a covering subset of the similar runs from `starts` to `ends`, limited to those marked in `is_eligible`."""
    base_offsets = starts.min(axis=0)
    shingle_starts = starts - base_offsets
    shingle_stops = np.maximum(ends - base_offsets - ngram + 1, 0)
    text_shingles, source_shingles = (
        side.between(offset, offset + size)
        for side, offset, size in zip(pair, base_offsets, shingle_stops.max(axis=0))
    )

    def count_per_run(flags: list[bool] | np.ndarray, side: int) -> np.ndarray:
        prefix_sums = sizes_to_offsets(flags)
        return prefix_sums[shingle_stops[:, side]] - prefix_sums.take(
            shingle_starts[:, side, None], mode="clip"
        )

    # Prefix sums give an upper bound on the overlap and lower bounds on the sizes, so few runs need an exact comparison.
    source_set = set(source_shingles)
    overlaps = count_per_run([shingle in source_set for shingle in text_shingles], 0)
    unions = (
        count_per_run(_is_first_occurrence(text_shingles), 0)
        + count_per_run(_is_first_occurrence(source_shingles), 1)
        - overlaps
    )
    is_candidate = is_eligible & (
        overlaps * threshold.denominator >= unions * threshold.numerator
    )
    column_limit = len(ends)
    for row in range(len(starts)):
        for column in np.flatnonzero(is_candidate[row, :column_limit]):
            left, right = (
                set(items[a:b])
                for items, a, b in zip(
                    (text_shingles, source_shingles),
                    shingle_starts[row],
                    shingle_stops[column],
                )
            )
            if len(left & right) >= threshold * len(left | right):
                yield int(starts[row, 0]), int(ends[column, 0])
                column_limit = column
                break


def similar_runs(
    texts: pa.Array,
    sources: pa.Array,
    seeds: pa.Array,
    min_words: int,
    ngram: int,
    threshold: Fraction,
) -> pa.Array:
    """Return each text's spans of at least `min_words` words whose Jaccard similarity to the source meets `threshold`.

    Each seed has five values: the start and end of whole lines in the text, the start and end of their match in the
    source, and a flag that is 1 if the text is its own source. In that case the source span must end before the copy
    starts. A seed is extended over the lines within twice `min_words` words of it; longer passages are covered by
    successive seeds. The source span is extended by the same number of lines, or up to the matching words regardless
    of line breaks. The outermost lines must share a shingle with their aligned source text, which excludes unrelated
    neighbouring lines.
    """
    # Many texts share a source, and many seeds are boilerplate surrounded by unrelated lines, so they cannot be extended.
    encoded_sources = pc.dictionary_encode(sources)
    spans_by_text = [[] for _ in range(len(texts))]
    text_batch = _ShingledBatch(texts, ngram)
    source_batch = _ShingledBatch(encoded_sources.dictionary, ngram)
    source_indices = encoded_sources.indices.to_numpy()
    run_end_bounds = _compute_run_end_bounds(
        text_batch,
        _compute_overlap_surplus(text_batch, source_batch, source_indices, threshold),
        min_words,
    )
    for text_index, text_seeds in _filter_viable_seeds(
        text_batch, seeds, run_end_bounds
    ).items():
        text = text_batch[text_index]
        source = source_batch[source_indices[text_index]]
        spans = spans_by_text[text_index]
        is_covered = np.zeros(text.lines[-1], bool)
        alignment = _Alignment(text, source, 2 * min_words)
        for (
            start,
            end,
            source_start,
            source_end,
            is_self_match,
        ) in _iter_unresolved_seeds(
            text_seeds, text.lines, is_covered, alignment.reach
        ):
            starts = _find_candidate_boundaries(alignment, start, source_start, -1)
            ends = _find_candidate_boundaries(alignment, end, source_end, 1)
            if (
                len(starts) + len(ends) == 2
                or is_covered[starts[0, 0] : ends[0, 0]].all()
            ):
                continue
            is_eligible = ends[:, 0] - starts[:, 0, None] >= min_words
            if is_self_match:
                is_eligible &= ends[:, 1] <= starts[:, 0, None]
            if is_eligible.any():
                for run_start, run_end in _verify_runs(
                    (text, source), starts, ends, is_eligible, ngram, threshold
                ):
                    spans.append({"start": run_start, "end": run_end})
                    is_covered[run_start:run_end] = True
    return pa.array(spans_by_text, _SPANS_TYPE)
