"""Paragraph- and passage-level deduplication using MinHash LSH.

Each line is a paragraph, as is each block of short lines totaling at least `min_words` words. Paragraphs that collide
in a band of their MinHash signatures are verified by the exact Jaccard similarity of their shingles, and all but the
first in each connected component are marked as matches. A single edit can push a short line far below the threshold,
so the runs of lines around a match are also compared with those around the first occurrence. Adjacent matches are
removed once they total at least `min_words` words.

A copied passage often starts or ends mid-line, where paragraph-level comparison cannot detect it. Every sliding window
of `min_words` words is therefore also bucketed, using a single MinHash. Adjacent windows usually share that value,
which keeps this cheap, and identical windows always do (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Colliding
windows are verified by a 64-bit hash of all their words, and only the first occurrence is kept. Consecutive windows
with the same MinHash form a "stretch". Identical stretches are deduplicated as a unit to avoid word-by-word comparison.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelwright.llm.batches import (
    spans_to_mask,
    make_list_array,
    sizes_to_offsets,
    make_struct_array,
    find_runs,
    sliced_udf,
    iter_slices,
    as_string_column,
    expand_struct,
)
from reelwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    doc_key_exprs,
    filter_by_doc_keys,
    materialize_and_clean_shuffle,
)
from reelwright.llm.line_runs import similar_runs
from reelwright.llm.links import verify_candidate_pairs
from reelwright.llm.words import WordBatch, sorted_distinct
from reelwright.operators.graphs import find_connected_components
from reelwright.scratch import release

_CANDIDATES_SCHEMA = (
    "struct<paragraphs: array<struct<start: int, end: int, set_id: bigint, items: array<bigint>, keys: array<bigint>>>,"
    " stretches: array<struct<start: int, end: int, key: bigint, stretch: bigint, windows: array<bigint>>>,"
    " echoes: array<struct<start: int, end: int>>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = "struct<text: string, n_removed_words: bigint, removed: array<struct<start: bigint, end: bigint>>>"


@dataclass(frozen=True)
class PassageRules:
    """Deduplication settings. Paragraphs with similarity `threshold` collide with probability at least `recall`."""

    min_words: int = 50
    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH (bands, rows per band), using the longest bands that fit `max_hashes` to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            bands = (
                math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes are too few for a recall of {self.recall}."
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _find_paragraph_spans(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts (sorted) and ends for every line and every block of short lines with at least `min_words` words."""
    line_bounds = words.line_bounds()
    line_lengths = np.diff(line_bounds)
    starts, ends = find_runs(
        np.repeat(line_lengths < min_words, line_lengths), words.bounds
    )
    is_long = ends - starts >= min_words
    starts = np.concatenate([line_bounds[:-1], starts[is_long]])
    ends = np.concatenate([line_bounds[1:], ends[is_long]])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


class _LshBands:
    """LSH band keys for the paragraphs and sliding windows in a batch of texts."""

    def __init__(self, rules: PassageRules, texts: pa.Array):
        self.words = words = WordBatch(pc.ascii_lower(texts))
        self.starts, self.ends = _find_paragraph_spans(words, rules.min_words)
        self.shingles, shingle_counts = words.shingles(
            self.starts, self.ends, rules.ngram
        )
        self.shingle_offsets = sizes_to_offsets(shingle_counts)

        # Multiplying by an odd number permutes the 32-bit hashes.
        rng = np.random.default_rng(0)
        hashes = self.shingles.astype(np.uint32)
        multipliers = rng.integers(2**32, size=rules.banding, dtype=np.uint32) | 1
        signatures = [
            np.minimum.reduceat(hashes * factor, self.shingle_offsets[:-1])
            for factor in multipliers.flat
        ]
        band_coefficients = rng.integers(
            2**64, size=(*rules.banding, 1), dtype=np.uint64
        )
        band_signatures = np.reshape(signatures, (*rules.banding, len(shingle_counts)))
        self.paragraph_keys = (
            (band_signatures * band_coefficients).sum(axis=1).view(np.int64).T
        )

        half_window = (rules.min_words + 1) // 2
        span_starts = np.arange(max(len(words) - half_window + 1, 0))
        min_hashes = _sliding_minimum(
            words.span_hashes(span_starts, span_starts + half_window),
            rules.min_words - half_window + 1,
        )
        self.windows = np.flatnonzero(
            np.arange(len(words)) + rules.min_words <= words.bounds[1:][words.owners]
        )
        self.window_keys = min_hashes[self.windows]

        # Cap each stretch at `min_words` windows so that repeats within a single text still produce a collision.
        is_run_start = np.ones(len(self.windows), bool)
        is_run_start[1:] = (np.diff(self.window_keys) != 0) | (
            np.diff(self.origins(self.windows)) != 0
        )
        self.opens_stretch = (
            self.windows - np.maximum.accumulate(self.windows * is_run_start)
        ) % rules.min_words == 0

    def by_text(
        self, word_indices: np.ndarray, items: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group items into one list per text. Items must be sorted by their starting word index."""
        return make_list_array(
            np.diff(np.searchsorted(word_indices, self.words.bounds)), items
        )

    def origins(self, word_indices: np.ndarray) -> np.ndarray:
        return self.words.bounds[self.words.owners[word_indices]]

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group sorted word spans into one list per text, with `start` and `end` relative to that text."""
        text_starts = self.origins(starts)
        return self.by_text(
            starts,
            make_struct_array(
                start=starts - text_starts, end=ends - text_starts, **fields
            ),
        )


def _compute_band_keys(rules: PassageRules, texts: pa.Array) -> pa.Array:
    bands = _LshBands(rules, texts)
    is_stretch_start = bands.opens_stretch
    word_indices = np.concatenate(
        [np.repeat(bands.starts, rules.banding[0]), bands.windows[is_stretch_start]]
    )
    keys = np.concatenate(
        [bands.paragraph_keys.ravel(), bands.window_keys[is_stretch_start]]
    )
    order = np.argsort(word_indices)
    return bands.by_text(word_indices[order], keys[order])


def _extract_candidates(
    rules: PassageRules, texts: pa.Array, shared_keys: pa.Array
) -> pa.Array:
    """Extract the paragraphs and stretches whose keys collide.

    The `echoes` field holds spans that repeat an earlier, non-overlapping window in the same text.
    """
    bands = _LshBands(rules, texts)
    flat_shared_keys = shared_keys.flatten()

    def is_shared(keys: np.ndarray) -> np.ndarray:
        return (
            pc.is_in(keys.ravel(), flat_shared_keys)
            .to_numpy(zero_copy_only=False)
            .reshape(keys.shape)
        )

    candidate_indices = np.flatnonzero(is_shared(bands.paragraph_keys).any(axis=1))
    offsets = bands.shingle_offsets
    shingle_sets = [
        sorted_distinct(bands.shingles[offsets[i] : offsets[i + 1]])
        for i in candidate_indices
    ]
    paragraphs = bands.spans(
        bands.starts[candidate_indices],
        bands.ends[candidate_indices],
        set_id=np.fromiter(map(xxh3_64_intdigest, shingle_sets), np.uint64).view(
            np.int64
        ),
        items=pa.array(shingle_sets, pa.list_(pa.int64())),
        keys=make_list_array(
            np.full(len(candidate_indices), rules.banding[0]),
            bands.paragraph_keys[candidate_indices].ravel(),
        ),
    )

    words = bands.words
    has_collision = is_shared(bands.window_keys)
    window_starts = bands.windows[has_collision]
    stretch_offsets = np.flatnonzero(bands.opens_stretch[has_collision])
    hashes = words.span_hashes(window_starts, window_starts + rules.min_words)
    sizes = np.diff(stretch_offsets, append=len(window_starts))
    stretch_bounds = (
        window_starts[stretch_offsets],
        window_starts[stretch_offsets] + sizes + rules.min_words - 1,
    )
    stretches = bands.spans(
        *stretch_bounds,
        key=bands.window_keys[has_collision][stretch_offsets],
        stretch=words.span_hashes(*stretch_bounds),
        windows=make_list_array(sizes, hashes),
    )

    _, first_indices, inverse = np.unique(
        hashes + bands.origins(window_starts), return_index=True, return_inverse=True
    )
    repeat_starts = window_starts[
        window_starts >= window_starts[first_indices[inverse]] + rules.min_words
    ]
    intra_doc_repeats = bands.spans(
        *find_runs(
            spans_to_mask(repeat_starts, repeat_starts + rules.min_words, len(words)),
            words.bounds,
        )
    )
    return make_struct_array(
        paragraphs=paragraphs, stretches=stretches, echoes=intra_doc_repeats
    )


def _extend_matches(
    rules: PassageRules, texts: pa.Array, sources: pa.Array, seeds: pa.Array
) -> pa.Array:
    extend_seeds = partial(
        similar_runs,
        min_words=rules.min_words,
        ngram=rules.ngram,
        threshold=Fraction(str(rules.threshold)),
    )
    return pa.concat_arrays(
        [
            extend_seeds(texts[rows], sources[rows], seeds[rows])
            for rows in iter_slices(sources)
        ]
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """Remove byte spans from a text. Return the remaining text and the removed spans as code point offsets."""
    parts = []
    removed = []
    byte_offset = 0
    char_offset = 0
    prev_trailing = b""
    for start, end in [*spans, (len(text), len(text))]:
        segment = text[byte_offset:start]
        leading, content, trailing = (
            segment.partition(segment.strip()) if segment.strip() else (b"", b"", b"")
        )
        if content:
            parts += [
                (
                    max(
                        prev_trailing,
                        leading,
                        key=lambda whitespace: whitespace.count(b"\n"),
                    )
                    if parts
                    else b""
                ),
                content,
            ]
            prev_trailing = trailing
        char_start = char_offset + len(segment.decode())
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        removed.append({"start": char_start, "end": char_offset})
    return b"".join(parts).decode(), removed[:-1]


def _spans_to_word_mask(words: WordBatch, spans: pa.Array) -> np.ndarray:
    text_starts = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return spans_to_mask(
        *(text_starts + bound.to_numpy() for bound in spans.flatten().flatten()),
        len(words),
    )


def _apply_removals(
    rules: PassageRules, texts: pa.Array, cuts: pa.Array, matches: pa.Array
) -> pa.Array:
    words = WordBatch(texts)
    starts, ends = find_runs(_spans_to_word_mask(words, matches), words.bounds)
    is_long = ends - starts >= rules.min_words
    is_removed = _spans_to_word_mask(words, cuts) | spans_to_mask(
        starts[is_long], ends[is_long], len(words)
    )
    starts, ends = find_runs(is_removed, words.bounds)
    byte_spans = (
        np.stack([words.starts[starts], words.ends[ends - 1]])
        - words.text_offsets[words.owners[starts]]
    ).T
    spans_by_text = np.split(byte_spans, np.searchsorted(starts, words.bounds[1:-1]))
    results = [
        _remove_spans(text, text_spans.tolist()) if len(text_spans) else (None, [])
        for text, text_spans in zip(
            texts.cast(pa.large_binary()).to_pylist(), spans_by_text
        )
    ]
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return make_struct_array(
        text=pa.array([text for text, _ in results], pa.string()),
        n_removed_words=words.count_words(is_removed),
        removed=pa.array([removed for _, removed in results], pa.list_(span_type)),
    )


def _find_candidates(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find candidate duplicates by LSH key collision.

    The initial shuffles carry only band keys. Shingle sets are built afterwards, for the few spans that collide.
    """
    doc_band_keys = materialize_and_clean_shuffle(
        texts.select(
            "doc_id",
            sliced_udf(partial(_compute_band_keys, rules), "array<bigint>")(
                "text"
            ).alias("keys"),
        )
    )
    band_keys = doc_band_keys.select("doc_id", F.explode("keys").alias("key"))
    # Materializing both sides of the join lets adaptive query execution split skewed keys.
    shared_keys = materialize_and_clean_shuffle(
        band_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    collisions = band_keys.join(shared_keys.hint("shuffle_hash"), "key", "semi")
    shared_keys_by_doc = materialize_and_clean_shuffle(
        collisions.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    )
    candidates_col = sliced_udf(
        partial(_extract_candidates, rules), _CANDIDATES_SCHEMA
    )("text", "keys")
    candidates = materialize_and_clean_shuffle(
        expand_struct(texts.join(shared_keys_by_doc, "doc_id"), candidates_col).drop(
            "text", "keys"
        )
    )
    release(doc_band_keys, shared_keys, shared_keys_by_doc)
    return candidates


def _find_duplicate_paragraphs(candidates: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each duplicate paragraph with its `source`, the first paragraph in its connected component."""
    threshold = Fraction(str(rules.threshold))
    paragraphs = candidates.select(*DOC_KEY_COLUMNS, F.inline("paragraphs"))
    size = F.size("items").cast("bigint").alias("size")
    shingle_sets = materialize_and_clean_shuffle(
        paragraphs.select("set_id", size, "items", "keys").dropDuplicates(["set_id"])
    )
    max_match_size = F.expr(f"size * {threshold.denominator} DIV {threshold.numerator}")
    postings = shingle_sets.select(
        "set_id", "size", F.explode("keys").alias("key"), max_match_size.alias("reach")
    )
    similar_pairs = verify_candidate_pairs(
        shingle_sets,
        postings.withColumns({"scans": F.lit(True), "decisive": F.lit(True)}),
        threshold,
    )

    components = find_connected_components(
        similar_pairs.select("left_id", "right_id")
    ).toDF("set_id", "component")
    location = F.struct(*DOC_KEY_COLUMNS, "start", "end").alias("place")
    cluster = F.coalesce("component", "set_id").alias("cluster")
    occurrences = materialize_and_clean_shuffle(
        paragraphs.join(components, "set_id", "left").select(location, cluster)
    )
    first_occurrences = occurrences.groupBy("cluster").agg(
        F.min("place").alias("source"), F.count("*").alias("n_places")
    )
    sources = materialize_and_clean_shuffle(
        first_occurrences.filter("n_places > 1").drop("n_places")
    )
    # A block can be similar to one of its own lines, which does not count as a duplicate.
    is_after_source = (
        "doc_id <> source.doc_id OR version <> source.version OR start >= source.end"
    )
    duplicates = materialize_and_clean_shuffle(
        occurrences.join(sources, "cluster")
        .select("place.*", "source")
        .filter(is_after_source)
    )
    release(shingle_sets, similar_pairs, occurrences, sources)
    return duplicates


def _find_matching_line_runs(
    texts: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return duplicate paragraphs, plus the surrounding runs of lines that are similar to those around the source."""
    duplicates = _find_duplicate_paragraphs(candidates, rules)
    source_key_columns = ["source_id", "source_version"]
    seed = F.array(
        "start",
        "end",
        "source.start",
        "source.end",
        F.expr("int(version = source.version)"),
    )
    # Skip exact copies of a document, since all their lines are already matched.
    partial_copies = duplicates.filter(
        "version <> source.version OR doc_id = source.doc_id"
    )
    by_doc_pair = partial_copies.groupBy(
        *DOC_KEY_COLUMNS,
        *(
            F.col("source")[name].alias(alias)
            for name, alias in zip(DOC_KEY_COLUMNS, source_key_columns)
        ),
    )
    seeds = materialize_and_clean_shuffle(
        by_doc_pair.agg(F.collect_set(seed).alias("seeds"))
    )
    required_doc_keys = materialize_and_clean_shuffle(
        seeds.select(*DOC_KEY_COLUMNS)
        .union(seeds.select(*source_key_columns))
        .distinct()
    )
    required_texts = materialize_and_clean_shuffle(
        filter_by_doc_keys(texts, required_doc_keys, "semi").dropDuplicates(
            DOC_KEY_COLUMNS
        )
    )
    seeds_with_source = seeds.join(
        required_texts.toDF(*source_key_columns, "source_text"), source_key_columns
    )
    extended_spans = F.inline(
        sliced_udf(partial(_extend_matches, rules), _SPANS_SCHEMA)(
            "text", "source_text", "seeds"
        )
    )
    extended_matches = seeds_with_source.join(required_texts, DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, extended_spans
    )
    matches = materialize_and_clean_shuffle(
        duplicates.drop("source").union(extended_matches)
    )
    release(duplicates, seeds, required_doc_keys, required_texts)
    return matches


def _classify_candidate_spans(candidates: DataFrame) -> DataFrame:
    """Flag stretches that duplicate one in an earlier document (`is_copy`), and keep `windows` for possible partial matches."""
    stretches = candidates.select(*DOC_KEY_COLUMNS, F.inline("stretches"))
    first_occurrences = materialize_and_clean_shuffle(
        stretches.groupBy("key", "stretch").agg(F.min("doc_id").alias("first_id"))
    )
    # Identical windows have the same key, so a key's only distinct stretch cannot share a window with a different one.
    key_collisions = materialize_and_clean_shuffle(
        first_occurrences.groupBy("key").agg((F.count("*") > 1).alias("has_rivals"))
    )
    distinct_stretches = materialize_and_clean_shuffle(
        first_occurrences.join(key_collisions, "key").drop("key")
    )

    is_copy = F.col("doc_id") > F.col("first_id")
    columns = [
        *DOC_KEY_COLUMNS,
        "start",
        "end",
        is_copy.alias("is_copy"),
        F.when(~is_copy, F.col("windows")).alias("windows"),
    ]
    classified = materialize_and_clean_shuffle(
        stretches.join(distinct_stretches, "stretch")
        .filter(is_copy | F.col("has_rivals"))
        .select(*columns)
    )
    release(first_occurrences, key_collisions, distinct_stretches)
    return classified


def _find_duplicate_windows(candidates: DataFrame, rules: PassageRules) -> DataFrame:
    stretches = _classify_candidate_spans(candidates)
    windows = stretches.select(
        *DOC_KEY_COLUMNS, "start", F.posexplode("windows").alias("offset", "window")
    )
    doc_id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_windows = materialize_and_clean_shuffle(
        doc_id_ranges.filter("first_id < last_id").drop("last_id")
    )
    start = F.col("start") + F.col("offset")
    later_occurrences = windows.join(shared_windows, "window").filter(
        "doc_id > first_id"
    )
    duplicates = materialize_and_clean_shuffle(
        stretches.filter("is_copy")
        .select(*DOC_KEY_COLUMNS, "start", "end")
        .union(
            later_occurrences.select(*DOC_KEY_COLUMNS, start, start + rules.min_words)
        )
        .union(candidates.select(*DOC_KEY_COLUMNS, F.inline("echoes")))
    )
    release(stretches, shared_windows)
    return duplicates


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return every row with duplicate passages removed from `text`, adding `n_removed_words` and `removed`.

    The first occurrence is kept, ordered by document id and then by position. Matching is ASCII case-insensitive.
    `removed` lists the removed spans as half-open code point ranges in the original text. Of the whitespace on either
    side of a removed span, the side with more line breaks is kept. Modified texts are also stripped of leading and
    trailing whitespace.

    Texts with nothing to remove, including null, empty and short ones, are unchanged, and fully duplicated texts
    become empty. Texts are never truncated. Rows with a null id are excluded from matching and returned unchanged.
    Rows with the same id and text count as one document and get the same result. When different texts share an id,
    a paragraph they have in common is kept in the text with the lowest hash, and other shared passages are kept in
    all of them. Existing columns with the three output names are replaced and all others pass through. Empty input
    produces an empty result.
    """
    texts = select_keyed_texts(docs, id_column, text)
    candidates = _find_candidates(texts, rules)
    line_matches = _find_matching_line_runs(texts, candidates, rules)
    duplicate_windows = _find_duplicate_windows(candidates, rules)
    span = F.struct("start", "end")
    spans = line_matches.select(*DOC_KEY_COLUMNS, span.alias("match"))
    spans = spans.unionByName(
        duplicate_windows.select(*DOC_KEY_COLUMNS, span.alias("cut")),
        allowMissingColumns=True,
    )
    by_document = spans.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS)
    removals = materialize_and_clean_shuffle(
        by_document.agg(
            F.collect_set("cut").alias("cuts"), F.collect_set("match").alias("matches")
        )
    )
    release(candidates, line_matches, duplicate_windows)

    original = as_string_column(text).alias("original")
    rows = docs.select(
        *doc_key_exprs(id_column, text),
        original,
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    # Only serialize texts with cuts or matches to the Python UDF.
    affected_text = F.when(F.col("cuts").isNotNull(), F.col("original"))
    result_col = sliced_udf(partial(_apply_removals, rules), _RESULT_SCHEMA)(
        affected_text, "cuts", "matches"
    )
    row = F.col("row").withField("text", F.coalesce("text", "original"))
    row = row.withField("n_removed_words", F.col("n_removed_words")).withField(
        "removed", F.col("removed")
    )
    return (
        expand_struct(rows.join(removals, DOC_KEY_COLUMNS, "left"), result_col)
        .select(row.alias("row"))
        .select("row.*")
    )
