import random
from collections import defaultdict
from itertools import accumulate, combinations, groupby, pairwise, product

import pytest

from reelwright.llm import links, passage_dedup
from reelwright.llm.corpus import select_keyed_texts
from reelwright.llm.passage_dedup import PassageRules, remove_repeated_passages
from reelwright.llm.queries import deduplicated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    apply_random_edits,
    collect_sorted,
    ascii_lower,
    find_connected_components,
    generate_text,
    shingles,
    read_table_rows,
    split_words,
)
from tests.support.compare import assert_same_rows


def find_similar_line_spans(paragraph, source, words_by_doc, line_offsets):
    """Yield each span of lines around a paragraph that is similar to the corresponding lines or words around its source."""
    (doc_id, start, end), (source_id, source_start, source_end) = paragraph, source

    def iter_aligned_boundaries(anchor, source_anchor, direction):
        doc_offsets, source_offsets = (
            sorted(
                (pos for pos in line_offsets[key] if (pos - origin) * direction >= 0),
                reverse=direction < 0,
            )
            for key, origin in ((doc_id, anchor), (source_id, source_anchor))
        )
        yield anchor, source_anchor
        for a, b in zip(pairwise(doc_offsets), pairwise(source_offsets)):
            if abs(a[0] - anchor) < 100:
                if shingles(words_by_doc[doc_id][min(a) : max(a)], 5) & shingles(
                    words_by_doc[source_id][min(b) : max(b)], 5
                ):
                    yield a[1], b[1]
        for inner, outer in pairwise(doc_offsets):
            if abs(inner - anchor) >= 100:
                break
            positions = range(
                outer - 5 * (direction > 0),
                -1 if direction > 0 else len(words_by_doc[doc_id]) - 4,
                -direction,
            )
            matches = [
                (rank, abs(source_pos - pos - source_anchor + anchor), source_pos - pos)
                for rank, pos in enumerate(positions[: max(abs(outer - inner) - 4, 1)])
                for source_pos in range(
                    max(pos + source_anchor - anchor - 100, 0),
                    pos + source_anchor - anchor + 101,
                )
                if words_by_doc[doc_id][pos : pos + 5]
                == words_by_doc[source_id][source_pos : source_pos + 5]
            ]
            if (
                matches
                and (
                    (
                        boundary := min(
                            max(outer + min(matches)[2], 0),
                            len(words_by_doc[source_id]),
                        )
                    )
                    - source_anchor
                )
                * direction
                > 0
            ):
                yield outer, boundary

    for (a, source_a), (b, source_b) in product(
        iter_aligned_boundaries(start, source_start, -1),
        iter_aligned_boundaries(end, source_end, 1),
    ):
        doc_shingles = shingles(words_by_doc[doc_id][a:b], 5)
        source_shingles = shingles(words_by_doc[source_id][source_a:source_b], 5)
        if (
            b - a >= 50
            and (source_id < doc_id or source_b <= a)
            and 5 * len(doc_shingles & source_shingles)
            >= 4 * len(doc_shingles | source_shingles)
        ):
            yield a, b


def expected_remaining_words(texts):
    """Return the words left in each text after brute-force deduplication.

    Compares all windows, and all pairs of paragraphs that share a shingle.
    """
    removed_positions = set()
    first_occurrences = {}
    paragraphs = {}
    inverted_index = defaultdict(list)
    words_by_doc = [split_words(ascii_lower(text)) for text in texts]
    line_offsets = []
    matched_positions = set()
    for doc_id, (text, words) in enumerate(zip(texts, words_by_doc)):
        for offset in range(len(words) - 49):
            first_doc_id, first_offset = first_occurrences.setdefault(
                hash(tuple(words[offset : offset + 50])), (doc_id, offset)
            )
            if first_doc_id < doc_id or first_offset + 50 <= offset:
                removed_positions.update(
                    (doc_id, pos) for pos in range(offset, offset + 50)
                )
        line_offsets.append(
            sorted(
                {
                    0,
                    *accumulate(
                        len(split_words(line)) for line in ascii_lower(text).split("\n")
                    ),
                }
            )
        )
        for is_short, group in groupby(
            pairwise(line_offsets[doc_id]), lambda line: line[1] - line[0] < 50
        ):
            spans = list(group)
            if is_short and spans[-1][1] - spans[0][0] >= 50:
                spans.append((spans[0][0], spans[-1][1]))
            paragraphs.update(
                {
                    (doc_id, start, end): shingles(words[start:end], 5)
                    for start, end in spans
                }
            )
    for paragraph, shingle_set in paragraphs.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(paragraph)
    candidate_pairs = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    overlaps = {(a, b): len(paragraphs[a] & paragraphs[b]) for a, b in candidate_pairs}
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * overlaps[a, b] >= 4 * len(paragraphs[a] | paragraphs[b])
    ]
    for (doc_id, start, end), source in find_connected_components(
        paragraphs, similar_pairs
    ).items():
        if source[0] < doc_id or source[2] <= start:
            for span in [
                (start, end),
                *find_similar_line_spans(
                    (doc_id, start, end), source, words_by_doc, line_offsets
                ),
            ]:
                matched_positions.update((doc_id, pos) for pos in range(*span))
    for doc_id, words in enumerate(words_by_doc):
        for is_matched, group in groupby(
            ((doc_id, pos) for pos in range(len(words))), matched_positions.__contains__
        ):
            if is_matched and len(run := list(group)) >= 50:
                removed_positions.update(run)
    return [
        [
            word
            for pos, word in enumerate(split_words(text))
            if (doc_id, pos) not in removed_positions
        ]
        for doc_id, text in enumerate(texts)
    ]


def assert_matches_brute_force(rows, texts):
    for row, text, expected in zip(
        rows, texts, expected_remaining_words(texts), strict=True
    ):
        assert split_words(row["text"]) == expected
        assert row["n_removed_words"] == len(split_words(text)) - len(expected)
        if not row["removed"]:
            assert row["text"] == text
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert split_words(text) == expected


def test_injected_duplicate_removal_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_SETS", 8)
    # Replacing every 48th word leaves no exact window match, but the paragraphs still share most shingles.
    near_duplicate = " ".join(
        "new" if pos % 48 == 47 else word
        for pos, word in enumerate(generate_text(1, 190).split())
    )
    embedded = [
        f"é😀 {generate_text(seed, seed)} {generate_text(0, seed)} {generate_text(-seed - 0.5, 70)}"
        for seed in range(47, 54)
    ]
    large_cluster = [
        f"{generate_text(seed + 100, 10)}\n{apply_random_edits(generate_text(2, 80), seed, seed % 4)}\nend"
        for seed in range(80)
    ]
    across_lines = [
        f"{generate_text(3, 30)}\n{generate_text(4, 30)}",
        f"start {generate_text(3, 30).upper()} {generate_text(4, 30)} end",
    ]
    long_text = f"{generate_text(5, 100_000)} {generate_text(0, 60)} {generate_text(6, 55)} and {generate_text(6, 55)}"
    texts = [
        generate_text(1, 190),
        near_duplicate,
        *EDGE_CASE_TEXTS,
        *embedded,
        *large_cluster,
        *across_lines,
        "a " * 99,
        "b " * 333,
        long_text,
    ]
    rows = collect_sorted(remove_repeated_passages(documents(spark, texts)))
    assert_matches_brute_force(rows, texts)
    assert [row["text"] for row in rows[:2]] == [generate_text(1, 190), ""]


def test_overlapping_and_periodic_passage_removal_matches_brute_force(spark):
    rng = random.Random(0)
    sources = [
        *(generate_text(seed, 300).split() for seed in range(12)),
        *(VOCABULARY[:period] * 300 for period in (1, 2, 7, 49)),
    ]

    def sample_passage():
        start = rng.randrange(200)
        return " ".join(rng.choice(sources)[start : start + rng.randint(20, 130)])

    texts = [
        " ".join(sample_passage() for _ in range(rng.randint(1, 4))) for _ in range(80)
    ]
    texts += rng.choices(texts, k=20)
    rng.shuffle(texts)
    assert_matches_brute_force(
        collect_sorted(remove_repeated_passages(documents(spark, texts))), texts
    )


def generate_multiline_text(seed, line_lengths, edit_positions=()):
    """Generate text with the given word count per line, replacing the words at `edit_positions`."""
    words = [
        "new" if pos in edit_positions else word
        for pos, word in enumerate(generate_text(seed, sum(line_lengths)).split())
    ]
    return "\n".join(
        " ".join(words[start:end])
        for start, end in pairwise([0, *accumulate(line_lengths)])
    )


def test_removes_near_duplicate_runs_of_short_lines_and_keeps_isolated_lines(spark):
    prefix = generate_text(10, 30)
    suffix = generate_text(11, 30)
    notice = generate_text(12, 20)
    uneven_lengths = [25, 48, 2, 21]
    short_lengths = [8] * 15
    equal_lengths = [40, 40]
    originals = [
        generate_multiline_text(1, uneven_lengths),
        generate_multiline_text(2, short_lengths),
        generate_multiline_text(3, equal_lengths),
        generate_text(4, 120),
        generate_multiline_text(5, [24, 25]),
    ]
    originals.append(generate_multiline_text(13, [10, 22, 93]))
    unchanged_texts = [
        generate_multiline_text(5, [24, 25]),
        generate_multiline_text(6, [49, 2]),
        *(f"{generate_text(seed, 40)}\n{notice}" for seed in (7, 8)),
    ]
    expected_by_duplicate = {
        generate_multiline_text(1, uneven_lengths, {12, 55}): "",
        f"{prefix}\n{generate_multiline_text(2, short_lengths, {35, 75})}\n{suffix}": f"{prefix}\n{suffix}",
        "\n".join(
            reversed(generate_multiline_text(3, equal_lengths, {0, 79}).split("\n"))
        ): "",
        generate_multiline_text(4, short_lengths, {35, 75}): "",
        f"{generate_multiline_text(13, [10, 22, 28], {12, 59})}\n{generate_text(14, 65)}": generate_text(
            14, 65
        ),
        f"{generate_multiline_text(9, short_lengths)}\n{generate_multiline_text(9, short_lengths, {35, 75})}": generate_multiline_text(
            9, short_lengths
        ),
    }
    texts = [*originals, *unchanged_texts, *expected_by_duplicate]
    rows = collect_sorted(remove_repeated_passages(documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        *originals,
        *unchanged_texts,
        *expected_by_duplicate.values(),
    ]
    assert_matches_brute_force(rows, texts)


def test_exact_duplicates_skip_per_window_comparison(spark):
    texts_df = select_keyed_texts(
        documents(spark, [generate_text(0, 1000)] * 50), "doc_id", "text"
    )
    spans = passage_dedup._classify_candidate_spans(
        passage_dedup._find_candidates(texts_df, PassageRules())
    ).collect()
    assert {(row.is_copy, row.windows) for row in spans} == {(True, None)}
    assert {row.doc_id for row in spans} == set(range(1, 50)) and len(
        spans
    ) < 50 * 1000 / 8


def test_handles_whitespace_duplicate_rows_and_null_ids(spark):
    passage, (a, b, c, d) = generate_text(0, 60), (
        generate_text(seed, 20) for seed in (1, 2, 3, 4)
    )
    cases = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"{a} {passage} {b}", f"{a} {b}"),
        (2, f"{a} {passage} {b}", f"{a} {b}"),
        (2, f" {a} {passage}\n\n{b}\t{passage} {c} ", f"{a}\n\n{b}\t{c}"),
        (3, f"{c}\n{passage} {d}", f"{c}\n{d}"),
        (4, f"{passage}\nthe end", "the end"),
        (None, passage, passage),
    ]
    docs = spark.createDataFrame(cases, "key bigint, body string, expected string")
    deduplicated_df = remove_repeated_passages(
        docs.selectExpr("*", "1 AS removed", "2 AS cuts"), id_column="key", text="body"
    )
    assert_same_rows(deduplicated_df.select("key", "body", "text"), cases)
    assert deduplicated_df.columns == [
        "key",
        "body",
        "expected",
        "removed",
        "cuts",
        "text",
        "n_removed_words",
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall_at_threshold(threshold):
    rules = PassageRules(threshold=threshold)
    n_bands, rows_per_band = rules.banding
    assert (
        1 - (1 - threshold**rows_per_band) ** n_bands >= rules.recall
        and n_bands * rows_per_band <= rules.max_hashes
    )


def test_job_matches_brute_force(spark, corpus):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(corpus, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert_matches_brute_force(
        collect_sorted(deduplicated_passages(spark, corpus)), texts
    )
