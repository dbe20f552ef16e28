"""Test token counting, encoding and decoding against the SentencePiece library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reelwright.llm.piece_codec import (
    decode,
    encode,
    encode_with_round_trip_check,
    encode_sorted_words,
)
from reelwright.llm.pieces import DEFAULT_MODEL_FILE, Lattice, PieceModel
from reelwright.llm.queries import document_token_counts, encoded_documents
from reelwright.llm.token_counts import TrieCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_table_rows,
)

BPE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
LIBRARY = SentencePieceProcessor(model_proto=BPE)
COUNTER = TrieCounter(PieceModel(BPE))


def to_unigram_tokenizer(byte_fallback):
    """Build a serialized unigram model from the BPE vocabulary.

    Scores are random integers so that segmentations often tie and sums are exact.
    """
    proto = ModelProto.FromString(BPE)
    rng = random.Random(0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randint(1, 9)
    return proto.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram without bytes"])
def test_encode_decode_and_count_match_sentencepiece(spark, corpus, kind):
    serialized = (
        BPE if kind == "bpe" else to_unigram_tokenizer(byte_fallback=kind == "unigram")
    )
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    corpus_texts = [row["text"] for row in read_table_rows(corpus, "documents")[:100]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a▁b ▁",
        " " * 77 + "x",
        "ab" * 20_000,
        generate_text(0, 30_000),
        *corpus_texts,
    ]
    docs_df = documents(spark, texts)

    expected_ids = [None if text is None else reference.encode(text) for text in texts]
    rows = collect_sorted(decode(encode(docs_df, model), model))
    assert [row["token_ids"] for row in rows] == expected_ids
    assert [row["decoded"] for row in rows] == [
        None if ids is None else reference.decode(ids) or "" for ids in expected_ids
    ]
    for result_rows in (rows, collect_sorted(count_tokens(docs_df, model))):
        assert [row["n_tokens"] for row in result_rows] == [
            len(ids or []) for ids in expected_ids
        ]


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text("aeinrst .=\r\né"))
def test_tokenization_matches_sentencepiece_for_arbitrary_text(piece_model, text):
    words, indices, _ = piece_model.marked_words(pa.array([text]))
    ids = encode_sorted_words(piece_model, words.to_pylist()).take(indices).flatten()
    assert ids.to_pylist() == LIBRARY.encode(text)
    assert COUNTER.count(pa.array([text])).to_pylist() == [{"n_tokens": len(ids)}]


def test_shared_prefix_is_scored_once(piece_model, monkeypatch):
    words = ["▁inter", "▁intern", "▁internet", "▁into"]
    scored_chars = []
    extend = piece_model.lattice.extend
    monkeypatch.setattr(
        Lattice,
        "extend",
        lambda _, path, chars: scored_chars.append(chars) or extend(path, chars),
    )
    encode_sorted_words(piece_model, words)
    assert "".join(scored_chars) == "▁interneto"


def test_trie_has_one_node_per_distinct_prefix(piece_model, monkeypatch):
    words = ["inter", "intern", "internet", "into"]
    nodes = []
    next_level = TrieCounter._next_level
    monkeypatch.setattr(
        TrieCounter,
        "_next_level",
        lambda *args: nodes.extend(args[-1]) or next_level(*args),
    )
    counts = TrieCounter(piece_model).terminal_counts(
        pa.array([f"▁{word}" for word in words])
    )
    assert counts.tolist() == [len(LIBRARY.encode(word)) for word in words]
    assert "".join(map(chr, nodes)) == "▁inteornet"


def test_invalid_token_ids_decode_to_null(spark, piece_model):
    sequences = [
        [1, *LIBRARY.encode("hi"), 2],
        [3 + 0xFF],
        [],
        None,
        [-1],
        [5, None],
        [32_000],
        [2**40],
    ]
    df = spark.createDataFrame(
        enumerate(sequences), "doc_id bigint, token_ids array<bigint>"
    )
    assert [row["decoded"] for row in collect_sorted(decode(df, piece_model))] == [
        "hi",
        "�",
        "",
        *[None] * 5,
    ]


def test_round_trip_mismatch_is_flagged(spark, piece_model):
    rows = collect_sorted(
        encode_with_round_trip_check(
            documents(spark, [*EDGE_CASE_TEXTS, "a▁b"]), piece_model
        )
    )
    assert [row["round_trips"] for row in rows] == [True] * len(EDGE_CASE_TEXTS) + [
        False
    ]


def test_jobs_process_all_documents(spark, corpus):
    expected = {
        row["doc_id"]: LIBRARY.encode(row["text"] or "")
        for row in read_table_rows(corpus, "documents")
    }
    rows = collect_sorted(encoded_documents(spark, corpus))
    assert {row["doc_id"]: row["token_ids"] or [] for row in rows} == expected
    assert all(row["round_trips"] for row in rows)
    assert dict(document_token_counts(spark, corpus).collect()) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
