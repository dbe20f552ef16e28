"""End-to-end pipeline tests, and edge-case behaviour shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwright.llm.batches import iter_slices
from reelwright.llm.language_id import fit_language_model
from reelwright.llm.main_text import extract_main_text
from reelwright.llm.passage_attention import QualityModel, init_parameters
from reelwright.llm.piece_codec import decode, encode
from reelwright.llm.repetition import judge_repetition
from reelwright.llm.token_counts import count_tokens
from reelwright.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "kept",
    "size",
    "removed",
    "n_removed_words",
    "n_tokens",
    "rate",
    "key",
    "a.b",
)


def test_each_stage_produces_expected_output(spark):
    passage = generate_text("passage", 70)
    common_vocabulary = VOCABULARY[:2500]
    rare_vocabulary = VOCABULARY[2500:]
    texts = {
        doc_id: generate_text(
            doc_id, 200, rare_vocabulary if doc_id % 5 == 0 else common_vocabulary
        )
        for doc_id in range(100)
    }
    texts |= {
        100: None,
        101: "",
        102: "spam " * 99,
        103: texts[1],
        104: apply_random_edits(texts[2], 0, 2),
        None: generate_text(-0.5, 40),
    }
    texts |= {
        105: f"{generate_text(105, 90)} {passage}",
        106: f"{passage} {generate_text(106, 90)}",
        107: passage,
    }
    sources = {doc_id: "rare" if doc_id % 5 == 0 else "common" for doc_id in range(100)}
    rows = [
        (doc_id, text, None, sources.get(doc_id), text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    filtered, doc_deduped, passage_deduped, mixed, encoded = (
        {row.doc_id: row for row in output} for output in stage_outputs
    )

    assert texts.keys() - filtered.keys() == {100, 101, 102}
    assert filtered.keys() - doc_deduped.keys() == {103, 104} and len(
        stage_outputs[1]
    ) == len(doc_deduped)
    assert {
        doc_id
        for doc_id, row in doc_deduped.items()
        if passage_deduped.get(doc_id) != row
    } == {106, 107}
    assert (passage_deduped[106].text, passage_deduped[106].n_chars) == (
        generate_text(106, 90),
        len(generate_text(106, 90)),
    ) and 107 not in passage_deduped
    assert 0.23 < np.mean(
        [row.source == "rare" for row in mixed.values()]
    ) < 0.35 and len(stage_outputs[3]) == len(mixed)
    assert encoded.keys() == mixed.keys() and all(
        row.round_trips and row.rate == "mine" for row in encoded.values()
    )


def test_pipeline_runs_end_to_end_on_corpus(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).select("doc_id", "round_trips").collect()
    assert 0.4 < len(rows) / len(read_table_rows(corpus, "documents")) < 0.9
    assert len(set(rows)) == len(rows) and all(row.round_trips for row in rows)


def test_empty_input_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "new_column", ["kept", "n_tokens", "decoded", "text", "lang_pred", "score"]
)
def test_row_operators_handle_column_conflicts_duplicate_rows_and_empty_input(
    spark, piece_model, new_column
):
    operator = {
        "kept": judge_repetition,
        "n_tokens": lambda docs: count_tokens(docs, piece_model),
        "decoded": lambda docs: decode(encode(docs, piece_model), piece_model),
        "text": lambda docs: extract_main_text(docs, html="text"),
        "lang_pred": lambda docs: fit_language_model(docs, language="a.b").identify(
            docs
        ),
        "score": QualityModel(init_parameters(np.random.default_rng(0))).score,
    }[new_column]
    extra_columns = {
        new_column.upper(): F.col("text"),
        "a.b": F.lit(1),
        "doc_id": F.lit(None).cast("bigint"),
    }
    docs = documents(spark, EDGE_CASE_TEXTS * 2).withColumns(extra_columns)
    result_df = operator(docs)
    rows = result_df.collect()
    assert [name for name in result_df.columns if name.lower() == new_column] == [
        new_column
    ]
    assert rows[: len(EDGE_CASE_TEXTS)] == rows[len(EDGE_CASE_TEXTS) :] and {
        row["a.b"] for row in rows
    } == {1}
    assert operator(docs.limit(0)).collect() == []
    assert len(operator(docs.filter("text IS NULL")).collect()) == 2


def test_slices_respect_size_limit_without_splitting_texts():
    texts = pa.array(["aaa", None, "bb", "c" * 9, "", "d"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 5)] == [
        ["aaa", None, "bb"],
        ["c" * 9],
        ["", "d"],
    ]
