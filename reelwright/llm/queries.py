"""One `(spark, data_dir)` job per operator, reading the `documents`, `labels`, `pages` and `embeddings` tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.impact_search import build_index
from reelwright.llm.jaccard_join import find_jaccard_components
from reelwright.llm.language_id import fit_language_model
from reelwright.llm.main_text import extract_main_text
from reelwright.llm.mixing import fit_domain_classifier, plan_mix
from reelwright.llm.passage_attention import fit_quality_model
from reelwright.llm.passage_dedup import remove_repeated_passages
from reelwright.llm.piece_codec import encode_with_round_trip_check
from reelwright.llm.pieces import PieceModel
from reelwright.llm.repetition import judge_repetition
from reelwright.llm.token_counts import count_tokens


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(job: str) -> str:
    """Return the DuckDB SQL for a job's expected output. Each table must be registered as a view of the same name."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    """Flag the third of the documents that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the `k` nearest neighbors by inner product for every `query_every`-th vector, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return build_index(embeddings).search(queries, k).withColumnRenamed("id", "vec_id")


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )
    return token_counts.select("doc_id", "n_tokens")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filter."""
    metrics = judge_repetition(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return metrics.select("doc_id", *base_columns, "kept", "n_covered_words")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component of near-duplicates."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def mixing_rates(
    spark: SparkSession, data_dir: str, domain: str = "source"
) -> DataFrame:
    """Fit per-document sampling rates that upweight small domains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, fit_domain_classifier(docs, domain), known_domain=domain)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, training on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~_is_held_out())).identify(docs)
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score", "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, training on the labels of two thirds of the documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit_quality_model(docs, labels.filter(~_is_held_out())).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out(),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate paragraphs and passages across documents, keeping the first occurrence."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed")


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document and check whether its token ids decode to exactly the original text."""
    encoded = encode_with_round_trip_check(
        read_corpus_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")
