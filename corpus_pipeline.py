"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the input columns. Empty input produces empty output; see each operator for how it handles edge-case rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.corpus import materialize_and_clean_shuffle
from reelwright.llm.jaccard_join import drop_near_duplicates
from reelwright.llm.mixing import fit_domain_classifier, plan_mix, resample
from reelwright.llm.passage_dedup import remove_repeated_passages
from reelwright.llm.piece_codec import encode_with_round_trip_check
from reelwright.llm.pieces import PieceModel
from reelwright.llm.queries import read_corpus_table
from reelwright.llm.repetition import drop_repetitive
from reelwright.scratch import release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return drop_repetitive(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row per cluster: the lowest id. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update `n_chars` for modified documents, and drop those left empty as a result."""
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(packed_df).filter(
        "n_removed_words = 0 OR text <> ''"
    )
    n_chars = F.when(F.col("n_removed_words") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources to their target weights, without upsampling any document.

    Documents with a null `source` are excluded from classifier training, but are still classified and sampled.
    """
    return resample(
        docs,
        plan_mix(
            docs,
            fit_domain_classifier(docs, "source"),
            max_rate=1.0,
            known_domain="source",
        ),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips`, which is true if decoding restores the text."""
    return encode_with_round_trip_check(docs, PieceModel.load()).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs
