"""Shared helpers for cross-document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.batches import as_string_column
from reelwright.operators.columns import named
from reelwright.scratch import materialize, shuffles_freed

# `version` is a hash of the text. It distinguishes rows that share an id but have different text.
DOC_KEY_COLUMNS = ["doc_id", "version"]

# Broadcast up to this many document keys (16 bytes each); larger key sets use a shuffle join.
MAX_BROADCAST_DOC_KEYS = 1_000_000

_HASH_BUCKETS = 2**53


def doc_key_exprs(id_column: str, text_column: str) -> list[Column]:
    return [
        named(id_column).cast("bigint").alias("doc_id"),
        F.xxhash64(as_string_column(text_column)).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `DOC_KEY_COLUMNS` and `text` for rows with a non-null id. Ids must be integers."""
    return docs.select(
        *doc_key_exprs(id_column, text_column),
        as_string_column(text_column).alias("text"),
    ).filter("doc_id IS NOT NULL")


def filter_by_doc_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join to materialized `DOC_KEY_COLUMNS`, broadcasting small key sets to avoid shuffling wide rows."""
    can_broadcast = keys_df.count() <= MAX_BROADCAST_DOC_KEYS
    return df.join(
        F.broadcast(keys_df) if can_broadcast else keys_df, DOC_KEY_COLUMNS, how
    )


def materialize_and_clean_shuffle(
    df: DataFrame, row_group_size: int | None = None
) -> DataFrame:
    """Materialize `df` and have Spark delete its upstream shuffle files, which can be many times larger than the result."""
    with shuffles_freed(df.sparkSession):
        return materialize(df, row_group_size)


def hash_uniform(key: Column, salt: str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) that depends only on `key` and `salt`."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_training_rows(
    df: DataFrame, id_column: str, max_ids: int, class_size: Column | None = None
) -> DataFrame:
    """Sample the rows of at most `max_ids` ids. The sample is independent of partitioning and requires no shuffle.

    If `class_size` gives the size of each row's class, the sample is roughly class-balanced, with small classes kept in full.
    """
    n_rows = df.count()
    if n_rows <= max_ids:
        return df
    # The key approximates a row's rank in a random ordering of its class. Only low keys can be sampled, so sort only those.
    sample_key = hash_uniform(named(id_column), "training") * (
        n_rows if class_size is None else class_size
    )
    candidates_df = df.select(sample_key.alias("lot")).filter(
        F.col("lot") < 2 * max_ids + 100
    )
    return df.filter(
        sample_key
        <= candidates_df.orderBy("lot").limit(max_ids).agg(F.max("lot")).first()[0]
    )
