"""Genre classification and topic modelling on film overviews."""

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.literals import extract_first_single_quoted_name
from reelwright.functions.text import fold_to_ascii
from reelwright.models.evaluation import FOLDS, fold_of, report_score
from reelwright.operators.aggregates import dedup_keep_first
from reelwright.operators.filters import filter_not_null
from reelwright.operators.topics import fit_topics
from reelwright.plans.metadata import deduplicate_films, read_metadata
from reelwright.scratch import materialize, materialize_with_metrics
from reelwright.session import compute_task_count_for_rows

# The topic model hashes words into this many buckets, which bounds its size regardless of data volume.
NUM_HASH_FEATURES = 2**17
# Maximum document frequency: more common words are not specific to any topic.
MAX_TOPIC_WORD_SHARE = 0.1
TOPIC_ITERATIONS = 15
WORDS_PER_TOPIC = 8


def _tokenize_overviews(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the films that have an overview, with `words` and `known_genre` columns, and their row count."""
    films = deduplicate_films(read_metadata(spark, data_dir)).filter(
        F.trim("overview") != ""
    )
    words = F.regexp_extract_all(
        fold_to_ascii(F.col("overview")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    films = films.select(
        "movie_id",
        extract_first_single_quoted_name(F.col("genres")).alias("known_genre"),
        words.alias("words"),
    )
    films, metrics = materialize_with_metrics(films, n_films=F.count("*"))
    return films, metrics["n_films"]


def _predict_genres(films: DataFrame) -> DataFrame:
    """Predict the genre whose complement (all other genres) gives each film's words the lowest likelihood."""
    spark = films.sparkSession
    n_films, n_words, n_genres = films.agg(
        F.count("*"),
        F.zeroifnull(F.sum(F.size("words"))),
        F.count_distinct("known_genre"),
    ).first()
    by_film = films.repartition(
        compute_task_count_for_rows(spark, n_films + n_words), "movie_id"
    )
    # Append an empty sentinel word so that each film joins to every genre, even one it shares no words with.
    words = F.explode(F.array_append("words", "")).alias("word")
    term_counts = by_film.select(
        "movie_id",
        fold_of("movie_id").alias("fold"),
        F.col("known_genre").alias("genre"),
        words,
    )
    term_counts = materialize(
        term_counts.groupBy(*term_counts.columns).agg(
            F.count_if(F.col("word") != "").alias("n")
        )
    )
    other_folds = F.explode(F.array_remove(F.lit(list(range(FOLDS))), F.col("fold")))
    train_df = filter_not_null(term_counts, "genre").withColumn("fold", other_folds)
    counts = materialize(
        train_df.groupBy("fold", "word", "genre").agg(F.sum("n").alias("in_genre"))
    )

    total_count = F.sum("in_genre").alias("in_all")
    complement_count = F.col("in_all") - F.col("in_genre")
    gain = (F.log1p("in_all") - F.log1p(complement_count)).alias("gain")
    by_word = counts.groupBy("fold", "word").agg(total_count)
    genre_gains = F.collect_list(F.struct("genre", gain)).alias("gains")
    gains = materialize(
        counts.join(by_word, ["fold", "word"]).groupBy("fold", "word").agg(genre_gains)
    )
    by_fold = by_word.groupBy("fold").agg(F.sum(F.col("in_all") + 1).alias("in_all"))
    by_genre = (
        counts.groupBy("fold", "genre")
        .agg(F.sum("in_genre").alias("in_genre"))
        .join(by_fold, "fold")
    )

    # Repartition by film before summing gains; otherwise every task's partial aggregate would hold almost every film.
    genre_scores = (
        term_counts.drop("genre")
        .join(gains, ["fold", "word"])
        .repartition(compute_task_count_for_rows(spark, n_films * n_genres), "movie_id")
        .select("movie_id", "fold", "n", F.inline("gains"))
        .groupBy("movie_id", "fold", "genre")
        .agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))
        .join(materialize(by_genre), ["fold", "genre"])
        .join(films.select("movie_id", F.size("words").alias("n_words")), "movie_id")
    )
    order_by = [
        F.desc(F.col("gain") + F.col("n_words") * F.log(complement_count)),
        F.desc("in_genre"),
        "genre",
    ]
    return dedup_keep_first(genre_scores, ["movie_id"], order_by).select(
        "movie_id", F.col("genre").alias("predicted_genre")
    )


def predict_main_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each film's main genre from its overview, including films with no genre in the metadata.

    Uses complement naive Bayes, which handles class imbalance well, trained on the other folds. The
    model is a table of counts by word and genre, so vocabulary size and genre count are unbounded.
    """
    films, _ = _tokenize_overviews(spark, data_dir)
    predictions = materialize(
        films.drop("words").join(_predict_genres(films), "movie_id", "left")
    )

    genre_counts = (
        filter_not_null(predictions, "known_genre")
        .groupBy("known_genre")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("known_genre") == F.col("predicted_genre")).alias(
                "n_right"
            ),
        )
    )
    accuracies = (
        F.try_divide(n_correct, F.sum("n"))
        for n_correct in (F.sum("n_right"), F.max("n"))
    )
    report_score(
        "predict_main_genre",
        "accuracy",
        genre_counts.agg(F.zeroifnull(F.sum("n")), *accuracies),
        out_dir,
    )
    return predictions


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(NUM_HASH_FEATURES)).cast("string")


def _get_top_word_per_bucket(films: DataFrame, buckets: list[str]) -> dict[str, str]:
    """Return the most frequent word in each of a small list of hash buckets."""
    words = films.select(F.explode("words").alias("word")).withColumn(
        "slot", _slot(F.col("word"))
    )
    word_counts = (
        words.filter(F.col("slot").isin(buckets)).groupBy("slot", "word").count()
    )
    return dict(
        dedup_keep_first(word_counts, ["slot"], [F.desc("count"), "word"])
        .drop("count")
        .collect()
    )


def overview_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 15
) -> DataFrame:
    """Fit a topic model to the overviews and return each film's topic distribution.

    `topic_mix` sums to 1, and `main_topic` is the zero-based index of its largest weight. Both are null
    for an overview with no in-vocabulary words.
    """
    films, n_films = _tokenize_overviews(spark, data_dir)
    hashed = films.select("movie_id", F.transform("words", _slot).alias("slots"))
    doc_freq = (
        hashed.select(F.explode(F.array_distinct("slots")).alias("slot"))
        .groupBy("slot")
        .count()
    )
    doc_freq = dict(
        sorted(
            doc_freq.filter(
                F.col("count") <= max(2, MAX_TOPIC_WORD_SHARE * n_films)
            ).collect()
        )
    ) or {"": 1}
    buckets = list(doc_freq)
    idf = np.log1p(n_films / np.array(list(doc_freq.values())))
    documents = CountVectorizerModel.from_vocabulary(
        buckets, "slots", "features"
    ).transform(hashed)
    counts = F.unwrap_udt("features")
    documents = materialize(
        documents.select(
            "movie_id", *(counts[name].alias(name) for name in ("indices", "values"))
        )
    )

    model = fit_topics(documents, idf, n_topics, TOPIC_ITERATIONS if n_films else 0)
    top_buckets = [
        [buckets[index] for index in topic]
        for topic in model.top_words(WORDS_PER_TOPIC)
    ]
    word_by_bucket = _get_top_word_per_bucket(
        films, [bucket for topic in top_buckets for bucket in topic]
    )
    topic_words = F.lit(
        [[word_by_bucket.get(bucket, "") for bucket in topic] for topic in top_buckets]
    )
    main_topic = (F.array_position("topic_mix", F.array_max("topic_mix")) - 1).cast(
        "int"
    )
    return model.with_mixes(documents, "topic_mix").withColumns(
        {"main_topic": main_topic, "main_topic_words": F.get(topic_words, main_topic)}
    )
