"""Revenue estimation from film metadata."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.models.evaluation import cross_predict, report_score, root_mean_square
from reelwright.operators.filters import filter_not_null
from reelwright.plans.metadata import (
    deduplicate_films,
    read_metadata,
    cast_metadata_columns,
)
from reelwright.scratch import materialize

REG_PARAM = 0.01


def _features() -> Column:
    """Build log-transformed features with missing-value indicators, plus interaction terms for a missing budget."""
    inputs = [
        *map(F.col, ("popularity", "vote_count", "vote_average", "runtime")),
        F.year("release_date"),
    ]
    features = [
        feature
        for column in inputs
        for feature in (
            F.zeroifnull(F.log(column)),
            F.isnull(F.log(column)).cast("double"),
        )
    ]
    budget_missing = F.isnull(F.log("budget")).cast("double")
    return F.array(
        F.zeroifnull(F.log("budget")),
        budget_missing,
        *features,
        *(budget_missing * feature for feature in features)
    )


def _fit_and_predict(others: DataFrame, films: DataFrame) -> DataFrame:
    train_df = filter_not_null(others, "label")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return films.withColumn("prediction", F.lit(min_label).cast("double"))
    predictions = (
        LinearRegression(regParam=REG_PARAM, solver="normal")
        .fit(train_df)
        .transform(films)
    )
    # Clip to the training label range so that outlier inputs cannot produce extreme estimates.
    return predictions.withColumn(
        "prediction",
        F.greatest(F.lit(min_label), F.least(F.lit(max_label), "prediction")),
    )


def estimate_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate every film's revenue, for imputing missing values and flagging outliers.

    Uses ridge regression on log-transformed values, trained on the other folds.
    """
    films = cast_metadata_columns(deduplicate_films(read_metadata(spark, data_dir)))
    known_revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    films = materialize(
        films.select(
            "movie_id",
            known_revenue.alias("known_revenue"),
            _features().alias("features"),
        )
    )
    films = films.withColumns(
        {"label": F.log("known_revenue"), "features": array_to_vector("features")}
    )
    predictions = cross_predict(films, "movie_id", _fit_and_predict)

    rmse = root_mean_square(F.col("prediction") - F.col("label"))
    score = filter_not_null(predictions, "label").agg(
        F.count("*"), rmse, F.stddev_pop("label")
    )
    report_score("estimate_revenue", "log_rmse", score, out_dir)
    return predictions.select(
        "movie_id", "known_revenue", F.exp("prediction").alias("estimated_revenue")
    )
