"""Film ratings adjusted for user bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.linear import solve_linear_system
from reelwright.plans.ratings import get_latest_ratings_with_user_stats, read_ratings
from reelwright.scratch import materialize, materialize_with_metrics

# Regularization strength: each bias shrinks towards zero as if it had this many extra average ratings.
SHRINKAGE = 10
OFFSET_TOLERANCE = 1e-7


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating, adjusted for user bias and small sample size.

    A rating is modelled as the global mean plus a user bias and a film bias, fitted by ridge
    regression. The user biases have a closed form given the film biases, so eliminating them leaves
    one equation per film.
    """
    ratings = get_latest_ratings_with_user_stats(
        read_ratings(spark, data_dir), n_films=F.count("*"), stars=F.sum("rating")
    )
    ratings, metrics = materialize_with_metrics(
        ratings.drop("rated_epoch"), mean=F.zeroifnull(F.avg("rating"))
    )
    weight = 1 / (F.col("n_films") + SHRINKAGE)
    user_residual_sum = F.col("stars") - F.col("n_films") * metrics["mean"]

    equations = ratings.groupBy(F.col("movie_id").alias("node")).agg(
        F.count("*").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        (SHRINKAGE + F.sum(1 - weight)).alias("diagonal"),
        F.sum(F.col("rating") - metrics["mean"] - weight * user_residual_sum).alias(
            "constant"
        ),
    )
    memberships = (
        ratings.filter(F.col("n_films") > 1)
        .select("user_id", "movie_id", weight)
        .toDF("group", "node", "weight")
    )
    return solve_linear_system(
        materialize(equations), memberships, OFFSET_TOLERANCE
    ).select(
        F.col("node").alias("movie_id"),
        "n_users",
        "mean_rating",
        (metrics["mean"] + F.col("solution")).alias("adjusted_rating"),
    )
