"""K-means clustering of films by rating distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.plans.ratings import (
    RATING_LEVEL_COLUMNS,
    count_ratings_by_level,
    read_ratings,
)
from reelwright.scratch import materialize_with_metrics, resolve_output_dir
from reelwright.sources.tables import FolderTable

MAX_ITERATIONS = 50
# K-means has converged once every centroid moves less than this.
CENTROID_TOLERANCE = 1e-3


def rating_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 6,
    min_ratings: int = 20,
) -> DataFrame:
    """Cluster films by rating distribution to distinguish well-liked, disliked and divisive films.

    `distance` is the Euclidean distance from a film's distribution to its cluster mean. Each cluster's
    size and mean distribution are written to the `rating_shapes` table.
    """
    films = count_ratings_by_level(read_ratings(spark, data_dir)).withColumn(
        "n_ratings", sum(map(F.col, RATING_LEVEL_COLUMNS))
    )
    distribution = F.transform(
        F.array(*RATING_LEVEL_COLUMNS), lambda count: count / F.col("n_ratings")
    )
    films, metrics = materialize_with_metrics(
        films.filter(F.col("n_ratings") >= min_ratings).select(
            "movie_id", "n_ratings", distribution.alias("shape")
        ),
        n_films=F.count("*"),
    )
    if metrics["n_films"]:
        features_df = films.withColumn("features", array_to_vector("shape"))
        kmeans = KMeans(
            k=k,
            maxIter=MAX_ITERATIONS,
            tol=CENTROID_TOLERANCE,
            seed=0,
            predictionCol="cluster_no",
        )
        films = kmeans.fit(features_df).transform(features_df)
    else:
        films = films.withColumn("cluster_no", F.lit(0))

    centroid = F.array(
        *(F.avg(F.get("shape", level)) for level in range(len(RATING_LEVEL_COLUMNS)))
    )
    cluster_table = FolderTable(
        spark, resolve_output_dir(spark, out_dir), "rating_shapes"
    )
    cluster_table.replace(
        films.groupBy("cluster_no").agg(
            F.count("*").alias("n_films"), centroid.alias("mean_shape")
        )
    )
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: the table has at most k rows.
    return films.join(F.broadcast(cluster_table.read()), "cluster_no").select(
        "movie_id", "n_ratings", "cluster_no", distance.alias("distance")
    )
