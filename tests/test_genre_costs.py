"""The number of scores aggregated per task must not grow with the number of films."""

from pyspark.sql import functions as F

from reelwright.models.overviews import _predict_genres


def test_partition_count_scales_with_films_and_genres_regardless_of_shuffle_config(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    films_df = spark.range(4000).selectExpr(
        "id AS movie_id",
        "concat('G', id % 20) AS known_genre",
        "array('the', concat('w', id % 20)) AS words",
    )
    predictions = (
        _predict_genres(films_df).withColumn("task", F.spark_partition_id()).collect()
    )
    assert sorted(row[:2] for row in predictions) == [
        (movie_id, f"G{movie_id % 20}") for movie_id in range(4000)
    ]
    assert len({row.task for row in predictions}) == 4
