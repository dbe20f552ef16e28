"""The number of rows sorted per task during sessionization must not grow with the input size."""

from pyspark.sql import functions as F

from reelwright.operators.sessions import merge_into_sessions


def test_partition_count_scales_with_input_regardless_of_shuffle_config(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    select_exprs = (
        "id DIV 4 AS user",
        "id AS first_epoch",
        "id AS last_epoch",
        "id AS film",
        "1 AS n_rows",
    )
    sessions_df = merge_into_sessions(
        spark.range(600_000).selectExpr(*select_exprs), "user", "film", gap=10
    )
    partition_sizes = [
        row["count"]
        for row in sessions_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 200_000
