"""Schemas and readers for the six raw tables of a film data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelwright.filesystem import FileSystem
from reelwright.operators.skew import estimate_size_bytes

# The string columns of the metadata export, in CSV column order.
METADATA_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

METADATA_TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in METADATA_COLUMNS]
)
METADATA_SCHEMA = StructType(
    [StructField("row_pos", LongType()), *METADATA_TEXT_SCHEMA]
)
INFOBOX_SCHEMA = StructType(
    [StructField("rec_pos", LongType()), StructField("rec_json", StringType())]
)
RATING_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_epoch", LongType()),
    ]
)
DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)
RATING_COLUMNS = tuple(RATING_SCHEMA.names)
# The corresponding column names in the header of a rating file.
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")

SCHEMAS = {
    "infoboxes": INFOBOX_SCHEMA,
    "film_metadata": METADATA_SCHEMA,
    "ratings": RATING_SCHEMA,
    "infobox_files": DELIVERY_SCHEMA,
    "metadata_files": DELIVERY_SCHEMA,
    "rating_files": DELIVERY_SCHEMA,
}

# Maximum input bytes per micro-batch for each core of the cluster.
BATCH_BYTES_PER_CORE = 256 * 2**20
# Bytes of stored text that justify a separate task. A scan can only split at row group boundaries.
FILE_BYTES_PER_TASK = 128 * 2**10
FIELD_BYTES_PER_TASK = 2 * 2**20
ROW_GROUP_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _repartition_if_small(
    df: DataFrame, source_df: DataFrame, bytes_per_task: int
) -> DataFrame:
    """Repartition `df` across the cores if `source_df` is too small for its scan to use them all."""
    n_cores = source_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(source_df)
    n_tasks = min(n_cores, size_bytes // bytes_per_task)
    return (
        df.repartition(n_tasks, df.columns[0])
        if n_tasks > 1 and size_bytes < n_cores * ROW_GROUP_BYTES
        else df
    )


def read_for_parsing(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_task: int = FILE_BYTES_PER_TASK,
) -> DataFrame:
    """Read a raw text table, repartitioning it if needed to parallelize parsing."""
    df = read_table(spark, data_dir, name)
    return _repartition_if_small(df, df, bytes_per_task)


def table_glob(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path as a glob, which a streaming source accepts for both directories and single files."""
    path = f"{data_dir}/{{{name}.parquet}}"
    # Spark does not raise an error when a glob matches nothing.
    if not FileSystem(spark, data_dir).names(path):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return path


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    # By default, Spark skips a late file whose modification time is over a week older than the newest file's.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream that includes both existing and newly added files."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = file_stream_reader(spark, SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(table_glob(spark, data_dir, name))


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _repartition_if_small(
        stream_table(spark, data_dir, name),
        read_table(spark, data_dir, name),
        FILE_BYTES_PER_TASK,
    )
