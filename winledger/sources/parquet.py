"""Readers for Parquet sources, stored as one file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from winledger.sources.schemas import SCHEMAS

# By default a file stream ignores files over a week older than the newest one, such as restored files.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read `<data_dir>/<source>.parquet` with the source's declared schema."""
    return spark.read.schema(SCHEMAS[source]).parquet(f"{data_dir}/{source}.parquet")


def stream_source(
    spark: SparkSession, source_dir: str, source: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a feed's Parquet files from `source_dir` and its subdirectories, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return (
        spark.readStream.schema(SCHEMAS[source])
        .options(**options, **MAX_FILE_AGE_OPTIONS)
        .parquet(source_dir)
    )
