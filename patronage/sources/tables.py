"""Batch and streaming readers for input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.schemas import TABLES, require_columns
from patronage.sources.storage import list_committed_versions, read_published


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet file or directory, or the latest version of a table published by another job."""
    return (
        read_published(spark, path)
        if list_committed_versions(spark, path)
        else spark.read.parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate that it has its declared columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLES[name].names, name
    )


def read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test customer tables from ``data_dir``."""
    return read_table(spark, data_dir, "train_customers"), read_table(
        spark, data_dir, "test_customers"
    )


def create_values_df(
    spark: SparkSession, col_name: str, values: Sequence[str | int]
) -> DataFrame:
    """Create a single-column DataFrame from a short list, for results that need a row per value even without data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )


def stream_path(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet`` with its declared schema."""
    # The streaming file source rejects a single-file path but accepts a glob that matches a file or a directory.
    return stream_path(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])
