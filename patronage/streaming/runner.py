"""Shared streaming helpers for starting checkpointed queries and aggregating per-batch counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.functions.numbers import total
from patronage.sources.storage import list_committed_versions, read_appended


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"5 minutes"``; without one, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{output}/checkpoint").start()


def sum_batch_counts(
    spark: SparkSession, table_path: str, schema: str, *keys: str
) -> DataFrame:
    """Sum a table's micro-batch counts by key. ``schema`` is used if the table has no commits yet."""
    counts = (
        read_appended(spark, table_path)
        if list_committed_versions(spark, table_path)
        else spark.createDataFrame([], schema)
    )
    return counts.groupBy(*keys).agg(
        *[total(name).alias(name) for name in counts.columns if name not in keys]
    )
