"""Deduplicate the purchase feed and track data quality metrics per delivery.

A message can be redelivered at any time, so no watermark could bound the state of a streaming ``dropDuplicates``. The
messages table serves as the state instead, and each micro-batch scans only the range that could contain its ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.numbers import percent
from patronage.sources.storage import (
    append_once,
    list_committed_versions,
    read_appended,
)
from patronage.streaming.runner import start, sum_batch_counts

_COUNTS_SCHEMA = "batch_no int, n_messages long, n_keyless long, n_age_mismatch long, n_missing_returns long"


def _unseen(messages: DataFrame, table_path: str) -> DataFrame:
    spark = messages.sparkSession
    if not list_committed_versions(spark, table_path):
        return messages
    existing = read_appended(spark, table_path)
    # Duplicates share the original's feed_id and batch_no. Both range filters are pushed down to skip row groups.
    bounds = messages.agg(
        *[
            F.array(F.min(name), F.max(name)).alias(name)
            for name in ("batch_no", "feed_id")
        ]
    )
    for name, (lower, upper) in bounds.first().asDict().items():
        existing = existing.filter(F.col(name).between(lower, upper))
    return messages.join(existing, "feed_id", "left_anti")


def store_messages(batch_df: DataFrame, batch_id: int, output: str) -> None:
    """Append a micro-batch's new messages to ``<output>/messages`` and their counts to ``quality_counts``."""
    table_path = f"{output}/messages"
    new_messages = append_once(
        _unseen(batch_df.distinct(), table_path), table_path, batch_id
    )
    counts = new_messages.groupBy("batch_no").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("count_if(customer_id IS NULL OR purchase_ts IS NULL) AS n_keyless"),
        F.expr("count_if(age != customer_age) AS n_age_mismatch"),
        F.expr("count_if(returned IS NULL) AS n_missing_returns"),
    )
    append_once(counts, f"{output}/quality_counts", batch_id)


def start_feed(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes deduplicated messages and their quality counts under ``output``."""
    return start(
        feed.writeStream.foreachBatch(partial(store_messages, output=output)),
        output,
        every,
    )


def read_delivery_quality(spark: SparkSession, output: str) -> DataFrame:
    """Return per-delivery counts of messages with a null key, mismatched ages or a missing return flag."""
    counts = sum_batch_counts(
        spark, f"{output}/quality_counts", _COUNTS_SCHEMA, "batch_no"
    )
    return counts.withColumn(
        "missing_returns_pct", percent(F.col("n_missing_returns"), F.col("n_messages"))
    )
