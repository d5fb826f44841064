"""Streaming ingestion of CSV export lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.numbers import total
from patronage.session import run_concurrently
from patronage.sources.exports import (
    parse_accepted_rows,
    is_skipped,
    get_rejected_lines,
)
from patronage.sources.storage import append_once
from patronage.streaming.runner import start, sum_batch_counts

_COUNTS_SCHEMA = (
    "file_name string, n_skipped long, n_accepted long, n_rejected long, sales long"
)


def load_lines(lines: DataFrame, batch_id: int, output: str) -> None:
    """Append a batch's parsed rows to ``purchases``, invalid lines to ``quarantine`` and metrics to ``load_counts``.

    Each append is idempotent, so replaying a batch after a restart performs only the missing writes.
    """
    tables = {
        "purchases": parse_accepted_rows(lines),
        "quarantine": get_rejected_lines(lines),
    }
    writes = {
        name: partial(append_once, df, f"{output}/{name}", batch_id)
        for name, df in tables.items()
    }
    stored_dfs = run_concurrently(lines.sparkSession, writes)

    metric_dfs = [
        lines.filter(is_skipped()).selectExpr("file_name", "1 AS n_skipped"),
        stored_dfs["purchases"].selectExpr(
            "file_name", "1 AS n_accepted", "total_amount AS sales"
        ),
        stored_dfs["quarantine"].selectExpr("file_name", "1 AS n_rejected"),
    ]
    by_file = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).groupBy("file_name")
    counts = by_file.agg(
        *[
            total(name).alias(name)
            for name in ("n_skipped", "n_accepted", "n_rejected", "sales")
        ]
    )
    append_once(counts, f"{output}/load_counts", batch_id)


def start_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Load a stream of export lines into the tables under ``output``."""
    return start(
        lines.writeStream.foreachBatch(partial(load_lines, output=output)),
        output,
        every,
    )


def read_load_report(spark: SparkSession, output: str) -> DataFrame:
    """Return cumulative skipped, accepted and rejected line counts, plus accepted sales, for each file."""
    return sum_batch_counts(spark, f"{output}/load_counts", _COUNTS_SCHEMA, "file_name")
