"""Streaming aggregation of monthly sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.times import month_label
from patronage.operators.joins import with_table_stats
from patronage.operators.trends import build_sales_facts, sum_measures_by
from patronage.sources.storage import list_committed_versions, publish, read_published
from patronage.streaming.runner import start

_TOTALS_SCHEMA = "month date, n_purchases long, sales long"


def start_monthly_sales(
    purchases: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish all monthly totals to ``<output>/months`` after every micro-batch.

    There is no watermark: the state is one row per month, so arbitrarily late purchases are still counted. Spark keeps
    one state store per shuffle partition and fixes their number on the first run, so start with few partitions.
    """
    monthly_totals = sum_measures_by(build_sales_facts(purchases), "month").select(
        "month", "n_purchases", "sales"
    )

    def publish_totals(totals: DataFrame, _batch_id: int) -> None:
        publish(totals, f"{output}/months")

    return start(
        monthly_totals.writeStream.outputMode("complete").foreachBatch(publish_totals),
        output,
        every,
    )


def read_monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the current monthly totals, flagging every month except the latest as ``complete``."""
    table_path = f"{output}/months"
    totals = (
        read_published(spark, table_path)
        if list_committed_versions(spark, table_path)
        else spark.createDataFrame([], _TOTALS_SCHEMA)
    )
    months = with_table_stats(totals, latest=F.max("month"))
    months = months.selectExpr(
        "month", "n_purchases", "sales", "month < latest AS complete"
    )
    return months.withColumn("month", month_label("month"))
