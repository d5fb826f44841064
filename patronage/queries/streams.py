"""Queries that run a streaming job until all available data in its source table has been processed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.queries.customers import CUSTOMER_ROLLUP_SQL
from patronage.queries.loading import CHECKED_LINES_SQL
from patronage.queries.models import NAIVE_BAYES_PREDICT_SQL
from patronage.sources.scratch import new_run_dir
from patronage.sources.tables import read_table, stream_table
from patronage.streaming import customers, exports, feed, sales, scoring


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines as a stream and return the per-file load report."""
    output_dir = new_run_dir(spark, "export-stream")
    exports.start_ingest(
        stream_table(spark, data_dir, "export_lines"), output_dir
    ).awaitTermination()
    return exports.read_load_report(spark, output_dir)


STREAM_EXPORT_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (skipped) AS n_skipped, count(*) FILTER (accepted) AS n_accepted,
       count(reason) AS n_rejected, coalesce(sum(try_cast(fields[6] AS BIGINT)) FILTER (accepted), 0)::BIGINT AS sales
FROM {CHECKED_LINES_SQL} GROUP BY file_name"""


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the purchase stream by month and return the stored totals."""
    output_dir = new_run_dir(spark, "sales-stream")
    sales.start_monthly_sales(
        stream_table(spark, data_dir, "purchases"), output_dir
    ).awaitTermination()
    return sales.read_monthly_totals(spark, output_dir)


STREAM_MONTHLY_SALES_SQL = """
SELECT *, month < max(month) OVER () AS complete
FROM (SELECT strftime(purchase_ts, '%Y-%m') AS month, count(*) AS n_purchases,
             coalesce(sum(total_amount), 0)::BIGINT AS sales
      FROM purchases WHERE purchase_ts IS NOT NULL GROUP BY 1)"""


def stream_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the purchase stream by customer and return the stored customer records."""
    output_dir = new_run_dir(spark, "customer-stream")
    customers.start_customer_rollup(
        stream_table(spark, data_dir, "purchases"), output_dir
    ).awaitTermination()
    return customers.read_current_customers(spark, output_dir)


STREAM_CUSTOMER_ROLLUP_SQL = CUSTOMER_ROLLUP_SQL


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the feed messages, then return data quality metrics per delivery batch."""
    output_dir = new_run_dir(spark, "feed-stream")
    feed.start_feed(
        stream_table(spark, data_dir, "purchase_feed"), output_dir
    ).awaitTermination()
    return feed.read_delivery_quality(spark, output_dir)


STREAM_FEED_QUALITY_SQL = """
SELECT batch_no, count(*) AS n_messages, count(*) FILTER (customer_id IS NULL OR purchase_ts IS NULL) AS n_keyless,
       count(*) FILTER (age != customer_age) AS n_age_mismatch, count(*) - count(returned) AS n_missing_returns,
       100 * n_missing_returns / n_messages AS missing_returns_pct
FROM (SELECT DISTINCT * FROM purchase_feed) GROUP BY batch_no"""


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test customers as a stream with a saved model and return its running precision and F1."""
    output_dir = new_run_dir(spark, "scoring-stream")
    scoring.train_if_missing(read_table(spark, data_dir, "train_customers"), output_dir)
    scoring.start_scoring(
        stream_table(spark, data_dir, "test_customers"), output_dir
    ).awaitTermination()
    return scoring.read_running_metrics(spark, output_dir)


STREAM_CHURN_SCORING_SQL = f"""
WITH scored AS (
    SELECT churn, coalesce(prediction, (SELECT max(churn) FROM train_customers WHERE COLUMNS(*) IS NOT NULL), 0) AS said
    FROM (FROM test_customers WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN ({NAIVE_BAYES_PREDICT_SQL}) USING (customer_id, churn))
SELECT (SELECT count(*) FROM test_customers) - count(*) AS n_dropped,
       count(*) FILTER (churn = 0 AND said = 0) AS tn, count(*) FILTER (churn = 0 AND said = 1) AS fp,
       count(*) FILTER (churn = 1 AND said = 0) AS fn, count(*) FILTER (churn = 1 AND said = 1) AS tp,
       if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM scored"""
