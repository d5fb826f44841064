"""Queries that ingest CSV exports and feed batches and clean the purchase data."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cleaning
from patronage.plans.feed import merge_feed, refresh_lifetime_values
from patronage.plans.preparation import ingest_exports, publish_clean_purchases
from patronage.queries.shared_sql import customer_metrics_sql
from patronage.sources.exports import get_rejected_lines
from patronage.sources.schemas import PURCHASE_COLUMNS
from patronage.sources.scratch import new_run_dir
from patronage.sources.tables import read_table

CHECKED_LINES_SQL = rf"""(
WITH split AS (
    SELECT *, line_no = 1 OR raw_line = '' AS skipped,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NaN')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM export_lines),
judged AS (
    SELECT *, {PURCHASE_COLUMNS}[list_position([coalesce(CASE
                  WHEN i IN (1, 4, 5, 6, 8, 11) THEN regexp_full_match(f, '-?\d{{1,18}}')
                  WHEN i = 2 THEN f >= '0001' AND f = coalesce(
                      strftime(try_strptime(f, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), '') AND length(f) = 19
                  WHEN i = 9 THEN f IN ('0', '1', '0.0', '1.0')
                  WHEN i = 13 THEN f IN ('0', '1') END, true) FOR f, i IN fields], false)] AS invalid
    FROM split)
SELECT *, CASE WHEN skipped THEN NULL WHEN NOT well_quoted THEN 'quoting' WHEN len(fields) != 13 THEN 'field_count'
               WHEN invalid IS NOT NULL THEN 'bad_value' END AS reason,
       NOT skipped AND reason IS NULL AS accepted
FROM judged)"""


def validate_purchase_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CSV export lines with their rejection reasons, without ingesting any data."""
    return get_rejected_lines(read_table(spark, data_dir, "export_lines")).drop(
        "raw_line"
    )


VALIDATE_PURCHASE_EXPORT_SQL = f"""
SELECT line_id, file_name, line_no, reason, if(reason = 'bad_value', invalid, NULL) AS bad_column
FROM {CHECKED_LINES_SQL} WHERE reason IS NOT NULL"""


def ingest_purchase_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table and return it, quarantining invalid lines."""
    return ingest_exports(
        read_table(spark, data_dir, "export_lines"), new_run_dir(spark, "ingest")
    )


INGEST_PURCHASE_EXPORT_SQL = f"""
SELECT line_id, fields[1]::BIGINT AS customer_id, fields[2]::TIMESTAMP AS purchase_ts, fields[3] AS product_category,
       fields[4]::BIGINT AS product_price, fields[5]::BIGINT AS quantity, fields[6]::BIGINT AS total_amount,
       fields[7] AS payment_method, fields[8]::BIGINT AS customer_age, fields[9]::DOUBLE AS returned,
       fields[10] AS customer_name, fields[11]::BIGINT AS age, fields[12] AS gender, fields[13]::INT AS churn
FROM {CHECKED_LINES_SQL} WHERE accepted"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases with a weekend flag, dropping the duplicate age column and rows with a null return flag."""
    return publish_clean_purchases(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "clean")
    )


CLEAN_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (age), coalesce(isodow(purchase_ts) > 5, false)::INT AS is_weekend
FROM purchases WHERE returned IS NOT NULL"""


def cleaning_loss_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows and spend lost per customer by dropping purchases with a null return flag."""
    return cleaning.compute_cleaning_loss(read_table(spark, data_dir, "purchases"))


CLEANING_LOSS_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS n_rows, count(*) - count(returned) AS n_dropped,
       coalesce(sum(total_amount), 0)::BIGINT AS spend,
       coalesce(sum(total_amount) FILTER (returned IS NULL), 0)::BIGINT AS spend_dropped,
       count(returned) = 0 AS vanishes
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING n_dropped > 0"""


def impute_returns_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing return flags with a reproducible random 0 or 1."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "txn_id", "customer_id", "returned"
    )
    return cleaning.fill_returns_by_coin(purchases)


def impute_returns_by_customer_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing return flags with the customer's mode, falling back to a random 0 or 1."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "txn_id", "customer_id", "returned"
    )
    return cleaning.fill_returns_by_mode(purchases)


def merge_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases table, upsert each feed batch into it, and return the merged table."""
    purchases = read_table(spark, data_dir, "purchases")
    feed = read_table(spark, data_dir, "purchase_feed")
    return merge_feed(purchases, feed, new_run_dir(spark, "merge"))


MERGE_PURCHASE_FEED_SQL = """
WITH winners AS (
    FROM purchase_feed WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, purchase_ts ORDER BY batch_no DESC, feed_id DESC) = 1)
SELECT 'log' AS origin, txn_id AS origin_id, * EXCLUDE (txn_id)
FROM purchases ANTI JOIN winners USING (customer_id, purchase_ts)
UNION ALL BY NAME
SELECT 'feed' AS origin, feed_id AS origin_id, * EXCLUDE (feed_id, batch_no) FROM winners"""


def refresh_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer lifetime values from existing purchases, refresh them from the feed, and return the result."""
    purchases = read_table(spark, data_dir, "purchases")
    feed = read_table(spark, data_dir, "purchase_feed")
    return refresh_lifetime_values(purchases, feed, new_run_dir(spark, "refresh"))


_USABLE_AFTER_FEED_SQL = f"""(
FROM ({MERGE_PURCHASE_FEED_SQL}) WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL AND returned IS NOT NULL)"""

REFRESH_CUSTOMER_VALUES_SQL = f"""
SELECT customer_id, n_orders, mean_spend, mean_gap_days, life_months, recency_days, cltv
FROM {customer_metrics_sql(_USABLE_AFTER_FEED_SQL)}"""
