"""Data quality queries on the raw purchase log: profiling, duplicates and missing values."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import frequencies, quality, sketches
from patronage.operators.cleaning import (
    cast_time_and_flag_to_integers,
    collect_return_flags,
)
from patronage.plans import purchase_report
from patronage.plans.customer_report import compute_customer_consistency
from patronage.queries.shared_sql import cells, round_half_even_sql
from patronage.sources.schemas import (
    CATEGORICALS,
    CUSTOMER_ATTRIBUTES,
    FLAGS,
    PURCHASE_COLUMNS,
    PURCHASE_KEY,
    PURCHASES,
)
from patronage.sources.scratch import new_run_dir
from patronage.sources.tables import read_table


def transaction_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report for the purchase log and return its summary metrics."""
    output_dir = new_run_dir(spark, "purchase-report")
    return purchase_report.profile_purchases(
        read_table(spark, data_dir, "purchases"), output_dir
    )


TRANSACTION_PROFILE_REPORT_SQL = """
SELECT count(*) AS n_rows, 13 AS n_columns, count(*) FILTER (age = customer_age) AS n_age_equal,
       count(DISTINCT [customer_id]) AS n_customers, count(DISTINCT [purchase_ts]) AS n_times,
       count(*) FILTER (sharing > 1 AND customer_id IS NOT NULL AND purchase_ts IS NOT NULL) AS n_duplicate_event_rows,
       100 * avg((returned IS NULL)::INT) AS missing_returns_pct,
       100 * avg(returned) AS returned_pct, 100 * avg(churn) AS churn_pct,
       coalesce(sum(total_amount) FILTER (purchase_ts < last_month), 0)::BIGINT AS complete_month_sales
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, purchase_ts) AS sharing,
             date_trunc('month', max(purchase_ts) OVER ()) AS last_month
      FROM purchases)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, completeness and distinct count."""
    return quality.profile_columns(read_table(spark, data_dir, "purchases"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               count({field.name}) AS n_filled, 100 * avg(({field.name} IS NULL)::INT) AS null_pct,
               count(DISTINCT [{field.name}]) AS n_distinct
        FROM purchases"""
    for field in PURCHASES
)


def column_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equal values for each pair of numeric columns to detect redundant ones, such as the second age column."""
    return quality.compute_column_agreement(
        read_table(spark, data_dir, "purchases"), purchase_report.AGREEMENT_COLUMNS
    )


COLUMN_AGREEMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, count({a} = {b}) AS n_compared,
               count(*) FILTER ({a} = {b}) AS n_equal, n_equal = n_rows AND n_rows > 0 AS redundant
        FROM purchases"""
    for a, b in combinations(purchase_report.AGREEMENT_COLUMNS, 2)
)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(customer_id, purchase_ts)`` keys."""
    return quality.find_duplicate_keys(
        read_table(spark, data_dir, "purchases"), PURCHASE_KEY, "txn_id"
    )


DUPLICATE_EVENTS_SQL = f"""
SELECT customer_id, purchase_ts, count(*) AS n_rows,
       count(DISTINCT row({", ".join(PURCHASE_COLUMNS)})) AS n_versions, min(txn_id) AS first_txn_id
FROM purchases WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
GROUP BY customer_id, purchase_ts HAVING n_rows > 1"""


def attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether churn, gender, name and age are consistent across each repeat customer's purchases."""
    return compute_customer_consistency(read_table(spark, data_dir, "purchases"))


ATTRIBUTE_CONSISTENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, count(*) FILTER (alike = 1 AND orders > 1) AS n_singletons,
               count(DISTINCT customer_id) FILTER (alike < orders) AS n_inconsistent_customers
        FROM (SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS orders,
                     count(*) OVER (PARTITION BY customer_id, {name}) AS alike
              FROM purchases WHERE customer_id IS NOT NULL AND returned IS NOT NULL)"""
    for name in CUSTOMER_ATTRIBUTES
)


def repeat_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for customers with more than one purchase."""
    return quality.filter_duplicate_key_rows(
        read_table(spark, data_dir, "purchases"), "customer_id", "txn_id"
    )


REPEAT_CUSTOMER_ROWS_SQL = (
    "SELECT * FROM purchases QUALIFY count(*) OVER (PARTITION BY customer_id) > 1"
)


def return_flags_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each customer's distinct return flags to show whether nulls cluster by customer."""
    return collect_return_flags(read_table(spark, data_dir, "purchases"))


RETURN_FLAGS_BY_CUSTOMER_SQL = """
SELECT customer_id, array_to_string(list_sort(list(DISTINCT coalesce(returned::INT::VARCHAR, 'null'))), ',') AS flags,
       count(*) AS n_rows
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def preview_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last few purchases using predefined sort orders and filters."""
    return purchase_report.build_previews(read_table(spark, data_dir, "purchases"))


PREVIEW_PURCHASES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS preview, (row_number() OVER (ORDER BY {order_by}))::INT AS place,
               txn_id, customer_id, purchase_ts, total_amount, returned
        FROM purchases WHERE {condition} QUALIFY place <= {limit}"""
    for name, condition, order_by, limit in [
        ("first", "true", "txn_id", 3),
        ("returned", "returned = 1", "txn_id", 5),
        (
            "lowest_customers",
            "customer_id + returned IS NOT NULL",
            "customer_id, txn_id",
            5,
        ),
        (
            "highest_customers",
            "customer_id + returned IS NOT NULL",
            "customer_id DESC, txn_id DESC",
            5,
        ),
    ]
)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and rank of each category, payment method, gender and flag value."""
    return frequencies.compute_value_shares(
        cast_time_and_flag_to_integers(read_table(spark, data_dir, "purchases")),
        [*CATEGORICALS, *FLAGS],
    )


VALUE_SHARES_SQL = f"""
SELECT *, {round_half_even_sql("100 * n", "sum(n) OVER (PARTITION BY column_name)", 2)} AS pct,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INT AS place
FROM (SELECT column_name, value, count(*) AS n
      FROM ({cells("purchases", CATEGORICALS, "VARCHAR")} UNION ALL {cells("purchases", FLAGS, "INT::VARCHAR")})
      GROUP BY ALL)"""


def missing_returns_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category, payment method and gender distributions of purchases with and without a return flag."""
    return frequencies.compute_shares_by_missingness(
        read_table(spark, data_dir, "purchases"), CATEGORICALS, "returned"
    )


MISSING_RETURNS_SHARES_SQL = f"""
SELECT *, {round_half_even_sql("100 * n_missing", "sum(n_missing) OVER (PARTITION BY column_name)", 1)} AS pct_missing,
       {round_half_even_sql("100 * n_present", "sum(n_present) OVER (PARTITION BY column_name)", 1)} AS pct_present
FROM (SELECT column_name, value, count(*) - count(returned) AS n_missing, count(returned) AS n_present
      FROM ({cells("purchases", CATEGORICALS, "VARCHAR", "returned")}) GROUP BY ALL)"""


def category_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per value combination for each pair of categorical columns."""
    return frequencies.count_value_pairs(
        read_table(spark, data_dir, "purchases"), CATEGORICALS
    )


CATEGORY_PAIR_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS value_a, {b} AS value_b, count(*) AS n
        FROM purchases WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"""
    for a, b in combinations(CATEGORICALS, 2)
)


def payment_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build crosstabs of payment method by product category and by gender."""
    return purchase_report.build_payment_crosstabs(
        read_table(spark, data_dir, "purchases")
    )


PAYMENT_CROSSTABS_SQL = f"""
SELECT column_name, value,
       nullif(count(*) FILTER (payment_method = 'card'), 0) AS n_card,
       nullif(count(*) FILTER (payment_method = 'cash'), 0) AS n_cash,
       nullif(count(*) FILTER (payment_method = 'wallet'), 0) AS n_wallet,
       nullif(count(*) FILTER (payment_method NOT IN ('card', 'cash', 'wallet')), 0) AS n_other
FROM ({cells("purchases", ["product_category", "gender"], "VARCHAR", "payment_method")})
WHERE payment_method IS NOT NULL GROUP BY column_name, value"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers and purchase timestamps per month, per year and overall."""
    return sketches.estimate_distinct_by_period(
        read_table(spark, data_dir, "purchases")
    )
