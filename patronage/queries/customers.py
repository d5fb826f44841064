"""Customer-level queries: features, lifetime value and purchase behavior."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.ages import AgeClasses
from patronage.functions.numbers import total
from patronage.functions.times import epoch_seconds
from patronage.operators import features, mix, rollup
from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.cohorts import compute_cohort_retention
from patronage.operators.distributions import (
    compute_histogram,
    compute_shared_histogram,
    materialize_value_counts,
)
from patronage.operators.joins import with_key_stats
from patronage.plans import customer_report
from patronage.plans.preparation import (
    backtest_lifetime_values,
    publish_features,
    publish_value_history,
)
from patronage.queries.shared_sql import (
    USABLE_PURCHASES_SQL,
    cells,
    customer_metrics_sql,
    round_half_even_sql,
    histogram_sql,
    min_max_scale_sql,
    pearson_sql,
)
from patronage.sources.scratch import new_run_dir
from patronage.sources.tables import read_table

_CUSTOMERS_SQL = customer_metrics_sql()
_EXPLORATORY_CUSTOMERS_SQL = customer_metrics_sql(single_order_gap="NULL")
_UNPIVOTED_MIX_SQL = cells(
    USABLE_PURCHASES_SQL,
    ["product_category", "payment_method"],
    "VARCHAR",
    "customer_id",
)
_AGE_FLAGS_SQL = ", ".join(
    f"(age_class IS NOT DISTINCT FROM '{name}')::INT AS age_{name.replace('-', '_')}"
    for name in ("18-25", "25-35", "35-50", "50-60", "60-70")
)


def _age_class_sql(lower_bound: int) -> str:
    return f"""CASE WHEN age <= {lower_bound} THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '25-35'
                    WHEN age <= 50 THEN '35-50' WHEN age <= 60 THEN '50-60' WHEN age <= 70 THEN '60-70' END"""


def _read_usable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_purchases(read_table(spark, data_dir, "purchases"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the model feature table, with one row per customer."""
    return publish_features(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "features")
    )


CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, total_spend, mean_spend, median_price, total_quantity, mean_quantity, return_rate, n_orders,
       last_ts, first_ts, weekend_share, is_male, churn, age, mean_gap_days, life_months, recency_days,
       coalesce(age > 18 AND age <= 30, false)::INT AS age_18_30,
       coalesce(age > 30 AND age <= 70, false)::INT AS age_30_70,
       category_apparel, category_garden, category_pantry, category_toys, payment_card, payment_cash, payment_wallet,
       cltv
FROM {_CUSTOMERS_SQL}"""


def customer_features_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exploratory feature table and return the columns that differ from the model feature table."""
    spec = features.EXPLORATORY_FEATURES
    features_df = publish_features(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "features"), spec
    )
    return features_df.select(
        "customer_id",
        "n_orders",
        "age",
        "age_class",
        *spec.ages.columns,
        "mean_gap_days",
        "cltv",
    )


CUSTOMER_FEATURES_EXPLORATORY_SQL = f"""
SELECT customer_id, n_orders, age, {_age_class_sql(0)} AS age_class, {_AGE_FLAGS_SQL}, mean_gap_days, cltv
FROM {_EXPLORATORY_CUSTOMERS_SQL}"""


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-customer features that do not depend on other customers: totals, means and median price."""
    return rollup.summarize_customers(
        _read_usable_purchases(spark, data_dir), median=True
    ).drop("mean_gap_days", "life_months")


CUSTOMER_ROLLUP_SQL = f"""
SELECT customer_id, total_spend, mean_spend, median_price, total_quantity, mean_quantity, return_rate, n_orders,
       last_ts, first_ts, weekend_share, is_male, churn, age
FROM {_CUSTOMERS_SQL}"""


def backfill_customer_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return month-end snapshots of each customer's lifetime value and recency."""
    return publish_value_history(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "value-history")
    )


BACKFILL_CUSTOMER_VALUE_HISTORY_SQL = f"""
WITH gaps AS (
    SELECT *, strftime(purchase_ts, '%Y-%m') AS bought, date_sub('day', lag(purchase_ts) OVER own, purchase_ts) AS gap
    FROM {USABLE_PURCHASES_SQL} WINDOW own AS (PARTITION BY customer_id ORDER BY purchase_ts)),
rolled AS (
    SELECT month, customer_id, count(*) AS n_orders, avg(total_amount) AS mean_spend,
           coalesce(round_even(avg(gap), 0), 0) AS mean_gap_days,
           date_diff('month', min(purchase_ts), max(purchase_ts))::INT AS life_months,
           date_sub('day', max(purchase_ts), max(max(purchase_ts)) OVER (PARTITION BY month)) AS recency_days
    FROM (SELECT DISTINCT bought AS month FROM gaps) JOIN gaps ON bought <= month GROUP BY month, customer_id),
parts AS (
    SELECT *, n_orders * (max(mean_gap_days) OVER (PARTITION BY month) - mean_gap_days) AS fidelity,
           life_months + 0.1::DOUBLE AS lifespan
    FROM rolled)
SELECT * EXCLUDE (fidelity, lifespan),
       ({min_max_scale_sql("mean_spend", "PARTITION BY month")}) * ({min_max_scale_sql("fidelity", "PARTITION BY month")})
       * ({min_max_scale_sql("lifespan", "PARTITION BY month")}) AS cltv
FROM parts"""


def customer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer profile report and return the correlations used to validate the lifetime value score."""
    output_dir = new_run_dir(spark, "customer-report")
    return customer_report.profile_customers(
        read_table(spark, data_dir, "purchases"), output_dir
    )


CUSTOMER_PROFILE_REPORT_SQL = f"WITH customers AS {_EXPLORATORY_CUSTOMERS_SQL}" + " UNION ALL ".join(
    f"SELECT '{pair}' AS pair, count({a} + {b}) AS n_customers, {pearson_sql(a, b)} AS corr FROM customers"
    for pair, (a, b) in customer_report.CLTV_CHECK_PAIRS.items()
)


def lifetime_value_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value score with its raw and scaled components."""
    lifetime_values = features.compute_lifetime_values(
        read_table(spark, data_dir, "purchases")
    )
    scaled_columns = ["spend_scaled", "fidelity_scaled", "lifespan_scaled"]
    return lifetime_values.select(
        "customer_id",
        "mean_spend",
        "frequency",
        "fidelity",
        "lifespan",
        *scaled_columns,
        "cltv",
    )


LIFETIME_VALUE_COMPONENTS_SQL = f"""
SELECT customer_id, mean_spend, frequency, fidelity, lifespan, spend_scaled, fidelity_scaled, lifespan_scaled, cltv
FROM {_CUSTOMERS_SQL}"""


def top_customers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value score."""
    lifetime_values = features.compute_lifetime_values(
        read_table(spark, data_dir, "purchases"), keep=["total_spend", "churn"]
    )
    return features.get_top_customers(
        lifetime_values.select(
            "customer_id", "cltv", "n_orders", "total_spend", "churn"
        )
    )


TOP_CUSTOMERS_BY_VALUE_SQL = f"""
SELECT (row_number() OVER (ORDER BY cltv DESC, customer_id))::INT AS place,
       customer_id, cltv, n_orders, total_spend, churn
FROM {_CUSTOMERS_SQL} WHERE cltv IS NOT NULL QUALIFY place <= 10"""


def value_component_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the three scaled lifetime value components on shared, automatically sized bins."""
    lifetime_values = features.compute_lifetime_values(
        read_table(spark, data_dir, "purchases"), single_order_gap=None
    )
    components = ["spend", "fidelity", "lifespan"]
    counts = materialize_value_counts(
        lifetime_values.selectExpr(
            *[f"{name}_scaled AS {name}" for name in components]
        ),
        components,
    )
    return compute_shared_histogram(counts, components).withColumnsRenamed(
        {"column_name": "component", "n": "n_customers"}
    )


VALUE_COMPONENT_HISTOGRAMS_SQL = f"""
WITH components AS (
    SELECT spend_scaled AS spend, fidelity_scaled AS fidelity, lifespan_scaled AS lifespan FROM {_EXPLORATORY_CUSTOMERS_SQL}),
pool AS ({cells("components", ["spend", "fidelity", "lifespan"], "DOUBLE")}),
choice AS (
    SELECT ceil(greatest(log2(m) + 1, cbrt(m) / (2 * nullif(iqr, 0))))::INT AS bins
    FROM (SELECT nullif(count(*), 0) AS m, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM pool)),
grid AS (
    SELECT unnest(['spend', 'fidelity', 'lifespan']) AS component, *
    FROM (SELECT unnest(range(bins))::INT AS bin, bins FROM choice)),
binned AS (
    SELECT column_name AS component, least(floor(value * bins + 1e-9), bins - 1)::INT AS bin, count(*) AS n
    FROM (SELECT *, (FROM choice) AS bins FROM pool) GROUP BY ALL)
SELECT component, bin, bin / bins AS low, (bin + 1) / bins AS high, coalesce(n, 0) AS n_customers
FROM grid LEFT JOIN binned USING (component, bin)"""


def first_last_purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of customers' first and last purchase timestamps."""
    customers = rollup.compute_customer_totals(_read_usable_purchases(spark, data_dir))
    epoch_times = customers.select(
        epoch_seconds("first_ts").alias("first"), epoch_seconds("last_ts").alias("last")
    )
    histogram = compute_histogram(
        materialize_value_counts(epoch_times, epoch_times.columns)
    )
    return histogram.toDF("series", "bin", "low_seconds", "high_seconds", "n_customers")


_FIRST_LAST_PURCHASE_SQL = f"""
SELECT unnest(['first', 'last']) AS series, unnest([epoch(first_ts), epoch(last_ts)])::BIGINT AS value
FROM {_CUSTOMERS_SQL}"""

FIRST_LAST_PURCHASE_HISTOGRAMS_SQL = f"""
SELECT series, bin, low AS low_seconds, high AS high_seconds, n AS n_customers
FROM ({histogram_sql(_FIRST_LAST_PURCHASE_SQL, "series")})"""


def customer_age_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age class as a label and as one-hot encoded columns."""
    age_classes = AgeClasses()
    customers = rollup.compute_customer_totals(
        _read_usable_purchases(spark, data_dir)
    ).select("customer_id", "age")
    return customers.withColumns(
        {"age_class": age_classes.label("age"), **age_classes.one_hot("age")}
    )


CUSTOMER_AGE_CLASSES_SQL = f"""
SELECT customer_id, age, {_age_class_sql(18)} AS age_class, {_AGE_FLAGS_SQL} FROM {_CUSTOMERS_SQL}"""


def customer_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers by gender, churn and age class."""
    return customer_report.compute_class_shares(
        rollup.compute_customer_totals(_read_usable_purchases(spark, data_dir))
    )


CUSTOMER_CLASS_SHARES_SQL = f"""
WITH classed AS (SELECT is_male, churn, {_age_class_sql(0)} AS age_class FROM {_CUSTOMERS_SQL})
SELECT *, {round_half_even_sql("100 * n_customers", "sum(n_customers) OVER (PARTITION BY attribute)", 1)} AS pct
FROM (SELECT column_name AS attribute, value, count(*) AS n_customers
      FROM ({cells("classed", ["is_male", "churn", "age_class"], "VARCHAR")}) GROUP BY ALL)"""


def spend_by_churn_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean total spend per customer, grouped by churn and gender."""
    return features.compute_mean_spend_by(
        rollup.compute_customer_totals(_read_usable_purchases(spark, data_dir)),
        "churn",
        "is_male",
    )


SPEND_BY_CHURN_AND_GENDER_SQL = f"""
SELECT churn, is_male, count(*) AS n_customers, avg(total_spend) AS mean_total_spend
FROM {_CUSTOMERS_SQL} WHERE churn IS NOT NULL GROUP BY ALL"""


def slow_buyers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose mean purchase gap is above average, grouped by order count."""
    return features.count_infrequent_buyers(
        rollup.summarize_customers(
            _read_usable_purchases(spark, data_dir), single_order_gap=None
        )
    )


SLOW_BUYERS_BY_ORDER_COUNT_SQL = f"""
SELECT n_orders, count(*) AS n_customers
FROM (FROM {_EXPLORATORY_CUSTOMERS_SQL} QUALIFY mean_gap_days > avg(mean_gap_days) OVER ()) GROUP BY n_orders"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the days since the customer's previous purchase."""
    return rollup.compute_purchase_gaps(_read_usable_purchases(spark, data_dir))


PURCHASE_GAPS_SQL = f"""
SELECT txn_id, customer_id, purchase_ts, row_number() OVER own AS order_no, lag(purchase_ts) OVER own AS previous_ts,
       date_sub('day', lag(purchase_ts) OVER own, purchase_ts) AS gap_days
FROM {USABLE_PURCHASES_SQL} WINDOW own AS (PARTITION BY customer_id ORDER BY purchase_ts, txn_id)"""


def customer_totals_on_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with a non-null return flag, enriched with the customer's total quantity and spend."""
    purchases = read_table(spark, data_dir, "purchases").dropna(subset="returned")
    purchase_amounts = purchases.select(
        "txn_id", "customer_id", "quantity", "total_amount"
    )
    aggregations = {
        "customer_quantity": total("quantity"),
        "customer_spend": total("total_amount"),
    }
    return with_key_stats(purchase_amounts, "customer_id", **aggregations)


CUSTOMER_TOTALS_ON_ROWS_SQL = """
SELECT txn_id, customer_id, quantity, total_amount,
       if(customer_id IS NULL, NULL, coalesce(sum(quantity) OVER own, 0))::BIGINT AS customer_quantity,
       if(customer_id IS NULL, NULL, coalesce(sum(total_amount) OVER own, 0))::BIGINT AS customer_spend
FROM purchases WHERE returned IS NOT NULL WINDOW own AS (PARTITION BY customer_id)"""


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect product categories into a list per customer and purchase timestamp."""
    return mix.collect_baskets(_read_usable_purchases(spark, data_dir))


BASKET_LISTS_SQL = f"""
SELECT customer_id, purchase_ts, count(*) AS n_rows,
       coalesce(list(product_category ORDER BY txn_id) FILTER (product_category IS NOT NULL), []) AS categories
FROM {USABLE_PURCHASES_SQL} GROUP BY customer_id, purchase_ts"""


def customer_frequency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's purchases by product category and by payment method."""
    purchases = _read_usable_purchases(spark, data_dir)
    return mix.count_levels(
        purchases, category_counts="product_category", payment_counts="payment_method"
    )


CUSTOMER_FREQUENCY_MAPS_SQL = f"""
WITH counts AS (SELECT customer_id, column_name, value, count(*) AS n FROM ({_UNPIVOTED_MIX_SQL}) GROUP BY ALL),
entries AS (SELECT customer_id, column_name, {{'value': value, 'n': n}} AS entry FROM counts)
SELECT customer_id,
       coalesce(list(entry ORDER BY entry) FILTER (column_name = 'product_category'), []) AS category_counts,
       coalesce(list(entry ORDER BY entry) FILTER (column_name = 'payment_method'), []) AS payment_counts
FROM (SELECT DISTINCT customer_id FROM {USABLE_PURCHASES_SQL}) LEFT JOIN entries USING (customer_id) GROUP BY customer_id"""


def customer_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of purchases for every product category and payment method in the data."""
    return mix.level_shares(
        _read_usable_purchases(spark, data_dir), ["product_category", "payment_method"]
    )


CUSTOMER_MIX_SHARES_SQL = f"""
WITH used AS ({_UNPIVOTED_MIX_SQL})
SELECT customer_id, column_name, level, avg((value = level)::INT) AS share
FROM used JOIN (SELECT DISTINCT column_name, value AS level FROM used) USING (column_name) GROUP BY ALL"""


def lifetime_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend in the final year per customer decile, ranked by prior lifetime value or prior spend."""
    return backtest_lifetime_values(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "backtest")
    )


_TEST_END_SQL = (
    f"(SELECT date_trunc('month', max(purchase_ts)) FROM {USABLE_PURCHASES_SQL})"
)
_TEST_START_SQL = f"{_TEST_END_SQL} - INTERVAL 12 MONTH"

LIFETIME_VALUE_BACKTEST_SQL = f"""
WITH later AS (
    SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend FROM {USABLE_PURCHASES_SQL}
    WHERE purchase_ts >= {_TEST_START_SQL} AND purchase_ts < {_TEST_END_SQL} GROUP BY customer_id),
valued AS (
    SELECT customer_id, unnest(['cltv', 'total_spend']) AS ranking,
           unnest([printf('%.8e', cltv)::DOUBLE, total_spend]) AS value
    FROM {customer_metrics_sql(f"(FROM {USABLE_PURCHASES_SQL} WHERE purchase_ts < {_TEST_START_SQL})")} WHERE cltv IS NOT NULL),
ranked AS (
    SELECT *, 10 * (rank() OVER (PARTITION BY ranking ORDER BY value DESC) - 1)
              // count(*) OVER (PARTITION BY ranking) AS tenth,
           avg(coalesce(spend, 0)) OVER (PARTITION BY ranking) AS average
    FROM valued LEFT JOIN later USING (customer_id))
SELECT ranking, tenth::INT AS tenth, count(*) AS n_customers, count(orders) AS n_buyers,
       coalesce(sum(spend), 0)::BIGINT AS later_spend, later_spend / n_customers / nullif(average, 0) AS lift
FROM ranked GROUP BY ranking, tenth, average"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first purchase."""
    return compute_cohort_retention(read_table(spark, data_dir, "purchases"))


MONTHLY_COHORT_RETENTION_SQL = """
WITH dated AS (
    SELECT customer_id, date_trunc('month', purchase_ts) AS month, max(month) OVER () AS unfinished,
           min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM purchases),
tried AS (
    SELECT *, unnest(range(date_diff('month', cohort, unfinished)))::INT AS months_later
    FROM (SELECT DISTINCT * FROM dated WHERE customer_id IS NOT NULL AND month < unfinished))
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_later, count(*) FILTER (month = cohort) AS cohort_size,
       count(*) FILTER (date_diff('month', cohort, month) = months_later) AS n_active,
       n_active / cohort_size AS retention
FROM tried GROUP BY cohort, months_later"""
