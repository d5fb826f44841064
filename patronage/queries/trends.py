"""Sales trend queries by month, weekday and hour."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import trends
from patronage.queries.shared_sql import min_max_scale_sql
from patronage.sources.tables import read_table

_SALES_SQL = "coalesce(sum(total_amount), 0)::BIGINT"
_TIMESTAMPED_PURCHASES_SQL = "(SELECT *, isodow(purchase_ts)::INT AS weekday FROM purchases WHERE purchase_ts IS NOT NULL)"
_COMPLETE_MONTHS_SQL = """(
SELECT *, strftime(purchase_ts, '%Y-%m') AS month
FROM purchases WHERE purchase_ts < (SELECT date_trunc('month', max(purchase_ts)) FROM purchases))"""


def _read_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.build_sales_facts(read_table(spark, data_dir, "purchases"), "gender")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar columns from each purchase's timestamp."""
    purchases = read_table(spark, data_dir, "purchases").select("txn_id", "purchase_ts")
    return trends.with_calendar_columns(purchases).drop("purchase_ts")


CALENDAR_COLUMNS_SQL = """
SELECT txn_id, purchase_ts::DATE AS purchase_date, strftime(purchase_ts, '%H:%M:%S') AS time_of_day,
       strftime(purchase_ts, '%Y-%m') AS month, year(purchase_ts)::INT AS year, hour(purchase_ts)::INT AS hour,
       isodow(purchase_ts)::INT AS weekday, year(purchase_ts) || '-' || isodow(purchase_ts) AS year_weekday,
       strftime(purchase_ts, '%Y-%A') AS year_day_name, coalesce(isodow(purchase_ts) > 5, false)::INT AS is_weekend
FROM purchases"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per complete month."""
    return trends.compute_monthly_sales(_read_sales_facts(spark, data_dir))


MONTHLY_SALES_SQL = f"""
SELECT month, {_SALES_SQL} AS sales, sales / 1e6 AS sales_millions FROM {_COMPLETE_MONTHS_SQL} GROUP BY month"""


def monthly_sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, mean purchase amount and number of returns per complete month and gender."""
    return trends.compute_monthly_sales_by(_read_sales_facts(spark, data_dir), "gender")


MONTHLY_SALES_BY_GENDER_SQL = f"""
SELECT month, gender, {_SALES_SQL} AS sales, avg(total_amount) AS mean_amount, count(*) FILTER (returned = 1) AS n_returns
FROM {_COMPLETE_MONTHS_SQL} WHERE gender IS NOT NULL GROUP BY month, gender"""


def missing_returns_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales for purchases with and without a return flag."""
    return trends.compute_monthly_sales_by_return_cohort(
        _read_sales_facts(spark, data_dir)
    )


MISSING_RETURNS_MONTHLY_SALES_SQL = f"""
SELECT month, count(*) - count(returned) AS n_missing, count(returned) AS n_present,
       coalesce(sum(total_amount) FILTER (returned IS NULL), 0)::BIGINT AS sales_missing,
       coalesce(sum(total_amount) FILTER (returned IS NOT NULL), 0)::BIGINT AS sales_present
FROM {_COMPLETE_MONTHS_SQL} GROUP BY month"""


def rescaled_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and churn rate along with their min-max scaled values."""
    return trends.compute_monthly_sales_and_churn(_read_sales_facts(spark, data_dir))


RESCALED_MONTHLY_SERIES_SQL = f"""
SELECT *, {min_max_scale_sql("sales")} AS sales_scaled, {min_max_scale_sql("churn_rate")} AS churn_scaled
FROM (SELECT month, {_SALES_SQL} AS sales, avg(churn) AS churn_rate FROM {_COMPLETE_MONTHS_SQL} GROUP BY month)"""


def year_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per year and day of the week."""
    return trends.compute_year_weekday_sales(_read_sales_facts(spark, data_dir))


YEAR_WEEKDAY_SALES_SQL = f"""
SELECT year || '-' || weekday AS year_weekday, *, sales / 1e6 AS sales_millions
FROM (SELECT year(purchase_ts)::INT AS year, weekday, {_SALES_SQL} AS sales FROM {_TIMESTAMPED_PURCHASES_SQL} GROUP BY ALL)"""


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total sales per hour of the day."""
    return trends.compute_hourly_sales(_read_sales_facts(spark, data_dir))


HOURLY_SALES_SQL = f"""
SELECT hour(purchase_ts)::INT AS hour, count(*) AS n_purchases, {_SALES_SQL} AS sales, sales / 1e6 AS sales_millions
FROM {_TIMESTAMPED_PURCHASES_SQL} GROUP BY 1"""


def weekday_sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per weekday and gender, with each weekday's total purchase count."""
    return trends.compute_weekday_sales_by(_read_sales_facts(spark, data_dir), "gender")


WEEKDAY_SALES_BY_GENDER_SQL = f"""
SELECT weekday, gender, sales_millions, day_purchases
FROM (SELECT weekday, count(*) AS day_purchases FROM {_TIMESTAMPED_PURCHASES_SQL} GROUP BY ALL)
LEFT JOIN (SELECT weekday, gender, {_SALES_SQL} / 1e6 AS sales_millions FROM {_TIMESTAMPED_PURCHASES_SQL} WHERE gender IS NOT NULL GROUP BY ALL)
USING (weekday)"""


def weekday_segment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's purchase count and the mean of its per-gender sales totals."""
    return trends.compute_weekday_segment_mean(
        _read_sales_facts(spark, data_dir), "gender"
    )


WEEKDAY_SEGMENT_MEAN_SQL = f"""
SELECT weekday, day_purchases AS n_purchases, count(gender) AS n_genders, avg(sales_millions) AS mean_sales_millions
FROM ({WEEKDAY_SALES_BY_GENDER_SQL}) GROUP BY ALL"""
