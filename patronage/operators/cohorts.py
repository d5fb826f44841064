"""Cohort retention analysis by month of first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.times import month_label, month_start, calendar_months_between
from patronage.operators.joins import with_table_stats
from patronage.sources.scratch import materialize


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort.

    The month of the latest purchase is treated as incomplete and excluded. Months with no activity still get a row.
    The log is scanned once, and map-side aggregation reduces each customer to a set of months before the shuffle.
    """
    dated_purchases = purchases.filter(F.isnotnull("purchase_ts"))
    customers = dated_purchases.groupBy("customer_id").agg(
        F.collect_set(month_start("purchase_ts")).alias("months")
    )
    # Purchases with a null customer_id are not counted, but can still determine the latest month.
    activity = customers.select(
        "customer_id",
        F.array_min("months").alias("cohort"),
        F.explode("months").alias("month"),
    )
    counts = materialize(
        activity.groupBy("cohort", "month").agg(F.count("customer_id").alias("n"))
    )

    complete_months = with_table_stats(counts, unfinished=F.max("month")).filter(
        "n > 0 AND month < unfinished"
    )
    # Explode each cohort's first row into its full month range so that gaps are zero-filled.
    end_month_sql = "IF(month = cohort, add_months(unfinished, -1), month)"
    month_spine = F.expr(f"explode(sequence(month, {end_month_sql}, INTERVAL 1 MONTH))")
    by_cohort_month = complete_months.withColumn("later", month_spine).groupBy(
        "cohort", "later"
    )
    filled = by_cohort_month.agg(F.expr("sum(IF(later = month, n, 0)) AS n_active"))
    return filled.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort"))
    ).select(
        month_label("cohort").alias("cohort_month"),
        calendar_months_between("cohort", "later").alias("months_later"),
        "cohort_size",
        "n_active",
        F.expr("n_active / cohort_size AS retention"),
    )
