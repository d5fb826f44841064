"""Backtest how well customer lifetime value predicts spend by scoring customers as of a past cutoff date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import total
from patronage.functions.times import month_start
from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.features import compute_lifetime_values
from patronage.operators.ordering import with_running_totals
from patronage.sources.scratch import materialize

TEST_MONTHS = 12

# Customer ranking expressions. CLTV keeps nine significant digits so that floating-point error does not break ties.
RANKINGS = {"cltv": "double(format_string('%.8e', cltv))", "total_spend": "total_spend"}


def _tenth(customers: DataFrame, value: Column) -> Column:
    """Return each row's 0-based decile within ``customers`` by descending ``value``. Ties share the better decile.

    Only distinct values are ranked. Rows are then compared with each decile's minimum, which avoids shuffling them.
    """
    ranked = with_running_totals(
        customers.groupBy(value.alias("value")).count(),
        [],
        [F.desc("value")],
        n="count",
    )
    thresholds = (
        ranked.groupBy(F.expr("10 * (n_so_far - count) div n_total"))
        .agg(F.min("value"))
        .collect()
    )
    return F.coalesce(
        *[F.when(value >= minimum, decile) for decile, minimum in sorted(thresholds)],
        F.lit(None).cast("int"),
    )


def backtest_customer_values(
    purchases: DataFrame, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Return each customer's pre-test ``cltv``, ``total_spend`` and their deciles, with test-period orders and spend.

    The test period is the last ``test_months`` complete months. Rankings use only data from before it, and customers
    with no lifetime value at its start are excluded.
    """
    if test_months < 1:
        raise ValueError(f"the test period needs at least one month, got {test_months}")
    usable = filter_usable_purchases(purchases)
    partial_month = F.max(month_start("purchase_ts"))
    # Collect the bounds as literals to enable Parquet predicate pushdown.
    bounds = usable.agg(
        F.add_months(partial_month, -test_months).cast("string"),
        partial_month.cast("string"),
    ).first()
    start, end = (F.lit(day).cast("timestamp_ntz") for day in bounds)

    lifetime_values = compute_lifetime_values(
        usable.filter(F.col("purchase_ts") < start), keep=["total_spend"]
    )
    scored = materialize(
        lifetime_values.filter(F.isnotnull("cltv")).select("customer_id", *RANKINGS)
    )
    ranked = scored.withColumns(
        {
            f"{name}_tenth": _tenth(scored, F.expr(expr))
            for name, expr in RANKINGS.items()
        }
    )
    test_by_customer = usable.filter(
        (F.col("purchase_ts") >= start) & (F.col("purchase_ts") < end)
    ).groupBy("customer_id")
    actuals = test_by_customer.agg(
        F.count("*").alias("later_orders"), total("total_amount").alias("later_spend")
    )
    return ranked.join(actuals, "customer_id", "left").fillna(
        0, ["later_orders", "later_spend"]
    )


def lift_by_decile(customers: DataFrame) -> DataFrame:
    """Aggregate :func:`backtest_customer_values` by ranking and decile: buyers, spend and ``lift`` over mean spend."""
    rankings = customers.select(
        "later_orders", "later_spend", *[F.col(f"{x}_tenth").alias(x) for x in RANKINGS]
    )
    decile_stats = (
        rankings.unpivot(
            ["later_orders", "later_spend"], list(RANKINGS), "ranking", "tenth"
        )
        .groupBy("ranking", "tenth")
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("later_orders") > 0).alias("n_buyers"),
            F.sum("later_spend").alias("later_spend"),
        )
    )
    ranking_window = Window.partitionBy("ranking")
    mean_spend = F.sum("later_spend").over(ranking_window) / F.sum("n_customers").over(
        ranking_window
    )
    return decile_stats.withColumn(
        "lift", F.try_divide(F.col("later_spend") / F.col("n_customers"), mean_spend)
    )
