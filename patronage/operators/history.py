"""Month-end snapshots of each customer's lifetime value.

The purchase log is read once and pre-aggregated by customer and day, so a hot key's raw rows never land in one task.
Running sums then give each customer's cumulative metrics for every month with a purchase. Those rows are forward-filled
over inactive months only at the end, so the customer-by-month table is never shuffled.

Tables with one row per month stay small, so they are broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import rescaled, rounded_ratio
from patronage.functions.times import (
    elapsed_days,
    month_label,
    month_start,
    calendar_months_between,
)
from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.features import LIFESPAN_OFFSET
from patronage.operators.rollup import (
    CUSTOMER_KEY,
    merge_partials,
    build_partials,
    with_day_gaps,
)
from patronage.sources.scratch import materialize

_CLTV_COMPONENTS = ("mean_spend", "fidelity", "lifespan")


def _compute_monthly_running_stats(purchases: DataFrame) -> DataFrame:
    """Compute cumulative metrics per customer and active ``month``, with the next active month as ``next_month``."""
    partials_df = build_partials(filter_usable_purchases(purchases))
    partials_df = partials_df.select(
        CUSTOMER_KEY, "n_orders", "spend", "n_amounts", "first_ts", "last_ts"
    )
    daily_df = with_day_gaps(
        merge_partials(partials_df.withColumn("day", F.to_date("last_ts")), "day")
    )
    monthly_df = merge_partials(
        daily_df.withColumn("month", month_start("day")).drop("day"), "month"
    )

    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("month")
    running_sums = {
        name: F.sum(name).over(customer_window)
        for name in ("n_orders", "spend", "n_amounts", "gap_days")
    }
    cumulative_df = monthly_df.withColumns(
        {**running_sums, "first_ts": F.min("first_ts").over(customer_window)}
    )
    return cumulative_df.select(
        CUSTOMER_KEY,
        "month",
        F.lead("month").over(customer_window).alias("next_month"),
        "n_orders",
        F.try_divide("spend", "n_amounts").alias("mean_spend"),
        F.zeroifnull(
            rounded_ratio(F.zeroifnull("gap_days"), F.col("n_orders") - 1)
        ).alias("mean_gap_days"),
        calendar_months_between("first_ts", "last_ts").alias("life_months"),
        "last_ts",
    )


def build_value_history(purchases: DataFrame) -> DataFrame:
    """Build a snapshot for each month with a usable purchase, with one row per customer who had purchased by then.

    Order count, mean spend, mean gap, lifespan, recency and ``cltv`` are point-in-time values: they match the feature
    table built from the purchases up to the end of that month.
    """
    active_df = materialize(_compute_monthly_running_stats(purchases))
    months_df = active_df.agg(F.sort_array(F.collect_set("month")).alias("months"))
    calendar_df = materialize(
        months_df.selectExpr(
            "posexplode(months) AS (snapshot, month)", "size(months) AS n_snapshots"
        )
    )

    interval_ends_df = calendar_df.selectExpr(
        "month AS next_month", "snapshot AS until"
    )
    intervals_df = active_df.join(F.broadcast(calendar_df), "month").join(
        F.broadcast(interval_ends_df), "next_month", "left"
    )
    summary_cols = [
        name for name in active_df.columns if name not in ("month", "next_month")
    ]
    snapshots_df = intervals_df.selectExpr(
        *summary_cols,
        "explode(sequence(snapshot, coalesce(until, n_snapshots) - 1)) AS snapshot",
    )

    max_exprs = [
        F.max("mean_gap_days").alias("slowest"),
        F.max("last_ts").alias("latest"),
    ]
    stats_df = snapshots_df.join(
        F.broadcast(materialize(snapshots_df.groupBy("snapshot").agg(*max_exprs))),
        "snapshot",
    )
    components_df = stats_df.withColumns(
        {
            "fidelity": F.expr("n_orders * (slowest - mean_gap_days)"),
            "lifespan": F.col("life_months") + LIFESPAN_OFFSET,
        }
    )
    range_exprs = [
        F.array(F.min(name), F.max(name)).alias(f"{name}_range")
        for name in _CLTV_COMPONENTS
    ]
    spend, fidelity, lifespan = (
        rescaled(F.col(name), F.col(f"{name}_range")[0], F.col(f"{name}_range")[1])
        for name in _CLTV_COMPONENTS
    )
    return components_df.join(
        F.broadcast(components_df.groupBy("snapshot").agg(*range_exprs)), "snapshot"
    ).select(
        month_label("latest").alias("month"),
        *[name for name in summary_cols if name != "last_ts"],
        elapsed_days(F.col("last_ts"), F.col("latest")).alias("recency_days"),
        (spend * fidelity * lifespan).alias("cltv"),
    )
