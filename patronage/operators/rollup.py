"""Skew-aware aggregation of purchases to one row per customer.

Regular customers need a single shuffle. Purchases of heavy customers, such as a shared guest account, are never
collected in one task:

* Sums, counts, minima and maxima are partial aggregates (*partials*). They merge in any order, so they are combined
  before every shuffle.
* Gaps between purchases on the same day are 0 whole days, so the mean gap needs only each day's first and last time.
* The median price needs only a count per distinct price.

All functions expect usable purchases (see :func:`patronage.operators.cleaning.filter_usable_purchases`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import rounded_ratio
from patronage.functions.times import (
    elapsed_days,
    calendar_months_between,
    weekend_flag,
)
from patronage.operators.mix import Mix
from patronage.operators.ordering import with_previous_value, with_running_totals
from patronage.operators.quantiles import (
    MAX_VALUES_PER_TASK,
    interpolated_quantile,
    with_cumulative_counts,
)
from patronage.operators.skew import split_heavy_keys
from patronage.sources.scratch import materialize

CUSTOMER_KEY = "customer_id"

# Purchase columns required for a summary without mixes or a median.
SUMMARY_INPUT_COLUMNS = [
    CUSTOMER_KEY,
    "purchase_ts",
    "total_amount",
    "quantity",
    "returned",
    "gender",
    "churn",
    "customer_age",
]

# Partials merged with min or max. All others are summed.
_MIN_MAX_AGGREGATES = {
    "first_ts": "min",
    "last_ts": "max",
    "is_male": "max",
    "churn": "min",
    "age": "min",
}


def _partial_columns(mixes: Sequence[Mix] = ()) -> list[Column]:
    base_exprs = [
        "1L AS n_orders",
        "total_amount AS spend",
        "int(total_amount IS NOT NULL) AS n_amounts",
        "quantity",
        "int(quantity IS NOT NULL) AS n_quantities",
        "returned AS n_returns",
        "purchase_ts AS first_ts",
        "purchase_ts AS last_ts",
        "int(gender <=> 'Male') AS is_male",
        "churn",
        "customer_age AS age",
    ]
    mix_indicators = [column for mix in mixes for column in mix.indicators()]
    return [
        *map(F.expr, base_exprs),
        weekend_flag("purchase_ts").alias("n_weekend"),
        *mix_indicators,
    ]


def build_partials(purchases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project each purchase to its partial aggregates, along with the customer key and the ``keep`` columns."""
    return purchases.select(CUSTOMER_KEY, *keep, *_partial_columns())


def _merge_expressions(partials: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"{_MIN_MAX_AGGREGATES.get(name, 'sum')}({name}) AS {name}")
        for name in partials.columns
        if name not in keys
    ]


def merge_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partials, grouping by customer and any additional ``keys``."""
    return partials.groupBy(CUSTOMER_KEY, *keys).agg(
        *_merge_expressions(partials, [CUSTOMER_KEY, *keys])
    )


def finalize_partials(merged: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Compute totals, means and shares from one row of partials per customer, and append ``extra_columns``."""
    metrics = [
        "coalesce(spend, 0) AS total_spend",
        "try_divide(spend, n_amounts) AS mean_spend",
        *(["median_price"] if "median_price" in merged.columns else []),
        "coalesce(quantity, 0) AS total_quantity",
        "try_divide(quantity, n_quantities) AS mean_quantity",
        "n_returns / n_orders AS return_rate",
        "n_orders",
        "last_ts",
        "first_ts",
        "n_weekend / n_orders AS weekend_share",
        "is_male",
        "churn",
        "age",
    ]
    return merged.select(CUSTOMER_KEY, *map(F.expr, metrics), *extra_columns)


def compute_customer_totals(purchases: DataFrame) -> DataFrame:
    """Compute the per-customer metrics that do not depend on row order and so need no skew handling."""
    return finalize_partials(merge_partials(build_partials(purchases)))


def summarize_customers(
    purchases: DataFrame,
    single_order_gap: float | None = 0.0,
    mixes: Sequence[Mix] = (),
    median: bool = False,
) -> DataFrame:
    """Return the metrics of :func:`compute_customer_totals` plus ``mean_gap_days`` and ``life_months``.

    Also adds the share columns for any ``mixes``, and ``median_price`` if ``median`` is set.

    Each gap between successive purchases is floored to whole days before the mean is taken and rounded half-even.
    A customer with one order has no gap and gets ``single_order_gap``.
    """
    partial_cols = _partial_columns(mixes)
    regular, heavy = split_heavy_keys(purchases, CUSTOMER_KEY)
    merged = _aggregate_full_histories(regular, partial_cols, median)
    if heavy is not None:
        merged = merged.unionByName(
            _aggregate_via_daily_partials(heavy, partial_cols, median)
        )

    mean_gap = F.coalesce(
        rounded_ratio(F.zeroifnull("gap_days"), F.col("n_orders") - 1),
        F.lit(single_order_gap),
    )
    return finalize_partials(
        merged,
        mean_gap.alias("mean_gap_days"),
        calendar_months_between("first_ts", "last_ts").alias("life_months"),
        *[share for mix in mixes for share in mix.shares()],
    )


def _gap_days(start: str, end: str) -> Column:
    """Return the whole days between the ``end`` of the customer's previous row and the ``start`` of the current row."""
    previous_end = F.expr(
        f"lag({end}) OVER (PARTITION BY {CUSTOMER_KEY} ORDER BY {start})"
    )
    return elapsed_days(previous_end, F.col(start)).alias("gap_days")


def _aggregate_full_histories(
    purchases: DataFrame, partial_cols: list[Column], median: bool
) -> DataFrame:
    """Aggregate each customer's full history. The windows and the aggregation share one shuffle by customer."""
    window_cols = [_gap_days("purchase_ts", "purchase_ts")]
    if median:
        by_price = f"PARTITION BY {CUSTOMER_KEY} ORDER BY product_price NULLS LAST"
        row_number = f"row_number() OVER ({by_price})"
        n = f"count(product_price) OVER ({by_price} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        # Weight the middle price by 1, or the two middle prices by 0.5 each, so that the sum is the median.
        weight = f"get(array(1D, 0.5D), int(abs({row_number} * 2L - {n} - 1)))"
        window_cols.append(F.expr(f"product_price * {weight} AS median_price"))
    windowed = purchases.select("*", *window_cols)
    return merge_partials(
        windowed.select(
            CUSTOMER_KEY, *windowed.columns[-len(window_cols) :], *partial_cols
        )
    )


def _aggregate_via_daily_partials(
    purchases: DataFrame, partial_cols: list[Column], median: bool
) -> DataFrame:
    """Aggregate by day and then by customer, so that a customer's window has at most one row per calendar day."""
    day = F.to_date("purchase_ts").alias("day")
    if not median:
        return _merge_daily_partials(
            merge_partials(purchases.select(CUSTOMER_KEY, day, *partial_cols), "day")
        )

    # Grouping sets aggregate by day and by price in one scan. Only the per-price rows have a null day.
    partials = purchases.select(CUSTOMER_KEY, day, "product_price", *partial_cols)
    keys = partials.columns[:3]
    grouped = partials.groupingSets(
        [[CUSTOMER_KEY, "day"], [CUSTOMER_KEY, "product_price"]], *keys
    )
    aggregated = materialize(grouped.agg(*_merge_expressions(partials, keys)))
    merged = _merge_daily_partials(
        aggregated.filter("day IS NOT NULL").drop("product_price")
    )
    return with_median_price(merged, aggregated.filter("day IS NULL"))


def with_day_gaps(days: DataFrame) -> DataFrame:
    """Add ``gap_days`` to per-customer daily partials. Its sum equals the sum of all the customer's purchase gaps."""
    return days.select("*", _gap_days("first_ts", "last_ts"))


def _merge_daily_partials(days: DataFrame) -> DataFrame:
    return merge_partials(with_day_gaps(days).drop("day"))


def with_median_price(customers: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each customer's exact ``median_price``, computed from ``n_orders`` counts per ``product_price``."""
    non_null = prices.filter(F.isnotnull("product_price"))
    counts = non_null.groupBy(CUSTOMER_KEY, F.col("product_price").alias("value")).agg(
        F.sum("n_orders").alias("n")
    )
    # With few distinct prices, every customer's counts fit in one task. Otherwise, rank large customers in slices.
    fits_task = (
        non_null.agg(F.approx_count_distinct("product_price", rsd=0.15)).first()[0]
        <= MAX_VALUES_PER_TASK
    )
    ranked = (
        with_cumulative_counts(counts, [CUSTOMER_KEY])
        if fits_task
        else with_running_totals(counts, [CUSTOMER_KEY], ["value"], n="n")
    )
    medians = ranked.groupBy(CUSTOMER_KEY).agg(
        interpolated_quantile(0.5).alias("median_price")
    )
    return customers.join(medians, CUSTOMER_KEY, "left")


def compute_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Number each customer's purchases chronologically and compute the whole days since the previous purchase."""
    ordered = with_previous_value(
        purchases.select("txn_id", CUSTOMER_KEY, "purchase_ts"),
        CUSTOMER_KEY,
        "purchase_ts",
        "txn_id",
    )
    ordered = ordered.withColumnsRenamed(
        {"place": "order_no", "previous": "previous_ts"}
    )
    return ordered.withColumn(
        "gap_days", elapsed_days(F.col("previous_ts"), F.col("purchase_ts"))
    )
