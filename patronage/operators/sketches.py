"""Approximate summaries of the purchase log, computed in one scan with fixed-size state per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.functions.times import epoch_seconds, month_label, month_start
from patronage.operators.distributions import unpivot_columns
from patronage.operators.quantiles import QUARTILES

OVERALL_PERIOD = "all"


def _group_by_month(purchases: DataFrame) -> GroupedData:
    return purchases.groupBy(month_start("purchase_ts").alias("month"))


def _explode_periods(*labels: Column) -> Column:
    """Explode a month into the periods it rolls up to. Null timestamps count only toward the overall period."""
    return F.explode(F.array_compact(F.array(*labels, F.lit(OVERALL_PERIOD))))


def estimate_quartiles_by_month(
    purchases: DataFrame, columns: Sequence[str], sketch_size: int = 8192
) -> DataFrame:
    """Estimate the quartiles of integer columns per month and overall. Each estimate is an observed value.

    KLL sketches are built per month and merged for the overall period. The default size keeps the rank error within
    0.04% at 99% confidence, and within 0.1% for all practical purposes.
    """
    sketches = [
        F.expr(
            f"struct(count(`{name}`) AS n, kll_sketch_agg_bigint(`{name}`, {sketch_size}) AS sketch) AS `{name}`"
        )
        for name in columns
    ]
    monthly = unpivot_columns(
        _group_by_month(purchases).agg(*sketches), columns, ["month"]
    ).filter("value.n > 0")
    by_period = monthly.withColumn(
        "period", _explode_periods(month_label("month"))
    ).groupBy("period", "column_name")
    probabilities = F.lit(list(QUARTILES.values()))
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("value.sketch"), probabilities
    )
    merged = by_period.agg(F.sum("value.n").alias("n"), estimates.alias("estimates"))
    exploded = merged.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    )
    return exploded.selectExpr(
        "period", "column_name", "position + 1 AS quartile", "n", "estimate"
    )


def estimate_distinct_by_period(
    purchases: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Count rows and estimate distinct customers and timestamps per month, per year and overall.

    HyperLogLog sketches are built per month and merged for the longer periods. The default precision gives a
    standard error of 0.6%.
    """
    sketch_inputs = {
        "customers": F.col("customer_id"),
        "times": epoch_seconds("purchase_ts"),
    }
    monthly = _group_by_month(purchases).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    exploded = monthly.withColumn(
        "period", _explode_periods(month_label("month"), F.date_format("month", "yyyy"))
    )
    return exploded.groupBy("period").agg(F.sum("n_rows").alias("n_rows"), *estimates)
