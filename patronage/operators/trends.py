"""Sales trends by calendar period. Periods without purchases are not filled in.

Trends are computed from :func:`build_sales_facts`, whose measures are all additive. A single trend reads the facts
directly from the log; several trends can share one scan by using :func:`preaggregate_facts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import times
from patronage.operators.joins import with_table_stats
from patronage.operators.scaling import min_max_scale
from patronage.sources.scratch import materialize

TIMESTAMP_COLUMN = "purchase_ts"
MILLION = 1_000_000

_MEASURE_EXPRESSIONS = {
    "n_purchases": "1",
    "sales": "coalesce(total_amount, 0)",
    "n_amounts": "int(total_amount IS NOT NULL)",
    "n_returns": "int(returned <=> 1)",
    "n_missing": "int(returned IS NULL)",
    "sales_missing": "IF(returned IS NULL, coalesce(total_amount, 0), 0)",
    "n_churned": "int(churn <=> 1)",
    "n_labelled": "int(churn IS NOT NULL)",
}


def with_calendar_columns(purchases: DataFrame) -> DataFrame:
    """Add the calendar columns that trends are grouped by."""
    year = F.year(TIMESTAMP_COLUMN)
    return purchases.withColumns(
        {
            "purchase_date": F.to_date(TIMESTAMP_COLUMN),
            "time_of_day": times.time_of_day(TIMESTAMP_COLUMN),
            "month": times.month_label(TIMESTAMP_COLUMN),
            "year": year,
            "hour": F.hour(TIMESTAMP_COLUMN),
            "weekday": times.iso_weekday(TIMESTAMP_COLUMN),
            "year_weekday": times.concat_with_hyphen(
                year, times.iso_weekday(TIMESTAMP_COLUMN)
            ),
            "year_day_name": times.concat_with_hyphen(
                year, times.day_name(TIMESTAMP_COLUMN)
            ),
            "is_weekend": times.weekend_flag(TIMESTAMP_COLUMN),
        }
    )


def build_sales_facts(purchases: DataFrame, *segments: str) -> DataFrame:
    """Return the month, weekday, hour, ``segments`` and additive measures of each purchase that has a timestamp."""
    periods = {
        "month": times.month_start(TIMESTAMP_COLUMN),
        "weekday": times.iso_weekday(TIMESTAMP_COLUMN),
        "hour": F.hour(TIMESTAMP_COLUMN),
    }
    measure_exprs = [f"{sql} AS {name}" for name, sql in _MEASURE_EXPRESSIONS.items()]
    return (
        purchases.filter(F.isnotnull(TIMESTAMP_COLUMN))
        .withColumns(periods)
        .selectExpr(*periods, *segments, *measure_exprs)
    )


def sum_measures_by(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum every measure, grouped by ``keys``. Spark prunes the aggregates that are not used downstream."""
    return facts.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in _MEASURE_EXPRESSIONS]
    )


def preaggregate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate the facts by month, weekday, hour and segment, and materialize them for reuse across trends."""
    return materialize(
        sum_measures_by(
            facts, *[name for name in facts.columns if name not in _MEASURE_EXPRESSIONS]
        )
    )


def _aggregate_complete_months(
    facts: DataFrame, *measure_exprs: str, segments: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate by month and segment, excluding the log's last month, which is incomplete and would be understated."""
    monthly = materialize(
        sum_measures_by(facts, "month", *segments).selectExpr(
            "month", *segments, *measure_exprs
        )
    )
    complete_months = with_table_stats(monthly, unfinished=F.max("month")).filter(
        "month < unfinished"
    )
    return complete_months.drop("unfinished").withColumn(
        "month", times.month_label("month")
    )


_SALES_MILLIONS = f"sales / {MILLION} AS sales_millions"


def compute_monthly_sales(facts: DataFrame) -> DataFrame:
    """Compute sales per complete month."""
    return _aggregate_complete_months(facts, "sales", _SALES_MILLIONS)


def compute_monthly_sales_by(facts: DataFrame, segment: str) -> DataFrame:
    """Compute sales, mean amount and return count per complete month and non-null segment."""
    measure_exprs = [
        "sales",
        "try_divide(sales, n_amounts) AS mean_amount",
        "n_returns",
    ]
    return _aggregate_complete_months(
        facts, *measure_exprs, segments=(segment,)
    ).filter(F.isnotnull(segment))


def compute_monthly_sales_by_return_cohort(facts: DataFrame) -> DataFrame:
    """Compute purchase counts and sales per complete month, split by whether the return flag is null."""
    count_exprs = ["n_missing", "n_purchases - n_missing AS n_present"]
    return _aggregate_complete_months(
        facts, *count_exprs, "sales_missing", "sales - sales_missing AS sales_present"
    )


def compute_monthly_sales_and_churn(facts: DataFrame) -> DataFrame:
    """Compute monthly sales and purchase-level churn rate, each also scaled to [0, 1] to share a chart axis."""
    monthly = _aggregate_complete_months(
        facts, "sales", "try_divide(n_churned, n_labelled) AS churn_rate"
    )
    return min_max_scale(monthly, sales_scaled="sales", churn_scaled="churn_rate")


def compute_year_weekday_sales(facts: DataFrame) -> DataFrame:
    """Compute sales per calendar year and day of the week."""
    weekday_totals = sum_measures_by(
        facts.withColumn("year", F.year("month")), "year", "weekday"
    )
    weekday_totals = weekday_totals.withColumn(
        "year_weekday", times.concat_with_hyphen(F.col("year"), F.col("weekday"))
    )
    return weekday_totals.selectExpr(
        "year_weekday", "year", "weekday", "sales", _SALES_MILLIONS
    )


def compute_hourly_sales(facts: DataFrame) -> DataFrame:
    """Compute purchase counts and sales per hour of the day."""
    return sum_measures_by(facts, "hour").selectExpr(
        "hour", "n_purchases", "sales", _SALES_MILLIONS
    )


def compute_weekday_sales_by(facts: DataFrame, segment: str) -> DataFrame:
    """Compute sales per weekday and non-null segment, along with the weekday's total purchase count.

    A weekday with only null segments keeps one row, with a null segment and null sales.
    """
    segment_totals = materialize(
        sum_measures_by(facts, "weekday", segment).select(
            "weekday", segment, "n_purchases", "sales"
        )
    )
    weekday_totals = segment_totals.groupBy("weekday").agg(
        F.sum("n_purchases").alias("day_purchases"), F.count(segment).alias("n_known")
    )
    has_segment = F.isnotnull(segment)
    report_rows = segment_totals.join(F.broadcast(weekday_totals), "weekday").filter(
        has_segment | (F.col("n_known") == 0)
    )
    sales_millions = F.when(has_segment, F.col("sales") / MILLION)
    return report_rows.select(
        "weekday", segment, sales_millions.alias("sales_millions"), "day_purchases"
    )


def compute_weekday_segment_mean(facts: DataFrame, segment: str) -> DataFrame:
    """Compute each weekday's purchase count and the unweighted mean of sales across its non-null segments."""
    mean_sales = F.avg(F.when(F.isnotnull(segment), F.col("sales")))
    by_weekday = sum_measures_by(facts, "weekday", segment).groupBy("weekday")
    return by_weekday.agg(
        F.sum("n_purchases").alias("n_purchases"),
        F.count(segment).alias(f"n_{segment}s"),
        (mean_sales / MILLION).alias("mean_sales_millions"),
    )
