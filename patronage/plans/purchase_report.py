"""Exploratory profiling report for the raw purchase log."""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import percent, total
from patronage.operators import distributions, frequencies, quality, trends
from patronage.operators.cleaning import (
    cast_time_and_flag_to_integers,
    with_return_cohort,
)
from patronage.operators.correlation import compute_correlation_matrix
from patronage.operators.features import PAYMENT_METHODS
from patronage.operators.ranking import get_top_rows
from patronage.session import run_concurrently
from patronage.sources.schemas import (
    CATEGORICALS,
    FLAGS,
    MEASURES,
    PURCHASE_KEY,
    PURCHASES,
    require_columns,
)
from patronage.sources.scratch import materialize
from patronage.sources.storage import Builders, publish, publish_all

NUMERIC_COLUMNS = [*MEASURES, *FLAGS]
SUMMARY_COLUMNS = [*NUMERIC_COLUMNS, "purchase_ts"]

# Columns compared with each other to detect duplicate columns.
AGREEMENT_COLUMNS = sorted([*NUMERIC_COLUMNS, "age"])

# Columns compared between purchases with and without a return flag, and between churned and retained customers.
COHORT_COMPARISON_COLUMNS = [*MEASURES, "churn"]
CHURN_COMPARISON_COLUMNS = [*MEASURES, "returned"]


def build_previews(purchases: DataFrame) -> DataFrame:
    """Preview the log's first rows, its first returns, and the rows with the lowest and highest customer IDs."""
    projected = purchases.select(
        "txn_id", "customer_id", "purchase_ts", "total_amount", "returned"
    )
    non_null = projected.dropna(subset=["customer_id", "returned"])
    previews = {
        "first": get_top_rows(projected, ["txn_id"], 3),
        "returned": get_top_rows(projected.filter("returned = 1"), ["txn_id"], 5),
        "lowest_customers": get_top_rows(non_null, ["customer_id", "txn_id"], 5),
        "highest_customers": get_top_rows(
            non_null, ["customer_id", "txn_id"], 5, descending=True
        ),
    }
    labelled = [
        df.select(F.lit(name).alias("preview"), "*") for name, df in previews.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def build_payment_crosstabs(purchases: DataFrame, weight: str = "1") -> DataFrame:
    """Count purchases per payment method, by product category and by gender."""
    return frequencies.build_crosstabs(
        purchases,
        ["product_category", "gender"],
        "payment_method",
        PAYMENT_METHODS,
        weight,
    )


def profile_purchases(purchases: DataFrame, output: str) -> DataFrame:
    """Publish the profile tables under ``output``, and return the single-row ``headline`` derived from them.

    The log is first pre-aggregated by value, by category and by calendar period; most tables read only those aggregates.
    """
    spark = purchases.sparkSession
    numeric_purchases = cast_time_and_flag_to_integers(
        require_columns(purchases, PURCHASES.names, "the purchase log")
    )
    sections = {
        "distributions": lambda: _get_distribution_builders(numeric_purchases),
        "categories": lambda: _get_category_builders(numeric_purchases),
        "trends": lambda: _get_trend_builders(purchases),
        "columns": lambda: _get_quality_builders(purchases),
    }

    def publish_section(name: str) -> dict[str, DataFrame]:
        return publish_all(spark, output, sections[name]())

    published = run_concurrently(
        spark, {name: partial(publish_section, name) for name in sections}
    )
    return publish(_build_headline(ChainMap(*published.values())), f"{output}/headline")


def _get_distribution_builders(numeric_purchases: DataFrame) -> Builders:
    labelled = with_return_cohort(numeric_purchases).withColumn("label", F.col("churn"))
    value_counts = distributions.materialize_value_counts(
        labelled, NUMERIC_COLUMNS, ["cohort", "label"]
    )

    def aggregate_counts(columns: list[str], *group_keys: str) -> DataFrame:
        selected_counts = value_counts.filter(F.col("column_name").isin(columns))
        return selected_counts.groupBy(*group_keys, "column_name", "value").agg(
            F.sum("n").alias("n")
        )

    overall = materialize(aggregate_counts(NUMERIC_COLUMNS))
    by_cohort = materialize(aggregate_counts(COHORT_COMPARISON_COLUMNS, "cohort"))
    by_churn = aggregate_counts(CHURN_COMPARISON_COLUMNS, "label").dropna()

    def build_summary() -> DataFrame:
        # Timestamps are nearly unique, so their value counts are expensive and are computed only for this table.
        return distributions.describe(
            overall.unionByName(
                distributions.materialize_value_counts(
                    numeric_purchases, ["purchase_ts"]
                )
            ),
            SUMMARY_COLUMNS,
        )

    return {
        "summary": build_summary,
        "box_stats": lambda: distributions.compute_box_stats(
            overall.filter(F.col("column_name").isin(MEASURES))
        ),
        "histograms": lambda: distributions.compute_histogram(overall),
        "density_curves": lambda: distributions.density_curves(overall),
        "missing_returns_histograms": lambda: distributions.compute_histogram(
            by_cohort
        ),
        "feature_label_points": lambda: by_churn.selectExpr(
            "column_name", "value", "label AS churn", "n"
        ),
    }


def _get_category_builders(numeric_purchases: DataFrame) -> Builders:
    joint_counts = materialize(
        numeric_purchases.groupBy(*CATEGORICALS, *FLAGS).agg(F.count("*").alias("n"))
    )
    return {
        "value_shares": lambda: frequencies.compute_value_shares(
            joint_counts, [*CATEGORICALS, *FLAGS], weight="n"
        ),
        "category_pair_counts": lambda: frequencies.count_value_pairs(
            joint_counts, CATEGORICALS, weight="n"
        ),
        "payment_crosstabs": lambda: build_payment_crosstabs(joint_counts, weight="n"),
        "missing_returns_shares": lambda: frequencies.compute_shares_by_missingness(
            joint_counts, CATEGORICALS, "returned", weight="n"
        ),
    }


def _get_trend_builders(purchases: DataFrame) -> Builders:
    facts = trends.preaggregate_facts(trends.build_sales_facts(purchases, "gender"))
    return {
        "monthly_sales": lambda: trends.compute_monthly_sales(facts),
        "monthly_sales_by_gender": lambda: trends.compute_monthly_sales_by(
            facts, "gender"
        ),
        "missing_returns_monthly_sales": lambda: trends.compute_monthly_sales_by_return_cohort(
            facts
        ),
        "year_weekday_sales": lambda: trends.compute_year_weekday_sales(facts),
        "weekday_sales_by_gender": lambda: trends.compute_weekday_sales_by(
            facts, "gender"
        ),
        "hourly_sales": lambda: trends.compute_hourly_sales(facts),
    }


def _get_quality_builders(purchases: DataFrame) -> Builders:
    return {
        "column_profile": lambda: quality.profile_columns(purchases),
        "column_agreement": lambda: quality.compute_column_agreement(
            purchases, AGREEMENT_COLUMNS
        ),
        "rows_per_event": lambda: quality.count_keys_by_size(purchases, PURCHASE_KEY),
        "correlations": lambda: compute_correlation_matrix(purchases, NUMERIC_COLUMNS),
    }


def _build_headline(tables: Mapping[str, DataFrame]) -> DataFrame:
    def get_column_metric(name: str, metric: Column) -> Column:
        return F.when(F.col("column_name") == name, metric)

    def compute_flag_percent(name: str) -> Column:
        n = F.col("n")
        share = percent(
            total(get_column_metric(name, F.when(F.col("value") == "1", n))),
            total(get_column_metric(name, n)),
        )
        return tables["value_shares"].agg(share).scalar()

    profile = tables["column_profile"].agg(
        F.max("n_rows").alias("n_rows"),
        F.expr("int(count_if(column_name != 'txn_id')) AS n_columns"),
        F.max(get_column_metric("customer_id", F.col("n_distinct"))).alias(
            "n_customers"
        ),
        F.max(get_column_metric("purchase_ts", F.col("n_distinct"))).alias("n_times"),
        F.max(get_column_metric("returned", F.col("null_pct"))).alias(
            "missing_returns_pct"
        ),
    )
    age_agreement = tables["column_agreement"].filter(
        "column_a = 'age' AND column_b = 'customer_age'"
    )
    duplicate_key_counts = tables["rows_per_event"].filter("n_rows > 1")
    return profile.select(
        "n_rows",
        "n_columns",
        age_agreement.select("n_equal").scalar().alias("n_age_equal"),
        "n_customers",
        "n_times",
        duplicate_key_counts.agg(total(F.col("n_rows") * F.col("n_keys")))
        .scalar()
        .alias("n_duplicate_event_rows"),
        "missing_returns_pct",
        compute_flag_percent("returned").alias("returned_pct"),
        compute_flag_percent("churn").alias("churn_pct"),
        tables["monthly_sales"]
        .agg(total("sales"))
        .scalar()
        .alias("complete_month_sales"),
    )
