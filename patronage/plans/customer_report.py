"""Profiling report for the customer base."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import epoch_seconds
from patronage.operators import distributions
from patronage.operators.correlation import (
    compute_correlation_matrix,
    compute_correlations,
)
from patronage.operators.features import (
    EXPLORATORY_FEATURES,
    compute_mean_spend_by,
    count_infrequent_buyers,
)
from patronage.operators.frequencies import compute_value_shares
from patronage.operators.quality import compute_attribute_consistency
from patronage.plans.preparation import publish_features
from patronage.sources.schemas import (
    CUSTOMER_ATTRIBUTES,
    numeric_columns,
    require_columns,
)
from patronage.sources.storage import publish_all

TIMESTAMP_COLUMNS = ["first_ts", "last_ts"]

# Column pairs that test the assumptions behind the lifetime-value score: do frequent buyers order more, have
# long-standing customers bought recently, and does the score correlate with churn?
CLTV_CHECK_PAIRS = {
    "orders_gap": ("n_orders", "mean_gap_days"),
    "recency_life": ("recency_days", "life_months"),
    "churn_cltv": ("churn", "cltv"),
}


def get_measure_columns(customers: DataFrame) -> list[str]:
    """Return the numeric feature columns, excluding the customer ID and binary flags."""
    age_flags = [name for name in customers.columns if name.startswith("age_")]
    return numeric_columns(
        customers, exclude=["customer_id", "churn", "is_male", *age_flags]
    )


def with_epoch_seconds(customers: DataFrame) -> DataFrame:
    """Convert the first and last purchase timestamps to epoch seconds."""
    return customers.withColumns(
        {name: epoch_seconds(name) for name in TIMESTAMP_COLUMNS}
    )


def compute_customer_consistency(purchases: DataFrame) -> DataFrame:
    """Measure how much churn, gender, name and age vary across each customer's rows in the cleaned log."""
    return compute_attribute_consistency(
        purchases.filter(F.isnotnull("returned")), "customer_id", CUSTOMER_ATTRIBUTES
    )


def compute_class_shares(customers: DataFrame) -> DataFrame:
    """Compute the share of customers by gender, churn and age class."""
    with_age_class = customers.withColumn(
        "age_class", EXPLORATORY_FEATURES.ages.label("age")
    )
    shares = compute_value_shares(
        with_age_class, ["is_male", "churn", "age_class"], decimals=1
    )
    return shares.selectExpr(
        "column_name AS attribute", "value", "n AS n_customers", "pct"
    )


def compute_cltv_checks(customers: DataFrame) -> DataFrame:
    """Compute the three correlations used to validate the lifetime-value score."""
    correlations = compute_correlations(customers, list(CLTV_CHECK_PAIRS.values()))
    labelled = correlations.replace(
        {column_a: name for name, (column_a, _) in CLTV_CHECK_PAIRS.items()},
        subset=["column_a"],
    )
    return labelled.selectExpr("column_a AS pair", "n AS n_customers", "corr")


def profile_customers(
    purchases: DataFrame, output: str, exact_densities: bool = True
) -> DataFrame:
    """Publish the exploratory feature table and its profile under ``output``, and return :func:`compute_cltv_checks`.

    Exact densities require 200 kernel evaluations per distinct value. With ``exact_densities`` disabled, values are
    binned first, and each curve's error is within 1% of its peak.
    """
    require_columns(purchases, CUSTOMER_ATTRIBUTES, "the purchase log")
    customers = publish_features(purchases, f"{output}/features", EXPLORATORY_FEATURES)
    numeric_customers = with_epoch_seconds(customers)
    profiled_columns = [*get_measure_columns(customers), *TIMESTAMP_COLUMNS]
    value_counts = distributions.materialize_value_counts(
        numeric_customers, profiled_columns
    )

    def build_density_curves() -> DataFrame:
        if exact_densities:
            return distributions.density_curves(value_counts)
        return distributions.compute_binned_density_curves(
            numeric_customers, profiled_columns
        ).drop("n")

    builders = {
        "correlations": lambda: compute_correlation_matrix(
            customers, numeric_columns(customers, ["customer_id"]), decimals=2
        ),
        "attribute_consistency": lambda: compute_customer_consistency(purchases),
        "box_stats": lambda: distributions.compute_box_stats(
            value_counts.filter(~F.col("column_name").isin(TIMESTAMP_COLUMNS))
        ),
        "histograms": lambda: distributions.compute_histogram(value_counts),
        "density_curves": build_density_curves,
        "class_shares": lambda: compute_class_shares(customers),
        "spend_by_churn_and_gender": lambda: compute_mean_spend_by(
            customers, "churn", "is_male"
        ),
        "slow_buyers": lambda: count_infrequent_buyers(customers),
        "score_checks": lambda: compute_cltv_checks(customers),
    }
    return publish_all(purchases.sparkSession, output, builders)["score_checks"]
