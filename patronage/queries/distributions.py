"""Distribution and correlation queries for the numeric columns of the purchase and customer tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import distributions, sketches
from patronage.operators.cleaning import (
    cast_time_and_flag_to_integers,
    with_return_cohort,
)
from patronage.operators.correlation import compute_correlation_matrix
from patronage.operators.distributions import materialize_value_counts
from patronage.plans.customer_report import (
    TIMESTAMP_COLUMNS,
    get_measure_columns,
    with_epoch_seconds,
)
from patronage.plans.purchase_report import (
    CHURN_COMPARISON_COLUMNS,
    COHORT_COMPARISON_COLUMNS,
    SUMMARY_COLUMNS,
    NUMERIC_COLUMNS,
)
from patronage.plans.scoring import compute_input_drift
from patronage.queries.customers import CUSTOMER_FEATURES_SQL
from patronage.queries.shared_sql import (
    box_stats_sql,
    cells,
    correlation_matrix_sql,
    density_sql,
    histogram_sql,
)
from patronage.sources.schemas import CUSTOMERS, MEASURES, numeric_columns
from patronage.sources.tables import read_table

_COHORT_SQL = "if(returned IS NULL, 'missing', 'present') AS cohort"
_CUSTOMER_NUMERIC_COLUMNS = [
    name for name in CUSTOMERS.names if name not in ("customer_id", *TIMESTAMP_COLUMNS)
]
_CUSTOMER_MEASURES = [
    name
    for name in _CUSTOMER_NUMERIC_COLUMNS
    if name not in ("churn", "is_male", "age_18_30", "age_30_70")
]
_BINNED_FEATURES = [
    name
    for name in _CUSTOMER_MEASURES
    if not name.startswith(("category_", "payment_"))
]
_MODEL_INPUTS = [name for name in _CUSTOMER_NUMERIC_COLUMNS if name != "churn"]


def _read_numeric_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_time_and_flag_to_integers(read_table(spark, data_dir, "purchases"))


def describe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each purchase measure."""
    return distributions.describe(
        materialize_value_counts(
            _read_numeric_purchases(spark, data_dir), SUMMARY_COLUMNS
        ),
        SUMMARY_COLUMNS,
    )


DESCRIBE_PURCHASES_SQL = f"""
WITH numbers AS (SELECT * REPLACE (epoch(purchase_ts) AS purchase_ts) FROM purchases),
figures AS (
    SELECT column_name, [count(value), avg(value), stddev_samp(value), min(value), quantile_cont(value, 0.25),
                         quantile_cont(value, 0.5), quantile_cont(value, 0.75), max(value)] AS found
    FROM ({cells("numbers", SUMMARY_COLUMNS, "DOUBLE")} UNION ALL SELECT unnest({SUMMARY_COLUMNS}), NULL) GROUP BY column_name)
SELECT *, round_even(value, 0)::BIGINT AS rounded
FROM (SELECT column_name, unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']) AS statistic,
             unnest(found) AS value
      FROM figures)"""


def purchase_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price, quantity, amount and age."""
    return distributions.compute_box_stats(
        materialize_value_counts(_read_numeric_purchases(spark, data_dir), MEASURES)
    )


PURCHASE_BOX_STATS_SQL = box_stats_sql(cells("purchases", MEASURES, "DOUBLE"))


def purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-bin histograms of the numeric purchase columns."""
    return distributions.compute_histogram(
        materialize_value_counts(
            _read_numeric_purchases(spark, data_dir), NUMERIC_COLUMNS
        )
    )


PURCHASE_HISTOGRAMS_SQL = histogram_sql(
    cells("purchases", NUMERIC_COLUMNS, "BIGINT"), "column_name"
)


def purchase_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of the numeric purchase columns, scaled to overlay their histograms."""
    return distributions.density_curves(
        materialize_value_counts(
            _read_numeric_purchases(spark, data_dir), NUMERIC_COLUMNS
        )
    )


PURCHASE_DENSITY_CURVES_SQL = density_sql(
    cells("purchases", NUMERIC_COLUMNS, "DOUBLE"), "column_name"
)


def missing_returns_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase histograms for null and non-null return flags, to check whether dropping nulls adds bias."""
    return distributions.compute_histogram(
        materialize_value_counts(
            with_return_cohort(_read_numeric_purchases(spark, data_dir)),
            COHORT_COMPARISON_COLUMNS,
            ["cohort"],
        )
    )


MISSING_RETURNS_HISTOGRAMS_SQL = histogram_sql(
    cells("purchases", COHORT_COMPARISON_COLUMNS, "BIGINT", _COHORT_SQL),
    "cohort, column_name",
)


def missing_returns_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase density curves for null and non-null return flags, comparable regardless of cohort size."""
    return distributions.density_curves(
        materialize_value_counts(
            with_return_cohort(_read_numeric_purchases(spark, data_dir)),
            COHORT_COMPARISON_COLUMNS,
            ["cohort"],
        )
    )


MISSING_RETURNS_DENSITY_CURVES_SQL = density_sql(
    cells("purchases", COHORT_COMPARISON_COLUMNS, "DOUBLE", _COHORT_SQL),
    "cohort, column_name",
)


def approx_purchase_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall quartiles of the purchase measures, within 0.1% rank error."""
    return sketches.estimate_quartiles_by_month(
        read_table(spark, data_dir, "purchases"), MEASURES
    )


def feature_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for each numeric column against churn, weighted by row count."""
    labeled_purchases = _read_numeric_purchases(spark, data_dir).dropna(subset="churn")
    return distributions.count_values(
        labeled_purchases, CHURN_COMPARISON_COLUMNS, ["churn"]
    ).select("column_name", "value", "churn", "n")


FEATURE_LABEL_POINTS_SQL = f"""
SELECT column_name, value, churn, count(*) AS n
FROM ({cells("purchases", CHURN_COMPARISON_COLUMNS, "BIGINT", "churn")}) WHERE churn IS NOT NULL GROUP BY ALL"""


def purchase_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric purchase columns."""
    return compute_correlation_matrix(
        read_table(spark, data_dir, "purchases"), NUMERIC_COLUMNS
    )


PURCHASE_CORRELATIONS_SQL = correlation_matrix_sql(
    "purchases", "txn_id", NUMERIC_COLUMNS
)


def customer_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all model inputs and churn, rounded to two decimals."""
    customers = read_table(spark, data_dir, "train_customers")
    return compute_correlation_matrix(
        customers, numeric_columns(customers, exclude=["customer_id"]), decimals=2
    )


CUSTOMER_FEATURE_CORRELATIONS_SQL = correlation_matrix_sql(
    "train_customers", "customer_id", _CUSTOMER_NUMERIC_COLUMNS, 2
)


def customer_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a feature value outside the 1.5 * IQR fences."""
    customers = read_table(spark, data_dir, "train_customers")
    return distributions.find_outliers(
        customers, "customer_id", get_measure_columns(customers)
    )


CUSTOMER_FEATURE_OUTLIERS_SQL = f"""
SELECT customer_id, column_name, value, if(value < q1, 'low', 'high') AS side, q1, q3
FROM (SELECT *, quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3
      FROM ({cells("train_customers", _CUSTOMER_MEASURES, "DOUBLE", "customer_id")})
      WINDOW own AS (PARTITION BY column_name))
WHERE value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9"""


def customer_feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the customer features."""
    customers = read_table(spark, data_dir, "train_customers")
    return distributions.compute_box_stats(
        materialize_value_counts(customers, get_measure_columns(customers))
    )


CUSTOMER_FEATURE_BOX_STATS_SQL = box_stats_sql(
    cells("train_customers", _CUSTOMER_MEASURES, "DOUBLE")
)


def customer_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the customer measures, excluding purchase mix, using 15 equal-width, left-closed bins."""
    counts = materialize_value_counts(
        read_table(spark, data_dir, "train_customers"), _BINNED_FEATURES
    )
    return distributions.compute_histogram(counts).withColumnRenamed("n", "n_customers")


CUSTOMER_FEATURE_HISTOGRAMS_SQL = f"""
SELECT * RENAME (n AS n_customers)
FROM ({histogram_sql(cells("train_customers", _BINNED_FEATURES, "DOUBLE"), "column_name", whole=False)})"""


def customer_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model input between the training set and current customers."""
    return compute_input_drift(
        read_table(spark, data_dir, "train_customers"),
        read_table(spark, data_dir, "purchases"),
    )


CUSTOMER_FEATURE_DRIFT_SQL = f"""
WITH today AS ({CUSTOMER_FEATURES_SQL}),
items AS (
    SELECT *, round_even(value, 9) AS level
    FROM ({cells("train_customers", _MODEL_INPUTS, "DOUBLE", "true AS old")}
          UNION ALL {cells("today", _MODEL_INPUTS, "DOUBLE", "false AS old")})),
shares AS (
    SELECT *, sum(old::INT) OVER so_far / nullif(sum(old::INT) OVER whole, 0)
              - sum(1 - old::INT) OVER so_far / nullif(sum(1 - old::INT) OVER whole, 0) AS apart,
           level NOT BETWEEN min(level) FILTER (old) OVER whole AND max(level) FILTER (old) OVER whole AS outside
    FROM items WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY level))
SELECT column_name, count(*) FILTER (old) AS n_train, count(*) FILTER (NOT old) AS n_current,
       avg(value) FILTER (old) AS train_mean, avg(value) FILTER (NOT old) AS current_mean,
       sum(outside::INT) FILTER (NOT old)::BIGINT AS n_outside, max(abs(apart)) AS distance
FROM (SELECT unnest({_MODEL_INPUTS}) AS column_name) LEFT JOIN shares USING (column_name)
GROUP BY column_name"""


def approx_customer_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer feature density curves, excluding purchase mix, with error within 1% of each curve's peak."""
    customers = read_table(spark, data_dir, "train_customers")
    columns = [
        name
        for name in get_measure_columns(customers)
        if not name.startswith(("category_", "payment_"))
    ]
    return distributions.compute_binned_density_curves(
        with_epoch_seconds(customers), [*columns, *TIMESTAMP_COLUMNS]
    ).drop("height")
