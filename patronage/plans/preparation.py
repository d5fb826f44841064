"""Jobs that ingest raw exports and build the cleaned log and the customer feature table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.backtest import (
    TEST_MONTHS,
    backtest_customer_values,
    lift_by_decile,
)
from patronage.operators.cleaning import clean_purchases
from patronage.operators.features import (
    MODEL_FEATURES,
    FeatureSpec,
    build_customer_features,
)
from patronage.operators.history import build_value_history
from patronage.sources.exports import (
    parse_accepted_rows,
    read_csv_archive,
    read_export_lines,
    get_rejected_lines,
)
from patronage.sources.scratch import with_fixed_splits
from patronage.sources.storage import publish, publish_all


def ingest_exports(lines: DataFrame, output: str) -> DataFrame:
    """Publish valid lines to ``<output>/purchases`` and rejected lines to ``quarantine``, and return the purchases."""
    builders = {
        "purchases": lambda: parse_accepted_rows(lines).drop("file_name"),
        "quarantine": lambda: get_rejected_lines(lines),
    }
    return publish_all(lines.sparkSession, output, builders)["purchases"]


def ingest_files(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Run :func:`ingest_exports` on a directory of CSV files."""
    with with_fixed_splits(spark):
        return ingest_exports(read_export_lines(spark, input_dir), output)


def load_archive(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Publish a directory of standard CSV files at ``output`` as one log, numbered in file order, and return it."""
    with with_fixed_splits(spark):
        return publish(read_csv_archive(spark, input_dir), output)


def publish_clean_purchases(purchases: DataFrame, output: str) -> DataFrame:
    """Publish the cleaned log at ``output``, and return the published table."""
    return publish(clean_purchases(purchases), output)


def publish_features(
    purchases: DataFrame, output: str, spec: FeatureSpec = MODEL_FEATURES
) -> DataFrame:
    """Publish the customer features at ``output``, and return the published table."""
    return publish(build_customer_features(purchases, spec), output)


def publish_value_history(purchases: DataFrame, output: str) -> DataFrame:
    """Publish each customer's month-end lifetime values at ``output``, and return the published table."""
    return publish(build_value_history(purchases), output)


def backtest_lifetime_values(
    purchases: DataFrame, output: str, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Publish ``customers`` (prior lifetime value and holdout spend) and ``lift`` by decile, and return the lift."""
    customers = publish(
        backtest_customer_values(purchases, test_months), f"{output}/customers"
    )
    return publish(lift_by_decile(customers), f"{output}/lift")
