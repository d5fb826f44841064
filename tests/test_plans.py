"""Test the physical plan properties that scalability depends on, such as shuffle counts and column pruning."""

import re
import shutil

import pytest

from patronage.operators import rollup
from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.features import MODEL_FEATURES, build_customer_features
from patronage.operators.rollup import summarize_customers
from patronage.queries import (
    customers,
    distributions,
    evaluation,
    loading,
    streams,
    trends,
)
from patronage.sources.exports import read_purchase_csv
from patronage.sources.schemas import FLAGS, MEASURES
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def _get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("query", "shuffles", "columns"),
    [
        (
            loading.validate_purchase_export,
            0,
            ["line_id", "file_name", "line_no", "raw_line"],
        ),
        (loading.impute_returns_random, 0, ["txn_id", "customer_id", "returned"]),
        (trends.calendar_columns, 0, ["txn_id", "purchase_ts"]),
        (trends.hourly_sales, 1, ["purchase_ts", "total_amount"]),
        (
            customers.customer_age_classes,
            1,
            ["customer_id", "purchase_ts", "customer_age", "returned"],
        ),
        (evaluation.score_matrix, 2, ["fold", "model", "label", "score"]),
        (distributions.purchase_correlations, 1, [*MEASURES, *FLAGS]),
    ],
)
def test_plan_has_single_pruned_scan_and_no_python_udfs(
    spark, small_dir, plan_of, query, shuffles, columns
):
    plan = plan_of(query(spark, small_dir))
    assert (_count_shuffles(plan), _get_scanned_columns(plan)) == (shuffles, [columns])
    assert "EvalPython" not in plan and "Arrow" not in plan


def test_rollup_without_skew_uses_single_shuffle(spark, small_dir, plan_of):
    usable_df = filter_usable_purchases(read_table(spark, small_dir, "purchases"))
    plan = plan_of(
        summarize_customers(
            usable_df, mixes=MODEL_FEATURES.mixes(usable_df), median=True
        )
    )
    assert _count_shuffles(plan) == len(_get_scanned_columns(plan)) == 1
    assert (
        "PushedFilters: [IsNotNull(customer_id), IsNotNull(purchase_ts), IsNotNull(returned)]"
        in plan
    )


def test_guest_account_rollup_uses_skew_handling_and_matches_sql(
    spark, large_dir, plan_of, monkeypatch
):
    materialized_plans = []
    monkeypatch.setattr(
        rollup,
        "materialize",
        lambda df: materialized_plans.append(plan_of(df)) or materialize(df),
    )
    result_df = customers.customer_rollup(spark, large_dir)
    assert re.search(r"hashpartitioning\(customer_id#\d+L, day", materialized_plans[0])
    assert_matches_sql(result_df, customers.CUSTOMER_ROLLUP_SQL, large_dir)


def test_customer_features_scan_skewed_purchases_at_most_three_times(spark, large_dir):
    purchases_df = read_table(spark, large_dir, "purchases")
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    build_customer_features(
        purchases_df.mapInArrow(track_rows_read, purchases_df.schema)
    ).toArrow()
    assert 0 < rows_read.value <= 3 * purchases_df.count()


def test_trusted_csv_export_is_read_lazily_with_column_pruning(
    spark, tmp_path, plan_of
):
    plan = plan_of(read_purchase_csv(spark, str(tmp_path)).select("quantity"))
    assert (
        "Scan csv" in plan
        and "ExistingRDD" not in plan
        and _get_scanned_columns(plan) == [["Quantity"]]
    )


def test_stream_reads_table_from_directory_of_files(spark, small_dir, tmp_path):
    (tmp_path / "purchases.parquet").mkdir()
    for name in ("a", "b"):
        shutil.copy(
            f"{small_dir}/purchases.parquet",
            tmp_path / "purchases.parquet" / f"{name}.parquet",
        )
    baseline, actual = (
        streams.stream_monthly_sales(spark, path).collect()
        for path in (small_dir, str(tmp_path))
    )
    assert {row["month"]: 2 * row["sales"] for row in baseline} == {
        row["month"]: row["sales"] for row in actual
    }
