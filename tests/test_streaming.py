"""Test that each stream matches its batch result with incremental, out-of-order input and restarts."""

import pyarrow.parquet as pq
import pytest

from patronage.queries import streams
from patronage.queries.loading import (
    INGEST_PURCHASE_EXPORT_SQL,
    VALIDATE_PURCHASE_EXPORT_SQL,
)
from patronage.queries.models import NAIVE_BAYES_PREDICT_SQL
from patronage.sources.schemas import TABLES
from patronage.sources.storage import read_appended
from patronage.sources.tables import read_table, stream_path
from patronage.streaming import customers, exports, feed, sales, scoring
from tests.compare import assert_matches_sql
from tests.stops import stopped_before


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path, output):
    """Stream a table as three files: interrupt the second micro-batch, restart, then process the third file."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(table_name, start_stream, interruption):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")

        def write_and_process(*file_indices):
            for index in file_indices:
                pq.write_table(
                    table.take(list(range(index, len(table), 3))),
                    input_dir / f"{index}.parquet",
                )
            start_stream(
                stream_path(
                    spark, str(input_dir), TABLES[table_name], files_per_batch=1
                ),
                output,
            ).awaitTermination()

        with interruption:
            write_and_process(2, 0)
        write_and_process()
        write_and_process(1)

    return run


def test_export_ingest(spark, awkward_dir, output, run_with_stops):
    run_with_stops(
        "export_lines", exports.start_ingest, stopped_before("quarantine", 1)
    )
    assert_matches_sql(
        exports.read_load_report(spark, output),
        streams.STREAM_EXPORT_INGEST_SQL,
        awkward_dir,
    )
    purchases_df, quarantine_df = (
        read_appended(spark, f"{output}/{name}") for name in ("purchases", "quarantine")
    )
    assert_matches_sql(
        purchases_df.drop("file_name"), INGEST_PURCHASE_EXPORT_SQL, awkward_dir
    )
    assert_matches_sql(
        quarantine_df.drop("raw_line"), VALIDATE_PURCHASE_EXPORT_SQL, awkward_dir
    )


def test_monthly_sales(spark, awkward_dir, output, run_with_stops):
    run_with_stops("purchases", sales.start_monthly_sales, stopped_before("months", 1))
    assert_matches_sql(
        sales.read_monthly_totals(spark, output),
        streams.STREAM_MONTHLY_SALES_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("table", ["customers/changes", "partials/changes"])
def test_customer_rollup(spark, awkward_dir, output, run_with_stops, table):
    run_with_stops(
        "purchases", customers.start_customer_rollup, stopped_before(table, 1)
    )
    # Spark replays a batch whose writes finished but whose commit was not recorded.
    customers.upsert_customers(read_table(spark, awkward_dir, "purchases"), 2, output)
    assert_matches_sql(
        customers.read_current_customers(spark, output),
        streams.STREAM_CUSTOMER_ROLLUP_SQL,
        awkward_dir,
    )


def _count_scanned_rows(df):
    """Execute the query and return the total number of rows decoded by its Parquet scans."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_small_batch_prunes_state_scan(spark, large_dir, output, monkeypatch):
    purchases_df = read_table(spark, large_dir, "purchases")
    customer_ids = sorted(
        row[0]
        for row in purchases_df.dropna().select("customer_id").distinct().collect()
    )
    is_late = f"nvl(customer_id IN ({customer_ids[10]}, {customer_ids[-10]}), false)"
    customers.upsert_customers(
        purchases_df.filter(f"NOT {is_late} OR txn_id % 2 = 0"), 0, output
    )

    full_scan_rows = _count_scanned_rows(
        spark.read.parquet(f"{output}/partials/changes/*").select("n_orders")
    )
    matched_df = customers.read_matching_partials(purchases_df.filter(is_late), output)
    assert 0 < _count_scanned_rows(matched_df) < full_scan_rows / 3
    monkeypatch.setattr(customers, "MAX_LOOKUPS", 1)
    assert set(
        customers.read_matching_partials(purchases_df.filter(is_late), output).collect()
    ) == set(matched_df.collect())

    customers.upsert_customers(
        purchases_df.filter(f"{is_late} AND txn_id % 2 = 1"), 1, output
    )
    assert_matches_sql(
        customers.read_current_customers(spark, output),
        streams.STREAM_CUSTOMER_ROLLUP_SQL,
        large_dir,
    )


def test_feed_quality(spark, awkward_dir, output, run_with_stops):
    run_with_stops(
        "purchase_feed", feed.start_feed, stopped_before("quality_counts", 1)
    )
    messages_df = read_appended(spark, f"{output}/messages")
    assert_matches_sql(messages_df, "SELECT DISTINCT * FROM purchase_feed", awkward_dir)
    assert_matches_sql(
        feed.read_delivery_quality(spark, output),
        streams.STREAM_FEED_QUALITY_SQL,
        awkward_dir,
    )


def test_churn_scoring_reuses_existing_model(
    spark, awkward_dir, output, run_with_stops
):
    train_df = read_table(spark, awkward_dir, "train_customers")
    scoring.train_if_missing(train_df, output)
    scoring.train_if_missing(train_df.filter("churn = 1"), output)
    run_with_stops(
        "test_customers", scoring.start_scoring, stopped_before("outcomes", 1)
    )
    assert_matches_sql(
        scoring.read_running_metrics(spark, output),
        streams.STREAM_CHURN_SCORING_SQL,
        awkward_dir,
    )
    expected_sql = f"SELECT customer_id, churn AS label, prediction FROM ({NAIVE_BAYES_PREDICT_SQL})"
    assert_matches_sql(
        read_appended(spark, f"{output}/predictions"), expected_sql, awkward_dir
    )
