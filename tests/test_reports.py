"""Test that report output tables match the corresponding standalone queries."""

from patronage.plans.customer_report import (
    TIMESTAMP_COLUMNS,
    get_measure_columns,
    profile_customers,
)
from patronage.plans.purchase_report import profile_purchases
from patronage.queries import customers, distributions, quality, trends
from patronage.queries.shared_sql import (
    box_stats_sql,
    cells,
    customer_metrics_sql,
    density_sql,
    histogram_sql,
)
from patronage.sources.storage import read_published
from patronage.sources.tables import read_table
from tests.compare import assert_matches_sql


def _assert_tables_match_sql(spark, report_dir, data_dir, **sql_by_table):
    for table_name, sql in sql_by_table.items():
        assert_matches_sql(
            read_published(spark, f"{report_dir}/{table_name}"), sql, data_dir
        )


def test_purchase_report(spark, awkward_dir, tmp_path):
    profile_purchases(read_table(spark, awkward_dir, "purchases"), str(tmp_path))
    _assert_tables_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        headline=quality.TRANSACTION_PROFILE_REPORT_SQL,
        column_profile=quality.COLUMN_PROFILE_SQL,
        value_shares=quality.VALUE_SHARES_SQL,
        category_pair_counts=quality.CATEGORY_PAIR_COUNTS_SQL,
        payment_crosstabs=quality.PAYMENT_CROSSTABS_SQL,
        missing_returns_shares=quality.MISSING_RETURNS_SHARES_SQL,
        summary=distributions.DESCRIBE_PURCHASES_SQL,
        box_stats=distributions.PURCHASE_BOX_STATS_SQL,
        histograms=distributions.PURCHASE_HISTOGRAMS_SQL,
        density_curves=distributions.PURCHASE_DENSITY_CURVES_SQL,
        missing_returns_histograms=distributions.MISSING_RETURNS_HISTOGRAMS_SQL,
        correlations=distributions.PURCHASE_CORRELATIONS_SQL,
        feature_label_points=distributions.FEATURE_LABEL_POINTS_SQL,
        monthly_sales=trends.MONTHLY_SALES_SQL,
        monthly_sales_by_gender=trends.MONTHLY_SALES_BY_GENDER_SQL,
        missing_returns_monthly_sales=trends.MISSING_RETURNS_MONTHLY_SALES_SQL,
        year_weekday_sales=trends.YEAR_WEEKDAY_SALES_SQL,
        weekday_sales_by_gender=trends.WEEKDAY_SALES_BY_GENDER_SQL,
        hourly_sales=trends.HOURLY_SALES_SQL,
    )


def test_customer_report(spark, awkward_dir, tmp_path):
    profile_customers(read_table(spark, awkward_dir, "purchases"), str(tmp_path))
    _assert_tables_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        attribute_consistency=quality.ATTRIBUTE_CONSISTENCY_SQL,
        class_shares=customers.CUSTOMER_CLASS_SHARES_SQL,
        spend_by_churn_and_gender=customers.SPEND_BY_CHURN_AND_GENDER_SQL,
        slow_buyers=customers.SLOW_BUYERS_BY_ORDER_COUNT_SQL,
    )

    epoch_exprs = ", ".join(f"epoch({name}) AS {name}" for name in TIMESTAMP_COLUMNS)
    metrics_cte = f"WITH figures AS (SELECT * REPLACE ({epoch_exprs}) FROM {customer_metrics_sql(single_order_gap='NULL')})"
    measure_columns = get_measure_columns(read_published(spark, f"{tmp_path}/features"))
    unpivoted_sql = f"{metrics_cte} {cells('figures', [*measure_columns, *TIMESTAMP_COLUMNS], 'DOUBLE')}"
    _assert_tables_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        box_stats=box_stats_sql(
            f"{metrics_cte} {cells('figures', measure_columns, 'DOUBLE')}"
        ),
        density_curves=density_sql(unpivoted_sql, "column_name"),
        histograms=histogram_sql(unpivoted_sql, "column_name", whole=False),
    )
    assert read_published(spark, f"{tmp_path}/correlations").count() == 27 * 27
