import pytest

from patronage.plans.feed import merge_feed, read_merged_log, refresh_lifetime_values
from patronage.queries.loading import (
    MERGE_PURCHASE_FEED_SQL,
    REFRESH_CUSTOMER_VALUES_SQL,
)
from patronage.sources.storage import read_appended
from patronage.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.stops import stopped_before

NULL_KEY_SQL = "SELECT DISTINCT * FROM purchase_feed WHERE customer_id IS NULL OR purchase_ts IS NULL"


@pytest.fixture
def inputs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "purchases"), read_table(
        spark, awkward_dir, "purchase_feed"
    )


def test_merge_resumes_after_failure_and_is_idempotent(
    spark, inputs, awkward_dir, tmp_path
):
    with stopped_before("purchases/changes", 2):
        merge_feed(*inputs, str(tmp_path))
    merge_feed(*inputs, str(tmp_path))
    files = set(tmp_path.rglob("*"))

    assert_matches_sql(
        merge_feed(*inputs, str(tmp_path)), MERGE_PURCHASE_FEED_SQL, awkward_dir
    )
    assert set(tmp_path.rglob("*")) == files
    assert_matches_sql(
        read_appended(spark, f"{tmp_path}/quarantine"), NULL_KEY_SQL, awkward_dir
    )
    assert read_merged_log(spark, str(tmp_path)).toPandas()["txn_id"].is_unique


@pytest.mark.parametrize(
    "early", ["feed_id % 2 = 0", "feed_id % 2 != 0", "batch_no = 10"]
)
def test_late_messages_merge_without_overwriting_newer_ones(
    spark, inputs, awkward_dir, tmp_path, early
):
    purchases, feed = inputs
    merge_feed(purchases, feed.where(early), str(tmp_path))
    assert_matches_sql(
        merge_feed(purchases, feed, str(tmp_path)), MERGE_PURCHASE_FEED_SQL, awkward_dir
    )
    assert_matches_sql(
        read_appended(spark, f"{tmp_path}/quarantine"), NULL_KEY_SQL, awkward_dir
    )


def test_out_of_order_incremental_refresh_matches_full_rebuild(
    inputs, awkward_dir, tmp_path
):
    purchases, feed = inputs
    refresh_lifetime_values(purchases, feed.where("batch_no = 10"), str(tmp_path))
    with stopped_before("summaries/changes", 1):
        refresh_lifetime_values(purchases, feed.where("batch_no = -1"), str(tmp_path))
    values = refresh_lifetime_values(
        purchases, feed.where("batch_no = 2"), str(tmp_path)
    )
    assert_matches_sql(values, REFRESH_CUSTOMER_VALUES_SQL, awkward_dir)
    assert values.where("customer_id = 103").isEmpty()

    summary_paths = set(tmp_path.glob("summaries/*/*"))
    assert_matches_sql(
        refresh_lifetime_values(purchases, feed, str(tmp_path)),
        REFRESH_CUSTOMER_VALUES_SQL,
        awkward_dir,
    )
    assert set(tmp_path.glob("summaries/*/*")) == summary_paths
