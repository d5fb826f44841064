"""Incremental jobs that apply a feed of new, late-arriving and corrected purchases to stored tables.

A purchase is keyed by customer ID and timestamp. The latest message for a key replaces the entire row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.features import CLTV_INPUT_COLUMNS, with_lifetime_value
from patronage.operators.joins import join_per_key, exclude_keys
from patronage.operators.rollup import SUMMARY_INPUT_COLUMNS, summarize_customers
from patronage.session import run_concurrently
from patronage.sources.schemas import (
    PURCHASE_COLUMNS,
    PURCHASE_FEED,
    PURCHASE_KEY,
    PURCHASES,
    require_columns,
)
from patronage.sources.scratch import materialize
from patronage.sources.storage import (
    KeyedTable,
    append_once,
    list_committed_versions,
    get_next_version,
    publish,
    read_appended,
)


def _has_key() -> Column:
    return F.isnotnull("customer_id") & F.isnotnull("purchase_ts")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per purchase. Each task deduplicates before the shuffle, so duplicates are cheap."""
    latest_first = Window.partitionBy(*PURCHASE_KEY).orderBy(
        F.desc("batch_no"), F.desc("feed_id")
    )
    ranked = feed.filter(_has_key()).withColumn(
        "place", F.row_number().over(latest_first)
    )
    return ranked.filter("place = 1").drop("place")


def merge_feed(purchases: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Upsert the feed's batches, in order, into ``<output>/purchases``, which is initialized from the log.

    Each batch's new messages are first staged as a version in ``<output>/messages``. Each version is merged exactly
    once, so a rerun resumes from the first unapplied one, and messages that arrive after the rest of their batch get
    their own version. Messages with a null customer ID or timestamp go to ``<output>/quarantine``. Returns the merged
    table, with each row's origin.
    """
    spark = purchases.sparkSession
    require_columns(feed, PURCHASE_FEED.names, "the purchase feed")
    require_columns(purchases, PURCHASES.names, "the purchase log")
    table = KeyedTable(spark, f"{output}/purchases", PURCHASE_KEY)
    messages_path = f"{output}/messages"

    setup_tasks = {
        "messages": lambda: _stage_new_messages_by_batch(feed, messages_path)
    }
    if not table.has_base():
        log_rows = purchases.selectExpr(
            "'log' AS origin", "txn_id AS origin_id", *PURCHASE_COLUMNS
        )
        setup_tasks["base"] = lambda: table.create(log_rows)
    new_versions = run_concurrently(spark, setup_tasks)["messages"]
    version_paths = list_committed_versions(spark, messages_path)
    reader = spark.read.schema(feed.schema)
    staged = {version: reader.parquet(path) for version, path in version_paths.items()}

    def merge_pending_versions() -> None:
        for version in sorted(set(version_paths) - table.applied()):
            # This run's versions are in batch order, so only versions from earlier runs can contain a newer message.
            prior_paths = [
                path
                for other_version, path in version_paths.items()
                if other_version < version and other_version not in new_versions
            ]
            updates = (
                _drop_superseded_messages(staged[version], reader.parquet(*prior_paths))
                if prior_paths
                else get_latest_messages(staged[version])
            )
            table.upsert(
                updates.selectExpr(
                    "'feed' AS origin", "feed_id AS origin_id", *PURCHASE_COLUMNS
                ),
                version,
            )

    def quarantine_null_keys() -> None:
        for version in sorted(
            set(version_paths)
            - set(list_committed_versions(spark, f"{output}/quarantine"))
        ):
            append_once(
                staged[version].filter(~_has_key()), f"{output}/quarantine", version
            )

    run_concurrently(
        spark, {"purchases": merge_pending_versions, "quarantine": quarantine_null_keys}
    )
    return table.read()


def _stage_new_messages_by_batch(feed: DataFrame, messages_path: str) -> set[int]:
    """Stage new messages as one version per batch, and return the version numbers added."""
    spark = feed.sparkSession
    if next_version := get_next_version(spark, messages_path):
        new_messages = feed.distinct().join(
            read_appended(spark, messages_path), "feed_id", "left_anti"
        )
        feed = materialize(new_messages)
    batch_numbers = sorted(
        row["batch_no"] for row in feed.select("batch_no").distinct().collect()
    )
    write_tasks = {
        version: partial(
            append_once,
            feed.filter(F.col("batch_no") == batch_no).distinct(),
            messages_path,
            version,
        )
        for version, batch_no in enumerate(batch_numbers, next_version)
    }
    return set(run_concurrently(spark, write_tasks))


def _drop_superseded_messages(staged: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the latest staged message for each purchase, unless a newer message has already been merged."""
    same_or_later_batches = merged.filter(
        F.col("batch_no") >= staged.first()["batch_no"]
    )
    combined = staged.withColumn("is_new", F.lit(True)).unionByName(
        same_or_later_batches.withColumn("is_new", F.lit(False))
    )
    return get_latest_messages(combined).filter("is_new")


def read_merged_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the :func:`merge_feed` table as a log for downstream jobs. Log rows get even IDs and feed rows odd IDs."""
    merged = KeyedTable(spark, f"{output}/purchases", PURCHASE_KEY).read()
    return merged.selectExpr(
        "origin_id * 2 + int(origin = 'feed') AS txn_id", *PURCHASE_COLUMNS
    )


def refresh_lifetime_values(
    purchases: DataFrame, feed: DataFrame, output: str
) -> DataFrame:
    """Incrementally refresh ``<output>/values`` from a feed, which may contain all batches so far or only new ones.

    Only customers affected by new messages are reaggregated and upserted into ``<output>/summaries``. Recency and
    lifetime value are relative to all other customers, so they are then recomputed for every customer from those
    summaries. The result matches a full rebuild.
    """
    spark = purchases.sparkSession
    require_columns(purchases, PURCHASE_COLUMNS, "the purchase log")
    require_columns(feed, PURCHASE_FEED.names, "the purchase feed")
    summaries = KeyedTable(spark, f"{output}/summaries", ["customer_id"])
    messages_path = f"{output}/messages"

    setup_tasks = {"messages": lambda: _store_new_messages(feed, messages_path)}
    if not summaries.has_base():
        setup_tasks["base"] = lambda: summaries.create(_summarize(purchases))
    run_concurrently(spark, setup_tasks)

    last_applied = max(summaries.applied(), default=-1)
    pending_versions = {
        version: path
        for version, path in list_committed_versions(spark, messages_path).items()
        if version > last_applied
    }
    if pending_versions:
        affected_customers = (
            spark.read.parquet(*pending_versions.values())
            .select("customer_id")
            .distinct()
        )
        order_counts = affected_customers.join(
            summaries.read(), "customer_id", "left"
        ).selectExpr("customer_id", "nvl(n_orders, 0) AS n")
        updates = _recompute_summaries(
            order_counts,
            purchases,
            get_latest_messages(read_appended(spark, messages_path)),
        )
        summaries.upsert(
            updates,
            max(pending_versions),
            removals=affected_customers.join(updates, "customer_id", "left_anti"),
        )

    lifetime_values = with_lifetime_value(materialize(summaries.read()))
    return publish(
        lifetime_values.select(*CLTV_INPUT_COLUMNS, "recency_days", "cltv").drop(
            "last_ts"
        ),
        f"{output}/values",
    )


def _summarize(purchases: DataFrame) -> DataFrame:
    return summarize_customers(filter_usable_purchases(purchases)).select(
        *CLTV_INPUT_COLUMNS
    )


def _recompute_summaries(
    customers: DataFrame, purchases: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Recompute summaries for ``customers`` from the log and its corrections; ``n`` estimates their purchase counts."""
    log_rows = filter_usable_purchases(purchases).selectExpr(
        *SUMMARY_INPUT_COLUMNS, "false AS is_correction"
    )
    combined = log_rows.unionByName(
        corrections.selectExpr(*SUMMARY_INPUT_COLUMNS, "true AS is_correction")
    )
    affected_rows = materialize(join_per_key(combined, customers, "customer_id", "n"))
    correction_rows = affected_rows.filter("is_correction")
    current_rows = exclude_keys(
        affected_rows.filter("NOT is_correction"), correction_rows, PURCHASE_KEY
    ).unionByName(correction_rows)
    return materialize(_summarize(current_rows))


def _store_new_messages(feed: DataFrame, messages_path: str) -> None:
    """Append messages that are not yet stored, since later refreshes must still apply these corrections."""
    next_version = get_next_version(feed.sparkSession, messages_path)
    new_messages = get_latest_messages(feed)
    if next_version:
        new_messages = new_messages.join(
            read_appended(feed.sparkSession, messages_path), "feed_id", "left_anti"
        )
    new_messages = materialize(new_messages)
    if not new_messages.isEmpty():
        append_once(new_messages, messages_path, next_version)
