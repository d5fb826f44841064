"""Incrementally maintain each customer's totals and exact median price.

An exact median cannot be updated from a fixed-size summary, and a single state value per customer would grow without
bound for busy accounts. The state is therefore a table of partial aggregates with one fixed-size row per customer and
price. Partials can be merged in any order, so late purchases need no watermark. They are sorted by customer, so a small
batch reads only the Parquet pages that contain its customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.joins import broadcast_if_small
from patronage.operators.rollup import (
    CUSTOMER_KEY,
    finalize_partials,
    merge_partials,
    build_partials,
    with_median_price,
)
from patronage.sources.schemas import CUSTOMERS
from patronage.sources.scratch import materialize
from patronage.sources.storage import KeyedTable
from patronage.streaming.runner import start

# A batch with more customers than this scans all partials, since key lookups would touch most pages anyway.
MAX_LOOKUPS = 20_000

_CUSTOMER_METRICS_SCHEMA = CUSTOMERS[: CUSTOMERS.names.index("age") + 1]


def _customers(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/customers", [CUSTOMER_KEY])


def _get_partials_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/partials", [CUSTOMER_KEY, "price"], in_key_order=True
    )


def read_matching_partials(rows: DataFrame, output: str) -> DataFrame:
    """Read the stored partial aggregates for the customers in ``rows``."""
    state = _get_partials_table(rows.sparkSession, output)
    keys_df = materialize(rows.select(CUSTOMER_KEY).distinct())
    key_literals = [f"{row[CUSTOMER_KEY]}L" for row in keys_df.take(MAX_LOOKUPS + 1)]
    if len(key_literals) <= MAX_LOOKUPS:
        return state.read(
            f"{CUSTOMER_KEY} IN ({', '.join(key_literals)})"
            if key_literals
            else "false"
        )
    return state.read().join(broadcast_if_small(keys_df), CUSTOMER_KEY, "left_semi")


def upsert_customers(purchases: DataFrame, batch_id: int, output: str) -> None:
    """Merge a micro-batch of purchases into the partial aggregates and upsert the affected customers."""
    spark = purchases.sparkSession
    state = _get_partials_table(spark, output)
    applied_batches = state.applied()
    if batch_id in applied_batches:
        return
    # Wrap the price in a struct to make it a null-safe join key.
    keyed_purchases = filter_usable_purchases(purchases).withColumn(
        "price", F.struct("product_price")
    )
    partials = materialize(
        merge_partials(build_partials(keyed_purchases, keep=["price"]), "price")
    )
    if applied_batches:
        partials = materialize(
            merge_partials(
                read_matching_partials(partials, output).unionByName(partials), "price"
            )
        )

    merged = with_median_price(
        merge_partials(partials.drop("price")),
        partials.select(CUSTOMER_KEY, "price.*", "n_orders"),
    )
    _customers(spark, output).upsert(finalize_partials(merged), batch_id)
    # Write the partials last so that a batch replayed after a restart sees the same state as the first attempt.
    state.upsert(partials, batch_id)


def start_customer_rollup(
    purchases: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``<output>/customers`` from a stream of purchases."""
    writer = purchases.writeStream.foreachBatch(
        lambda rows, batch_id: upsert_customers(rows, batch_id, output)
    )
    return start(writer, output, every)


def read_current_customers(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per customer as of the last completed micro-batch, or an empty DataFrame if there is none."""
    table = _customers(spark, output)
    return (
        table.read()
        if table.applied()
        else spark.createDataFrame([], _CUSTOMER_METRICS_SCHEMA)
    )
