"""Clean the purchase log and handle missing return flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import DEFAULT_SEED, coin
from patronage.functions.numbers import total
from patronage.functions.times import epoch_seconds, weekend_flag
from patronage.operators.joins import with_key_stats
from patronage.sources.schemas import PURCHASE_COLUMNS, require_columns


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Drop rows with a null return flag, remove the redundant ``age`` column and add ``is_weekend``."""
    require_columns(purchases, PURCHASE_COLUMNS, "the purchase log")
    return (
        purchases.filter(F.isnotnull("returned"))
        .drop("age")
        .withColumn("is_weekend", weekend_flag("purchase_ts"))
    )


def filter_usable_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the purchases used for customer features: those with a non-null customer id, timestamp and return flag."""
    return purchases.filter(
        "customer_id IS NOT NULL AND purchase_ts IS NOT NULL AND returned IS NOT NULL"
    )


def cast_time_and_flag_to_integers(purchases: DataFrame) -> DataFrame:
    """Cast the timestamp and return flag to integers, which distribution tables handle exactly."""
    return purchases.withColumns(
        {
            "purchase_ts": epoch_seconds("purchase_ts"),
            "returned": F.col("returned").cast("long"),
        }
    )


def with_return_cohort(purchases: DataFrame) -> DataFrame:
    """Add ``cohort``: whether the purchase's return flag is ``missing`` or ``present``."""
    return purchases.withColumn(
        "cohort", F.when(F.isnull("returned"), "missing").otherwise("present")
    )


def collect_return_flags(purchases: DataFrame) -> DataFrame:
    """List each customer's distinct return flags as a comma-separated string, such as ``0,null``."""
    returned = F.col("returned")
    conditions = {"0": returned == 0, "1": returned == 1, "null": returned.isNull()}
    distinct_flags = F.concat_ws(
        ",", *[F.when(F.bool_or(cond), label) for label, cond in conditions.items()]
    )
    by_customer = purchases.filter(F.isnotnull("customer_id")).groupBy("customer_id")
    return by_customer.agg(distinct_flags.alias("flags"), F.count("*").alias("n_rows"))


def compute_cleaning_loss(purchases: DataFrame) -> DataFrame:
    """Compute the rows and spend dropped by cleaning per affected customer, and whether all their rows are dropped."""
    is_dropped = F.isnull("returned")
    by_customer = purchases.filter(F.isnotnull("customer_id")).groupBy("customer_id")
    return by_customer.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_dropped).alias("n_dropped"),
        total("total_amount").alias("spend"),
        total(F.when(is_dropped, F.col("total_amount"))).alias("spend_dropped"),
        F.bool_and(is_dropped).alias("vanishes"),
    ).filter("n_dropped > 0")


def _random_return_flag(seed: int) -> Column:
    return coin("txn_id", seed, "return flag")


def fill_returns_by_coin(purchases: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``returned_filled``, imputing missing flags as 0 or 1 with equal probability, and an ``imputed`` flag."""
    filled = F.coalesce(F.col("returned").cast("int"), _random_return_flag(seed))
    return purchases.withColumns(
        {"imputed": F.isnull("returned"), "returned_filled": filled}
    )


def fill_returns_by_mode(purchases: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``returned_filled`` and its ``source``, imputing the customer's mode, or a random flag if there is none."""
    vote_margin = F.sum(F.col("returned") * 2 - 1)
    with_mode = with_key_stats(
        purchases,
        "customer_id",
        customer_mode=F.when(vote_margin > 0, 1).when(vote_margin < 0, 0),
    )
    source = (
        F.when(F.isnotnull("returned"), "given")
        .when(F.isnotnull("customer_mode"), "mode")
        .otherwise("random")
    )
    filled = F.coalesce(
        F.col("returned").cast("int"), "customer_mode", _random_return_flag(seed)
    )
    return with_mode.withColumns({"source": source, "returned_filled": filled})
