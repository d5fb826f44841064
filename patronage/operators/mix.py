"""Product and payment mix: per-customer purchase counts and shares for each level of a categorical column."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.distributions import unpivot_columns, materialize_value_counts

# Maximum number of levels to pivot into columns.
MAX_WIDE_LEVELS = 500

# Maximum number of levels to count in a single conditional aggregation.
MAX_COUNTERS = 64


@dataclass(frozen=True)
class Mix:
    """The levels of a purchase column to pivot into share columns named ``<prefix>_<level>``."""

    column: str
    prefix: str
    levels: tuple[str, ...]

    @classmethod
    def discover(cls, purchases: DataFrame, column: str, prefix: str) -> "Mix":
        """Build a mix from the sorted distinct non-null values of ``column``."""
        level_rows = (
            purchases.select(column).dropna().distinct().take(MAX_WIDE_LEVELS + 1)
        )
        if len(level_rows) > MAX_WIDE_LEVELS:
            raise ValueError(
                f"{column} has over {MAX_WIDE_LEVELS} levels; name the ones you want, or use level_shares for all"
            )
        return cls(column, prefix, tuple(sorted(row[0] for row in level_rows)))

    @property
    def names(self) -> list[str]:
        """Share column names. A checksum suffix stops levels like ``Toys`` and ``toys `` colliding with ``toys``."""
        names = []
        for level in self.levels:
            sanitized = re.sub(r"[^a-z0-9_]", "_", level.lower())
            suffix = (
                ""
                if level and sanitized == level
                else f"_{zlib.crc32(level.encode()):08x}"
            )
            names.append(f"{self.prefix}_{sanitized}{suffix}")
        return names

    def indicators(self) -> list[Column]:
        """Return a 0/1 indicator column for each level, plus one for any non-null value."""
        value = F.col(self.column)
        matches = [F.equal_null(value, F.lit(level)) for level in self.levels]
        named_conditions = zip(
            [*matches, value.isNotNull()],
            [*self.names, f"n_{self.prefix}"],
            strict=True,
        )
        return [
            condition.cast("int").alias(name) for condition, name in named_conditions
        ]

    def shares(self) -> list[Column]:
        """Return each level's share of the purchases with a non-null value, computed from the summed indicators."""
        return [
            F.expr(f"try_divide({name}, n_{self.prefix}) AS {name}")
            for name in self.names
        ]


def count_levels(purchases: DataFrame, **sources: str) -> DataFrame:
    """For each ``name=column``, return a per-customer array of ``(value, n)`` counts, sorted by value."""
    counts = purchases.unpivot(
        "customer_id", list(sources.values()), "column_name", "value"
    )
    counts = counts.groupBy(*counts.columns).agg(F.count("*").alias("n"))

    def collect_counts(column: str) -> Column:
        is_column_value = (F.col("column_name") == column) & F.isnotnull("value")
        return F.sort_array(
            F.collect_list(F.when(is_column_value, F.struct("value", "n")))
        )

    return counts.groupBy("customer_id").agg(
        *[collect_counts(column).alias(name) for name, column in sources.items()]
    )


def level_shares(purchases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each customer's share of every observed level in long format, with 0 for unused levels."""
    levels = (
        unpivot_columns(purchases.select(*columns).distinct(), columns)
        .distinct()
        .toDF("column_name", "level")
    )
    level_rows = sorted(levels.take(MAX_COUNTERS + 1))
    is_small = 0 < len(level_rows) <= MAX_COUNTERS
    counts = (
        _count_by_aggregation(purchases, level_rows)
        if is_small
        else _count_by_join(purchases, columns, levels)
    )
    return counts.filter("total > 0").selectExpr(
        "customer_id", "column_name", "level", "nvl(n, 0) / total AS share"
    )


def _count_by_aggregation(
    purchases: DataFrame, levels: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count a small number of levels by conditional aggregation, which needs one shuffle and no join."""
    count_exprs = [
        F.struct(
            F.lit(column),
            F.lit(level),
            F.count_if(F.col(column) == level),
            F.count(column),
        )
        for column, level in levels
    ]
    customers = purchases.groupBy("customer_id").agg(
        F.array(*count_exprs).alias("cells")
    )
    return customers.select("customer_id", F.inline("cells")).toDF(
        "customer_id", "column_name", "level", "n", "total"
    )


def _count_by_join(
    purchases: DataFrame, columns: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Count any number of levels using a join, salted because the column name alone is a skewed join key."""
    counts = materialize_value_counts(
        purchases, columns, ["customer_id"]
    ).withColumnRenamed("value", "level")
    totals = counts.groupBy("customer_id", "column_name").agg(F.sum("n").alias("total"))
    n_salts = max(
        counts.rdd.getNumPartitions(),
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    salted_levels = levels.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_totals = totals.withColumn(
        "copy", F.pmod(F.hash("customer_id"), F.lit(n_salts))
    )
    # Set the partition count explicitly, because the join output is far larger than its input size suggests.
    key = ["column_name", "copy"]
    joined = salted_totals.repartition(n_salts, *key).join(
        salted_levels.repartition(n_salts, *key).hint("merge"), key
    )
    return joined.join(counts, ["customer_id", "column_name", "level"], "left")


def collect_baskets(purchases: DataFrame) -> DataFrame:
    """Collect the categories purchased per customer and timestamp, in ``txn_id`` order and keeping duplicates."""
    items = F.collect_list(
        F.when(F.isnotnull("product_category"), F.struct("txn_id", "product_category"))
    )
    return purchases.groupBy("customer_id", "purchase_ts").agg(
        F.count("*").alias("n_rows"),
        F.sort_array(items)["product_category"].alias("categories"),
    )
