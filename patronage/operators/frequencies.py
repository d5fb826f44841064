"""Counts and shares of categorical values. Strings are compared exactly, and any cardinality is supported.

Every function takes a ``weight``: a SQL expression for the number of source rows each row represents. This lets several
tables be derived from one scan, by pre-aggregating counts over the combinations of their columns.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import rounded_ratio, total
from patronage.operators.distributions import unpivot_columns
from patronage.operators.ordering import with_running_totals
from patronage.sources.scratch import materialize


def _count_values(
    df: DataFrame, columns: Sequence[str], weight: str, **conditions: Column
) -> DataFrame:
    """Count rows matching each condition per column and non-null value (cast to string); null if none match."""
    weight_exprs = [
        F.when(condition, F.expr(weight)).alias(name)
        for name, condition in conditions.items()
    ]
    strings_df = df.select(
        *[F.col(name).cast("string") for name in columns], *weight_exprs
    )
    by_value = unpivot_columns(strings_df, columns, list(conditions)).groupBy(
        "column_name", "value"
    )
    return by_value.agg(*[F.sum(name).alias(name) for name in conditions])


def compute_value_shares(
    df: DataFrame, columns: Sequence[str], decimals: int = 2, weight: str = "1"
) -> DataFrame:
    """Compute each non-null value's count, percentage and rank (``place``) by descending count within its column."""
    counts_df = _count_values(df, columns, weight, n=F.lit(True))
    ranked_df = with_running_totals(
        counts_df, ["column_name"], [F.desc("n"), "value"], n="n", values="1"
    )
    return ranked_df.select(
        *counts_df.columns,
        rounded_ratio(F.col("n") * 100, F.col("n_total"), decimals).alias("pct"),
        F.col("values_so_far").cast("int").alias("place"),
    )


def compute_shares_by_missingness(
    df: DataFrame,
    columns: Sequence[str],
    nullable_col: str,
    decimals: int = 1,
    weight: str = "1",
) -> DataFrame:
    """Compute each value's count and percentage separately for rows where ``nullable_col`` is null and non-null."""
    counts_df = _count_values(
        df,
        columns,
        weight,
        n_missing=F.isnull(nullable_col),
        n_present=F.isnotnull(nullable_col),
    )
    counts_df = materialize(counts_df.fillna(0))
    cohorts = ["missing", "present"]
    totals_df = counts_df.groupBy("column_name").agg(
        *[total(f"n_{cohort}").alias(cohort) for cohort in cohorts]
    )
    share_exprs = [
        rounded_ratio(F.col(f"n_{c}") * 100, F.col(c), decimals).alias(f"pct_{c}")
        for c in cohorts
    ]
    return counts_df.join(F.broadcast(totals_df), "column_name").select(
        *counts_df.columns, *share_exprs
    )


def count_value_pairs(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count co-occurrences of non-null values for every pair of ``columns``."""
    pair_keys = ["column_a", "column_b", "value_a", "value_b"]

    def build_pair_struct(column_a: str, column_b: str) -> Column:
        fields = [F.lit(column_a), F.lit(column_b), F.col(column_a), F.col(column_b)]
        return F.struct(
            *[field.alias(name) for field, name in zip(fields, pair_keys, strict=True)]
        )

    counts_df = df.groupBy(*columns).agg(F.expr(f"sum({weight}) AS n"))
    pairs_df = counts_df.select(
        F.inline(
            F.array(*[build_pair_struct(*pair) for pair in combinations(columns, 2)])
        ),
        "n",
    )
    return pairs_df.dropna().groupBy(*pair_keys).agg(F.sum("n").alias("n"))


def build_crosstabs(
    df: DataFrame,
    columns: Sequence[str],
    pivot_col: str,
    levels: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Build wide contingency tables of each of ``columns`` by ``pivot_col``.

    There is one ``n_<level>`` count per level, and ``n_other`` for all unlisted levels. Empty cells are null.
    """
    level = F.col(pivot_col)
    conditions = {f"n_{name}": level == name for name in levels}
    return _count_values(
        df.filter(level.isNotNull()),
        columns,
        weight,
        **conditions,
        n_other=~level.isin(*levels),
    )
