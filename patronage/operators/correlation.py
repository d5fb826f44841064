"""Pearson correlations with pairwise deletion of missing values.

Each input row is exploded into one row per column pair, and a single aggregation tracks each pair's co-moments around
its own running means. This avoids catastrophic cancellation on large values and keeps each correlation independent of
the other columns. Partial aggregation happens map-side, so only one row per pair and task is shuffled.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.tables import create_values_df


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``n`` and ``corr`` for each column pair in one scan. ``corr`` is null if either column is constant."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    values_sql = ", ".join(f"nanvl(double(`{name}`), NULL)" for name in columns)
    # Append an all-null row so that every pair is reported, even if the input is empty.
    null_row_df = create_values_df(df.sparkSession, "blank", [0]).drop("blank")
    rows_df = df.selectExpr(f"array({values_sql}) AS row").unionByName(
        null_row_df, allowMissingColumns=True
    )

    # Pack each pair into one integer: the first column's index in the high 16 bits, the second's in the low 16 bits.
    pair_ids_sql = ", ".join(
        str(columns.index(a) << 16 | columns.index(b)) for a, b in dict.fromkeys(pairs)
    )
    index_a = F.expr("pair >> 16")
    index_b = F.expr("pair & 65535")
    pairs_df = rows_df.selectExpr("row", f"explode(array({pair_ids_sql})) AS pair")
    pairs_df = pairs_df.select(
        "pair", F.get("row", index_a).alias("a"), F.get("row", index_b).alias("b")
    )

    # Spark's ``corr`` raises on a constant column, and merging partial aggregates can give one a tiny nonzero variance.
    both_vary = "min(nvl2(b, a, NULL)) < max(nvl2(b, a, NULL)) AND min(nvl2(a, b, NULL)) < max(nvl2(a, b, NULL))"
    pearson = "try_divide(regr_sxy(b, a), sqrt(regr_sxx(b, a) * regr_syy(b, a)))"
    agg_exprs = [f"IF({both_vary}, {pearson}, NULL) AS corr", "regr_count(b, a) AS n"]
    return (
        pairs_df.groupBy("pair")
        .agg(*map(F.expr, agg_exprs))
        .select(
            F.get(F.lit(columns), index_a).alias("column_a"),
            F.get(F.lit(columns), index_b).alias("column_b"),
            "n",
            F.when((index_a == index_b) | (F.abs("corr") > 1), F.sign("corr"))
            .otherwise(F.col("corr"))
            .alias("corr"),
        )
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Build the full correlation matrix in long format by mirroring one triangle, optionally rounding half-even."""
    upper_df = compute_correlations(df, list(combinations_with_replacement(columns, 2)))
    mirrored = "named_struct('column_a', column_b, 'column_b', column_a)"
    matrix_df = upper_df.selectExpr(
        f"inline(array_distinct(array(struct(column_a, column_b), {mirrored})))",
        "n",
        "corr",
    )
    return (
        matrix_df
        if decimals is None
        else matrix_df.withColumn("corr", F.bround("corr", decimals))
    )
