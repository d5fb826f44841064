"""Generic data quality checks. Strings are always compared exactly."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import percent, total
from patronage.sources.tables import create_values_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, completeness and exact distinct count. Null counts as one distinct value."""
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)

    def count_values(columns: list[str]) -> DataFrame:
        # Columns of the same type share one scan and shuffle, with no need to cast values to strings.
        counts = (
            df.unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        return counts.selectExpr(
            "column_name", "count AS n", "value IS NOT NULL AS is_filled"
        )

    type_map = F.map_from_arrays(
        F.lit(df.columns), F.lit([data_type for _, data_type in df.dtypes])
    )
    value_counts = reduce(
        DataFrame.unionByName, map(count_values, columns_by_type.values())
    )
    n_rows = total("n")
    n_non_null = total(F.when(F.col("is_filled"), F.col("n")))
    return (
        create_values_df(df.sparkSession, "column_name", df.columns)
        .unionByName(value_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            type_map[F.col("column_name")].alias("data_type"),
            n_rows.alias("n_rows"),
            n_non_null.alias("n_filled"),
            percent(n_rows - n_non_null, n_rows).alias("null_pct"),
            F.count("n").alias("n_distinct"),
        )
    )


def compute_column_agreement(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows where each pair of numeric columns is equal. A pair is ``redundant`` if all rows match."""

    def compare(left: str, right: str) -> Column:
        is_equal = F.col(left) == F.col(right)
        return F.struct(
            F.lit(left),
            F.lit(right),
            F.count("*"),
            F.count(is_equal),
            F.count_if(is_equal),
        )

    output_columns = ["column_a", "column_b", "n_rows", "n_compared", "n_equal"]
    comparisons = df.agg(
        F.array(*[compare(*pair) for pair in combinations(columns, 2)]).alias("pairs")
    )
    pairs = comparisons.select(F.inline("pairs")).toDF(*output_columns)
    return pairs.withColumn("redundant", F.expr("n_equal = n_rows AND n_rows > 0"))


def count_keys_by_size(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distribution of row counts per non-null key. Only the key columns are read."""
    key_counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("n_rows"))
    )
    return key_counts.groupBy("n_rows").agg(F.count("*").alias("n_keys"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Return the duplicated non-null keys. ``n_versions`` counts their distinct rows, so 1 means exact duplicates."""
    columns = [name for name in df.columns if name != row_id]
    first_id = f"first_{row_id}"
    versions = (
        df.dropna(subset=list(key))
        .groupBy(*columns)
        .agg(F.count("*").alias("n"), F.min(row_id).alias(first_id))
    )
    key_stats = versions.groupBy(*key).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(first_id).alias(first_id),
    )
    return key_stats.filter("n_rows > 1")


def filter_duplicate_key_rows(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return the rows whose key occurs more than once, treating all null keys as one key.

    The anti join uses the unique row ID, so it is unaffected by key skew.
    """
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("n"), F.min(row_id).alias(row_id)
    )
    return df.join(
        key_counts.filter("n = 1").select(row_id), row_id, "left_anti"
    ).select(*df.columns)


def compute_attribute_consistency(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Measure how much each attribute varies within keys that have multiple rows. Null counts as a value.

    ``n_singletons`` counts values that occur only once within a key, which usually indicates a typo.
    ``n_inconsistent_customers`` counts keys with more than one value, which also catches values like A, A, B, B.
    """
    versions = (
        df.filter(F.isnotnull(key))
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("n"))
    )
    string_values = F.array(*[F.col(name).cast("string") for name in attributes])
    unpivoted = versions.select(
        key, "n", F.posexplode(string_values).alias("position", "value")
    )
    value_counts = unpivoted.groupBy(key, "position", "value").agg(
        F.sum("n").alias("n")
    )
    key_stats = value_counts.groupBy(key, "position").agg(
        F.count("*").alias("n_values"),
        F.count_if(F.col("n") == 1).alias("n_singletons"),
    )

    def summarize_attribute(position: int, name: str) -> Column:
        is_attribute = F.col("position") == position
        return F.struct(
            F.lit(name),
            total(F.when(is_attribute, F.col("n_singletons"))),
            F.count_if(is_attribute),
        )

    # A multi-row key with a singleton always has multiple values, so one filter works for both counts.
    summaries = F.array(
        *[
            summarize_attribute(position, name)
            for position, name in enumerate(attributes)
        ]
    )
    summary_df = key_stats.filter("n_values > 1").agg(summaries.alias("found"))
    return summary_df.select(F.inline("found")).toDF(
        "attribute", "n_singletons", "n_inconsistent_customers"
    )
