"""Per-column distribution drift between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.distributions import count_values
from patronage.operators.ordering import with_running_totals
from patronage.sources.tables import create_values_df

# Round values to this many decimals before comparing them, to ignore floating-point error.
DECIMALS = 9


def compute_distribution_drift(
    train: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute per-column drift: each table's count and mean, the count of current values outside the training range,
    and the exact two-sample Kolmogorov-Smirnov ``distance``. The last two are null if either table has no values.

    Equal values are combined before the shuffle and running counts are partitioned, so no task holds a whole column.
    """

    def tag_source(df: DataFrame, is_train: bool) -> DataFrame:
        return df.select(
            F.lit(is_train).alias("is_train"),
            *[F.col(name).cast("double") for name in columns],
        )

    counts_df = count_values(
        tag_source(train, True).union(tag_source(current, False)), columns, ["is_train"]
    )
    rounded_df = counts_df.groupBy(
        "column_name", F.bround("value", DECIMALS).alias("level")
    ).agg(
        F.expr("sum(IF(is_train, n, 0)) AS train"),
        F.expr("sum(IF(is_train, 0, n)) AS current"),
        F.expr("sum(IF(is_train, n * value, NULL)) AS train_sum"),
        F.expr("sum(IF(is_train, NULL, n * value)) AS current_sum"),
    )
    cumulative_df = with_running_totals(
        rounded_df, ["column_name"], ["level"], train="train", current="current"
    )
    is_out_of_range = "train = 0 AND train_so_far IN (0, train_total)"
    cdf_distance = "abs(try_divide(train_so_far, train_total) - try_divide(current_so_far, current_total))"
    stats_df = cumulative_df.groupBy("column_name").agg(
        F.expr("sum(train) AS n_train"),
        F.expr("sum(current) AS n_current"),
        F.expr("try_divide(sum(train_sum), sum(train)) AS train_mean"),
        F.expr("try_divide(sum(current_sum), sum(current)) AS current_mean"),
        F.expr(
            f"IF(sum(train) > 0 AND sum(current) > 0, sum(IF({is_out_of_range}, current, 0)), NULL) AS n_outside"
        ),
        F.expr(f"max({cdf_distance}) AS distance"),
    )
    drift_df = create_values_df(train.sparkSession, "column_name", columns).join(
        F.broadcast(stats_df), "column_name", "left"
    )
    return drift_df.fillna(0, ["n_train", "n_current"])
