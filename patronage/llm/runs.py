"""Distributed sorting and row numbering without forcing each group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import broadcast_if_small
from patronage.sources.scratch import materialize


class SortedRuns:
    """Rows range-partitioned and sorted by ``group``, then ``order``. A run is one group's rows in one partition.

    ``runs`` holds each run's ``group``, partition id (``slice``), ``first`` position and ``run_size``. Its row count is
    at most the number of groups plus the number of partitions, so aggregating across runs is cheap. Use :meth:`attach`
    to join the results back to the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: Sequence[Column | str],
        order: Sequence[Column | str],
    ) -> None:
        sorted_rows = rows.orderBy(*group, *order).select(
            "*",
            F.struct(*group).alias("group"),
            F.spark_partition_id().alias("slice"),
            F.monotonically_increasing_id().alias("position"),
        )
        # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
        self.rows = materialize(sorted_rows)
        self.runs = self.rows.groupBy("group", "slice").agg(
            F.min("position").alias("first"), F.count("*").alias("run_size")
        )

    def attach(self, runs: DataFrame) -> DataFrame:
        """Join per-run columns to the rows and add ``place``, each row's zero-based offset within its run."""
        return self.rows.join(runs, ["group", "slice"]).withColumn(
            "place", F.col("position") - F.col("first")
        )


def with_ranks(
    rows: DataFrame, group: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the ``group_size``. Null keys form their own group."""
    sorted_runs = SortedRuns(rows.withColumn("ranked_in", group), ["ranked_in"], order)
    group_window = Window.partitionBy("group")
    run_offsets = sorted_runs.runs.select(
        "*",
        (
            F.sum("run_size").over(group_window.orderBy("slice")) - F.col("run_size")
        ).alias("rows_before"),
        F.sum("run_size").over(group_window).alias("group_size"),
    )
    joined = sorted_runs.attach(broadcast_if_small(materialize(run_offsets)))
    return joined.select(
        *rows.columns,
        (F.col("rows_before") + F.col("place")).alias("rank"),
        "group_size"
    )
