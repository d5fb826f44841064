"""Exact, linearly interpolated quantiles over value counts (rows with a ``value`` and its count ``n``).

Spark's ``percentile`` collects all distinct values of a group in one task. Here, large inputs are first compacted,
without a full sort or shuffle, until only the values near the target ranks remain as individual rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import materialize, materialize_as_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of values per group to rank in one task. At this size, ranking takes about as long as compacting.
MAX_VALUES_PER_TASK = 500_000

# Number of buckets that each remaining range is split into per compaction pass.
NUM_BUCKETS = 2_048


def with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative count ``n_so_far`` and the group total ``n_total``. Each group must fit in a single task."""
    window = f"PARTITION BY {', '.join(f'`{name}`' for name in by)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING"
    return counts.selectExpr(
        "*",
        f"sum(n) OVER ({window} AND CURRENT ROW) AS n_so_far",
        f"sum(n) OVER ({window} AND UNBOUNDED FOLLOWING) AS n_total",
    )


def _quantile_position_sql(probability: float) -> str:
    return f"((n_total - 1) * {probability}D)"


def interpolated_quantile(probability: float) -> Column:
    """Return an aggregate expression that interpolates a quantile from ``value``, ``n_so_far`` and ``n_total``."""
    position = _quantile_position_sql(probability)
    lower = f"min(IF(n_so_far > floor({position}), double(value), NULL))"
    upper = f"min(IF(n_so_far > ceil({position}), double(value), NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def compute_quartiles(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``size``, ``q1``, ``median`` and ``q3`` for a small number of groups. Scans ``counts`` several times."""
    ranges = counts.groupBy(*by).agg(
        F.expr("double(min(value)) AS low"),
        F.expr("double(max(value)) AS high"),
        F.expr("count(*) AS n_values"),
    )
    if any(row["n_values"] > MAX_VALUES_PER_TASK for row in ranges.collect()):
        counts = counts.join(F.broadcast(ranges), list(by))
        counts = _compact_value_counts(
            counts.selectExpr(*by, "double(value) AS value", "n", "low", "high"), by
        )
        while counts.filter("low < high").count() > MAX_VALUES_PER_TASK:
            counts = _compact_value_counts(counts, by)
    quartiles = [
        interpolated_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return (
        with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(F.sum("n").alias("size"), *quartiles)
    )


def _compact_value_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compact value counts while preserving their quartiles. ``low`` and ``high`` hold the bounds of each row's range.

    Each range is split into buckets. Buckets without a target rank collapse to a single row; the others, at most six
    per group, keep their values and become the ranges for the next pass.
    """
    bucket = f"IF(low < high, floor((value - low) / (high - low) * {NUM_BUCKETS}), 0)"
    bucketed = counts.selectExpr(
        *by, "low AS range", f"{bucket} AS bucket", "value", "n"
    )
    key = [*by, "range", "bucket"]
    buckets = bucketed.groupBy(*key).agg(
        F.expr("min(value) AS value"),
        F.expr("max(value) AS high"),
        F.expr("sum(n) AS n"),
    )
    contains_rank = " OR ".join(
        f"(n_so_far > floor({position}) AND n_so_far - n <= ceil({position}))"
        for position in map(_quantile_position_sql, QUARTILES.values())
    )
    buckets = with_cumulative_counts(buckets, by).selectExpr(
        "*", "value AS low", f"value < high AND ({contains_rank}) AS is_open"
    )
    buckets = materialize_as_table(buckets)

    candidates = bucketed.join(
        F.broadcast(buckets.filter("is_open").select(*key, "low", "high")), key
    )
    return materialize(
        candidates.select(*counts.columns).unionByName(
            buckets.filter("NOT is_open").select(*counts.columns)
        )
    )
