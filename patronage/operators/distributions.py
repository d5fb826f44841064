"""Distribution statistics for summaries, box plots, histograms and density curves.

Exact statistics start from *value counts*: rows of a ``value`` and its count ``n``. Counting takes one scan for any
number of columns and combines repeated values before the shuffle. All other columns of the counts form the series key.
A series is a source column, or one of a few cohorts within it, so tables with one row per series are broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from patronage.functions.numbers import integer_divide, total
from patronage.operators.quantiles import QUARTILES, compute_quartiles
from patronage.sources.scratch import materialize
from patronage.sources.tables import create_values_df

HISTOGRAM_BINS = 15
DENSITY_POINTS = 200

# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# A computed value within this tolerance of a fence or bin edge is treated as equal to it.
EDGE_TOLERANCE = 1e-9

# Scott's rule for the kernel density estimate (KDE) bandwidth.
_BANDWIDTH = "std * pow(size, -0.2)"

# Smaller densities are reported as 0.
MIN_DENSITY = 1e-100

# Binning values at this many grid cells per bandwidth changes a density by well under 0.5%.
CELLS_PER_BANDWIDTH = 48


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and ``value``, dropping null values."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value").filter(
        F.isnotnull("value")
    )


def materialize_value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value of ``columns`` per ``group_by`` cohort and materialise the result."""
    return materialize(count_values(df, columns, group_by))


def count_values(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts without materialising them, for callers that read the result once."""
    return (
        unpivot_columns(df, columns, group_by)
        .groupBy(*group_by, "column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def _get_series_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in ("value", "n")]


def _is_integral(counts: DataFrame) -> bool:
    return isinstance(counts.schema["value"].dataType, IntegralType)


def compute_moments(counts: DataFrame) -> DataFrame:
    """Compute ``size``, ``min``, ``max``, ``mean`` and the sample standard deviation ``std`` for each series."""
    series_keys = _get_series_columns(counts)
    value, n = F.col("value"), F.col("n")
    widened_value = value.cast("decimal(19,0)") if _is_integral(counts) else value
    means_df = counts.groupBy(*series_keys).agg(
        (F.sum(widened_value * n).cast("double") / F.sum(n)).alias("mean")
    )
    sum_squares = F.when(
        F.min(value) < F.max(value), F.sum(n * (value - F.col("mean")) ** 2)
    ).otherwise(0.0)
    return (
        counts.join(F.broadcast(means_df), series_keys)
        .groupBy(*series_keys)
        .agg(
            F.sum(n).alias("size"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.first("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_squares, F.sum(n) - 1)).alias("std"),
        )
    )


def describe(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, std, min, quartiles and max in long format, including for ``columns`` with no values."""
    summary_df = create_values_df(counts.sparkSession, "column_name", columns)
    for stats_df in (
        compute_moments(counts),
        compute_quartiles(counts, ["column_name"]).drop("size"),
    ):
        summary_df = summary_df.join(F.broadcast(stats_df), "column_name", "left")
    statistics = ["count", "mean", "std", "min", *QUARTILES, "max"]
    long_df = summary_df.withColumn("count", F.zeroifnull("size")).unpivot(
        "column_name", statistics, "statistic", "value"
    )
    return long_df.withColumn("rounded", F.rint("value").cast("long"))


def _iqr_fences() -> tuple[Column, Column]:
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def compute_box_stats(counts: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and low and high outlier counts."""
    series_keys = _get_series_columns(counts)
    value, n = F.col("value"), F.col("n")
    lower, upper = _iqr_fences()
    return (
        counts.join(F.broadcast(compute_quartiles(counts, series_keys)), series_keys)
        .groupBy(*series_keys)
        .agg(
            F.sum(n).alias("n"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.least(F.min(F.when(value >= lower, value)), F.first("q1")).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(value <= upper, value)), F.first("q3")).alias(
                "whisker_high"
            ),
            total(F.when(value < lower, n)).alias("n_low"),
            total(F.when(value > upper, n)).alias("n_high"),
        )
    )


def find_outliers(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per key and column whose value is outside the IQR fences, with ``side`` set to low or high."""
    quartiles_df = compute_quartiles(
        materialize_value_counts(df, columns), ["column_name"]
    )
    value = F.col("value")
    lower, upper = _iqr_fences()
    side = F.when(value < lower - EDGE_TOLERANCE, "low").when(
        value > upper + EDGE_TOLERANCE, "high"
    )
    values_df = unpivot_columns(df, columns, [key]).join(
        F.broadcast(quartiles_df), "column_name"
    )
    return values_df.select(
        key, "column_name", "value", side.alias("side"), "q1", "q3"
    ).filter(F.isnotnull("side"))


def compute_histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram from each series' minimum to its maximum, including empty bins.

    Bins are left-closed, and the last is closed on both sides. A floating-point value within rounding error below an
    edge is treated as equal to it. The range of a constant series is padded by 0.5 on each side.
    """
    series_keys = _get_series_columns(counts)
    ranges_df = counts.groupBy(*series_keys).agg(
        F.min("value").alias("min"), F.max("value").alias("max")
    )
    if _is_integral(counts):
        value, min_value, max_value = (
            F.col(name).cast("decimal(19,0)") for name in ("value", "min", "max")
        )
        raw_index = integer_divide((value - min_value) * bins, max_value - min_value)
    else:
        value = F.col("value")
        min_value = F.col("min")
        max_value = F.col("max")
        raw_index = F.floor(
            (value - min_value) * bins / (max_value - min_value) + EDGE_TOLERANCE
        )
    is_constant = min_value == max_value
    bin_index = (
        F.when(is_constant, bins // 2)
        .otherwise(F.least(raw_index, F.lit(bins - 1)))
        .cast("int")
    )
    by_bin = counts.join(F.broadcast(ranges_df), series_keys).groupBy(
        *series_keys, "min", "max", bin_index.alias("bin")
    )
    by_series = by_bin.agg(F.sum("n").alias("n")).groupBy(*series_keys, "min", "max")
    bin_counts_df = by_series.agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("filled")
    )

    padding = F.when(is_constant, 0.5).otherwise(0.0)
    start = min_value - padding
    bin_width = (max_value - min_value + padding * 2) / bins
    return bin_counts_df.withColumn("bin", _explode_range(bins)).select(
        *series_keys,
        "bin",
        (start + bin_width * F.col("bin")).alias("low"),
        (start + bin_width * (F.col("bin") + 1)).alias("high"),
        F.zeroifnull(F.try_element_at("filled", "bin")).alias("n"),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def choose_bin_count(size: int, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts for ``size`` values in [0, 1]."""
    sturges = math.log2(size) + 1
    return math.ceil(max(sturges, math.cbrt(size) / (2 * iqr)) if iqr > 0 else sturges)


def compute_shared_histogram(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute histograms of columns scaled to [0, 1], using shared bins chosen from their pooled values."""
    pooled_stats = compute_quartiles(
        counts.withColumn("pooled", F.col("column_name").isin(*columns)), ["pooled"]
    ).first()
    bins = (
        choose_bin_count(pooled_stats["size"], pooled_stats["q3"] - pooled_stats["q1"])
        if pooled_stats
        else 0
    )
    bin_index = F.least(
        F.floor(F.col("value") * bins + EDGE_TOLERANCE), F.lit(bins - 1)
    )
    empty_bins_df = counts.sparkSession.range(bins).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.col("id").alias("bin"),
        F.lit(0).alias("n"),
    )
    binned_df = counts.select("column_name", bin_index.alias("bin"), "n").unionByName(
        empty_bins_df
    )
    bin_counts_df = binned_df.groupBy(
        "column_name", F.col("bin").cast("int").alias("bin")
    ).agg(F.sum("n").alias("n"))
    low = F.col("bin") / bins
    high = (F.col("bin") + 1) / bins
    return bin_counts_df.select(
        "column_name", "bin", low.alias("low"), high.alias("high"), "n"
    )


def _evaluate_kde(
    counts: DataFrame, series_keys: Sequence[str], points: int, bins: int
) -> DataFrame:
    """Evaluate Gaussian KDEs from rows of ``value`` and ``n`` joined with their series' size, min, max and std."""
    bandwidth_df = counts.selectExpr(
        "*", f"{_BANDWIDTH} AS bandwidth", "double(max) - min AS span"
    )
    grid_df = bandwidth_df.withColumn("point", _explode_range(points)).selectExpr(
        "*", f"min + point * span / {points - 1} AS x"
    )
    by_point = grid_df.selectExpr("*", "(x - value) / bandwidth AS z").groupBy(
        *series_keys, "point"
    )
    curves_df = by_point.agg(
        F.expr(
            "sum(n * exp(z * z / -2)) / first(bandwidth * size * sqrt(2 * pi())) AS density"
        ),
        *[F.first(name).alias(name) for name in ("size", "span", "x")],
    )
    curves_df = curves_df.withColumn(
        "density", F.expr(f"IF(density < {MIN_DENSITY}D, 0, density)")
    )
    return curves_df.selectExpr(
        *series_keys,
        "point",
        "size AS n",
        "x",
        "density",
        f"density * size * span / {bins} AS height",
    )


def density_curves(
    counts: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute exact Gaussian KDEs at evenly spaced points, skipping constant series.

    ``height`` is the density scaled to a histogram with ``bins`` bins, so the two can be overlaid.
    """
    series_keys = _get_series_columns(counts)
    non_constant_df = compute_moments(counts).filter("min < max")
    return _evaluate_kde(
        counts.join(F.broadcast(non_constant_df), series_keys),
        series_keys,
        points,
        bins,
    ).drop("n")


def compute_binned_density_curves(
    df: DataFrame,
    columns: Sequence[str],
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Approximate :func:`density_curves` to within 1% of each curve's peak, for high-cardinality columns.

    Values are binned into narrow grid cells, each represented by its mean, so the cost per point depends on the
    number of cells rather than the number of rows. ``n`` is the column's non-null count.
    """
    values_df = unpivot_columns(df, columns)
    agg_exprs = [
        "count(*) AS size",
        "min(value) AS min",
        "max(value) AS max",
        "std(value) AS std",
    ]
    stats_df = values_df.groupBy("column_name").agg(*map(F.expr, agg_exprs))
    non_constant_df = stats_df.filter("min < max").selectExpr(
        "*", f"{_BANDWIDTH} / {CELLS_PER_BANDWIDTH} AS cell_width"
    )
    cell_index = F.expr("floor((value - min) / cell_width) AS cell")
    by_cell = values_df.join(F.broadcast(non_constant_df), "column_name").groupBy(
        *stats_df.columns, cell_index
    )
    binned_df = by_cell.agg(F.avg("value").alias("value"), F.count("*").alias("n"))
    return _evaluate_kde(binned_df, ["column_name"], points, bins)
