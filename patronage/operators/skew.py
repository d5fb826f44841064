"""Skew detection: identify heavy keys, which have too many rows for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.001

# Approximate rows per key at which skew handling becomes worthwhile (heavy) and required (oversize).
HEAVY_KEY_ROW_THRESHOLD = 10_000
OVERSIZE_ROWS = 1_000_000

# Maximum number of heavy keys to handle individually.
HEAVY_KEYS = 10_000


def find_heavy_keys(df: DataFrame, key: Column) -> dict[object, float]:
    """Return up to ``HEAVY_KEYS`` heavy keys, mapped to their estimated row counts. The key must be non-null.

    Counts are estimated from a sample, which only determines how a key's rows are processed and never affects results.
    """
    sampled = df.select(key.alias("key")).sample(SAMPLE_FRACTION, seed=0)
    key_counts = sampled.groupBy("key").agg(
        (F.count("*") / SAMPLE_FRACTION).alias("rows")
    )
    return dict(
        key_counts.filter(F.col("rows") >= HEAVY_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("rows"))
        .take(HEAVY_KEYS)
    )


def heavy_key_condition(df: DataFrame, key: Column) -> Column | None:
    """Return a predicate matching the keys from :func:`find_heavy_keys`, or ``None`` if there are none.

    If there are too many oversize keys to list, all keys are treated as heavy.
    """
    if not (heavy_keys := find_heavy_keys(df, key)):
        return None
    covers_oversize_keys = (
        len(heavy_keys) < HEAVY_KEYS or min(heavy_keys.values()) < OVERSIZE_ROWS
    )
    return key.isin(list(heavy_keys)) if covers_oversize_keys else F.lit(True)


def split_heavy_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and heavy-key rows (``None`` if there are no heavy keys).

    Every row appears in exactly one output.
    """
    is_heavy = heavy_key_condition(df, F.col(key))
    return (
        (df, None) if is_heavy is None else (df.filter(~is_heavy), df.filter(is_heavy))
    )
