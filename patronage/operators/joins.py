"""Skew-aware joins that broadcast a table only when it is small enough."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.bloom import split_by_bloom_filter
from patronage.operators.skew import HEAVY_KEYS, find_heavy_keys
from patronage.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 500_000

# Assumed size of a narrow row, used to convert the row limit into a byte limit for wide tables.
NARROW_ROW_BYTES = 100

# Approximate number of rows per salt value, used when the lookup rows for heavy keys are too large to broadcast.
ROWS_PER_SALT = 10_000


def broadcast_if_small(df: DataFrame, max_rows: float = math.inf) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast row limit.

    The count is skipped if ``max_rows``, a known upper bound, is within the limit. A larger table is returned
    unchanged and is shuffled when joined.
    """
    return (
        F.broadcast(df)
        if max_rows <= MAX_BROADCAST_ROWS or df.count() <= MAX_BROADCAST_ROWS
        else df
    )


def with_table_stats(df: DataFrame, **stats: Column) -> DataFrame:
    """Add table-wide aggregates to every row using a single scalar subquery. This scans ``df`` twice."""
    stats_df = df.agg(F.struct(*[stat.alias(name) for name, stat in stats.items()]))
    return (
        df.withColumn("_stats", stats_df.scalar())
        .select("*", "_stats.*")
        .drop("_stats")
    )


def join_per_key(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Join to a lookup table with one row per key, where ``count_col`` holds each key's approximate row count.

    Rows with an unmatched key are dropped; rows with a null key are kept with null lookup columns. A small ``lookup``
    is broadcast in full. Otherwise only the heavy keys are broadcast, and the rest use a shuffle join without skew.
    """
    lookup = materialize(lookup)
    n_keys, n_rows = lookup.agg(F.count("*"), F.sum(count_col)).first()
    is_small = n_keys <= MAX_BROADCAST_ROWS
    # Fewer than HEAVY_KEYS keys can each hold more than 1 / HEAVY_KEYS of the rows, which bounds the broadcast.
    broadcast_df = (
        lookup if is_small else lookup.filter(F.col(count_col) > n_rows // HEAVY_KEYS)
    )

    enriched = rows.join(F.broadcast(broadcast_df), key, "left")
    is_resolved = F.isnotnull(count_col) | F.isnull(key)
    joined = enriched.filter(is_resolved)
    if not is_small:
        joined = joined.unionByName(
            enriched.filter(~is_resolved).select(*rows.columns).join(lookup, key)
        )
    return joined.select(
        *rows.columns,
        *[name for name in lookup.columns if name not in (key, count_col)],
    )


def with_key_stats(rows: DataFrame, key: str, **stats: Column) -> DataFrame:
    """Add per-key aggregates to every row. Uses a join because a window would send all rows of a key to one task."""
    agg_exprs = [stat.alias(name) for name, stat in stats.items()]
    key_stats = (
        rows.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("_rows"), *agg_exprs)
    )
    return join_per_key(rows, key_stats, key, "_rows")


def fits_broadcast(df: DataFrame, wide: bool) -> bool:
    """Return whether a materialized table is small enough to broadcast, by row count or, if ``wide``, by bytes."""
    if not wide:
        return df.count() <= MAX_BROADCAST_ROWS
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes"))
    return (
        row_sizes.agg(F.sum("bytes")).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS * NARROW_ROW_BYTES


def _hash_key(rows: DataFrame, key: Sequence[str]) -> Column:
    # Cast to the key types of `rows`, because equal numbers of different types hash differently.
    return F.xxhash64(
        *[
            F.col(name).try_cast(rows.schema[name].dataType.simpleString())
            for name in key
        ]
    )


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    row_counts: Mapping[int, float],
) -> DataFrame:
    """Run a salted join, replicating each lookup row per salt. ``row_counts`` maps key hashes to estimated row counts.

    The salt is derived from the input partition ID, so it spreads even identical rows and is stable on task retries.
    """
    # Round salt counts up to powers of two to limit the number of IN lists evaluated per row.
    hashes_by_salt_count = defaultdict(list)
    key_hash = _hash_key(rows, key)
    for heavy_hash, n_rows in row_counts.items():
        hashes_by_salt_count[1 << int(n_rows // ROWS_PER_SALT).bit_length()].append(
            heavy_hash
        )
    n_salts = F.coalesce(
        *[
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ]
    )
    salted_rows = rows.withColumn("_copy", F.spark_partition_id() % n_salts)
    salted_lookup = lookup.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_lookup, [*key, "_copy"], how).drop("_copy")


def join_skew_aware(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    wide: bool = False,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join against a lookup table with one row per key.

    The few lookup rows for heavy keys are broadcast, and the remaining keys use a shuffle join. If ``wide`` is set,
    the byte size of those lookup rows is checked first, and the heavy keys are salted instead if it exceeds the
    broadcast limit. Both tables may be scanned more than once.
    """
    key_hash = _hash_key(rows, key)
    if not (heavy_keys := find_heavy_keys(rows, key_hash)):
        return rows.join(lookup, list(key), how)
    is_heavy = key_hash.isin(list(heavy_keys))
    heavy_lookup = lookup.filter(is_heavy).dropDuplicates(list(key))
    if not wide or fits_broadcast(heavy_lookup, wide):
        heavy_joined = rows.filter(is_heavy).join(
            F.broadcast(heavy_lookup), list(key), how
        )
    else:
        heavy_joined = _join_salted(rows, heavy_lookup, key, how, heavy_keys)
    return (
        rows.filter(~is_heavy)
        .join(lookup.filter(~is_heavy), list(key), how)
        .union(heavy_joined)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    wide: bool = False,
) -> DataFrame:
    """Broadcast join the materialized ``lookup`` if it is small enough, otherwise use :func:`join_skew_aware`."""
    if fits_broadcast(lookup, wide):
        return rows.join(F.broadcast(lookup), list(key), how)
    return join_skew_aware(rows, lookup, key, how, wide)


def join_sparse_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    wide: bool = False,
) -> DataFrame:
    """Join like :func:`join_lookup`, optimized for large rows that mostly have no match.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that
    pass the filter are shuffled.
    """
    if fits_broadcast(lookup, wide):
        return rows.join(F.broadcast(lookup), list(key), how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, _hash_key(rows, key))
    joined = join_skew_aware(candidates, lookup, key, how, wide)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def exclude_keys(rows: DataFrame, excluded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join against the materialized table ``excluded``, which may have duplicate keys. Null keys never match."""
    return join_lookup(rows, excluded.select(*key), key, "left_anti").select(
        *rows.columns
    )
