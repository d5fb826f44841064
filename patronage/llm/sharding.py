"""Stratified sharding that preserves the corpus's source distribution through proportional interleaving.

Rows are ranked within each source in a seeded random order, and rank r out of n maps to the fractional rank
(r + 1/2) / n. Sorting by fractional rank interleaves the sources evenly, so any contiguous range reflects the overall
source distribution. The sorted rows are split into shards whose row counts differ by at most one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.columns import fields_except
from patronage.llm.runs import with_ranks
from patronage.operators.joins import join_skew_aware
from patronage.sources.scratch import materialize_as_table


def assign_shards(
    docs: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add or overwrite the zero-based ``shard`` and ``slot`` (position within the shard) columns.

    All columns go through two range sorts, so pass a narrow DataFrame; use :func:`write_shards` for full documents.

    Null sources form their own stratum. Every row gets a unique slot, even if its text is null, empty or very long,
    and duplicates are distributed like other rows. Rows with equal or null ``doc_id`` are ordered by a hash of all
    columns, and ties on fractional rank are broken by the random sort key. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError(f"shards must be at least 1, not {n_shards}")
    random_key = F.struct(
        F.xxhash64(F.lit(seed), "doc_id"), F.xxhash64(F.to_json(F.struct("*")))
    )
    # Materialize because a range sort reads its input twice.
    rows = materialize_as_table(
        docs.select(
            F.struct("*").alias("row"),
            F.col(source_col).alias("source"),
            random_key.alias("draw"),
        )
    )
    fractional_rank = ((F.col("rank") + 0.5) / F.col("group_size")).alias("fraction")
    ranked = with_ranks(rows, F.col("source"), ["draw"]).select(
        "row", "draw", fractional_rank
    )
    interleaved = with_ranks(ranked, F.lit(0), ["fraction", "draw"])

    sharded = interleaved.withColumn(
        "shard", F.expr(f"rank * {n_shards} div group_size")
    )
    slot = F.expr(f"rank - (shard * group_size + {n_shards - 1}) div {n_shards}")
    passthrough_cols = fields_except("row", docs.columns, "shard", "slot")
    return sharded.select(
        *passthrough_cols, F.col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, source_col: str = "source", seed: int = 0
) -> None:
    """Write all rows to new Parquet partitions at ``<path>/shard=<n>``, ordered by ``slot``.

    Shard assignment sorts and ranks digests rather than full rows. Write tasks per shard scale with the shard's size.
    """
    docs = docs.drop("shard", "slot")
    row = F.struct("*").alias("row")
    digest = F.md5(F.to_json(F.struct("*"))).alias("digest")
    keyed = docs.select("doc_id", F.col(source_col).alias("source"), digest, row)
    assignments = assign_shards(keyed.drop("row"), n_shards, seed=seed)
    payloads = materialize_as_table(
        keyed.select("digest", "row").dropDuplicates(["digest"])
    )
    sharded = join_skew_aware(assignments, payloads, ["digest"], wide=True).select(
        "row.*", "shard", "slot"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
