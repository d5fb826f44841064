"""Row keys for identifying and removing documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import join_sparse_lookup


def row_key() -> Column:
    """Build a compact, non-null join key that is equal for rows with the same ``doc_id`` and ``text``."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return F.struct(
        doc_id.alias("id"), F.xxhash64("doc_id", "text").alias("digest")
    ).alias("row_key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def exclude_rows_by_key(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Anti-join the documents against the materialized table ``drop_keys`` on ``row_key``, preserving all columns.

    Few of the retained texts are shuffled, even when the key table is too large to broadcast.
    """
    return join_sparse_lookup(
        keyed_rows(docs), drop_keys.select("row_key"), ["row_key"], "left_anti"
    ).select("row.*")
