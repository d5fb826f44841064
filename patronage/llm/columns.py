"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def sanitized_text() -> Column:
    """Sanitize ``text`` for Arrow, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(n_buckets: int) -> Column:
    """Flag about one in ``n_buckets`` documents as held out by a checksum of the ID. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0, F.lit(True)
    )


def fields_except(
    struct_col: str, field_names: Sequence[str], *excluded: str
) -> list[Column]:
    """Select the given struct fields as columns, skipping any whose lowercased name is in ``excluded``."""
    return [
        F.col(struct_col)[name].alias(name)
        for name in field_names
        if name.lower() not in excluded
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan with an associative ``combine``. Stride doubling is O(n log n), not O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)
