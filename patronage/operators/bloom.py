"""A Bloom filter built from native Spark functions, which rules out most non-matching rows without shuffling them.

The filter is a table of bitmap pages. All of a key's bits are in one page, so a lookup needs a single broadcast join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import materialize_as_table

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
PAGE_BITS = 32_768

# Gives a false positive rate of about 1 in 300.
BITS_PER_KEY = 12

# Caps the broadcast at 128 MB. The false positive rate rises beyond 90 million keys.
MAX_PAGES = 32_768


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``key_hash`` into possible matches and definite non-matches of the materialized table ``keys``.

    ``key_hash`` must be a non-null 64-bit hash. Each row appears in exactly one output, and ``rows`` is not shuffled.
    """
    n_keys = max(keys.count(), 1)
    n_pages = min(math.ceil(n_keys * BITS_PER_KEY / PAGE_BITS), MAX_PAGES)
    n_hashes = max(
        round(min(n_pages * PAGE_BITS / n_keys, BITS_PER_KEY) * math.log(2)), 1
    )

    def page_index(digest: Column) -> Column:
        return F.pmod(digest, F.lit(n_pages)).alias("_page")

    def bit_positions(digest: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(F.lit(seed), digest), F.lit(PAGE_BITS))
            for seed in range(n_hashes)
        ]

    def is_set(bit: Column) -> Column:
        byte = F.substring("_bitmap", (F.shiftright(bit, 3) + 1).cast("int"), 1)
        return (
            F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
            == 1
        )

    # Repartition by page first; otherwise every task would shuffle a partial bitmap for every page.
    digest = F.col("_digest")
    keys_by_page = (
        keys.select(key_hash.alias("_digest"))
        .distinct()
        .select("*", page_index(digest))
        .repartition("_page")
    )
    set_bits = keys_by_page.withColumn(
        "bit", F.explode(F.array(*bit_positions(digest)))
    )
    pages = materialize_as_table(
        set_bits.groupBy("_page").agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )

    joined = (
        rows.withColumn("_digest", key_hash)
        .select("*", page_index(digest))
        .join(F.broadcast(pages), "_page", "left")
    )
    might_contain = F.isnotnull("_bitmap")
    for bit in bit_positions(digest):
        might_contain &= is_set(bit)
    return tuple(
        joined.filter(cond).drop("_digest", "_page", "_bitmap")
        for cond in (might_contain, ~might_contain)
    )
