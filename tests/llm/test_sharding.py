import struct
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from patronage.llm import queries, sharding
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
)


def make_mixed_source_df(spark, n_rows):
    source = F.expr(
        "CASE WHEN doc_id % 3 = 0 THEN 'hot' WHEN doc_id % 11 > 0 THEN string(doc_id % 7) END"
    )
    return make_documents_df(
        spark, [(i, "copy") for i in range(n_rows)] + EDGE_CASE_DOCS
    ).withColumn("source", source)


def test_shard_assignments_depend_on_seed_not_partitioning(spark):
    def collect_assignments(docs_df, seed):
        return collect_sorted_rows(
            sharding.assign_shards(docs_df, 4, seed=seed),
            "doc_id",
            "text",
            "shard",
            "slot",
        )

    docs_df = make_mixed_source_df(spark, 200)
    assert (
        collect_assignments(docs_df, 0)
        == collect_assignments(docs_df.repartition(5), 0)
        != collect_assignments(docs_df, 1)
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = make_mixed_source_df(spark, 100)
    sharding.write_shards(docs_df, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard", "slot")
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        row.slot for path in files for row in spark.read.parquet(str(path)).collect()
    ]
    assert slots == list(range(38))


def test_query_returns_metadata_for_each_document(spark, small_dir):
    docs = collect_sorted_rows(queries.read_corpus(spark, small_dir), "doc_id", "text")
    expected = sort_rows(
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for i, text in docs
    )
    result_df = queries.stratified_shards(spark, small_dir)
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            make_mixed_source_df(spark, 0).filter("doc_id = -1"), 8
        ).count()
        == 0
    )
