from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from patronage.sources import storage
from patronage.sources.scratch import materialize, materialize_as_table, shared_folder
from patronage.sources.storage import KeyedTable
from patronage.sources.tables import read_path
from tests.samples import columns


def _make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "IF(id < 99, id, raise_error('stopped')) AS id"
    )


def test_publish_overwrites_table_only_on_success(spark, tmp_path):
    table_path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    storage.publish(spark.range(5), table_path)
    storage.publish(spark.range(2), table_path)
    with pytest.raises(Exception, match="stopped"):
        storage.publish(_make_failing_df(spark), table_path)
    assert (
        storage.read_published(spark, table_path).count()
        == read_path(spark, table_path).count()
        == 2
    )
    assert (tmp_path / "notes.txt").exists()


def test_append_once_is_idempotent_after_failed_attempt(spark, tmp_path):
    table_path = str(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        storage.append_once(_make_failing_df(spark), table_path, 0)
    for batch_id in (0, 1, 0):
        storage.append_once(spark.range(batch_id, batch_id + 1), table_path, batch_id)
    assert sorted(storage.read_appended(spark, table_path).collect()) == [(0,), (1,)]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        storage.read_published(spark, f"{tmp_path}/nothing")


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    table.create(columns(spark, key=[1, 1, 2, 2, 3, None], value=list("abcdef")))
    table.upsert(columns(spark, key=[1, 5], value=["late", "new"]), 20)
    table.upsert(
        columns(spark, key=[1, 4], value=["early", "gone"]),
        10,
        removals=columns(spark, key=[3]),
    )
    table.upsert(
        columns(spark, key=[3], value=["back"]), 30, removals=columns(spark, key=[4])
    )
    table.upsert(columns(spark, key=[2], value=["replayed"]), 10)
    assert sorted(row["value"] for row in table.read().collect()) == [
        "back",
        "c",
        "d",
        "f",
        "late",
        "new",
    ]


def test_small_batches_are_merged_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.create(spark.range(100).selectExpr("id", "0 AS batch"))
    for batch_id in range(1, 7):
        deletes_df = spark.range(90 + batch_id, 91 + batch_id)
        table.upsert(
            spark.range(batch_id).selectExpr("id", f"{batch_id} AS batch"),
            batch_id,
            deletes_df,
        )
    expected = {key: 6 * (key < 6) for key in range(100) if not 91 <= key <= 96}
    assert (
        dict(table.read().collect()) == expected
        and not (tmp_path / "compacted").exists()
    )

    table.upsert(spark.range(40).selectExpr("id", "7 AS batch"), 7)
    assert (
        dict(table.read().collect()) == expected | dict.fromkeys(range(40), 7)
        and (tmp_path / "compacted").exists()
    )


def test_upsert_rejects_batch_older_than_last_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=1)
    table.upsert(spark.range(1), 5)
    with pytest.raises(ValueError, match="comes too late"):
        table.upsert(spark.range(1), 4)


def test_materialized_results_are_computed_once(spark):
    uuids_df = materialize(
        spark.range(20).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert uuids_df.collect() == uuids_df.collect()


def test_large_rows_are_written_to_multiple_row_groups(spark):
    payload_expr = "array_join(transform(sequence(1, 8000), i -> sha2(concat(id, ' ', i), 512)), '') AS noise"
    (file_path,) = materialize_as_table(
        spark.range(0, 20, numPartitions=1).selectExpr(payload_expr), large_rows=True
    ).inputFiles()
    metadata = pq.read_metadata(file_path)
    assert metadata.num_rows == 20 and metadata.num_row_groups > 1


def _make_stub_session(master, conf_value):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda key, default: conf_value)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(_make_stub_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_make_stub_session("yarn", None))
