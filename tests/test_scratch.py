"""Test the scratch storage and session configuration shared between pipeline steps."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.session import run_once, run_concurrently
from patronage.sources import scratch


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    (tmp_path / "shared" / "of-another-job").mkdir(parents=True)
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


def doubled(df):
    return scratch.materialize_as_table(df).selectExpr("2 * id AS id")


def test_materialize_steps_keeps_only_final_result(spark, shared):
    input_df = scratch.materialize_as_table(spark.range(3))
    initial_paths = set(shared.iterdir())
    result_df = scratch.materialize_steps(input_df, [doubled] * 3)
    assert sorted(result_df.collect()) == [(0,), (8,), (16,)] and input_df.count() == 3
    assert (
        initial_paths < set(shared.iterdir())
        and len(list(shared.iterdir())) == len(initial_paths) + 1
    )
    assert Path(scratch.new_run_dir(spark, "later")).parent == shared


def test_materialize_steps_cleans_up_on_failure(spark, shared):
    with pytest.raises(Exception, match="on purpose"):
        scratch.materialize_steps(
            spark.range(3),
            [doubled, lambda df: doubled(df).filter(F.raise_error("on purpose") > 0)],
        )
    assert [path.name for path in shared.iterdir()] == ["of-another-job"]


def test_own_scratch_cleans_up_tables_from_all_threads_and_keeps_existing_tables(
    spark, shared
):
    input_df = scratch.materialize_as_table(spark.range(3))
    initial_paths = set(shared.iterdir())
    with scratch.own_scratch(spark):
        results = run_concurrently(
            spark, dict.fromkeys("ab", lambda: doubled(input_df))
        )
        (scratch_dir,) = set(shared.iterdir()) - initial_paths
        assert len(list(scratch_dir.iterdir())) == 2 and sorted(
            results["b"].collect()
        ) == [(0,), (2,), (4,)]
    assert set(shared.iterdir()) == initial_paths and input_df.count() == 3


def test_config_override_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    first_ctx = scratch.small_arrow_batches(spark)
    second_ctx = scratch.small_arrow_batches(spark)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(conf_key) != original_value
    assert spark.conf.get(conf_key) == original_value


def test_run_once_shares_result_across_threads(spark):
    calls = []
    get_count = run_once(lambda: calls.append(1) or spark.range(7).count())
    assert run_concurrently(spark, dict.fromkeys("abc", get_count)) == dict.fromkeys(
        "abc", 7
    ) and calls == [1]
