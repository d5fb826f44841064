"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Buffer size for reading, writing or transferring multi-megabyte rows to Python.
_BUFFER_BYTES = 8 << 20

# By default, Parquet buffers 100 rows before checking their size and copies large values into dictionaries and
# statistics.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": _BUFFER_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

# Directory for scratch tables created inside :func:`own_scratch`.
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)

# Per session and config key: the number of active overrides and the original value to restore.
_conf_lock = Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf: dict[tuple[SparkSession, str], str | None] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="patronage-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_step_dir.get() or shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory.

    Use this for results read by several later steps. Unlike caching, it truncates lineage and survives executor loss.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. Prefer this to :func:`materialize` in iterative joins.

    A checkpoint retains Spark's size estimate and joins multiply estimates, so joining a result back to its source
    would square the estimate on every iteration until planning took minutes. A written table reports its actual size.

    It also suits results that are read many times, since a checkpoint always requires a full row-by-row scan.

    With ``large_rows``, the table is written and read a few rows at a time.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "scratch")
    df.write.options(**(_LARGE_ROW_OPTIONS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_run_dir(spark: SparkSession, run_dir: str) -> None:
    """Recursively delete a directory that this module obtained from :func:`new_run_dir`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(run_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new directory that is deleted on exit, even on failure.

    Scratch tables may contain text or customer data. Results may depend on them, so write results elsewhere before
    exiting.
    """
    step_dir = new_run_dir(spark, "step")
    token = _step_dir.set(step_dir)
    try:
        yield
    finally:
        _step_dir.reset(token)
        _remove_run_dir(spark, step_dir)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in sequence, materializing each result and retaining only the last.

    To survive executor loss, a step's input and scratch tables are deleted from the shared directory only after its
    result is written. On failure, everything this function created is deleted. The original ``df`` is left untouched.
    """
    spark, result_dirs = df.sparkSession, []

    def remove_old_results(keep_last: int) -> None:
        while len(result_dirs) > keep_last:
            _remove_run_dir(spark, result_dirs.pop(0))

    try:
        for step in steps:
            result_dirs.append(result_dir := new_run_dir(spark, "result"))
            with own_scratch(spark):
                df = step(df)
                df.write.parquet(result_dir)
            df = spark.read.schema(df.schema).parquet(result_dir)
            remove_old_results(1)
    except BaseException:
        remove_old_results(0)
        raise
    return df


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. With nested or concurrent use, the first sets it and the last restores it."""
    key = spark, name
    with _conf_lock:
        if not _conf_ref_counts[key]:
            _original_conf[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                if (original_value := _original_conf.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup at the end of each query, for steps that materialize their results.

    Otherwise the files remain until the next garbage collection, and consecutive large shuffles accumulate on disk.
    """
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size when sending large rows to Python, for steps that materialize their results."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BUFFER_BYTES)
    )


def with_fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans. By default, they depend on the number of cores currently available."""
    conf_key = "spark.sql.files.minPartitionNum"
    return _override_conf(
        spark,
        conf_key,
        spark.conf.get(conf_key, None) or str(spark.sparkContext.defaultParallelism),
    )
