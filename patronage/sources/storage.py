"""Versioned table storage that lets any job be safely stopped and rerun.

A table is a directory of numbered Parquet directories::

    features/v000000-3f9c1a2b/part-....parquet
    features/v000001-88d0e47c/part-....parquet

A directory is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial write and a failed
run leaves the table unchanged. Nothing is overwritten or deleted. The numbers are used in three ways:

* as snapshot versions, where the latest is the current table (:func:`publish`);
* as appended batches, whose union is the table (:func:`append_once`);
* as change sets applied to a base table (:class:`KeyedTable`).
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.joins import exclude_keys
from patronage.session import run_concurrently

# Maps each table name to the function that builds it.
Builders = Mapping[str, Callable[[], DataFrame]]

_VERSION_DIR_PATTERN = re.compile(r"/v(-?\d+)-[0-9a-f]{8}$")


def list_committed_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Return the path of each committed version of a table, keyed by version in ascending order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v*/_SUCCESS")
    markers = (
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        or []
    )
    paths = [marker.getPath().getParent().toString() for marker in markers]
    return dict(
        sorted(
            (int(match[1]), path)
            for path in paths
            if (match := _VERSION_DIR_PATTERN.search(path))
        )
    )


def _get_version_paths(spark: SparkSession, table: str) -> list[str]:
    paths = list(list_committed_versions(spark, table).values())
    if not paths:
        raise FileNotFoundError(f"nothing has been written to {table}")
    return paths


def _write(
    df: DataFrame, table: str, number: int, partition_by: str | None = None
) -> str:
    path = f"{table}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path, partitionBy=partition_by
    )
    return path


def get_next_version(spark: SparkSession, table: str) -> int:
    """Return the latest committed version plus one, or 0 for a new table."""
    return max(list_committed_versions(spark, table), default=-1) + 1


def publish(df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """Atomically publish ``df`` as the table's latest version and read it back."""
    spark = df.sparkSession
    stored_df = spark.read.schema(df.schema).parquet(
        _write(df, table, get_next_version(spark, table), partition_by)
    )
    return stored_df.select(*df.columns) if partition_by else stored_df


def publish_all(
    spark: SparkSession, output_dir: str, builders: Builders
) -> dict[str, DataFrame]:
    """Build and publish independent tables concurrently, each to ``<output_dir>/<name>``."""

    def build_and_publish(name: str) -> DataFrame:
        return publish(builders[name](), f"{output_dir}/{name}")

    return run_concurrently(
        spark, {name: partial(build_and_publish, name) for name in builders}
    )


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of a published table."""
    return spark.read.parquet(_get_version_paths(spark, table)[-1])


def append_once(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Idempotently append a batch to a table and return the stored batch."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        list_committed_versions(spark, table).get(batch_id)
        or _write(df, table, batch_id)
    )


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """Read all committed batches of a table."""
    return spark.read.parquet(*_get_version_paths(spark, table))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts write only the changed rows.

    Changes are stored alongside the base table and merged on read with a single anti-join. Rewriting only the affected
    partitions would save nothing, because late rows and corrections touch every month and every customer range.

    Every ``compact_after`` batches, the changes are merged into one change set. The base is rewritten only once they
    reach a quarter of its row count, so small batches avoid the cost of rewriting a large table.

    With ``in_key_order``, every write is sorted by key, so that looking up a few keys skips nearly all Parquet pages.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    compact_after: int = 32
    in_key_order: bool = False

    def has_base(self) -> bool:
        """Return whether a base table has been written. A table without one starts out empty."""
        return bool(
            self._compactions()
            or list_committed_versions(self.spark, f"{self.folder}/base")
        )

    def create(self, rows: DataFrame) -> None:
        """Write the base table. Rows with duplicate or null keys are retained until a change replaces their key."""
        append_once(self._arranged(rows), f"{self.folder}/base", 0)

    def applied(self) -> set[int]:
        """Return the IDs of the applied batches."""
        return set(self._changes())

    def upsert(
        self, rows: DataFrame, batch_id: int, removals: DataFrame | None = None
    ) -> None:
        """Apply a batch of upserts and deletes, unless it has already been applied.

        Each row in ``rows`` replaces all stored rows with the same key, and the keys in ``removals`` are deleted. Keys
        must be unique within a batch. On conflict the highest batch ID wins, regardless of the order of application.
        """
        if batch_id in self.applied():
            return
        last_compacted = max(
            [*self._compactions(), *self._folds()], default=float("-inf")
        )
        if batch_id <= last_compacted:
            raise ValueError(
                f"batch {batch_id} comes too late: {self.folder} is compacted up to batch {last_compacted}"
            )
        changes = rows.withColumn("_keep", F.lit(True))
        if removals is not None:
            changes = changes.unionByName(
                removals.withColumn("_keep", F.lit(False)), allowMissingColumns=True
            )
        _write(
            self._arranged(changes.withColumn("_batch", F.lit(batch_id).cast("long"))),
            f"{self.folder}/changes",
            batch_id,
        )
        if len(self._pending()) >= self.compact_after:
            self._fold()

    def compact(self) -> None:
        """Compact all applied changes into a new base table to keep reads cheap."""
        if applied_batches := self.applied():
            append_once(
                self._arranged(self.read()),
                f"{self.folder}/compacted",
                max(applied_batches),
            )

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the table with all applied batches merged in, optionally filtered by a predicate on the key columns."""
        if not (pending_paths := self._pending()):
            return self._base().filter(key_filter)
        changes = self.spark.read.parquet(*pending_paths).filter(key_filter)
        upserts = self._newest(changes).filter("_keep").drop("_keep", "_batch")
        if not self.has_base():
            return upserts
        return upserts.unionByName(
            exclude_keys(self._base().filter(key_filter), changes, self.key)
        )

    def _fold(self) -> None:
        changes = self.spark.read.parquet(*self._pending())
        if self.has_base() and 4 * changes.count() < self._base().count():
            append_once(
                self._arranged(self._newest(changes)),
                f"{self.folder}/folded",
                max(self.applied()),
            )
        else:
            self.compact()

    def _newest(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return (
            changes.withColumn("_place", recency_rank)
            .filter("_place = 1")
            .drop("_place")
        )

    def _base(self) -> DataFrame:
        return read_published(
            self.spark,
            f"{self.folder}/{'compacted' if self._compactions() else 'base'}",
        )

    def _pending(self) -> list[str]:
        """Return the paths of changes not yet in the base: the latest merged change set and any later batches."""
        last_compacted, merged_paths = (
            max(self._compactions(), default=float("-inf")),
            [],
        )
        for batch_id, path in self._folds().items():
            if batch_id > last_compacted:
                last_compacted, merged_paths = batch_id, [path]
        return merged_paths + [
            path
            for batch_id, path in self._changes().items()
            if batch_id > last_compacted
        ]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.key) if self.in_key_order else rows

    def _changes(self) -> dict[int, str]:
        return list_committed_versions(self.spark, f"{self.folder}/changes")

    def _compactions(self) -> dict[int, str]:
        return list_committed_versions(self.spark, f"{self.folder}/compacted")

    def _folds(self) -> dict[int, str]:
        return list_committed_versions(self.spark, f"{self.folder}/folded")
