"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns, including
extra ones. IDs and texts may be null or duplicated, texts may be any length, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import decontamination, quality, secrets, simhash
from patronage.llm.queries import packing_plan, read_corpus
from patronage.sources.scratch import new_run_dir, shuffle_cleanup, materialize_steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard policy, including null and empty texts. Duplicate rows get the same result."""
    return quality.filter_by_policy(docs, quality.STANDARD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact or near duplicates. Texts with no words form one group."""
    return simhash.deduplicate_by_simhash(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Other rows are unchanged, and none are dropped."""
    ledger = secrets.SecretLedger(spark, new_run_dir(spark, "secret-ledger"))
    return ledger.redact(docs, derived={"n_chars": F.length})


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence and offset. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    A stage's output is deleted once the next stage finishes, so only the packing plan, which has no text, remains.
    """
    with shuffle_cleanup(spark):
        return materialize_steps(
            read_corpus(spark, sf_dir),
            [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
        )
