"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er ol ém ßt".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key blob findings kept policy failure_bits n_words shard slot rank group slice position place size
draw fingerprint component_id first score held_out toxic piece length offset sequence_id best item_id edits
phrase count receiver lost line n_lines n_dropped evidence""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


EDGE_CASE_DOCS: list[Doc] = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c "),
    (1004, "One"),
    (1005, "Two  WORDS\n"),
    (
        1006,
        "ÉTÉ été\u00a0no\u2003break İ ΟΔΟΣ 😀 漢字。かな \u0301 e\u0301 \x00 \x1c \x85 \ufeff <|endoftext|>. it's,",
    ),
    (None, generate_text(1007, 40)),
    (None, None),
    (1008, generate_text(1008, 30)),
    (1008, generate_text(1008, 30)),
    (1009, generate_text(1009, 30)),
    (1009, generate_text(1010, 30)),
    (-5, "x" * 5000),
    (2**62, generate_text(1011, 60_000)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Build a documents DataFrame, adding ``CONFLICTING_COLUMNS`` and a column whose name needs quoting."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return sort_rows(connection.sql(sql).fetchall())
