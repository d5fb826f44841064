"""Small test datasets. All customers, names and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.sources.schemas import CUSTOMERS, EXPORT_HEADER, TABLES

GUEST_CUSTOMER_ID = 7
VALID_LINE = "1,2021-03-04 05:06:07,toys,10,2,20,card,30,0.0,Ada,30,Female,0"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Tables not provided are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_purchase(
    customer_id: int | None, timestamp: str | None, **overrides: object
) -> dict:
    defaults = {
        "product_category": "toys",
        "product_price": 10,
        "quantity": 1,
        "total_amount": 100,
        "payment_method": "card",
        "customer_age": 30,
        "returned": 0.0,
        "customer_name": "Ada",
        "age": 30,
        "gender": "Female",
        "churn": 0,
    }
    return {
        "customer_id": customer_id,
        "purchase_ts": timestamp and datetime.fromisoformat(timestamp),
        **defaults,
        **overrides,
    }


def numbered(rows: list[dict], key: str = "txn_id") -> list[dict]:
    return [{**row, key: row_id} for row_id, row in enumerate(rows, 1)]


def export_lines(data_lines: list[str], file_name: str = "a.csv") -> list[dict]:
    lines = [",".join(EXPORT_HEADER), *data_lines]
    return [
        {"line_id": n, "file_name": file_name, "line_no": n, "raw_line": line}
        for n, line in enumerate(lines, 1)
    ]


def make_line_with_field(index: int, value: str) -> str:
    fields = VALID_LINE.split(",")
    fields[index] = value
    return ",".join(fields)


def _random_purchases(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        age = rng.choice([0, 17, 18, 19, 25, 30, 31, 50, 70, 71, 99])
        row = {
            "customer_id": (
                GUEST_CUSTOMER_ID if rng.random() < 0.3 else rng.randrange(-5, 60)
            ),
            "purchase_ts": datetime(2020, 11, 1)
            + timedelta(seconds=rng.randrange(200 * 86400)),
            "product_category": rng.choice(
                ["apparel", "garden", "toys", "toys ", "Toys", "", "décor", "d\xe9cor"]
            ),
            "product_price": rng.randrange(1, 40),
            "quantity": rng.randrange(0, 6),
            "total_amount": rng.randrange(-50, 900),
            "payment_method": rng.choice(
                ["card", "cash", "wallet", " cash", "\U0001f4b3", "ｃard"]
            ),
            "customer_age": age,
            "returned": rng.choice([0.0, 0.0, 1.0, 1.0, None]),
            "customer_name": rng.choice(["Ada", "ada", 'B, "C"', ""]),
            "age": rng.choice([age, age, age + 1]),
            "gender": rng.choice(["Female", "Female", "Male", "male", ""]),
            "churn": rng.choice([0, 1, 1, 1]),
        }
        rows.append(
            {
                name: None if rng.random() < 0.06 else value
                for name, value in row.items()
            }
        )
    return rows


def edge_case_purchases() -> list[dict]:
    rows = _random_purchases(random.Random(1), 260)
    null_row = dict.fromkeys(make_purchase(None, None))
    edge_cases = [
        # Timestamps around DST gaps and overlaps in the session time zone, and one before the Unix epoch.
        make_purchase(100, "2021-03-13 02:45:00"),
        make_purchase(100, "2021-03-14 02:30:00"),
        make_purchase(100, "2020-11-01 01:30:00"),
        make_purchase(101, "1969-12-31 23:59:59"),
        make_purchase(101, "1970-01-01 23:59:58"),
        # Multiple orders, all on the same day.
        make_purchase(102, "2021-01-05 00:00:00"),
        make_purchase(102, "2021-01-05 23:59:59"),
        # Null handling: only the key and return flag set, a null return flag, and all-null rows.
        {
            **null_row,
            "customer_id": 103,
            "purchase_ts": datetime(2021, 2, 6),
            "returned": 1.0,
        },
        make_purchase(104, "2021-02-01 10:00:00", returned=None),
        null_row,
        null_row,
        make_purchase(
            2**62, "2021-02-01 10:00:00", total_amount=10**12, customer_name="x" * 5000
        ),
        make_purchase(105, "2021-06-02 10:00:00", gender=None, total_amount=None),
    ]
    duplicates = [make_purchase(GUEST_CUSTOMER_ID, "2021-01-09 12:00:00")] * 120
    rows = [*rows, *rows[:15], *edge_cases, *duplicates]
    random.Random(2).shuffle(rows)
    return numbered(rows)


def edge_case_feed() -> list[dict]:
    rng = random.Random(3)
    existing = rng.sample(edge_case_purchases(), 30) * 2
    corrections = [
        {**row, "total_amount": rng.randrange(99), "returned": rng.choice([0.0, None])}
        for row in existing
    ]
    null_flag_update = {**make_purchase(103, "2021-02-06 00:00:00"), "returned": None}
    latest = make_purchase(900, "2021-08-01 00:00:00")
    messages = numbered(
        [*_random_purchases(rng, 40), *corrections, null_flag_update, latest], "feed_id"
    )
    messages = [{**row, "batch_no": rng.choice([-1, 2, 10])} for row in messages]
    return [*messages, *messages[::5]]


def edge_case_lines() -> list[dict]:
    rng = random.Random(4)
    raw_values = [
        *[
            "",
            "NaN",
            '""',
            '"NaN"',
            "nan",
            " ",
            "0",
            "1",
            "2",
            "-0",
            "+1",
            "007",
            "1.0",
            "0.0",
            "1.00",
            '"1"',
        ],
        *[
            "9" * 15,
            "9" * 19,
            "٣",
            "1\n",
            '"a,b"',
            '"a""b"',
            'a"b',
            '"a"b',
            '"a',
            '"""',
            '""""',
            "a\\",
            "#",
        ],
        *[
            "2021-02-29 00:00:00",
            "2020-02-29 23:59:59",
            "2021-03-14 02:30:00",
            '"2021-01-01 00:00:00"',
            "2021-01-01",
        ],
        *[
            "2021-01-01 24:00:00",
            "2021-01-01 00:00:60",
            "2021-1-01 00:00:00",
            "2021-01-01T00:00:00",
        ],
        *["a,b", "-", "1 ", "\uffff"],
    ]
    lines = [
        make_line_with_field(index, value)
        for index in (0, 1, 2, 5, 8, 9, 12)
        for value in raw_values
    ]
    lines += [
        "",
        ",".join(EXPORT_HEADER),
        "," * 12,
        VALID_LINE[:30],
        make_line_with_field(9, '"' + 'x"",' * 5000 + '"'),
    ]
    lines += [
        ",".join(f'"{field}"' for field in VALID_LINE.split(",")),
        VALID_LINE,
        VALID_LINE,
    ]
    rng.shuffle(lines)
    return numbered(
        [
            *export_lines(lines[:200]),
            *export_lines(lines[200:], "b.csv"),
            *export_lines([], ""),
        ],
        "line_id",
    )


def random_customers(count: int, seed: int, twins: bool = False) -> list[dict]:
    """Generate customers with recency-driven churn, a constant feature and some nulls.

    If ``twins`` is set, a third of the customers share the same feature values.
    """
    rng = random.Random(seed)

    def make_customer() -> dict:
        row = {
            f.name: (
                rng.random()
                if f.dataType.simpleString() == "double"
                else rng.randrange(9)
            )
            for f in CUSTOMERS
        }
        row |= {
            "first_ts": datetime(2020, 1, 1),
            "last_ts": datetime(2021, 1, 1) + timedelta(days=rng.randrange(99)),
        }
        row |= {
            "category_toys": 0.1,
            "is_male": rng.randrange(2),
            "total_spend": int(rng.paretovariate(1) * 10),
        }
        return row | {"payment_cash": 1 - row["payment_card"]}

    duplicate = {**make_customer(), "recency_days": 4} if twins else None
    rows = [
        duplicate if duplicate and i % 3 == 0 else make_customer() for i in range(count)
    ]
    rows = [
        {**row, "churn": int(rng.random() < row["recency_days"] / 10)} for row in rows
    ]
    for row in rng.sample(rows, count // 20):
        row[rng.choice(["churn", "age", "cltv"])] = None
    return [
        {**row, "customer_id": key}
        for row, key in zip(rows, rng.sample(range(9999), count), strict=True)
    ]


def edge_case_model_outputs() -> list[dict]:
    rng = random.Random(5)
    score_fns = {
        "graded": lambda label: rng.gauss(0.3 + 0.3 * label, 0.4),
        "on the grid": lambda label: rng.randrange(200) * 0.005,
        "near the grid": lambda label: rng.randrange(200) / 200,
        "Graded": lambda label: rng.choice(
            [-1e300, -0.0, 0.0, 5e-324, 0.995, 1.0, 1e300]
        ),
        "decided": lambda label: float(rng.random() < 0.3 + 0.4 * label),
        "zeros": lambda label: 0.0,
        "ones": lambda label: 1.0,
        "half": lambda label: 0.5,
        "negative": lambda label: -rng.random(),
    }
    labels_by_fold = {0: [0, 0, 1] * 20, 1: [0, 1] * 2, 2: [1] * 3, 5: [0] * 3}
    rows = [
        {
            "fold": fold,
            "model": model,
            "customer_id": key,
            "label": label,
            "score": score_fn(label),
        }
        for fold, labels in labels_by_fold.items()
        for model, score_fn in score_fns.items()
        for key, label in enumerate(labels)
    ]
    return [
        *rows,
        *[
            {"fold": 6, "model": "decided", "customer_id": n, "label": n, "score": 0.0}
            for n in (0, 1)
        ],
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    train = random_customers(240, seed=1, twins=True)
    return {
        "purchases": edge_case_purchases(),
        "purchase_feed": edge_case_feed(),
        "export_lines": edge_case_lines(),
        "train_customers": train,
        # Some test customers share their ID and features with a training customer, and one is an extreme outlier.
        "test_customers": [
            *[
                {**row, "customer_id": row["customer_id"] + 10_000}
                for row in random_customers(50, seed=2)
            ],
            *train[:12],
            {
                **train[13],
                "customer_id": -1,
                "total_spend": 10**7,
                "category_toys": 0.9,
            },
        ],
        "model_outputs": edge_case_model_outputs(),
    }
