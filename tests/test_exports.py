import calendar
from collections import Counter
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from patronage.functions.csv_fields import is_valid
from patronage.plans.preparation import ingest_exports, ingest_files, load_archive
from patronage.sources import storage
from patronage.sources.exports import (
    parse_accepted_rows,
    read_export_lines,
    read_purchase_csv,
    get_rejected_lines,
)
from patronage.sources.schemas import EXPORT_HEADER, PURCHASE_COLUMNS, PURCHASES
from patronage.sources.storage import read_published
from patronage.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import (
    VALID_LINE,
    columns,
    export_lines,
    make_df,
    make_line_with_field,
)

# Deliberately malformed lines, mapped to the expected (reason, bad_column).
MALFORMED_LINES = {
    make_line_with_field(9, '"Ada'): ("quoting", None),
    'a"b,c': ("quoting", None),
    VALID_LINE + ",": ("field_count", None),
    " ": ("field_count", None),
    ",".join(EXPORT_HEADER): ("bad_value", "customer_id"),
    make_line_with_field(1, "2021-02-30 00:00:00").replace(",2,", ",two,"): (
        "bad_value",
        "purchase_ts",
    ),
    make_line_with_field(5, '"1,250"'): ("bad_value", "total_amount"),
    make_line_with_field(12, "1.0"): ("bad_value", "churn"),
}


def test_rejected_lines_report_first_reason_and_leftmost_bad_column(spark):
    rejected = get_rejected_lines(
        make_df(spark, "export_lines", export_lines([*MALFORMED_LINES, VALID_LINE, ""]))
    ).collect()
    assert {
        row["raw_line"]: (row["reason"], row["bad_column"]) for row in rejected
    } == MALFORMED_LINES


def test_parser_unquotes_fields_and_preserves_text(spark):
    names = {
        '" A, ""B"" "': ' A, "B" ',
        " nan ": " nan ",
        '""': None,
        '"NaN"': None,
        '"""NaN"""': '"NaN"',
    }
    lines = make_df(
        spark,
        "export_lines",
        export_lines([make_line_with_field(9, text) for text in names]),
    )
    assert [
        row["customer_name"]
        for row in parse_accepted_rows(lines).orderBy("line_id").collect()
    ] == list(names.values())


def test_date_validation_matches_calendar(spark):
    dates = [
        *product([2023, 2024], range(14), range(33)),
        *[(year, 2, 29) for year in range(10_000)],
        (0, 1, 1),
    ]
    df = columns(
        spark,
        text=[f"{year:04}-{month:02}-{day:02} 23:59:59" for year, month, day in dates],
    )
    actual = [
        row[0]
        for row in df.select(
            is_valid(F.col("text"), [PURCHASES["purchase_ts"]])
        ).collect()
    ]
    assert actual == [
        y > 0 and 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
        for y, m, d in dates
    ]


def test_ingest_rerun_stores_each_line_exactly_once(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "export_lines")
    for _ in range(2):
        ingest_exports(lines, str(tmp_path))
    stored = [
        read_published(spark, f"{tmp_path}/{name}").select("line_id")
        for name in ("purchases", "quarantine")
    ]
    expected = lines.filter("line_no > 1 AND raw_line != ''").select("line_id")
    assert sorted(stored[0].union(stored[1]).collect()) == sorted(expected.collect())


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(1, 500)],
        "b.csv": ["header", "only"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("\r\n".join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_export_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = sorted(
        (row["file_name"].rpartition("/")[2], row["line_no"], row["raw_line"])
        for row in lines
    )
    assert actual == [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert len({row["line_id"] for row in lines}) == len(lines)


def test_csv_round_trip_with_both_readers(spark, awkward_dir, tmp_path):
    purchases = (
        read_table(spark, awkward_dir, "purchases")
        .select(*PURCHASE_COLUMNS)
        .replace("", None)
    )
    writer = purchases.toDF(*EXPORT_HEADER).write.options(
        header=True, escape='"', timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    )
    writer.csv(
        f"{tmp_path}/export",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    assert_same_rows(
        read_purchase_csv(spark, f"{tmp_path}/export").drop("txn_id").toArrow(),
        purchases.toArrow(),
    )

    # One customer ID has 19 digits, exceeding the strict reader's 18-digit limit.
    lines = read_export_lines(spark, f"{tmp_path}/export")
    expected = purchases.filter("nvl(customer_id, 0) < 1e18")
    assert_same_rows(
        parse_accepted_rows(lines).select(*PURCHASE_COLUMNS).toArrow(),
        expected.toArrow(),
    )
    assert [row["bad_column"] for row in get_rejected_lines(lines).collect()] == [
        "customer_id"
    ]


def test_trusted_reader_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{','.join(reversed(EXPORT_HEADER))}\n{VALID_LINE}\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_purchase_csv(spark, str(tmp_path)).collect()


def test_both_readers_parse_nan_as_null_in_every_column(spark, tmp_path):
    lines = [
        make_line_with_field(index, text)
        for index in range(len(PURCHASE_COLUMNS))
        for text in ("NaN", '"NaN"', '""')
    ]
    (tmp_path / "a.csv").write_text("\n".join([",".join(EXPORT_HEADER), *lines]))
    trusted = read_purchase_csv(spark, str(tmp_path)).drop("txn_id").toArrow()
    assert [column.null_count for column in trusted.columns] == [3] * len(
        PURCHASE_COLUMNS
    )
    validated = parse_accepted_rows(read_export_lines(spark, str(tmp_path)))
    assert_same_rows(trusted, validated.select(*PURCHASE_COLUMNS).toArrow())


@pytest.mark.parametrize(
    "line",
    [
        make_line_with_field(3, "ten"),
        make_line_with_field(1, "2021-03-04"),
        VALID_LINE + ",1",
    ],
)
def test_trusted_reader_rejects_malformed_line(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"{','.join(EXPORT_HEADER)}\n{line}\n")
    with pytest.raises(
        Exception, match="CAST_INVALID_INPUT|CANNOT_PARSE_TIMESTAMP|MALFORMED"
    ):
        read_purchase_csv(spark, str(tmp_path)).collect()


# All strings of one to four of these characters, plus one string longer than the reader's buffer.
SPECIAL_CHAR_TEXTS = [
    "".join(chars) for n in range(1, 5) for chars in product('\r\n", a', repeat=n)
] + ["a\r\n" * 500_000]


def write_export(path, line_endings, quote_all=False):
    """Write a CSV export and return the expected (customer_name, churn) pairs.

    Names come from ``SPECIAL_CHAR_TEXTS``, churn cycles through 1, empty and NaN, and the last line is blank.
    """
    rows = [VALID_LINE.split(",") for _ in SPECIAL_CHAR_TEXTS]
    for row, text, churn in zip(rows, SPECIAL_CHAR_TEXTS, cycle(["1", "", "NaN"])):
        row[9], row[12] = text.replace('"', '""'), churn
    lines = [
        ",".join(f'"{x}"' if quote_all or i == 9 else x for i, x in enumerate(r))
        for r in [EXPORT_HEADER, *rows]
    ]
    path.write_bytes(
        "".join(
            line + ending for line, ending in zip([*lines, ""], cycle(line_endings))
        ).encode()
    )
    return list(zip(SPECIAL_CHAR_TEXTS, cycle([1, None, None])))


def test_quoted_newlines_are_preserved_across_line_ending_styles(spark, tmp_path):
    (tmp_path / "in").mkdir()
    styles = product([["\n"], ["\r\n"], ["\r\n", "\n"]], [False, True])
    expected = [
        row
        for n, style in enumerate(styles)
        for row in write_export(tmp_path / "in" / f"{n}.csv", *style)
    ]
    loaded = load_archive(spark, f"{tmp_path}/in", f"{tmp_path}/log").select(
        "row_no", "customer_name", "churn"
    )
    assert sorted(loaded.collect()) == [
        (row_no, *row) for row_no, row in enumerate(expected)
    ]
    parsed = read_purchase_csv(spark, f"{tmp_path}/in", multi_line=True).select(
        "customer_name", "churn"
    )
    assert Counter(map(tuple, parsed.collect())) == Counter(expected)


def test_supports_carriage_return_as_record_delimiter(spark, tmp_path):
    expected = write_export(tmp_path / "a.csv", ["\r"])
    parsed = read_purchase_csv(spark, str(tmp_path), multi_line=True, record_end="\r")
    assert parsed.select("customer_name", "churn").collect() == expected


def test_ignores_byte_order_mark_in_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"{','.join(EXPORT_HEADER)}\r\n{VALID_LINE}\r\n".encode("utf-8-sig")
    )
    assert read_purchase_csv(spark, str(tmp_path), multi_line=True).count() == 1


@pytest.mark.parametrize(
    ("header", "line", "reason"),
    [
        (reversed(EXPORT_HEADER), VALID_LINE, "expected header"),
        ([*EXPORT_HEADER[:-2], "Churn", "Gender"], VALID_LINE, "expected header"),
        (EXPORT_HEADER, VALID_LINE + ",1", "13 fields"),
        (EXPORT_HEADER, "7,", "13 fields"),
        (EXPORT_HEADER, make_line_with_field(3, "ten"), "CAST_INVALID_INPUT"),
    ],
)
def test_multiline_mode_validates_header_and_records(
    spark, tmp_path, header, line, reason
):
    (tmp_path / "a.csv").write_bytes(f"{','.join(header)}\r\n{line}\r\n".encode())
    with pytest.raises(Exception, match=reason):
        read_purchase_csv(spark, str(tmp_path), multi_line=True).collect()


@pytest.fixture
def shrink_cluster(spark, tmp_path):
    """Write four exports of three purchases each and yield a callback that reduces Spark's scan parallelism to 1."""
    (tmp_path / "in").mkdir()
    for file in range(4):
        records = [make_line_with_field(9, f"{file}-{n}") for n in range(3)]
        (tmp_path / "in" / f"{file}.csv").write_text(
            "\n".join([",".join(EXPORT_HEADER), *records])
        )
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    yield lambda: spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.mark.parametrize("job", [load_archive, ingest_files])
def test_load_handles_reduced_parallelism_between_count_and_write(
    spark, tmp_path, monkeypatch, shrink_cluster, job
):
    original_write = storage._write
    monkeypatch.setattr(
        storage, "_write", lambda *args: shrink_cluster() or original_write(*args)
    )
    rows = (
        job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        .orderBy("customer_name")
        .collect()
    )
    assert [row.customer_name for row in rows] == [
        f"{file}-{n}" for file in range(4) for n in range(3)
    ]
    assert job is ingest_files or [row.row_no for row in rows] == list(range(12))


def test_line_numbering_raises_if_file_splits_change(spark, tmp_path, shrink_cluster):
    lines = read_export_lines(spark, f"{tmp_path}/in")
    shrink_cluster()
    with pytest.raises(Exception, match="splits changed"):
        lines.collect()
