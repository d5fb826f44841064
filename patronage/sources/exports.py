"""Read CSV exports of the purchase log and split their lines into accepted and rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from patronage.functions import csv_fields
from patronage.operators.joins import broadcast_if_small
from patronage.operators.ordering import with_running_totals
from patronage.sources.records import SPLITS_CHANGED_MESSAGE, SplitRecords
from patronage.sources.schemas import (
    EXPORT_HEADER,
    EXPORT_LINES,
    PURCHASE_COLUMNS,
    PURCHASE_FIELDS,
    require_columns,
)
from patronage.sources.scratch import materialize

# Maximum size of an archive file that is read by a single task.
WHOLE_FILE_BYTES = 128 << 20

_MULTILINE_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
_HEADER_OR_BLANK = (
    r"(?i)\A(?:"
    + ",".join(f'(?:{name}|"{name}")' for name in EXPORT_HEADER)
    + r")?\r*\z"
)


def _string_schema(*names: str) -> StructType:
    # The CSV reader supports only one nullValue, so read all fields as strings and cast them afterwards.
    return StructType([StructField(name, StringType()) for name in names])


def _read_single_line_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with one record per line into string columns."""
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    return reader.csv(path, _string_schema(*EXPORT_HEADER))


def _read_multiline_records(
    spark: SparkSession, path: str, record_end: str, file_filter: str = "true"
) -> DataFrame:
    """Read the files matching ``file_filter`` into string columns, preserving line endings in quoted fields.

    The line separator is set explicitly because auto-detection also normalizes line endings inside quotes.
    """
    reader = spark.read.options(
        **_MULTILINE_CSV_OPTIONS, multiLine=True, lineSep=record_end
    )
    records = reader.csv(path, _string_schema(*EXPORT_HEADER, "malformed")).filter(
        file_filter
    )
    return _validate_purchase_records(records, F.col("_metadata.file_path"))


def _parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse and validate raw CSV records, keeping their ``row_no``."""
    fields = F.from_csv(
        "record",
        _string_schema(*EXPORT_HEADER, "malformed").toDDL(),
        _MULTILINE_CSV_OPTIONS,
    )
    # The inline generator makes Spark parse each record once rather than once per validation check.
    records = raw_records.select("row_no", F.inline(F.array(fields)))
    return _validate_purchase_records(records, F.format_string("row %d", "row_no"))


def _validate_purchase_records(records: DataFrame, location: Column) -> DataFrame:
    """Drop headers and blank lines, and fail on any other non-purchase record, reporting its ``location``.

    The carriage return left by a CRLF line ending is trimmed from the last field, which is numeric.
    """
    first_col = F.col(EXPORT_HEADER[0])
    last_col_name = EXPORT_HEADER[-1]
    records = records.withColumn(last_col_name, F.rtrim(last_col_name, F.lit("\r")))
    text = F.concat_ws(",", *EXPORT_HEADER)

    def build_error(reason: str) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"{reason} in "), location, F.lit(": "), text)
        )

    return records.filter(
        F.when(F.btrim("malformed", F.lit("\r\n")) == "", False)
        .when(
            F.isnotnull("malformed"),
            build_error(f"a record does not have {len(EXPORT_HEADER)} fields"),
        )
        .when(
            first_col.try_cast("long").isNotNull()
            | first_col.isNull()
            | first_col.isin(*csv_fields.NULL_VALUES),
            True,
        )
        .when(F.lower(text) == ",".join(EXPORT_HEADER).lower(), False)
        .otherwise(
            build_error("a record is neither a purchase nor the expected header")
        )
    )


def _cast_fields(records: DataFrame, *metadata_cols: Column) -> DataFrame:
    """Select ``metadata_cols`` and the purchase fields cast to their declared types."""

    def cast_field(header: str, field: StructField) -> Column:
        text = F.when(~F.col(header).isin(*csv_fields.NULL_VALUES), F.col(header))
        if isinstance(field.dataType, TimestampNTZType):
            return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")).alias(
                field.name
            )
        return text.cast(field.dataType).alias(field.name)

    return records.select(
        *metadata_cols, *map(cast_field, EXPORT_HEADER, PURCHASE_FIELDS)
    )


def read_purchase_csv(
    spark: SparkSession, path: str, multi_line: bool = False, record_end: str = "\n"
) -> DataFrame:
    """Read trusted CSV exports as a purchase log, adding a unique ``txn_id`` that depends on the file splits.

    The read is lazy and nothing is materialized. Empty fields and ``NaN`` are treated as null in every column.
    ``multi_line`` allows and preserves line endings inside quoted fields, but each file is then read by a single task.
    In that mode records may end in LF, CRLF or a mix of both; for a bare CR, pass it as ``record_end``.

    An unexpected header or unparseable value fails the read. Use :func:`parse_accepted_rows` for exports that may be
    malformed.
    """
    records = (
        _read_multiline_records(spark, path, record_end)
        if multi_line
        else _read_single_line_records(spark, path)
    )
    return _cast_fields(records, F.monotonically_increasing_id().alias("txn_id"))


def _checked_row_number(position_col: str) -> Column:
    """Return the row's position plus ``offset``, failing unless it is among the ``n`` counted rows up to ``last``."""
    splits_error = F.raise_error(F.lit(SPLITS_CHANGED_MESSAGE))
    was_counted = F.expr(f"{position_col} BETWEEN last - n + 1 AND last")
    return F.when(was_counted, F.col(position_col) + F.col("offset")).otherwise(
        splits_error
    )


def read_csv_archive(
    spark: SparkSession, path: str, record_end: str = "\n"
) -> DataFrame:
    """Read multiline CSV files, adding a zero-based ``row_no`` ordered by file name and then position.

    Values are parsed as in :func:`read_purchase_csv`. The files are scanned twice, the first time only to count
    records, which avoids materializing or shuffling the records. Call this and consume its result inside
    ``with_fixed_splits``; otherwise losing an executor between the scans may fail the read.

    Files larger than ``WHOLE_FILE_BYTES`` produce the same rows but are split across tasks (see ``records``).
    """
    is_large = f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    metadata_cols = F.col("_metadata.file_path").alias(
        "file"
    ), F.monotonically_increasing_id().alias("position")
    small_files_df = _cast_fields(
        _read_multiline_records(spark, path, record_end, f"NOT {is_large}"),
        *metadata_cols,
    )
    file_counts = small_files_df.groupBy("file").agg(
        F.count("*").alias("n"), F.max("position").alias("last")
    )
    large_files_df = spark.read.text(path, lineSep=record_end).filter(is_large)
    if reader := (
        None
        if large_files_df.isEmpty()
        else SplitRecords(large_files_df, record_end, _HEADER_OR_BLANK)
    ):
        file_counts = file_counts.unionByName(reader.sizes(), allowMissingColumns=True)

    # The path is a URI. Decode it, since percent-escapes sort differently from the characters they encode.
    decoded_path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    running_counts = with_running_totals(
        materialize(file_counts), [], [decoded_path], n="n"
    )
    offset_exprs = "n_so_far - n AS first_row", "n_so_far - 1 - last AS offset"
    offsets = materialize(running_counts.selectExpr("file", "n", "last", *offset_exprs))
    joined_df = small_files_df.join(broadcast_if_small(offsets), "file", "left")
    df = joined_df.select(
        _checked_row_number("position").alias("row_no"), *PURCHASE_COLUMNS
    )
    return (
        df.union(
            _cast_fields(_parse_records(reader.numbered(offsets)), F.col("row_no"))
        )
        if reader
        else df
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one row per line, with ``line_id``, ``file_name``, ``line_no`` and ``raw_line``.

    Large files are split across tasks. IDs are consecutive within a file block, so line numbers are derived from the
    ID and the line counts of the preceding blocks, without materializing or shuffling the lines. As with
    :func:`read_csv_archive`, call this and consume its result inside ``with_fixed_splits``.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("raw_line"),
    )
    block_counts = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("n"), F.max("line_id").alias("last")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = materialize(
        block_counts.withColumn("offset", last_line_no - F.col("last"))
    )
    joined_df = lines.join(broadcast_if_small(offsets), ["file_name", "block"], "left")
    return joined_df.withColumn("line_no", _checked_row_number("line_id")).select(
        *EXPORT_LINES.names
    )


def is_skipped() -> Column:
    """Return a predicate matching header and empty lines, which are neither accepted nor rejected."""
    return F.expr("line_no = 1 OR raw_line = ''")


def _filter_records(lines: DataFrame, valid: bool) -> DataFrame:
    records = require_columns(lines, EXPORT_LINES.names, "the export").filter(
        ~is_skipped()
    )
    return records.filter(
        csv_fields.is_valid(F.col("raw_line"), PURCHASE_FIELDS) == valid
    )


def parse_accepted_rows(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed purchases, keeping ``line_id`` and ``file_name``."""
    fields = csv_fields.split_fields(F.col("raw_line")).alias("fields")
    valid_df = _filter_records(lines, valid=True).select("line_id", "file_name", fields)
    return valid_df.select(
        "line_id", "file_name", *csv_fields.cast_fields("fields", PURCHASE_FIELDS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their location, rejection reason and raw text.

    ``reason`` is the first failed check, in the order ``quoting``, ``field_count``, ``bad_value``. For ``bad_value``,
    ``bad_column`` names the leftmost invalid field.
    """
    line = F.col("raw_line")
    reason = (
        F.when(~csv_fields.is_well_quoted(line), "quoting")
        .when(csv_fields.field_count(line) != len(PURCHASE_FIELDS), "field_count")
        .otherwise("bad_value")
    )
    bad_column = F.when(
        F.col("reason") == "bad_value",
        csv_fields.first_invalid_field(line, PURCHASE_FIELDS),
    )
    rejected_df = _filter_records(lines, valid=False).withColumn("reason", reason)
    return rejected_df.select(
        "line_id",
        "file_name",
        "line_no",
        "reason",
        bad_column.alias("bad_column"),
        "raw_line",
    )
