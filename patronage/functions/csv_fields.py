"""Strict validation and parsing of CSV lines.

Spark's CSV reader is permissive: it repairs stray quotes, accepts ``+5`` as a number, and cannot report which field
is invalid. Ingestion requires every line to be either fully valid or rejected with a reason, so the schema is
compiled into one regular expression that validates a line in a single match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

# Strings that are parsed as null.
NULL_VALUES = ("", "NaN")

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    rf"(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
)
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Accepted formats for each data type. The only double column and the only int column in an export are 0/1 flags.
TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}",
    "timestamp_ntz": rf"(?:(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|{_LEAP_DAY_PATTERN}) {_TIME_PATTERN}",
    "double": r"[01](?:\.0)?",
    "int": r"[01]",
}

# Possessive quantifiers keep matching linear-time and non-recursive for fields of any length.
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _valid_field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _ANY_FIELD_PATTERN
    value_pattern = "|".join([TYPE_PATTERNS[data_type.simpleString()], *NULL_VALUES])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _append_delimiter(line: Column) -> Column:
    return F.concat(line, F.lit(","))


def is_valid(line: Column, schema: Sequence[StructField]) -> Column:
    """Check that a line has exactly the schema's fields, each correctly quoted and either null or valid."""
    return line.rlike(
        r"\A"
        + ",".join(_valid_field_pattern(field.dataType) for field in schema)
        + r"\z"
    )


def is_well_quoted(line: Column) -> Column:
    """Check that every double quote either encloses a whole field or is escaped by doubling in a quoted field."""
    return line.rlike(rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+\z")


def field_count(line: Column) -> Column:
    """Count the fields in a correctly quoted line."""
    return F.regexp_count(_append_delimiter(line), F.lit(f"{_ANY_FIELD_PATTERN},"))


def first_invalid_field(line: Column, schema: Sequence[StructField]) -> Column:
    """Return the name of the first invalid field. The line must have correct quoting and the expected field count."""
    valid_prefix_pattern = "".join(
        f"(?:{_valid_field_pattern(field.dataType)}," for field in schema
    ) + ")?" * len(schema)
    valid_prefix = F.regexp_extract(
        _append_delimiter(line), rf"\A{valid_prefix_pattern}", 0
    )
    return F.get(
        F.lit([field.name for field in schema]),
        F.regexp_count(valid_prefix, F.lit(f"{_ANY_FIELD_PATTERN},")),
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        _append_delimiter(line), F.lit(f"({_ANY_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def cast_fields(fields_col: str, schema: Sequence[StructField]) -> list[Column]:
    """Unquote and cast the :func:`split_fields` array of a valid line into the schema's columns."""
    null_literals = ", ".join(
        f"'{null_value}', '\"{null_value}\"'" for null_value in NULL_VALUES
    )
    columns = []
    for index, field in enumerate(schema):
        raw = f"{fields_col}[{index}]"
        if isinstance(field.dataType, StringType):
            value_sql = f"""IF(startswith({raw}, '"'), replace(substr({raw}, 2, length({raw}) - 2), '""', '"'), {raw})"""
        else:
            value_sql = (
                f"""CAST(btrim({raw}, '"') AS {field.dataType.simpleString()})"""
            )
        columns.append(
            F.expr(f"IF({raw} IN ({null_literals}), NULL, {value_sql}) AS {field.name}")
        )
    return columns
