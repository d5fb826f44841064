"""Date and time arithmetic on wall-clock (``timestamp_ntz``) columns.

``date_format`` and ``timestamp_diff`` first convert these columns to the session time zone, which shifts timestamps
in a daylight-saving gap by an hour. The functions in this module are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def epoch_seconds(timestamp_col: str) -> Column:
    """Return the number of whole seconds since 1970-01-01 00:00:00."""
    return (F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, rather than calendar days, from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Count the month boundaries between two timestamps. January 31 to February 1 counts as one."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted label."""
    return F.trunc(F.to_date(timestamp_col), "month")


def month_label(timestamp_col: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(month_start(timestamp_col), "yyyy-MM")


def time_of_day(timestamp_col: str) -> Column:
    """Format the time of day as ``HH:mm:ss``."""
    return F.substring(
        F.substring_index(F.col(timestamp_col).cast("string"), " ", -1), 1, 8
    )


def iso_weekday(timestamp_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp_col) + 1


def day_name(timestamp_col: str) -> Column:
    """Return the English name of the weekday."""
    return F.get(F.lit(DAY_NAMES), F.weekday(timestamp_col))


def weekend_flag(timestamp_col: str) -> Column:
    """Return 1 for Saturday or Sunday and 0 otherwise, including for null timestamps."""
    return F.when(F.weekday(timestamp_col) >= 5, 1).otherwise(0)


def concat_with_hyphen(left: Column, right: Column) -> Column:
    """Return the string ``left-right``, such as ``2021-3``, or null if either input is null."""
    return F.concat(left.cast("string"), F.lit("-"), right.cast("string"))
