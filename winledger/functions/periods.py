"""Calendar period helpers. Timestamps are converted to dates in UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_QUARTER_LABEL_PATTERN = r"\A[0-9]{4}-Q[1-4]\z"


def utc_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day(timestamp))


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start_from_number(month_index: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def quarter_number(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label such as `2025-Q1`; null for a null date."""
    return F.concat(
        F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string")
    )


def quarter_start(day: Column | str) -> Column:
    """Return the first day of a date's calendar quarter."""
    return F.trunc(day, "quarter")


def parse_quarter(label: Column) -> Column:
    """Parse a label in the exact format `2025-Q1` to the quarter's first day, returning null if invalid."""
    year = F.substring(label, 1, 4).try_cast("int")
    month = F.substring(label, 7, 1).try_cast("int") * 3 - 2
    return F.when(
        label.rlike(_QUARTER_LABEL_PATTERN), F.make_date(year, month, F.lit(1))
    )


def date_to_quarter_label(day: date) -> str:
    """Return the quarter label for a Python date, such as a job parameter."""
    return f"{day.year}-Q{(day.month + 2) // 3}"


def first_day_of_quarter(quarter: str, shift: int = 0) -> date:
    """Return the first day of the labelled quarter, offset by `shift` quarters."""
    year, _, quarter_of_year = quarter.partition("-Q")
    if not year.isdigit() or quarter_of_year not in ("1", "2", "3", "4"):
        raise ValueError(f"a quarter is written like '2025-Q1', not {quarter!r}")
    year_offset, quarter_index = divmod(int(quarter_of_year) - 1 + shift, 4)
    return date(int(year) + year_offset, quarter_index * 3 + 1, 1)
