"""Optional report filters. An omitted filter becomes a literal, which Catalyst optimizes out of the plan."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.functions.times import timestamp_literal


def equals(column: str, value: object | None) -> Column:
    return F.lit(True) if value is None else F.col(column) == value


def is_in(column: str, values: Sequence | None) -> Column:
    return F.lit(True) if values is None else F.col(column).isin(list(values))


def matches_pattern(column: str, pattern: str) -> Column:
    """Match a case-insensitive LIKE pattern. `%` and `_` are wildcards; all other characters are literal."""
    return F.col(column).ilike(pattern.replace("\\", "\\\\"))


def validate_window(start: date | None, end: date | None) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"the window starts at {start}, after its end at {end}")


def in_time_window(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is within an inclusive window. A bound of None leaves that side unbounded."""
    validate_window(start, end)
    after_start = (
        F.lit(True) if start is None else F.col(column) >= timestamp_literal(start)
    )
    return (
        after_start
        if end is None
        else after_start & (F.col(column) <= timestamp_literal(end))
    )


def in_date_range(column: str, first_day: date | None, last_day: date | None) -> Column:
    """Check whether a timestamp's date is between `first_day` and `last_day`, inclusive."""
    start = first_day and datetime.combine(first_day, time.min)
    return in_time_window(
        column, start, last_day and datetime.combine(last_day, time.max)
    )


def overlaps_window(
    start_column: str, end_column: str, start: datetime, end: datetime
) -> Column:
    """Check whether a timestamp interval overlaps the window. Bounds are inclusive; a null bound never matches."""
    validate_window(start, end)
    return (F.col(start_column) <= timestamp_literal(end)) & (
        F.col(end_column) >= timestamp_literal(start)
    )


def dates_overlap_window(
    start_column: str, end_column: str, start: datetime, end: datetime
) -> Column:
    """Like `overlaps_window`, for dates treated as midnight. Compares as dates to allow Parquet predicate pushdown."""
    validate_window(start, end)
    end_date = F.col(end_column)
    ends_on_or_after_start = (
        end_date >= start.date()
        if start.time() == time.min
        else end_date > start.date()
    )
    return (F.col(start_column) <= end.date()) & ends_on_or_after_start
