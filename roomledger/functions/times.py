"""Date and time arithmetic on `timestamp_ntz` values. Results are independent of the session time zone."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal. A date is converted to midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_date(column: str) -> Column:
    return F.col(column).cast("date")


def start_of_day(column: str) -> Column:
    return as_date(column).cast("timestamp_ntz")


def year_and_month(column: str) -> tuple[Column, Column]:
    return F.year(column).alias("year"), F.month(column).alias("month")


def make_duration(*, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    return F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes))


def shift_months(value: datetime, months: int) -> datetime:
    """Add calendar months to a Python datetime, clamping the day to the end of the month."""
    year, month = divmod(value.year * 12 + value.month - 1 + months, 12)
    return value.replace(
        year=year, month=month + 1, day=min(value.day, monthrange(year, month + 1)[1])
    )


def age(as_of: date, birth_column: str = "birth_date") -> Column:
    """Return the age in completed years. A 29 February birthday counts as 1 March in non-leap years."""
    before_birthday = (
        F.month(birth_column) * 100 + F.day(birth_column)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_column) - before_birthday.cast("int")


def sunday_on_or_before(column: str) -> Column:
    """Return the latest Sunday on or before the date."""
    return F.date_sub(as_date(column), F.dayofweek(column) - 1)


def week_start(column: str) -> Column:
    """First day of the business week: weeks start on Sunday and break at New Year."""
    return F.greatest(sunday_on_or_before(column), F.trunc(as_date(column), "year"))


def week_number(column: str) -> Column:
    """Return the business week number. Unlike ISO weeks, week 1 always contains 1 January."""
    return F.floor((F.dayofyear(column) - F.dayofweek(column) + 13) / 7).cast("int")


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries crossed: 31 January to 1 February is 1, and 1 to 31 January is 0."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed: 10:59 to 11:01 is 1."""
    return F.datediff(end, start) * 24 + F.hour(end) - F.hour(start)


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return (
        count_hour_boundaries(start, end).cast("long") * 60
        + F.minute(end)
        - F.minute(start)
    )


def elapsed_hours(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def epoch_seconds(time: Column) -> Column:
    return (time - timestamp_literal(date(1970, 1, 1))).cast("long")
