"""Date arithmetic. A 29 February birthday falls on the 28th in non-leap years.

Register timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit

from placetally.functions.columns import ColumnOrName, as_column
from placetally.settings import AgeRange


def resolve_run_date(run_date: date | None) -> date:
    """Return ``run_date`` or today. Call once per run, so a run spanning midnight uses one date."""
    return run_date or date.today()


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar year boundaries crossed from ``start`` to ``end``."""
    return F.year(end) - F.year(start)


def add_years(day: ColumnOrName, years: Column | int) -> Column:
    return add_months(day, years * 12)


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in completed years on ``as_of``; negative before birth."""
    years = year_diff(birth_date, as_of)
    return years - (add_years(birth_date, years) > as_column(as_of)).cast("int")


def in_age_range(age: ColumnOrName, ages: AgeRange) -> Column:
    age = as_column(age)
    return (
        age >= ages.youngest
        if ages.oldest is None
        else age.between(ages.youngest, ages.oldest)
    )


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def start_of_day(day: date) -> Column:
    """Return the start of the day as a timestamp literal that allows Parquet predicate pushdown."""
    return lit(day).cast("timestamp_ntz")


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the interval from the Unix epoch to the timestamp."""
    return as_column(timestamp) - start_of_day(date(1970, 1, 1))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return ``interval_since_epoch`` as exact decimal seconds, including the fractional part."""
    return interval_since_epoch(timestamp).cast("decimal(18, 6)")


def subtract_years(day: date, years: int) -> date:
    """Subtract years from a Python date, clamping to the last day of the month."""
    year = day.year - years
    return date(year, day.month, min(day.day, monthrange(year, day.month)[1]))


def latest_birth_date_for_age(age: int, as_of: date) -> date:
    """Return the latest birth date of someone at least ``age`` years old on ``as_of``."""
    dob = subtract_years(as_of, age)
    is_month_end = as_of.day == monthrange(as_of.year, as_of.month)[1]
    return dob.replace(day=monthrange(dob.year, dob.month)[1]) if is_month_end else dob
