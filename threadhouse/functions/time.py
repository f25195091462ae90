"""Time conversions for epoch-second columns.

Hours, days, weekdays and month keys are computed with integer arithmetic on
the epoch value, so they are UTC whatever the session time zone is and stay
inside whole-stage code generation. Conversions to and from text go through
Spark's formatter and therefore need a UTC session (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

SECONDS_PER_DAY = 86400

# Day-first text form in which the warehouse stored times (24-hour clock).
TEXT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def epoch_to_time(col, as_text: bool = False) -> Column:
    """Epoch seconds to a timestamp, or to day-first text when ``as_text``."""
    c = as_col(col)
    if as_text:
        return F.from_unixtime(c, TEXT_TIME_FORMAT)
    return F.timestamp_seconds(c)


def parse_time(col) -> Column:
    """Day-first text (``dd/MM/yyyy HH:mm:ss``) back to a timestamp."""
    return F.to_timestamp(as_col(col), TEXT_TIME_FORMAT)


def utc_day_number(col) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-second column."""
    c = as_col(col)
    return F.floor(c / F.lit(SECONDS_PER_DAY))


def utc_date(col) -> Column:
    """UTC calendar date of an epoch-second column."""
    return F.date_from_unix_date(utc_day_number(col).cast("int"))


def hour_of_day(col) -> Column:
    """UTC hour 0-23 of an epoch-second column, NULL for NULL."""
    c = as_col(col)
    return F.floor(F.pmod(c, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def weekday(col) -> Column:
    """UTC ISO weekday, 1 = Monday ... 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(col) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def month_key(col) -> Column:
    """UTC ``YYYY-MM`` key of an epoch-second column, NULL for NULL."""
    return F.substring(utc_date(col).cast("string"), 1, 7)


def hour_start(col) -> Column:
    """UTC start of the clock hour holding an epoch-second column."""
    c = as_col(col)
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))


def month_index(month: Column) -> Column:
    """A ``YYYY-MM`` key as a running month number (year * 12 + month - 1)."""
    return (
        F.substring(month, 1, 4).cast("int") * F.lit(12)
        + F.substring(month, 6, 2).cast("int")
        - F.lit(1)
    )


def months_between_keys(start: Column, end: Column) -> Column:
    """Whole calendar months from one ``YYYY-MM`` key to another."""
    return (month_index(end) - month_index(start)).cast("int")


def add_months_to_key(month: Column, n) -> Column:
    """The ``YYYY-MM`` key ``n`` months after ``month``."""
    idx = month_index(month) + as_col(n)
    year = F.floor(idx / F.lit(12)).cast("int")
    mon = F.pmod(idx, F.lit(12)) + F.lit(1)
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(mon.cast("string"), 2, "0"))
