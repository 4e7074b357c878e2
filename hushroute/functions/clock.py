"""Column expressions for visit days and time slots, and for report timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    try_subtract,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

DAYS_PER_WEEK = 7
SLOTS_PER_DAY = 48
MICROS_PER_HOUR = 3_600_000_000


def is_valid_day(day_col: str = "day_no") -> Column:
    """Check that the day of the week is between 1 (Monday) and 7."""
    return col(day_col).between(1, DAYS_PER_WEEK)


def is_valid_slot(slot_col: str = "time_slot") -> Column:
    """Check that the half-hour slot is between 0 and 47."""
    return col(slot_col).between(0, SLOTS_PER_DAY - 1)


def is_valid_day_and_slot(
    day_col: str = "day_no", slot_col: str = "time_slot"
) -> Column:
    """Check that the day and slot are both in range."""
    return is_valid_day(day_col) & is_valid_slot(slot_col)


def has_day_and_slot(day_col: str = "day_no", slot_col: str = "time_slot") -> Column:
    """Check that the day and slot are both non-null, regardless of range."""
    return col(day_col).isNotNull() & col(slot_col).isNotNull()


def slot_of_week(day_col: str = "day_no", slot_col: str = "time_slot") -> Column:
    """Return the half hours since Monday 00:00; null if the day or slot is null or out of range."""
    return when(
        is_valid_day_and_slot(day_col, slot_col),
        (col(day_col) - 1) * SLOTS_PER_DAY + col(slot_col),
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the timestamp's date in UTC, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    date = utc_date(timestamp_col)
    return date_sub(date, weekday(date))


def within_hours(left_col: str, right_col: str, hours: int) -> Column:
    """Check that two timestamps are at most ``hours`` apart; false if either is null."""
    diff_micros = F.abs(try_subtract(unix_micros(left_col), unix_micros(right_col)))
    return coalesce(diff_micros <= hours * MICROS_PER_HOUR, lit(False))
