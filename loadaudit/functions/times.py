"""Helpers for periods, times of day, meeting patterns and terms, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat_ws,
    expr,
    floor,
    isnotnull,
    lit,
    lpad,
    split,
    substring,
    substring_index,
    trunc,
    when,
)

from loadaudit.functions.text import as_column, normalized

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
SEASONS = ("WINTER", "SPRING", "SUMMER", "FALL")

_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_WEEKDAY = f"(?:{'|'.join(WEEKDAYS)})"
_MEETING = rf"^{_WEEKDAY}(?:/{_WEEKDAY})*+ {_TIME}-{_TIME}\z"
_TERM = rf"^(?:{'|'.join(SEASONS)}) [0-9]{{4}}\z"


def is_valid_period(start_col: str = "start_date", end_col: str = "end_date") -> Column:
    """Check that both bounds are non-null and the start precedes the end. Never returns null."""
    return isnotnull(start_col) & isnotnull(end_col) & (col(start_col) < col(end_col))


def format_minute(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` (truncating seconds), or a date as ``yyyy-MM-dd``."""
    return substring_index(as_column(instant).cast("string"), ":", 2)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_micros(instant: Column | str) -> Column:
    """Convert a date or ``timestamp_ntz`` to microseconds since the Unix epoch."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    seconds = seconds_between(epoch, as_column(instant).cast("timestamp_ntz"))
    return (seconds * 1_000_000).cast("long")


def week_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(as_column(instant).cast("date"), "week")


def _parse_minutes(time: Column) -> Column:
    return substring(time, 1, 2).try_cast("int") * 60 + substring(time, 4, 2).try_cast(
        "int"
    )


def minute_of_day(text: Column | str) -> Column:
    """Parse ``HH:mm`` (00:00 to 23:59) into minutes since midnight, or null if invalid."""
    time = as_column(text)
    return when(time.rlike(rf"^{_TIME}\z"), _parse_minutes(time))


def format_time_of_day(minutes: Column | str) -> Column:
    """Format minutes since midnight as ``HH:mm``."""
    value = as_column(minutes)
    parts = (floor(value / 60), value % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 for ``MON`` to 7 for ``SUN``."""
    return array_position(lit(list(WEEKDAYS)), as_column(day))


def meeting_columns(pattern: Column | str = "meeting_pattern") -> dict[str, Column]:
    """Parse a pattern such as ``Mon/Wed 09:00-10:30`` into expressions for ``withColumns``.

    ``weekdays`` holds the distinct days. It is null if the pattern is malformed or does not end
    after it starts, in which case ``start_minute`` and ``end_minute`` should be ignored.
    """
    text = normalized(pattern)
    start = substring(text, -11, 5)
    end = substring(text, -5, 5)
    days = array_distinct(split(substring_index(text, " ", 1), "/"))
    return {
        "weekdays": when(text.rlike(_MEETING) & (start < end), days),
        "start_minute": _parse_minutes(start),
        "end_minute": _parse_minutes(end),
    }


def term_number(term: Column | str) -> Column:
    """Convert a normalized term such as ``FALL 2023`` to a sequential term number.

    Returns null unless the input is a season followed by a year.
    """
    term_col = as_column(term)
    season = array_position(lit(list(SEASONS)), substring_index(term_col, " ", 1))
    year = substring(term_col, -4, 4).try_cast("int")
    return when(term_col.rlike(_TERM), year * len(SEASONS) + season.cast("int") - 1)


def parse_term_number(term: str) -> int:
    """Parse a term given as a Python string, using the same numbering as ``term_number``."""
    season, _, year = term.strip().upper().partition(" ")
    if season not in SEASONS or not year.isdigit():
        raise ValueError(f"{term!r} is not a season followed by a year")
    return int(year) * len(SEASONS) + SEASONS.index(season)
