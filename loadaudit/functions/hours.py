"""Column expressions to parse weekly hours, aggregate them and compare them against a cap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from loadaudit.functions.text import as_column
from loadaudit.schemas import CAP

HOURS_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
HOURS_IN_A_WEEK = 168

_PLAIN_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"


def parse_hours(text: Column | str = "scheduled_hours_per_week") -> Column:
    """Parse a plain decimal string, rounding half away from zero to two places. Null for other text."""
    value = as_column(text)
    return when(value.rlike(_PLAIN_NUMBER), value.try_cast(HOURS_TYPE))


def hours_in_range(hours: Column | str, max_hours: int = HOURS_IN_A_WEEK) -> Column:
    """Return whether parsed hours are positive and at most ``max_hours``. False for null."""
    value = as_column(hours)
    return coalesce((value > 0) & (value <= max_hours), lit(False))


def total_hours(hours: Column | str = "hours") -> Column:
    """Sum the hours, returning zero if there are no non-null values."""
    return coalesce(F.sum(hours), lit(0)).cast(TOTAL_TYPE)


def exceeds_cap(hours: Column | str, cap: Column | str = CAP) -> Column:
    """Return whether hours are strictly above the cap. False if either is null."""
    return coalesce(as_column(hours) > as_column(cap), lit(False))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``. Null unless ``denominator`` is positive."""
    denominator_col = as_column(denominator)
    return when(
        denominator_col > 0,
        (as_column(numerator) * 100).cast("double") / denominator_col.cast("double"),
    )


def load_colour(
    hours: Column | str, cap: Column | str, yellow_pct: int = 85, red_pct: int = 100
) -> Column:
    """Classify cap utilization: Red above ``red_pct``, Yellow at or above ``yellow_pct``, else Green.

    Returns null unless the cap is positive. Avoids division so threshold comparisons are exact.
    """
    scaled_hours = as_column(hours) * 100
    cap_col = as_column(cap).cast("decimal(20,0)")
    colour = (
        when(scaled_hours > cap_col * red_pct, "Red")
        .when(scaled_hours >= cap_col * yellow_pct, "Yellow")
        .otherwise("Green")
    )
    return when(cap_col > 0, colour)
