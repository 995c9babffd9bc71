"""Forecast next term's hours per course.

A single course has too few sections to estimate seasonality, so the forecast is top-down: the
campus total for the same season last year, multiplied by the course's share of campus hours.
That share is exponentially weighted, with a decay factor chosen by backtesting on recent terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadaudit.functions.times import SEASONS
from loadaudit.models.history import Horizon, with_history
from loadaudit.sources.scratch import checkpoint

# Candidate decay factors. A term's weight is multiplied by the factor once per elapsed term.
_DECAY_FACTORS = (1.0, 0.9, 0.75, 0.5)
# Only half of the year-over-year growth, on a log scale, is expected to continue.
_GROWTH_DAMPING = 0.5
_BACKTEST_TERMS = 2


def forecast_course_hours(
    sections: DataFrame, courses: DataFrame, horizon: Horizon
) -> DataFrame:
    """Return every course with its ``forecast_hours`` and ``actual_hours`` for the target term."""
    catalog = courses.select("course_code", "department", "delivery_mode")
    series = checkpoint(with_history(catalog, sections, "course_code", horizon))
    totals_row = series.agg(
        *(_exact_sum(_hours_in_term(term)) for term in range(horizon.length))
    ).first()
    totals = [float(total or 0) for total in totals_row]

    def compute_backtest_error(decay: float) -> Column:
        test_terms = range(max(1, horizon.length - _BACKTEST_TERMS), horizon.length)
        errors = (
            F.abs(
                _course_share(totals[:term], decay) * totals[term]
                - _hours_in_term(term)
            )
            for term in test_terms
        )
        return _exact_sum(sum(errors))

    errors = [
        error or 0
        for error in series.agg(*map(compute_backtest_error, _DECAY_FACTORS)).first()
    ]
    best_decay = _DECAY_FACTORS[errors.index(min(errors))]
    forecast = _course_share(totals, best_decay) * _forecast_next_total(totals)
    return series.withColumn("forecast_hours", forecast).drop("history")


def _hours_in_term(term_index: int) -> Column:
    return col("history")[term_index]


def _exact_sum(values: Column) -> Column:
    """Sum as decimals, because a sum of doubles would depend on row order."""
    return F.sum(values.cast("decimal(28,6)"))


def _course_share(totals: Sequence[float], decay: float) -> Column:
    """Return a course's exponentially weighted share of campus hours over the terms in ``totals``."""
    weights = [decay**age for age in reversed(range(len(totals)))]
    campus_hours = sum(weight * total for weight, total in zip(weights, totals))
    course_hours = sum(
        weight * _hours_in_term(term) for term, weight in enumerate(weights)
    )
    return course_hours / campus_hours if campus_hours else lit(0.0)


def _forecast_next_total(totals: Sequence[float]) -> float:
    """Forecast total campus hours for the term following ``totals``."""
    terms_per_year = len(SEASONS)
    if len(totals) < terms_per_year or not totals[-terms_per_year]:
        return sum(totals) / len(totals)
    yoy_pairs = [
        (prior, current)
        for prior, current in zip(totals, totals[terms_per_year:])
        if prior and current
    ]
    if not yoy_pairs:
        return totals[-terms_per_year]
    prior_total, current_total = map(sum, zip(*yoy_pairs))
    return totals[-terms_per_year] * (current_total / prior_total) ** _GROWTH_DAMPING
