"""Time series of hours per term, split into a training window and a target term."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit, when

from loadaudit.functions.hours import total_hours
from loadaudit.functions.times import parse_term_number, term_number
from loadaudit.operators.joins import lookup


@dataclass(frozen=True)
class Horizon:
    """A training window from ``first_term`` up to, but excluding, the ``target_term`` to predict."""

    first_term: str
    target_term: str

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("Learning needs at least two terms before the target term")

    @property
    def length(self) -> int:
        """The number of terms in the training window."""
        return parse_term_number(self.target_term) - parse_term_number(self.first_term)


def with_history(
    df: DataFrame, sections: DataFrame, key: str, horizon: Horizon
) -> DataFrame:
    """Add ``history`` (hours per training term) and ``actual_hours`` (target term hours) for each key."""
    first_term_number = parse_term_number(horizon.first_term)
    *past_hours, target_hours = (
        total_hours(when(col("place") == term_index, col("hours")))
        for term_index in range(horizon.length + 1)
    )
    series = (
        sections.withColumn("place", term_number("term") - first_term_number)
        .groupBy(key)
        .agg(
            array(*past_hours).cast("array<double>").alias("history"),
            target_hours.alias("actual_hours"),
        )
    )
    return (
        lookup(df, series, key, "left")
        .withColumn(
            "history", coalesce("history", array_repeat(lit(0.0), horizon.length))
        )
        .fillna(0, ["actual_hours"])
    )
