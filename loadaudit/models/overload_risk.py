"""Predict who will exceed their cap next term, using logistic regression on historical loads."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, explode, expr, lit, transform

from loadaudit.functions.hours import exceeds_cap
from loadaudit.functions.times import SEASONS
from loadaudit.models.history import Horizon, with_history
from loadaudit.schemas import CAP
from loadaudit.sources.scratch import checkpoint

_REGULARIZATION = 1e-4
_MAX_ITERATIONS = 25
# Further digits would only reflect floating-point summation order during fitting.
_WEIGHT_DIGITS = 4

# Per-person feature expressions. ``past`` holds their prior loads as fractions of their cap.
_FEATURES = (
    "ln(0.05 + aggregate(past, 0D, (total, load) -> total + load) / size(past))",
    "log1p(array_max(past))",
    "log1p(element_at(past, -1))",
    "size(filter(past, load -> load > 1)) / size(past)",
    "size(filter(past, load -> load > 0)) / size(past)",
    f"ln({CAP})",
    "double(in_target_season)",
)


def overload_risk(
    sections: DataFrame,
    people: DataFrame,
    horizon: Horizon,
    example_terms: int | None = None,
) -> DataFrame:
    """Return the target term's predicted ``risk`` and actual outcome for everyone with a positive cap.

    Each past term except the first yields one training example per person, with features from earlier terms only.
    ``example_terms`` limits the examples to the most recent N terms; by default all are used.
    """
    if example_terms is not None and example_terms < 1:
        raise ValueError("Learning needs the examples of at least one term")
    caps = people.filter(col(CAP) > 0).select("faculty_id", CAP)
    series = checkpoint(with_history(caps, sections, "faculty_id", horizon))
    training_terms = list(range(horizon.length - 1, 0, -1))[:example_terms]
    was_overloaded = exceeds_cap(col("history")[col("place")]).cast("double")
    training_data = checkpoint(
        _build_features_as_of(series, training_terms, horizon).select(
            array_to_vector(col("features")).alias("features"),
            was_overloaded.alias("label"),
        )
    )
    return _build_features_as_of(series, [horizon.length], horizon).select(
        "faculty_id",
        _fit(training_data).alias("risk"),
        exceeds_cap("actual_hours").alias("overloaded"),
    )


def _build_features_as_of(
    series: DataFrame, term_indices: list[int], horizon: Horizon
) -> DataFrame:
    """Return one row per person and term index (``place``), with ``features`` from earlier terms only."""
    load_ratios = transform("history", lambda hours: hours / col(CAP))
    return (
        series.withColumn("place", explode(lit(term_indices)))
        .withColumn("past", F.slice(load_ratios, 1, col("place")))
        .withColumn(
            "in_target_season", (horizon.length - col("place")) % len(SEASONS) == 0
        )
        .withColumn("features", array(*map(expr, _FEATURES)))
    )


def _fit(training_data: DataFrame) -> Column:
    """Return the fitted probability as an expression on ``features``, or the base rate if all labels are equal."""
    base_rate = training_data.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return lit(base_rate)
    model = LogisticRegression(regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS).fit(
        training_data
    )
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _WEIGHT_DIGITS
    ).tolist()
    logit = intercept + sum(
        weight * col("features")[index] for index, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-logit))
