"""Segment faculty by teaching pattern using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    stddev_pop,
)

from loadaudit.frames import run_in_parallel
from loadaudit.functions.hours import total_hours
from loadaudit.sources.scratch import checkpoint

_FEATURES = ("hours", "courses", "terms")
_NUM_INITIALIZATIONS = 4
# The default block solver fails when there are fewer distinct points than segments.
_K_MEANS_PARAMS = {"weightCol": "count", "solver": "row", "maxIter": 50, "tol": 1e-3}


def segment_teaching_loads(sections: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each instructor's hours, course count, term count and ``segment`` (0 is the lightest load)."""
    loads = checkpoint(
        sections.groupBy("faculty_id").agg(
            total_hours().alias("hours"),
            count_distinct("course_code").alias("courses"),
            count_distinct("term").alias("terms"),
        )
    )
    if loads.isEmpty():
        return loads.withColumn("segment", lit(0))

    features = _standardize_features(loads)
    # Collapse identical feature vectors into one weighted point to shrink the training set.
    weighted_points = checkpoint(
        loads.groupBy(*_FEATURES)
        .count()
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )
    # k-means can converge to a poor local optimum, so fit several seeds and keep the lowest-cost model.
    estimators = [
        KMeans(k=num_segments, seed=seed, **_K_MEANS_PARAMS)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_in_parallel(
        *(partial(estimator.fit, weighted_points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return loads.withColumn("segment", nearest_index.cast("int"))


def _standardize_features(loads: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    features = [col(name).cast("double") for name in _FEATURES]
    stats = loads.agg(*(array(avg(x), stddev_pop(x)) for x in features)).first()
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, stats)
    ]
