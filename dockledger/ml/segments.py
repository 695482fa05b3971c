"""Supplier performance segmentation using k-means."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from dockledger.errors import DockledgerError
from dockledger.functions.measures import clip
from dockledger.runtime.workspace import materialize

SEGMENT_FEATURES = ("on_time_rate", "fill_rate", "defect_rate")

_POINTS_PER_TASK = 200_000
_SEEDS = range(1, 21)


def segment_suppliers(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster suppliers on `SEGMENT_FEATURES`, each clipped to 0..1 and standardised.

    Suppliers with a missing feature are dropped. Segments are numbered in order of their smallest
    supplier id, and ``distance`` is the Euclidean distance from a supplier to its segment's
    centroid. The result is deterministic.
    """
    suppliers = materialize(
        profiles.select(
            "supplier_id", *[clip(name).alias(name) for name in SEGMENT_FEATURES]
        ).dropna()
    )
    supplier_count, *moments = suppliers.agg(
        count("*"), *[struct(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES]
    ).first()
    if supplier_count == 0:
        return suppliers.withColumns({"segment": lit(1), "distance": lit(0.0)})

    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, moments, strict=True)
    ]
    points = suppliers.withColumn("point", array(*standardised))
    centroid_distances = [
        struct(
            _distance_to_centroid(lit(centroid)).alias("distance"),
            lit(index).alias("cluster"),
        )
        for index, centroid in enumerate(
            _fit_centroids(points, supplier_count, num_segments)
        )
    ]
    assignments = points.withColumn(
        "cluster", array_min(array(*centroid_distances))["cluster"]
    )

    mean_point = array(
        *[avg(col("point")[axis]) for axis in range(len(SEGMENT_FEATURES))]
    )
    clusters = assignments.groupBy("cluster").agg(
        F.min("supplier_id").alias("first_id"), mean_point.alias("centre")
    )
    sorted_clusters = sorted(clusters.collect(), key=lambda cluster: cluster.first_id)
    cluster_ids = lit([row.cluster for row in sorted_clusters])
    segment = array_position(cluster_ids, col("cluster")).cast("int")
    centroid = element_at(lit([row.centre for row in sorted_clusters]), segment)
    return assignments.select(
        "supplier_id",
        *SEGMENT_FEATURES,
        segment.alias("segment"),
        _distance_to_centroid(centroid).alias("distance"),
    )


def _distance_to_centroid(centroid: Column) -> Column:
    squared_diffs = [
        (col("point")[axis] - centroid[axis]) ** 2
        for axis in range(len(SEGMENT_FEATURES))
    ]
    return sqrt(reduce(add, squared_diffs))


def _fit_centroids(
    points: DataFrame, num_points: int, num_segments: int
) -> Sequence[list[float]]:
    """Return centroids of `num_segments` non-empty clusters, or one per distinct point if fewer."""
    distinct_points = (
        points.select("point").distinct().limit(num_segments + 1).collect()
    )
    if len(distinct_points) <= num_segments:
        return [row.point for row in distinct_points]
    # Initial centroids are sampled per partition, so pin partitioning and order for reproducibility.
    vectors = (
        points.repartition(math.ceil(num_points / _POINTS_PER_TASK), "supplier_id")
        .sortWithinPartitions("supplier_id")
        .select(array_to_vector(col("point")).alias("features"))
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=300
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise DockledgerError(
        f"The suppliers could not be divided into {num_segments} segments."
    )
