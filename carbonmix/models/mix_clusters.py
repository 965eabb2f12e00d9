"""K-means clustering of area-days by generation mix.

Clusters are initialised from gas share quantiles rather than random centroids, which Spark ML's k-means does
not support. Results are therefore reproducible and at least as good as that initial grouping. Each pass is one
aggregation that returns a row per pair of old and new clusters.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    max_by,
    percentile_approx,
)

from carbonmix.functions.checks import is_valid_mix
from carbonmix.functions.clock import utc_day
from carbonmix.operators.readings import readings
from carbonmix.schemas import FUELS, SHARE_COLUMN_BY_FUEL
from carbonmix.sources.files import materialize

_FEATURE_COLUMNS = [f"mean_{fuel}" for fuel in FUELS]
_DISTANCE_EPSILON = 1e-18  # Squared distances below this are floating-point noise


def aggregate_daily_mix(telemetry: DataFrame) -> DataFrame:
    """Return the mean fuel shares per area and day, using only readings with a valid mix."""
    return (
        readings(telemetry)
        .filter(is_valid_mix())
        .groupBy("area_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            *(
                avg(share).alias(f"mean_{fuel}")
                for fuel, share in SHARE_COLUMN_BY_FUEL.items()
            )
        )
    )


def cluster_daily_mix(
    telemetry: DataFrame, k: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return `aggregate_daily_mix` with a `cluster_id`, numbered by ascending centroid gas share.

    Iteration stops when the fraction of points closer to another centroid than to their own is at most
    `tolerance`. Convergence is guaranteed because each iteration lowers the sum of squared distances.
    """
    points = materialize(aggregate_daily_mix(telemetry))
    gas_quantiles = points.agg(
        percentile_approx("mean_gas", [i / k for i in range(1, k + 1)])
    ).first()[0]
    if gas_quantiles is None:
        return points.withColumn("cluster_id", lit(0))

    cluster = sum(
        ((col("mean_gas") > quantile).cast("int") for quantile in gas_quantiles[:-1]),
        lit(0),
    )
    centroids = _compute_centroids(
        _summarize_assignments(points, cluster, cluster, lit(0.0))
    )
    for iteration in count():
        nearest = _find_nearest_centroid(centroids)
        assignments = _summarize_assignments(
            points, cluster, nearest["cluster"], nearest["distance"]
        )
        n_reassigned = sum(row.n for row in assignments if row.old != row.new)
        farthest = max(assignments, key=lambda row: row.distance)
        needs_centroid = len(centroids) < k and farthest.distance > _DISTANCE_EPSILON
        max_reassigned = (
            tolerance * sum(row.n for row in assignments) if iteration else 0
        )
        if n_reassigned <= max_reassigned and not needs_centroid:
            break
        if needs_centroid:
            nearest = _find_nearest_centroid(
                centroids | {max(centroids) + 1: farthest.point}
            )
            assignments = _summarize_assignments(
                points, cluster, nearest["cluster"], nearest["distance"]
            )
        cluster = nearest["cluster"]
        centroids = _compute_centroids(assignments)

    clusters_by_gas = sorted(centroids, key=centroids.get)
    return points.withColumn(
        "cluster_id", (array_position(lit(clusters_by_gas), cluster) - 1).cast("int")
    )


def _find_nearest_centroid(centroids: dict[int, Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster`."""

    def build_distance_struct(cluster: int) -> Column:
        squared_diffs = (
            f"pow({name} - double('{value}'), 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroids[cluster], strict=True)
        )
        return expr(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster} AS cluster)"
        )

    return array_min(array(*map(build_distance_struct, centroids)))


def _summarize_assignments(
    points: DataFrame, old_cluster: Column, new_cluster: Column, distance: Column
) -> list[Row]:
    """Collect the point count, feature sums and farthest point for each (`old`, `new`) cluster pair."""
    return (
        points.withColumns(
            {"old": old_cluster, "new": new_cluster, "distance": distance}
        )
        .groupBy("old", "new")
        .agg(
            F.count("*").alias("n"),
            array(*map(F.sum, _FEATURE_COLUMNS)).alias("total"),
            F.max("distance").alias("distance"),
            array(*(max_by(name, "distance") for name in _FEATURE_COLUMNS)).alias(
                "point"
            ),
        )
        .collect()
    )


def _compute_centroids(assignments: list[Row]) -> dict[int, list[float]]:
    centroids = {}
    for cluster in sorted({row.new for row in assignments}):
        cluster_rows = [row for row in assignments if row.new == cluster]
        feature_sums = np.sum([row.total for row in cluster_rows], axis=0)
        centroids[cluster] = (
            feature_sums / sum(row.n for row in cluster_rows)
        ).tolist()
    return centroids
