"""Market segmentation that clusters groups by price level and price spread."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.prices import varies
from forecourt.operators.quantiles import QUARTILES, exact_quantiles, price_histogram
from forecourt.operators.snapshots import usable_rows
from forecourt.workspace import materialize_with_metrics

Point = tuple[float, ...]

_AXES = ("level", "width")
_MAX_ITERATIONS = 200
_TOLERANCE = 0.003
_MAX_MISPLACED_SHARE = 0.005
_SAME_POINT_TOLERANCE = 1e-24


def segment_groups(
    listings: DataFrame, n_segments: int = 5, min_rows: int = 20, seed: int = 0
) -> DataFrame:
    """Assign a ``segment``, numbered by ascending price, to each group with at least ``min_rows`` rows.

    Runs k-means on the standardised logarithms of the median price and of ``spread``,
    the ratio of the upper to the lower quartile.
    """
    groups = (
        exact_quantiles(
            price_histogram(usable_rows(listings)), QUARTILES, min_rows=min_rows
        )
        .withColumn("spread", col("p75") / col("p25"))
        .withColumns({"level": log("median_price"), "width": log("spread")})
    )
    points, n_points = _standardise_features(groups)
    centroids = [(0.0, 0.0)]
    if n_points:
        features = points.select(array_to_vector(array(*_AXES)).alias("features"))
        model = KMeans(
            k=n_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(features)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
        centroids = _refine_centroids(points, n_points, centroids, n_segments)
    return points.select(
        *GROUP_KEYS,
        "median_price",
        "spread",
        _nearest_centroid(centroids)["segment"].alias("segment"),
    )


def _standardise_features(groups: DataFrame) -> tuple[DataFrame, int]:
    """Scale each feature to mean 0 and variance 1, or to 0 if it is constant. Also return the group count."""
    means = {f"mean_{axis}": avg(axis) for axis in _AXES}
    stddevs = {
        f"deviation_{axis}": when(varies(axis), stddev_pop(axis)) for axis in _AXES
    }
    points, metrics = materialize_with_metrics(
        groups, n_points=count("*"), **means, **stddevs
    )
    for axis in _AXES:
        mean = metrics[f"mean_{axis}"]
        stddev = metrics[f"deviation_{axis}"]
        points = points.withColumn(
            axis, (col(axis) - mean) / stddev if stddev else lit(0.0)
        )
    return points, metrics["n_points"]


def _refine_centroids(
    points: DataFrame, n_points: int, centroids: list[Point], n_segments: int
) -> list[Point]:
    """Run Lloyd iterations until nearly every point is closest to its own cluster's mean and no cluster is empty.

    MLlib guarantees neither. An empty cluster is reseeded at the point farthest from its nearest centroid.
    """
    segments = _summarise_assignments(points, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        means = [tuple(segment.mean) for segment in segments]
        distance, *farthest = max(segment.farthest for segment in segments)
        reseeded = (
            [tuple(farthest)]
            if len(means) < n_segments and distance > _SAME_POINT_TOLERANCE
            else []
        )
        segments = _summarise_assignments(points, means + reseeded, centroids)
        if (
            not reseeded
            and sum(segment.n_moved for segment in segments)
            <= _MAX_MISPLACED_SHARE * n_points
        ):
            break
        centroids = means + reseeded
    return centroids


def _summarise_assignments(
    points: DataFrame, centroids: list[Point], prev_centroids: list[Point]
) -> list[Row]:
    """Return the mean, farthest point and count of newly assigned points for each non-empty segment."""
    return (
        points.withColumns(
            {
                "nearest": _nearest_centroid(centroids),
                "earlier": _nearest_centroid(prev_centroids),
            }
        )
        .groupBy("nearest.segment")
        .agg(
            array(*map(avg, _AXES)).alias("mean"),
            F.max(array("nearest.distance", *_AXES)).alias("farthest"),
            count_if(col("nearest.segment") != col("earlier.segment")).alias("n_moved"),
        )
        .collect()
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its index in sorted order as ``segment``."""
    candidates = []
    for segment, centroid in enumerate(sorted(centroids)):
        distance = sum(
            (col(axis) - coordinate) ** 2 for axis, coordinate in zip(_AXES, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return array_min(array(*candidates))
