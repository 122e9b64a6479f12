"""Operating states per location, found by k-means clustering of the monitored sensor types' per-minute means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, when

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, round_time
from millwatch.functions.numeric import TOLERANCE, finite
from millwatch.operators.lookup import lookup
from millwatch.operators.readings import filter_finite_readings
from millwatch.sources.tables import DEFAULT_THRESHOLDS, write_table
from millwatch.workspace import materialize

NUM_STATES = 4


def build_state_vectors(readings: DataFrame, sensor_types: Sequence[str]) -> DataFrame:
    """Return ``means``, in ``sensor_types`` order, for each location and minute in which all of the types reported."""
    means = array(
        *(avg(when(col("sensor_type") == name, col("value"))) for name in sensor_types)
    )
    return (
        filter_finite_readings(readings, "location")
        .filter(col("sensor_type").isin(*sensor_types))
        .groupBy(
            *exprs("location", f"{round_time('event_time', MINUTE)} AS minute_time")
        )
        .agg(means.alias("means"))
        .filter("size(array_compact(means)) = size(means)")
    )


def cluster_operating_states(
    readings: DataFrame,
    folder: str,
    states: int = NUM_STATES,
    sensor_types: Sequence[str] = tuple(DEFAULT_THRESHOLDS),
    seed: int = 0,
) -> DataFrame:
    """Fit k-means and return the ``state_id`` and ``distance`` to its centroid for each location and minute.

    Means are standardised first so that no type dominates by scale. Writes ``scaling`` and ``centres`` to ``folder``.
    """
    dims = len(sensor_types)
    vectors = materialize(build_state_vectors(readings, sensor_types))
    std_template = f"IF(max(means[{{i}}]) - min(means[{{i}}]) >= {TOLERANCE}, stddev_samp(means[{{i}}]), 0D)"
    moments = exprs(
        f"{_vector_expr('avg(means[{i}])', dims)} AS mean",
        f"{_vector_expr(std_template, dims)} AS std",
    )
    scaling = write_table(
        vectors.agg(lit(list(sensor_types)).alias("sensor_types"), *moments),
        folder,
        "scaling",
    )

    assigned = _assign_states(
        materialize(_standardise(vectors, scaling, dims)), states, seed
    )
    centroid_aggs = exprs(
        f"{_vector_expr('avg(point[{i}])', dims)} AS centre", "count(*) AS minutes"
    )
    centroids = write_table(
        assigned.groupBy("state_id").agg(*centroid_aggs), folder, "centres"
    )
    return lookup(assigned, centroids, "state_id", how="inner").selectExpr(
        "location",
        "minute_time",
        "state_id",
        f"{_distance_expr('centre', dims)} AS distance",
    )


def nearest_states(readings: DataFrame, folder: str) -> DataFrame:
    """Assign each location and minute to the nearest state saved in ``folder``, with its centroid ``distance``."""
    scaling, centroids = (
        readings.sparkSession.read.parquet(f"{folder}/{name}")
        for name in ("scaling", "centres")
    )
    sensor_types = scaling.first().sensor_types
    dims = len(sensor_types)
    candidate = f"struct({_distance_expr('state.centre', dims)} AS distance, state.state_id AS state_id)"
    return (
        _standardise(build_state_vectors(readings, sensor_types), scaling, dims)
        .withColumn(
            "states",
            centroids.selectExpr("collect_list(struct(state_id, centre))").scalar(),
        )
        .selectExpr(
            "*", f"array_min(transform(states, state -> {candidate})) AS nearest"
        )
        .select("location", "minute_time", "nearest.state_id", "nearest.distance")
    )


def _vector_expr(template: str, dims: int) -> str:
    return "array({})".format(", ".join(template.format(i=dim) for dim in range(dims)))


def _distance_expr(centroid: str, dims: int) -> str:
    return "sqrt({})".format(
        " + ".join(f"pow(point[{dim}] - {centroid}[{dim}], 2)" for dim in range(dims))
    )


def _standardise(vectors: DataFrame, scaling: DataFrame, dims: int) -> DataFrame:
    # A feature that is constant, or whose moments overflow, cannot separate clusters, so its z-score is set to 0.
    z_score = f"coalesce({finite('try_divide(means[{i}] - scale.mean[{i}], scale.std[{i}])')}, 0D)"
    with_scale = vectors.withColumn(
        "scale", scaling.selectExpr("struct(mean, std)").scalar()
    )
    return with_scale.selectExpr(
        "location", "minute_time", f"{_vector_expr(z_score, dims)} AS point"
    )


def _assign_states(points: DataFrame, states: int, seed: int) -> DataFrame:
    if points.isEmpty():
        return points.selectExpr("*", "0 AS state_id")
    vectors = points.withColumn("features", array_to_vector("point"))
    # One init step per cluster finds even rare distinct points; only the row solver handles too few distinct points.
    kmeans = KMeans(
        k=states,
        initSteps=states,
        solver="row",
        tol=0.01,
        seed=seed,
        predictionCol="state_id",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
