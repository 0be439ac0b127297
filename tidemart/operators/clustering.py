"""K-means customer segmentation on recency, frequency and monetary (RFM) features.

Centroids are initialized to the means of equal-sized sales quantiles. No iteration can increase the
sum of squared distances, so the result is never worse than that quantile baseline, and it doesn't
depend on a random seed or on partitioning. Spark ML's k-means doesn't accept initial centroids, so
the iteration is implemented here as a single aggregation that returns one row per cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import ArrayType

from tidemart.model.schemas import DOUBLE, INT, columns
from tidemart.operators.ordering import with_running_totals
from tidemart.sources.frames import create_literal_df
from tidemart.sources.scratch import materialize

Point = Sequence[float]

FEATURES = ("recency_days", "order_count", "total_sales")

# Fitting stops once another iteration would reassign at most this fraction of the customers.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 300

_POINT_TYPE = ArrayType(DOUBLE)
MODEL_SCHEMA = columns(
    means=_POINT_TYPE,
    deviations=_POINT_TYPE,
    centres=ArrayType(_POINT_TYPE),
    cluster_ids=ArrayType(INT),
)

_LOG_FEATURES = [f"log1p(greatest(double({name}), 0))" for name in FEATURES]
_SCALED_COLUMNS = [f"axis_{name}" for name in FEATURES]
_CENTROID_SQL = (
    f"array({', '.join(f'avg({name})' for name in _SCALED_COLUMNS)}) AS mean"
)


@dataclass(frozen=True)
class ClusterModel:
    """Feature scaling parameters, the centroids in scaled space, and each centroid's cluster id."""

    means: Point = ()
    deviations: Point = ()
    centres: Sequence[Point] = ()
    cluster_ids: Sequence[int] = ()

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add the nearest centroid's `cluster_id`, including for customers not seen in training."""
        if not self.centres:
            return activity.selectExpr("*", "int(NULL) AS cluster_id")
        points = _with_nearest_centroid(
            _scale_features(activity, self.means, self.deviations), self.centres
        )
        ids_sql = ", ".join(map(str, self.cluster_ids))
        return points.selectExpr(
            *activity.columns, f"array({ids_sql})[position] AS cluster_id"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        row = [getattr(self, name) for name in MODEL_SCHEMA.names]
        return create_literal_df(spark, [row], MODEL_SCHEMA)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        """Load a model serialized by `to_frame`."""
        return cls(**model_df.first().asDict())


def fit_clusters(activity: DataFrame, num_clusters: int = 4) -> ClusterModel:
    """Fit a k-means model to `activity`, which has one row per customer.

    Each feature is ln(1 + x), with negative x clipped to 0, standardized to mean 0 and variance 1.
    Clusters are numbered from 0 by ascending mean sales.
    """
    num_customers, means, stddevs = activity.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({feature})' for feature in _LOG_FEATURES)})",
        f"array({', '.join(f'stddev_pop({feature})' for feature in _LOG_FEATURES)})",
    ).first()
    if not num_customers:
        return ClusterModel()

    points = materialize(_scale_features(activity, means, stddevs))
    centroids = _init_centroids_by_sales(points, num_customers, num_clusters)
    clusters = _group_by_nearest_centroid(points, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        active = [centroids[cluster.position] for cluster in clusters]
        replacements = (
            _find_replacement_centroids(points, active, clusters)
            if len(clusters) < num_clusters
            else []
        )
        centroids = [cluster.mean for cluster in clusters] + replacements
        new_clusters = _group_by_nearest_centroid(points, centroids, active)
        if (
            not replacements
            and sum(c.moved for c in new_clusters)
            <= CONVERGENCE_THRESHOLD * num_customers
        ):
            by_sales = sorted(clusters, key=lambda cluster: cluster.mean_sales)
            return ClusterModel(
                means, stddevs, active, [by_sales.index(c) for c in clusters]
            )
        clusters = new_clusters
    raise RuntimeError(f"The clusters did not settle within {MAX_ITERATIONS} steps")


def _scale_features(activity: DataFrame, means: Point, stddevs: Point) -> DataFrame:
    scaled_exprs = [
        (
            f"({feature} - ({mean!r}D)) / {stddev!r}D AS {name}"
            if stddev
            else f"0D AS {name}"
        )
        for name, feature, mean, stddev in zip(
            _SCALED_COLUMNS, _LOG_FEATURES, means, stddevs, strict=True
        )
    ]
    return activity.selectExpr("*", *scaled_exprs)


def _init_centroids_by_sales(
    points: DataFrame, num_customers: int, num_clusters: int
) -> list[Point]:
    """Return the mean of each `ntile` bucket by sales, avoiding a single-partition sort."""
    ranked = with_running_totals(points, ["total_sales", "customer_id"], {"place": "1"})
    bucket_size, remainder = divmod(num_customers, num_clusters)
    boundary_checks = (
        f"int(place > {n * bucket_size + min(n, remainder)})"
        for n in range(num_clusters)
    )
    buckets = ranked.groupBy(expr(" + ".join(boundary_checks))).agg(expr(_CENTROID_SQL))
    return [bucket.mean for bucket in sorted(buckets.collect())]


def _group_by_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point], previous_centroids: Sequence[Point]
) -> list[Row]:
    """Return one row of statistics per non-empty cluster, in centroid order."""
    previous = _with_nearest_centroid(points, previous_centroids).withColumnRenamed(
        "position", "former"
    )
    clusters = (
        _with_nearest_centroid(previous.drop("distance"), centroids)
        .groupBy("position")
        .agg(
            expr(_CENTROID_SQL),
            expr("avg(double(total_sales)) AS mean_sales"),
            expr("count_if(position != former) AS moved"),
            expr(
                " OR ".join(f"min({name}) != max({name})" for name in _SCALED_COLUMNS)
            ).alias("is_mixed"),
        )
    )
    return sorted(clusters.collect())


def _find_replacement_centroids(
    points: DataFrame, centroids: Sequence[Point], clusters: Sequence[Row]
) -> list[Point]:
    """Return at most one centroid for an empty cluster: the farthest point in any splittable one."""
    splittable = [
        position for position, cluster in enumerate(clusters) if cluster.is_mixed
    ]
    candidates = _with_nearest_centroid(points, centroids).filter(
        col("position").isin(splittable)
    )
    return [
        list(row)
        for row in candidates.orderBy(desc("distance"), *_SCALED_COLUMNS)[
            _SCALED_COLUMNS
        ].take(1)
    ]


def _with_nearest_centroid(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the squared `distance` to the nearest centroid, and its index as `position`."""
    names = [f"to_centre_{position}" for position in range(len(centroids))]
    distances = (
        f"{_build_squared_distance_sql(centroid)} AS {names[n]}"
        for n, centroid in enumerate(centroids)
    )
    min_distance = f"least({', '.join(names)}, double('infinity'))"
    cases = " ".join(
        f"WHEN {name} THEN {position}" for position, name in enumerate(names)
    )
    return points.selectExpr("*", *distances).selectExpr(
        f"* EXCEPT ({', '.join(names)})",
        f"{min_distance} AS distance",
        f"CASE {min_distance} {cases} END AS position",
    )


def _build_squared_distance_sql(centroid: Point) -> str:
    return " + ".join(
        f"pow({name} - ({coord!r}D), 2)"
        for name, coord in zip(_SCALED_COLUMNS, centroid, strict=True)
    )
