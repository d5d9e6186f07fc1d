"""K-means clustering of locations by their normalized outbreak curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.functions.arrays import array_literal
from panelkit.operators.axis import latest_date
from panelkit.operators.rows import with_global_row_number
from panelkit.operators.series import lagged_running_maxima

# Shape features: a location's level (running maximum) 1 to 12 weeks ago, divided by its final level.
SHAPE_COLUMNS = tuple(f"share_{weeks}" for weeks in range(1, 13))
MAX_ITERATIONS = 100
# Clustering stops once at most this fraction of locations would be reassigned.
CONVERGENCE_THRESHOLD = 0.02

# Partial sums are merged in nondeterministic order; round centroids to remove floating-point noise.
_CENTROID_DIGITS = 12

Centroids = dict[int, list[float]]


def curve_shapes(documents: DataFrame, min_level: int = 100) -> DataFrame:
    """Return ``final_level`` and the shape features of each location that has reached ``min_level``."""
    with_age = documents.withColumn("age", F.datediff(latest_date(documents), DATE))
    weekly_levels = lagged_running_maxima(
        F.col("age"), [7 * weeks for weeks in range(len(SHAPE_COLUMNS) + 1)]
    )
    locations = with_age.groupBy(*LOCATION_KEY).agg(weekly_levels.alias("levels"))
    levels = F.col("levels")
    shares = [
        F.try_divide(levels[n], levels[0]).alias(name)
        for n, name in enumerate(SHAPE_COLUMNS, 1)
    ]
    eligible = locations.filter(levels[0] >= min_level)
    return eligible.select(*LOCATION_KEY, levels[0].alias("final_level"), *shares)


def cluster_shapes(documents: DataFrame, clusters: int = 5) -> DataFrame:
    """Cluster curve shapes with k-means, numbering clusters from earliest outbreak (0) to latest.

    ``distance`` is the Euclidean distance from a location's shape to its cluster centroid.

    Centroids are initialized from equal-sized groups of locations ordered by outbreak timing. MLlib
    does not accept initial centroids, and its random initialization varies with partitioning. This
    initialization depends only on the data, and each iteration can only improve on it.
    """
    shapes = with_global_row_number(
        curve_shapes(documents), [sum(map(F.col, SHAPE_COLUMNS)).desc(), *LOCATION_KEY]
    )
    location_count = max(shapes.count(), 1)

    cluster = ((F.col("row_no") - 1) * clusters / location_count).cast("int")
    centroids, _ = _update_centroids(shapes, cluster, cluster)
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids) if centroids else cluster
        new_centroids, reassigned_count = _update_centroids(shapes, nearest, cluster)
        if reassigned_count <= CONVERGENCE_THRESHOLD * location_count:
            break
        cluster, centroids = nearest, new_centroids
    else:
        raise RuntimeError(
            f"the clusters have not settled after {MAX_ITERATIONS} iterations"
        )

    sorted_ids = sorted(
        centroids, key=lambda cluster_id: (-sum(centroids[cluster_id]), cluster_id)
    )
    position = F.array_position(array_literal(sorted_ids, "int"), cluster)
    assigned = shapes.withColumn("cluster_no", (position - 1).cast("int"))
    centroid = F.get(
        array_literal(map(centroids.get, sorted_ids), "array<double>"), "cluster_no"
    )
    distance = F.sqrt(
        sum((F.col(name) - centroid[n]) ** 2 for n, name in enumerate(SHAPE_COLUMNS))
    )
    return assigned.select(
        *LOCATION_KEY, "final_level", "cluster_no", distance.alias("distance")
    )


def _update_centroids(
    shapes: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centroids, int]:
    """Return each cluster's centroid and the number of reassigned locations."""
    assigned = shapes.withColumns({"cluster": cluster, "previous": previous_cluster})
    reassigned_count = F.count_if(F.col("cluster") != F.col("previous")).alias("moved")
    rows = (
        assigned.groupBy("cluster")
        .agg(reassigned_count, *map(F.avg, SHAPE_COLUMNS))
        .collect()
    )
    centroids = {
        cluster_id: [round(share, _CENTROID_DIGITS) for share in mean]
        for cluster_id, _, *mean in rows
    }
    return centroids, sum(row.moved for row in rows)


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        F.struct(_partial_squared_distance(centroid), F.lit(n).alias("number"))
        for n, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["number"]


def _partial_squared_distance(centroid: Sequence[float]) -> Column:
    """Return the squared distance to a centroid, omitting the term common to all centroids."""
    dot_product_sql = " + ".join(
        f"{share!r}D * {name}" for share, name in zip(centroid, SHAPE_COLUMNS)
    )
    return sum(share * share for share in centroid) - 2 * F.expr(dot_product_sql)
