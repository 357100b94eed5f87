"""Cluster customers into four service-level segments that distinguish late deliveries from short ones.

Runs k-means on the on-time and in-full rates. Clusters are initialized from the four quadrants around the medians rather
than at random, so the result is deterministic and can only improve on that split. Each iteration collects four rows.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.service import flag_rate, service_aggregates
from tallydock.model.inputs import Inputs
from tallydock.model.lines import trim_and_filter_ids
from tallydock.sources.files import materialize

Centroids = dict[int, tuple[float, float]]

NUM_SEGMENTS = 4
CONVERGENCE_FRACTION = 0.99


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``label``."""
    distance_exprs = [
        f"struct(power(x - {x!r}D, 2) + power(y - {y!r}D, 2) AS distance, {label} AS label)"
        for label, (x, y) in centroids.items()
    ]
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")


def _collect_cluster_stats(
    points: DataFrame, label: Column, previous_label: Column
) -> list[Row]:
    n_reassigned = F.count_if(label != previous_label).alias("moved")
    means = [F.avg(axis).alias(axis) for axis in "xy"]
    return (
        points.groupBy(label.alias("label"))
        .agg(*means, F.count("*").alias("size"), n_reassigned)
        .collect()
    )


def _reseed_empty_clusters(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster at the point furthest from its nearest centroid, unless all points lie on a centroid."""
    centroids = dict(centroids)
    for label in sorted(set(range(NUM_SEGMENTS)) - set(centroids)):
        distance, x, y = points.agg(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], "x", "y"))
        ).collect()[0][0]
        if distance > 0:
            centroids[label] = (x, y)
    return centroids


def _run_kmeans(points: DataFrame, label: Column) -> tuple[Column, Centroids]:
    """Run k-means from the initial labels until nearly all assignments are stable. Return the labels and centroids."""
    clusters = _collect_cluster_stats(points, label, label)
    while True:
        means = {cluster.label: (cluster.x, cluster.y) for cluster in clusters}
        centroids = _reseed_empty_clusters(points, means)
        new_label = _nearest_centroid(centroids)["label"]
        clusters = _collect_cluster_stats(points, new_label, label)
        stable_fraction = 1 - sum(cluster.moved for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if centroids == means and stable_fraction >= CONVERGENCE_FRACTION:
            return label, means
        label = new_label


def segment_customers_by_service(lines: DataFrame, min_lines: int) -> DataFrame:
    """Segment customers with at least ``min_lines`` lines. Segments are numbered by ascending on-time rate."""
    customer_rates = (
        trim_and_filter_ids(lines, "customer_id")
        .groupBy("customer_id")
        .agg(*service_aggregates())
        .where(F.col("total_order_lines") >= min_lines)
        .select(
            "customer_id",
            "total_order_lines",
            flag_rate("on_time"),
            flag_rate("in_full"),
        )
    )
    # Scale to whole numbers, which sum exactly, so the means do not depend on row order.
    points = materialize(
        customer_rates.selectExpr(
            "*", "double(on_time_pct * 10000) AS x", "double(in_full_pct * 10000) AS y"
        )
    )
    median_x, median_y = points.agg(F.median("x"), F.median("y")).collect()[0]
    if median_x is None:
        return points.select(*customer_rates.columns, F.lit(1).alias("segment"))
    label, centroids = _run_kmeans(
        points, F.expr(f"IF(x > {median_x}, 2, 0) + IF(y > {median_y}, 1, 0)")
    )
    segment = F.array_position(F.lit(sorted(centroids, key=centroids.get)), label)
    return points.select(*customer_rates.columns, segment.cast("int").alias("segment"))


def customer_service_segments(
    spark: SparkSession, source: str, min_lines: int = 20
) -> DataFrame:
    """Group customers into four segments by their on-time and in-full rates."""
    return segment_customers_by_service(Inputs(spark, source).lines(), min_lines)
