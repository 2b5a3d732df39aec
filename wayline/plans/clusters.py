"""Place clustering jobs over the located stored visits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import clustering
from wayline.operators.analysis import located_visits
from wayline.sources.tables import read_visits

log = logging.getLogger(__name__)

K = 5
SEED = 123


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return located_visits(read_visits(spark, tables_dir))


def per_subject_clusters(spark: SparkSession, tables_dir: str,
                         k: int = K) -> tuple[DataFrame, DataFrame]:
    """Final assignment per subject and the subjects too small to cluster."""
    pts = _points(spark, tables_dir).select("subject_id", "longitude", "latitude")
    return clustering.fit_kmeans(pts, ["subject_id"], k=k, seed=SEED)


def place_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters of each subject's visit coordinates: centre and size.

    Subjects with fewer than five distinct points are left out and logged.
    """
    assignment, too_small = per_subject_clusters(spark, tables_dir)
    skipped = too_small.count()
    if skipped:
        log.warning("%d subjects have fewer than %d distinct points and were not clustered",
                    skipped, K)
    return clustering.cluster_summary(assignment, ["subject_id"])


def unclustered_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with too few distinct visited points to form five clusters."""
    points = clustering.weighted_points(
        _points(spark, tables_dir).select("subject_id", "longitude", "latitude"), ["subject_id"])
    sizes = clustering.groups_by_distinct_points(points, ["subject_id"])
    return sizes.filter(F.col("n_distinct_points") < K)


def visit_cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located visit of a clustered subject with its cluster number."""
    assignment, _ = per_subject_clusters(spark, tables_dir)
    visits = _points(spark, tables_dir).select(
        "id", "subject_id", "longitude", "latitude", "place_name")
    return clustering.label_points(visits, assignment, ["subject_id"]).select(
        "id", "subject_id", "longitude", "latitude", "place_name", "cluster")


def place_clustering_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters over all located visits of all subjects together."""
    pts = _points(spark, tables_dir).select(
        F.lit(0).alias("_all"), "longitude", "latitude")
    assignment, too_small = clustering.fit_kmeans(pts, ["_all"], k=K, seed=SEED)
    if too_small.count():
        raise ValueError(f"fewer than {K} distinct visited points: cannot form {K} clusters")
    if assignment.limit(1).count() == 0:
        raise ValueError(f"no located visits: cannot form {K} clusters")
    return clustering.cluster_summary(assignment, ["_all"]).drop("_all")
