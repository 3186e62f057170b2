"""Queries that summarize, evaluate and plot clustering results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectormill.operators import cluster_reports, plotting
from vectormill.operators.clustering import kmeans
from vectormill.operators.nearest import assign_nearest
from vectormill.operators.vectors import explode_features
from vectormill.plans.clustering import cluster_for_plot, run_plot
from vectormill.queries.inputs import ARCHIVE_DIM, FORM_DIM, SENSOR_DIM, Tables
from vectormill.storage import make_unique_path


def cluster_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and mean of each archived cluster, one row per feature."""
    means = cluster_reports.cluster_means(Tables(spark, sf_dir).archive(), ARCHIVE_DIM)
    return explode_features(means, "mean").selectExpr(
        "cluster_no", "feature", "n", "value AS mean"
    )


def cluster_medoids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the medoid of each archived cluster."""
    return cluster_reports.cluster_medoids(Tables(spark, sf_dir).archive(), ARCHIVE_DIM)


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score of each archived cluster."""
    return cluster_reports.cluster_silhouette(
        Tables(spark, sf_dir).archive(), ARCHIVE_DIM
    )


def cluster_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means from the 'some' initial centers and return the top 20 outliers per cluster."""
    tables = Tables(spark, sf_dir)
    fit = kmeans(tables.points(spread=True), SENSOR_DIM, init=tables.centers("some"))
    return cluster_reports.cluster_outliers(
        assign_nearest(tables.points(), fit.centers)
    )


def project_to_plane(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each form to 2D with PCA, so plots need no external projection tool."""
    return plotting.project_to_2d(Tables(spark, sf_dir).forms(), FORM_DIM)


def attach_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join the archived cluster assignments with their 2D plot coordinates."""
    tables = Tables(spark, sf_dir)
    assignments = tables.archive().drop("features")
    return plotting.attach_coordinates(assignments, tables.read("plot_coords"))


def cluster_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count archived points per unit grid cell and cluster, for plotting the full dataset."""
    return plotting.density_grid(attach_coordinates(spark, sf_dir))


def cluster_plot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the scatter plot table for the first 10,000 archived points."""
    tables = Tables(spark, sf_dir)
    output_path = make_unique_path(spark, "plot")
    lines = tables.lines("assignment_lines")
    coords = tables.read("plot_coords")
    return run_plot(lines, ARCHIVE_DIM, coords, output_path)


def cluster_and_inspect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means on the raw forms, write the assignments, and build a plot table of all forms."""
    tables = Tables(spark, sf_dir)
    output_path = make_unique_path(spark, "kmeans")
    init = tables.centers("coded", FORM_DIM)
    return cluster_for_plot(
        tables.lines("point_lines"), init, tables.read("plot_coords"), output_path
    )
