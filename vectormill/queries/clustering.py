"""Queries that assign points to centers and fit k-means and k-medoids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vectormill.batches import Batches
from vectormill.frames import local_table
from vectormill.functions.literals import lookup_value
from vectormill.operators import clustering, nearest
from vectormill.operators.clustering import (
    KMEANS,
    KMEDOIDS,
    N_CLUSTERS,
    Clustering,
    ClusterSettings,
    ClusterTotals,
    cluster_totals,
    fit_clusterings,
)
from vectormill.operators.evaluation import cross_tabulate
from vectormill.operators.nearest import Centers
from vectormill.operators.seeding import kmeans_sampled, kmeans_spread
from vectormill.operators.shortlist import assign_approx_nearest
from vectormill.operators.vectors import valid_vectors
from vectormill.plans.clustering import run_clustering
from vectormill.plans.resumable import read_resumed_assignments, resume_clustering
from vectormill.queries.inputs import EMBEDDING_DIM, FORM_DIM, SENSOR_DIM, Tables
from vectormill.sources.models import load_center_sets
from vectormill.storage import make_unique_path

# Changes below this threshold are floating-point noise and are reported as 0.
CONVERGENCE_TOLERANCE = 1e-9


def assign_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's nearest center in the 'main' set and the distance to it."""
    tables = Tables(spark, sf_dir)
    centers = valid_vectors(tables.read("start_centers"), SENSOR_DIM, "center")
    main_centers = centers.filter("center_set = 'main'")
    return nearest.assign_nearest_in_table(
        tables.points(), main_centers, SENSOR_DIM
    ).drop("features")


def approx_nearest_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's approximate (almost always exact) nearest center in the large codebook."""
    tables = Tables(spark, sf_dir)
    return assign_approx_nearest(tables.points(), tables.centers("codebook")).drop(
        "features"
    )


def kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cluster assignments from k-means initialized with ten sampled points."""
    points = Tables(spark, sf_dir).points(spread=True)
    fit = clustering.kmeans(points, SENSOR_DIM)
    return nearest.assign_nearest(points, fit.centers).drop("features")


def kmedoids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cluster assignments from k-medoids initialized with ten sampled points."""
    points = Tables(spark, sf_dir).points(spread=True)
    fit = clustering.kmedoids(points, SENSOR_DIM)
    return nearest.assign_nearest(points, fit.centers).drop("features")


def kmeans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means on the raw forms and write text output; `start_of` marks the initial centers."""
    return _cluster_forms(Tables(spark, sf_dir), KMEANS)


def kmedoids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the k-medoids version of `kmeans_job`; `medoid_id` identifies each cluster's medoid."""
    return _cluster_forms(Tables(spark, sf_dir), KMEDOIDS)


def kmeans_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means from the 'main' centers and return one row per cluster and feature."""
    tables = Tables(spark, sf_dir)
    fit, totals = _fit_with_totals(
        tables.points(spread=True), KMEANS, tables.centers("main")
    )
    rows = (
        (cluster_no, feature, value, n, fit.iterations)
        for cluster_no, center, n in zip(
            fit.centers.numbers, fit.centers.vectors, totals.n
        )
        for feature, value in enumerate(center)
    )
    schema = "cluster_no int, feature int, value double, n bigint, rounds int"
    return local_table(spark, rows, schema)


def kmedoids_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-medoids on the forms from the 'coded' centers and return each cluster's medoid."""
    tables = Tables(spark, sf_dir)
    fit, totals = _fit_with_totals(
        tables.forms(), KMEDOIDS, tables.centers("coded", FORM_DIM)
    )
    medoids = zip(fit.centers.numbers, fit.centers.ids, fit.centers.vectors, totals.n)
    return local_table(
        spark,
        ((*medoid, fit.iterations) for medoid in medoids),
        "cluster_no int, medoid_id bigint, center array<double>, n bigint, rounds int",
    )


def kmeans_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with k-means, using the ten with the lowest ids as initial centers."""
    embeddings = Tables(spark, sf_dir).read("embeddings")
    vectors = embeddings.selectExpr(
        "vec_id AS id", "cast(embedding AS array<double>) AS features"
    )
    points = valid_vectors(vectors, EMBEDDING_DIM)
    initial_centers = clustering.take_first_centers(
        points, "id", EMBEDDING_DIM, N_CLUSTERS
    )
    fit = clustering.kmeans(points, EMBEDDING_DIM, init=initial_centers)
    assignments = nearest.assign_nearest(points, fit.centers)
    return assignments.selectExpr("id AS vec_id", "cluster_no", "distance")


def kmeans_start_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the final k-means cost per candidate center set, to choose k and an initialization."""
    tables = Tables(spark, sf_dir)
    candidates = tables.read("start_centers").filter(
        "center_set NOT IN ('codebook', 'coded')"
    )
    center_sets = load_center_sets(candidates, SENSOR_DIM)
    with Batches.cached(tables.points(spread=True).select("features")) as batches:
        fits = fit_clusterings(
            batches, [Clustering(KMEANS, init) for init in center_sets.values()]
        )
        totals = cluster_totals(batches, [fit.centers for fit in fits])
    rows = (
        (
            name,
            len(center_sets[name]),
            len(fit.centers),
            fit.iterations,
            total.cost.sum(),
        )
        for name, fit, total in zip(center_sets, fits, totals)
    )
    schema = "center_set string, k_start int, k_final int, rounds int, cost double"
    return local_table(spark, rows, schema)


def clustering_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-iteration convergence of k-means and k-medoids from the 'retry_b' centers."""
    fits = _fit_kmeans_and_kmedoids(Tables(spark, sf_dir), "retry_b")
    rows = (
        (
            fit.settings.method,
            iteration,
            n_clusters,
            change if change >= CONVERGENCE_TOLERANCE else 0,
            cost,
        )
        for fit in fits
        for iteration, (n_clusters, change, cost) in enumerate(fit.history, start=1)
    )
    schema = "algo string, round_no int, n_clusters int, change double, cost double"
    return local_table(spark, rows, schema)


def compare_clusterings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate k-means and k-medoids assignments, both fitted from the 'main' centers."""
    tables = Tables(spark, sf_dir)
    cluster_columns = {
        f"{fit.settings.method}_no": nearest.nearest_center(fit.centers)["cluster_no"]
        for fit in _fit_kmeans_and_kmedoids(tables, "main")
    }
    return cross_tabulate(
        tables.points().withColumns(cluster_columns), *cluster_columns
    )


def kmeans_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means from 'retry_a', pause after three iterations and resume from the checkpoint."""
    tables = Tables(spark, sf_dir)
    output_dir = make_unique_path(spark, "kmeans")
    points = tables.points(spread=True)
    initial_centers = tables.centers("retry_a")
    resume_clustering(points, initial_centers, output_dir, pause_after=3)
    fit = resume_clustering(points, initial_centers, output_dir)
    return read_resumed_assignments(spark, output_dir).withColumn(
        "rounds", lit(fit.iterations)
    )


def kmeans_spread_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ten non-empty clusters from automatically selected, well-separated initial centers."""
    points = Tables(spark, sf_dir).points(spread=True)
    return _cluster_summary(spark, *kmeans_spread(points, SENSOR_DIM))


def kmeans_sampled_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means from 'retry_a' on a sample and report exact sizes and costs over all points."""
    tables = Tables(spark, sf_dir)
    return _cluster_summary(
        spark, *kmeans_sampled(tables.points(), tables.centers("retry_a"))
    )


def _cluster_forms(tables: Tables, settings: ClusterSettings) -> DataFrame:
    lines = tables.lines("point_lines")
    output_dir = make_unique_path(tables.spark, settings.method)
    _, initial_centers, fit, assignments = run_clustering(
        lines, FORM_DIM, output_dir, settings
    )
    cluster_columns = [col("cluster_no")]
    if fit.centers.ids is not None:
        medoid_id = lookup_value("cluster_no", fit.centers.numbers, fit.centers.ids)
        cluster_columns.append(medoid_id.alias("medoid_id"))
    start_of = (
        lookup_value("id", initial_centers.ids, initial_centers.numbers)
        .cast("int")
        .alias("start_of")
    )
    iterations = lit(fit.iterations).alias("rounds")
    return assignments.select(
        "id", "features", start_of, *cluster_columns, "distance", iterations
    )


def _fit_with_totals(
    points: DataFrame, settings: ClusterSettings, initial_centers: Centers
) -> tuple[Clustering, ClusterTotals]:
    with Batches.cached(points) as batches:
        [fit] = fit_clusterings(batches, [Clustering(settings, initial_centers)])
        [totals] = cluster_totals(batches, [fit.centers])
    return fit, totals


def _fit_kmeans_and_kmedoids(tables: Tables, center_set: str) -> list[Clustering]:
    initial_centers = tables.centers(center_set)
    with Batches.cached(tables.points(spread=True)) as batches:
        return fit_clusterings(
            batches,
            [
                Clustering(KMEANS, initial_centers),
                Clustering(KMEDOIDS, initial_centers),
            ],
        )


def _cluster_summary(
    spark: SparkSession, centers: Centers, totals: ClusterTotals
) -> DataFrame:
    rows = zip(centers.numbers, centers.vectors, totals.n, totals.cost)
    return local_table(
        spark, rows, "cluster_no int, center array<double>, n bigint, cost double"
    )
