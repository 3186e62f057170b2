"""DuckDB reference SQL for the clustering queries."""

from vectormill.queries import inputs_sql as sql

_WITH_POINTS = f"WITH RECURSIVE points AS MATERIALIZED {sql.POINTS}"


def _with_sizes(centers_cte: str) -> str:
    return f"""(
    SELECT cluster_no, medoid_id, center, coalesce(size, 0) AS n, iteration AS rounds
    FROM {centers_cte} LEFT JOIN (
        SELECT cluster_no, count(*) AS size FROM {sql.nearest("points", centers_cte)} GROUP BY cluster_no
    ) USING (cluster_no))"""


def _kmeans_and_kmedoids_ctes(center_set: str) -> str:
    initial_centers = sql.centers(center_set)
    return f"{sql.clustering_ctes('kmeans', initial_centers, 18)}, {sql.clustering_ctes('kmedoids', initial_centers, 18, True)}"


ASSIGN_NEAREST = f"""
{_WITH_POINTS}
SELECT id, cluster_no, distance FROM {sql.nearest("points", sql.centers("main"))}"""

KMEANS_CENTERS = f"""
{_WITH_POINTS}, {sql.clustering_ctes("kmeans", sql.centers("main"), 18)}
SELECT cluster_no, feature, value, n, rounds FROM {sql.cells(_with_sizes("kmeans"), "center")}"""

KMEDOIDS_CENTERS = f"""
WITH RECURSIVE points AS MATERIALIZED {sql.FORMS},
{sql.clustering_ctes("kmedoids", sql.centers("coded", 48), 48, medoids=True)}
SELECT * FROM {_with_sizes("kmedoids")}"""

KMEANS_EMBEDDINGS = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS features
    FROM embeddings WHERE {sql.valid("embedding", 64)}),
lowest AS (
    SELECT 'lowest' AS center_set, (row_number() OVER (ORDER BY id) - 1)::INT AS cluster_no,
        features AS center
    FROM points ORDER BY id LIMIT 10),
{sql.clustering_ctes("kmeans", "lowest", 64)}
SELECT id AS vec_id, cluster_no, distance FROM {sql.nearest("points", "kmeans")}"""

KMEANS_START_SWEEP = f"""
{_WITH_POINTS},
starts AS MATERIALIZED (
    FROM start_centers WHERE center_set NOT IN ('codebook', 'coded') AND {sql.valid("center", 18)}),
{sql.clustering_ctes("kmeans", "starts", 18)}
SELECT center_set,
    (SELECT count(*) FROM starts s WHERE s.center_set = a.center_set)::INT AS k_start,
    (SELECT count(*) FROM kmeans k WHERE k.center_set = a.center_set)::INT AS k_final,
    iteration AS rounds, sum(distance * distance) AS cost
FROM {sql.nearest("points", "kmeans")} a GROUP BY center_set, iteration"""

CLUSTERING_HISTORY = f"""
{_WITH_POINTS}, {_kmeans_and_kmedoids_ctes("retry_b")}
SELECT algo, iteration AS round_no, count(*)::INT AS n_clusters,
    if(max(change) < 1e-9, 0, max(change)) AS change, max(cost) AS cost
FROM (
    SELECT 'kmeans' AS algo, * FROM kmeans_history
    UNION ALL SELECT 'kmedoids', * FROM kmedoids_history)
WHERE iteration > 0 GROUP BY algo, iteration"""

COMPARE_CLUSTERINGS = f"""
{_WITH_POINTS}, {_kmeans_and_kmedoids_ctes("main")},
by_means AS MATERIALIZED (SELECT id, cluster_no FROM {sql.nearest("points", "kmeans")}),
by_medoids AS MATERIALIZED (SELECT id, cluster_no FROM {sql.nearest("points", "kmedoids")})
SELECT by_means.cluster_no AS kmeans_no, by_medoids.cluster_no AS kmedoids_no, count(*) AS n
FROM by_means JOIN by_medoids USING (id) GROUP BY kmeans_no, kmedoids_no"""

KMEANS_RESUME = f"""
{_WITH_POINTS}, {sql.clustering_ctes("kmeans", sql.centers("retry_a"), 18)}
SELECT id, cluster_no, distance, iteration AS rounds FROM {sql.nearest("points", "kmeans")}"""
