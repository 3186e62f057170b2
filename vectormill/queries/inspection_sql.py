"""SQL equivalents of the cluster inspection queries."""

from vectormill.queries import inputs_sql as sql

_WITH_ARCHIVE = f"WITH archive AS MATERIALIZED {sql.ARCHIVE}"

CLUSTER_MEANS = f"""
SELECT cluster_no, feature, count(*) AS n, avg(value) AS mean
FROM {sql.cells(sql.ARCHIVE)} GROUP BY cluster_no, feature"""

CLUSTER_MEDOIDS = f"""
{_WITH_ARCHIVE},
means AS (SELECT cluster_no, count(*) AS n, {sql.mean_vector(8)} AS mean FROM archive GROUP BY 1)
SELECT cluster_no, n, id AS medoid_id, features AS center, list_distance(features, mean) AS distance
FROM archive JOIN means USING (cluster_no)
QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY if(n = 2, 0, distance), id) = 1"""

CLUSTER_SILHOUETTE = f"""
{_WITH_ARCHIVE},
apart AS (
    SELECT p.id, p.cluster_no, q.cluster_no AS other,
        avg(list_distance(p.features, q.features) ** 2) AS mean_square
    FROM archive p LEFT JOIN archive q ON p.id <> q.id GROUP BY ALL),
scored AS (
    SELECT id, cluster_no, min(mean_square) FILTER (other = cluster_no) AS a,
        min(mean_square) FILTER (other <> cluster_no) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS s
    FROM apart GROUP BY id, cluster_no)
SELECT cluster_no, count(*) AS n, avg(s) AS silhouette, count(*) FILTER (s < 0) AS misplaced
FROM scored GROUP BY cluster_no"""

CLUSTER_OUTLIERS = f"""
WITH RECURSIVE points AS MATERIALIZED {sql.POINTS},
{sql.clustering_ctes("kmeans", sql.centers("some"), 18)}
SELECT cluster_no,
    (row_number() OVER (PARTITION BY cluster_no ORDER BY distance DESC, id))::INT AS place,
    id, distance
FROM {sql.nearest("points", "kmeans")} QUALIFY place <= 20"""

ATTACH_COORDINATES = (
    f"SELECT id, cluster_no, x, y FROM {sql.ARCHIVE} JOIN {sql.COORDS} USING (id)"
)

CLUSTER_DENSITY_GRID = f"""
SELECT floor(x)::BIGINT AS cell_x, floor(y)::BIGINT AS cell_y, cluster_no, count(*) AS n,
    n / sum(n) OVER (PARTITION BY cell_x, cell_y) AS share
FROM ({ATTACH_COORDINATES}) GROUP BY cell_x, cell_y, cluster_no"""

CLUSTER_PLOT_JOB = f"""
{_WITH_ARCHIVE},
taken AS (
    SELECT id, row_number() OVER (ORDER BY file_path, line_no, id) - 1 AS line_pos, cluster_no
    FROM archive QUALIFY line_pos < 10000)
SELECT id, line_pos, cluster_no, x, y FROM taken JOIN {sql.COORDS} USING (id)"""

CLUSTER_AND_INSPECT = f"""
WITH RECURSIVE points AS MATERIALIZED {sql.FORMS},
{sql.clustering_ctes("kmeans", sql.centers("coded", 48), 48)}
SELECT id, cluster_no, x, y FROM {sql.nearest("points", "kmeans")} JOIN {sql.COORDS} USING (id)"""
