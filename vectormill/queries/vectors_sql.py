"""The vector queries in plain SQL."""

from vectormill.queries import inputs_sql as sql


def _dataset_shape_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS dataset, count(*) AS n_rows, count(DISTINCT label)::INT AS n_classes,
    (arg_min(len({column}), id) FILTER ({column} IS NOT NULL))::INT AS dim,
    min(len({column}))::INT AS min_dim, max(len({column}))::INT AS max_dim
FROM {table}"""


INVALID_VECTORS = f"""
SELECT id, len(features)::INT AS n_elements,
    CASE WHEN features IS NULL THEN 'null_vector'
        WHEN len(features) <> 18 THEN 'wrong_size'
        WHEN list_count(features) < 18 THEN 'null_element'
        ELSE 'not_finite' END AS reason
FROM point_vectors WHERE {sql.valid("features", 18)} IS NOT TRUE"""

DATASET_SHAPE = f"""
{_dataset_shape_sql("labeled_vectors", "features")} UNION ALL {_dataset_shape_sql("binned_vectors", "bins")}"""

EXPLODE_FEATURES = (
    f"SELECT id, feature, label, value FROM {sql.cells(sql.MEASUREMENTS)}"
)

COMBINE_VECTORS = f"""
SELECT msg_id, point_id,
    list_transform(m.features, lambda b, j: p.features[j] + b) AS total,
    list_transform(m.features, lambda b, j: b - p.features[j]) AS shift,
    list_transform(m.features, lambda b, j: (b - p.features[j]) * 0.25) AS damped,
    list_transform(m.features, lambda b, j: (p.features[j] + b) / 2) AS midpoint
FROM {sql.MESSAGES} m JOIN {sql.POINTS} p ON p.id = m.point_id"""

MEASURE_VECTORS = f"""
WITH points AS MATERIALIZED {sql.POINTS}
SELECT id, sqrt(list_dot_product(features, features)) AS norm,
    list_dot_product(features, mean) AS dot, list_distance(features, mean) AS distance
FROM points, (SELECT {sql.mean_vector(18)} AS mean FROM points)"""

STANDARDIZE_VECTORS = f"""
SELECT id, list(standardized ORDER BY feature) AS scaled
FROM (
    SELECT id, feature, if(min(value) OVER f = max(value) OVER f, 0,
        (value - avg(value) OVER f) / stddev_pop(value) OVER f) AS standardized
    FROM {sql.cells(sql.FORMS)} WINDOW f AS (PARTITION BY feature))
GROUP BY id"""

# The query estimates `n_distinct`, which this counts exactly.
EXACT_FEATURE_PROFILE = f"""
SELECT feature, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
    stddev_pop(value) AS deviation, count(DISTINCT value) AS n_distinct
FROM {sql.cells(sql.LABELED_TEXT)} GROUP BY feature"""
