"""Shared SQL fragments for the DuckDB reference queries.

These favor clarity over performance and are intended only for test-sized tables.
"""

from __future__ import annotations

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def valid(column: str, dim: int) -> str:
    return f"(len({column}) = {dim} AND len(list_filter({column}, lambda v: isfinite(v))) = {dim})"


def is_number(field: str) -> str:
    return f"(regexp_full_match({field}, '{DECIMAL}') AND isfinite(TRY_CAST({field} AS DOUBLE)))"


def with_fields(lines: str, skip_fields: int) -> str:
    """Split lines into trimmed `fields` and find the first non-numeric one after `skip_fields`."""
    return f"""(
    SELECT *, list_transform(fields, lambda f, i: i <= {skip_fields} OR {is_number("f")}) AS passes,
        list_position(passes, false) - 1 AS bad_field
    FROM (
        SELECT *, rtrim(line, e', \\t') AS content,
            if(content = '', [], [trim(f, e' \\t') FOR f IN string_split(content, ',')]) AS fields
        FROM {lines}))"""


def labeled_text(lines: str) -> str:
    return f"""(
    SELECT id, folder,
        least(greatest(trunc(TRY_CAST(fields[1] AS DOUBLE)), -2147483648), 2147483647)::INT
            AS label,
        TRY_CAST(fields[2:] AS DOUBLE[]) AS features
    FROM {with_fields(lines, 0)} WHERE len(fields) = 19 AND bad_field IS NULL)"""


def cells(relation: str, column: str = "features", name: str = "value") -> str:
    return f"""(
    SELECT * EXCLUDE ({column}), (generate_subscripts({column}, 1) - 1)::INT AS feature,
        unnest({column}) AS {name}
    FROM {relation})"""


def exact_cuts(relation: str, n_bins: int = 64) -> str:
    return f"""(
    SELECT feature, (place // step - 1)::INT AS cut_index, value AS cut
    FROM (
        SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS place,
            count(*) OVER (PARTITION BY feature) // {n_bins} AS step
        FROM {cells(relation)})
    WHERE step > 0 AND place % step = 0 AND place // step BETWEEN 1 AND {n_bins - 1})"""


def with_bins(relation: str, cuts: str) -> str:
    return f"""(
    SELECT r.*, list_transform(
        features, lambda v, j: len(list_filter(edges[j], lambda c: c < v))::INT) AS bins
    FROM {relation} r, (
        SELECT list(feature_cuts ORDER BY feature) AS edges
        FROM (
            SELECT feature, list(cut) AS feature_cuts
            FROM range(18) f(feature) LEFT JOIN {cuts} c USING (feature) GROUP BY feature)))"""


def bayes_model(train: str) -> str:
    return f"""(
    SELECT label, feature, bin, count(*) AS n, n / any_value(size) AS likelihood,
        any_value(size / total) AS prior
    FROM {cells(f'''(
        SELECT label, bins, count(*) OVER (PARTITION BY label) AS size, count(*) OVER () AS total
        FROM {train})''', "bins", "bin")}
    GROUP BY label, feature, bin)"""


def class_scores(train: str, test: str, score_expr: str) -> str:
    """Score each test row and class with an aggregate over count `n`, class `size` and `total`."""
    return f"""(
    SELECT t.id, t.label, k.label AS prediction, {score_expr}
    FROM {cells(test, "bins", "bin")} t
    JOIN (SELECT label, count(*) AS size, sum(count(*)) OVER () AS total FROM {train} GROUP BY 1) k
        ON true
    LEFT JOIN {bayes_model(train)} m ON (m.label, m.feature, m.bin) = (k.label, t.feature, t.bin)
    GROUP BY t.id, t.label, k.label, size, total)"""


def bayes_votes(train: str, test: str) -> str:
    votes_expr = "coalesce(sum(n), 0)::BIGINT AS votes, votes / total AS score"
    return f"""(
    SELECT * FROM {class_scores(train, test, votes_expr)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, prediction) = 1)"""


def centers(center_set: str, dim: int = 18) -> str:
    return f"(FROM start_centers WHERE center_set = '{center_set}' AND {valid('center', dim)})"


def nearest(points: str, center_sets: str) -> str:
    """Join each point to its nearest center in each center set."""
    return f"""(
    SELECT p.*, c.*, list_distance(features, center) AS distance FROM {points} p, {center_sets} c
    QUALIFY row_number() OVER (PARTITION BY id, center_set ORDER BY distance, cluster_no) = 1)"""


def mean_vector(dim: int) -> str:
    return (
        "["
        + ", ".join(f"sum(features[{j}]) / count(*)" for j in range(1, dim + 1))
        + "]"
    )


def clustering_ctes(
    name: str, initial_centers: str, dim: int, medoids: bool = False
) -> str:
    """Build recursive CTEs over `points` for the center history and the final centers (`name`)."""
    if medoids:
        tol = 1.0
        change_expr = "avg(sqrt(list_distance(moved, center)))"
        updated_centers = """
            SELECT means.*, features AS moved, id AS moved_id
            FROM means JOIN assigned USING (center_set, cluster_no)
            QUALIFY row_number() OVER (
                PARTITION BY center_set, cluster_no
                ORDER BY if(n = 2, 0, list_distance(features, mean)), id) = 1"""
    else:
        tol = 0.1
        change_expr = "sum(list_distance(moved, center))"
        updated_centers = "SELECT *, mean AS moved, NULL AS moved_id FROM means"
    return f"""
{name}_history AS (
    SELECT center_set, 0 AS iteration, cluster_no, center, NULL::BIGINT AS medoid_id,
        'inf'::DOUBLE AS change, 0::DOUBLE AS cost
    FROM {initial_centers}
    UNION ALL (
        WITH running AS (FROM {name}_history WHERE change > {tol} AND iteration < 15),
        assigned AS {nearest("points", "running")},
        means AS (
            SELECT center_set, iteration, cluster_no, center, {mean_vector(dim)} AS mean,
                count(*) AS n, sum(distance * distance) AS cluster_cost
            FROM assigned GROUP BY ALL)
        SELECT center_set, iteration + 1, cluster_no, moved, moved_id,
            {change_expr} OVER (PARTITION BY center_set),
            sum(cluster_cost) OVER (PARTITION BY center_set)
        FROM ({updated_centers}))),
{name} AS (FROM {name}_history QUALIFY iteration = max(iteration) OVER (PARTITION BY center_set))"""


def residual(weights: str) -> str:
    return (
        f"(label - 1 / (1 + exp(least(-list_dot_product(features, {weights}), 700))))"
    )


def logistic_ctes(train: str) -> str:
    """Build recursive CTEs for per-iteration weights (`ascent`) and final weights (`fitted`)."""
    gradient_step = ", ".join(
        f"2e-6 * coalesce(sum(features[{j}] * error), 0)" for j in range(1, 19)
    )
    return f"""
ascent AS (
    SELECT 0 AS iteration, [0::DOUBLE FOR j IN range(18)] AS weights, 'inf'::DOUBLE AS change
    UNION ALL
    SELECT iteration + 1, stepped,
        sqrt(list_dot_product(step, step)) / sqrt(list_dot_product(stepped, stepped))
    FROM (
        SELECT *, list_transform(weights, lambda w, j: (1 + 2e-8) * w + step[j]) AS stepped
        FROM (
            SELECT iteration, weights, [{gradient_step}] AS step
            FROM (
                SELECT iteration, weights, features, {residual("weights")} AS error
                FROM ascent LEFT JOIN {train} t ON true
                WHERE change > 0.075 AND NOT isnan(change) AND iteration < 100)
            GROUP BY iteration, weights))),
fitted AS (FROM ascent ORDER BY iteration DESC LIMIT 1)"""


def linear_predictions(relation: str, models: str) -> str:
    return f"""(
    SELECT *, list_dot_product(features, weights) AS margin,
        CASE WHEN margin > 0 THEN 1 WHEN margin < 0 THEN 0 END AS prediction
    FROM {relation} r, {models} m)"""


ACCURACY = """count(*) FILTER (label = prediction) AS correct, count(*) AS total,
    count(*) FILTER (label = prediction) / nullif(count(*), 0) AS accuracy"""

POINTS = f"(SELECT id, features FROM point_vectors WHERE {valid('features', 18)})"
MEASUREMENTS = f"(FROM labeled_vectors WHERE {valid('features', 18)})"
LABELED = f"(FROM {MEASUREMENTS} WHERE label IS NOT NULL)"
MESSAGES = f"""(
    SELECT DISTINCT ON (msg_id) msg_id AS id, * FROM vector_feed WHERE {valid("features", 18)})"""
MODELS = f"(FROM linear_models WHERE {valid('weights', 18)})"
COORDS = "(FROM plot_coords WHERE isfinite(x) AND isfinite(y))"

VALID_BINNED = """(
    FROM binned_vectors
    WHERE len(bins) = 20 AND len(list_filter(bins, lambda b: b BETWEEN 0 AND 63)) = 20)"""
BINNED = f"(FROM {VALID_BINNED} WHERE label IS NOT NULL)"
BINNED_TRAIN = f"(FROM {BINNED} WHERE folder = 'train')"
BINNED_TEST = f"(FROM {BINNED} WHERE folder = 'test')"

LABELED_TEXT = labeled_text("labeled_lines")
TRAINING_TEXT = f"(FROM {LABELED_TEXT} WHERE folder = 'train')"

SPLIT_LINES = """(
    SELECT id, row_number() OVER (ORDER BY file_path, line_no, id) - 1 AS line_pos,
        if(line_pos % 5 = 0, 'test', 'train') AS folder, line
    FROM labeled_lines)"""

FORMS = f"""(
    SELECT id, TRY_CAST(fields[2:] AS DOUBLE[]) AS features
    FROM {with_fields("point_lines", 1)} WHERE len(fields) = 49 AND bad_field IS NULL)"""

ARCHIVE = rf"""(
    SELECT id, file_path, line_no, TRY_CAST(parts.cluster_no AS INT) AS cluster_no,
        TRY_CAST(fields AS DOUBLE[]) AS features
    FROM (
        SELECT *, regexp_extract(
                line, '^\(([0-9]{{1,9}}),\(\[(.*)\],1\)\)$', ['cluster_no', 'vector']) AS parts,
            string_split(parts['vector'], ',') AS fields
        FROM assignment_lines)
    WHERE len(fields) = 8 AND len(list_filter(fields, lambda f: {is_number("f")})) = 8)"""
