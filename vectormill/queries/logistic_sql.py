"""SQL equivalents of the linear classifier queries."""

from vectormill.queries import inputs_sql as sql

_WITH_MODELS = (
    f"WITH labeled AS MATERIALIZED {sql.LABELED}, models AS MATERIALIZED {sql.MODELS}"
)
_SCORED = sql.linear_predictions("labeled", "models")


def _with_fit(train_sql: str) -> str:
    return f"WITH RECURSIVE train AS MATERIALIZED {train_sql}, {sql.logistic_ctes('train')}"


LOGISTIC_PREDICT = f"""
WITH points AS MATERIALIZED {sql.POINTS},
model AS (FROM linear_models WHERE model_name = 'baseline')
SELECT id, margin, 1 / (1 + exp(-margin)) AS probability, prediction
FROM {sql.linear_predictions("points", "model")}"""

LOGISTIC_GRADIENT = f"""
{_WITH_MODELS},
errors AS (SELECT model_name, features, {sql.residual("weights")} AS error FROM labeled, models)
SELECT model_name, feature, sum(value * error) AS gradient
FROM {sql.cells("errors")} GROUP BY ALL"""

ACCURACY = f"{_WITH_MODELS} SELECT model_name, {sql.ACCURACY} FROM {_SCORED} GROUP BY model_name"

ACCURACY_BY_SENSOR = f"""
{_WITH_MODELS}
SELECT model_name, sensor, {sql.ACCURACY} FROM {_SCORED} GROUP BY model_name, sensor"""

LOGISTIC_AUC = f"""
{_WITH_MODELS},
ranked AS (
    SELECT model_name, label, if(label = 1, margin, -margin) AS agreement,
        rank() OVER (PARTITION BY model_name ORDER BY margin)
            + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS mean_rank
    FROM {_SCORED} WHERE label IN (0, 1))
SELECT model_name, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc,
    avg(greatest(-agreement, 0) + ln(1 + exp(-abs(agreement)))) AS log_loss
FROM {sql.MODELS} LEFT JOIN ranked USING (model_name) GROUP BY model_name"""

LOGISTIC_CALIBRATION = f"""
{_WITH_MODELS}
SELECT model_name, least(floor(probability * 10), 9)::INT AS band, count(*) AS n,
    avg(probability) AS mean_probability, avg(label) AS positive_rate
FROM (SELECT *, 1 / (1 + exp(least(-margin, 700))) AS probability FROM {_SCORED})
WHERE label IN (0, 1) GROUP BY model_name, band"""

LOGISTIC_FIT = f"""
{_with_fit(sql.LABELED)}
SELECT feature, weight FROM {sql.cells("fitted", "weights", "weight")}"""

LOGISTIC_HISTORY = f"""
{_with_fit(sql.LABELED)}
SELECT iteration AS round_no, feature, weight, if(isfinite(change), change, NULL) AS change
FROM {sql.cells("ascent", "weights", "weight")} WHERE iteration > 0"""

LOGISTIC_JOB = f"""
{_with_fit(sql.TRAINING_TEXT)},
test AS MATERIALIZED (FROM {sql.LABELED_TEXT} WHERE folder = 'test')
SELECT iteration AS rounds, if(isnan(change), NULL, change) AS last_change,
    sqrt(list_dot_product(weights, weights)) AS weight_norm, score.*
FROM fitted, (SELECT {sql.ACCURACY} FROM {sql.linear_predictions("test", "fitted")}) score"""

LOGISTIC_RESUME = f"""
{_with_fit(sql.TRAINING_TEXT)}
SELECT feature, weight, iteration AS rounds FROM {sql.cells("fitted", "weights", "weight")}"""
