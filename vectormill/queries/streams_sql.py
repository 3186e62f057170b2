"""SQL equivalents of the streaming queries' output once all available data is processed."""

from vectormill.queries import inputs_sql as sql

_WITH_MESSAGES = f"WITH messages AS MATERIALIZED {sql.MESSAGES}"
_NEAREST_CENTER_ASSIGNMENTS = sql.nearest("messages", sql.centers("main"))
_OBSERVED_IN_UTC = "make_timestamp(epoch_us(observed_at))"

STREAM_PARSE_LABELED = f"""
SELECT file_path, count(label) AS accepted, count(*) - count(label) AS rejected,
    count(*) FILTER (label = 1) AS positives
FROM labeled_lines LEFT JOIN {sql.LABELED_TEXT} USING (id) GROUP BY file_path"""

STREAM_ASSIGN_NEAREST = f"""
{_WITH_MESSAGES} SELECT msg_id, point_id, cluster_no, distance FROM {_NEAREST_CENTER_ASSIGNMENTS}"""

STREAM_BAYES_SCORING = f"""
{_WITH_MESSAGES}, cuts AS {sql.exact_cuts(sql.LABELED)}
SELECT id AS msg_id, prediction, votes
FROM {sql.bayes_votes(sql.with_bins(sql.LABELED, "cuts"), sql.with_bins("messages", "cuts"))}"""

STREAM_BAYES_COUNTS = f"SELECT * FROM {sql.bayes_model(sql.BINNED_TRAIN)}"

STREAM_CLUSTER_DRIFT = f"""
{_WITH_MESSAGES}
SELECT {_OBSERVED_IN_UTC}::DATE AS observed_day, cluster_no, count(*) AS n,
    avg(distance) AS mean_distance, list_distance({sql.mean_vector(18)}, center) AS shift
FROM {_NEAREST_CENTER_ASSIGNMENTS} WHERE observed_at IS NOT NULL GROUP BY observed_day, cluster_no, center"""

STREAM_LOGISTIC_ACCURACY = f"""
{_WITH_MESSAGES}, live AS (FROM linear_models WHERE model_name IN ('baseline', 'challenger'))
SELECT model_name, date_trunc('hour', {_OBSERVED_IN_UTC}) AS hour_start, {sql.ACCURACY}
FROM {sql.linear_predictions("messages", "live")}
WHERE label IS NOT NULL AND observed_at IS NOT NULL GROUP BY model_name, hour_start"""
