"""SQL equivalents of the multi-step and incremental workflow queries."""

from vectormill.queries import inputs_sql as sql

_TRAIN_TEST_SPLIT_CTES = f"""
split AS MATERIALIZED {sql.labeled_text(sql.SPLIT_LINES)},
train AS MATERIALIZED (FROM split WHERE folder = 'train'),
test AS MATERIALIZED (FROM split WHERE folder = 'test')"""

SPLIT_BIN_BAYES = f"""
WITH {_TRAIN_TEST_SPLIT_CTES}, cuts AS {sql.exact_cuts("train")}
SELECT id, label, prediction, votes
FROM {sql.bayes_votes(sql.with_bins("train", "cuts"), sql.with_bins("test", "cuts"))}"""

SPLIT_LOGISTIC = f"""
WITH RECURSIVE {_TRAIN_TEST_SPLIT_CTES}, {sql.logistic_ctes("train")}
SELECT id, label, margin, prediction FROM {sql.linear_predictions("test", "fitted")}"""

COMPARE_CLASSIFIERS = f"""
WITH RECURSIVE train AS MATERIALIZED (FROM {sql.LABELED} WHERE id % 5 <> 0),
test AS MATERIALIZED (FROM {sql.LABELED} WHERE id % 5 = 0),
{sql.logistic_ctes("train")}
SELECT label, b.prediction AS bayes_prediction, l.prediction AS logistic_prediction, count(*) AS n
FROM {sql.bayes_votes(sql.with_bins("train", "bin_edges"), sql.with_bins("test", "bin_edges"))} b
JOIN {sql.linear_predictions("test", "fitted")} l USING (id, label) GROUP BY ALL"""

RUN_JOBS_BY_NAME = f"""
WITH p AS (
    SELECT (SELECT count(*) FROM point_lines) AS lines, count(*) AS accepted FROM {sql.FORMS}),
l AS (
    SELECT (SELECT count(*) FROM labeled_lines) AS lines, count(*) AS accepted,
        count(*) FILTER (folder = 'train') AS train, count(*) FILTER (folder = 'test') AS test
    FROM {sql.LABELED_TEXT})
SELECT unnest(['kmeans', 'kmedoids']) AS job, lines AS rows_read, lines - accepted AS rows_rejected,
    accepted AS rows_train, accepted AS rows_out
FROM p
UNION ALL SELECT 'discretize', lines, lines - accepted, train, train + test FROM l
UNION ALL SELECT 'bayes', train + test, 0, train, test FROM l
UNION ALL SELECT 'logistic', lines, lines - accepted, train, test FROM l"""

BAYES_MODEL_MERGE = f"""
WITH everything AS (
    SELECT label, features FROM {sql.LABELED}
    UNION ALL SELECT label, features FROM {sql.MESSAGES} WHERE label IS NOT NULL)
SELECT * EXCLUDE (prior) FROM {sql.bayes_model(sql.with_bins("everything", "bin_edges"))}"""

_LATEST_POINTS = f"""(
    SELECT DISTINCT ON (id) * FROM (
        SELECT point_id AS id, observed_at, msg_id, features FROM {sql.MESSAGES}
        WHERE point_id IS NOT NULL AND observed_at IS NOT NULL
        UNION ALL SELECT id, NULL, NULL, features FROM {sql.POINTS})
    ORDER BY id, observed_at DESC NULLS LAST, msg_id DESC)"""

ASSIGNMENT_UPSERT = f"""
WITH newest AS MATERIALIZED {_LATEST_POINTS}
SELECT id, msg_id, cluster_no, distance FROM {sql.nearest("newest", sql.centers("main"))}"""

REFIT_CLUSTERS_JOB = f"""
WITH RECURSIVE points AS MATERIALIZED {_LATEST_POINTS},
{sql.clustering_ctes("refitted", sql.centers("main"), 18)},
was AS MATERIALIZED {sql.nearest("points", sql.centers("main"))},
now AS MATERIALIZED {sql.nearest("points", "refitted")}
SELECT id, was.cluster_no AS old_cluster_no, was.distance AS old_distance,
    now.cluster_no, now.distance, now.cluster_no <> was.cluster_no AS moved
FROM was JOIN now USING (id)"""
