"""DuckDB reference SQL for the Bayes queries."""

from vectormill.queries import inputs_sql as sql

_TEST_VOTES = sql.bayes_votes(sql.BINNED_TRAIN, sql.BINNED_TEST)
_LOG_SCORE = (
    "ln(size / total) + sum(ln((coalesce(n, 0) + 1) / (size + 64))) AS log_score"
)


def _fold_accuracy(fold: int) -> str:
    train, test = (f"(FROM folded WHERE fold {op} {fold})" for op in ("<>", "="))
    return f"""
SELECT {fold} AS fold, (SELECT count(*) FROM {train}) AS train_rows, {sql.ACCURACY}
FROM {test} LEFT JOIN {sql.bayes_votes(train, test)} USING (id, label) HAVING count(*) > 0"""


def _accuracy_for_bins(n_bins: int) -> str:
    return f"""(
WITH binned AS MATERIALIZED {sql.with_bins(sql.LABELED, sql.exact_cuts("train", n_bins))}
SELECT {n_bins} AS n_bins, {sql.ACCURACY}
FROM {sql.bayes_votes("(FROM binned WHERE id % 5 <> 0)", "(FROM binned WHERE id % 5 = 0)")}
HAVING (SELECT count(*) FROM train) >= {n_bins})"""


CLASS_PRIORS = f"""
SELECT label, count(*) AS n, n / sum(n) OVER () AS prior FROM {sql.LABELED} GROUP BY label"""

BIN_LIKELIHOODS = f"SELECT * EXCLUDE (prior) FROM {sql.bayes_model(sql.BINNED)}"

FEATURE_INFORMATION = f"""
SELECT feature, count(DISTINCT bin)::INT AS bins_used,
    entropy(label) + entropy(bin) - entropy([label, bin]) AS bits
FROM {sql.cells(sql.BINNED_TRAIN, "bins", "bin")} GROUP BY feature"""

BAYES_FIT = f"SELECT * FROM {sql.bayes_model(sql.BINNED_TRAIN)}"

BAYES_PREDICT = f"""
WITH test AS (FROM {sql.VALID_BINNED} WHERE folder = 'test')
SELECT * FROM {sql.bayes_votes(sql.BINNED_TRAIN, "test")}"""

BAYES_PRODUCT_RULE = f"""
SELECT DISTINCT ON (id) *
FROM (
    FROM {sql.class_scores(sql.BINNED_TRAIN, sql.BINNED_TEST, _LOG_SCORE)}
    QUALIFY log_score >= max(log_score) OVER (PARTITION BY id) - 1e-9)
ORDER BY id, prediction"""

BAYES_JOB = f"""
WITH shape AS (
    SELECT count(*) AS train_rows, count(DISTINCT label)::INT AS n_classes FROM {sql.BINNED_TRAIN})
SELECT * FROM shape, (SELECT {sql.ACCURACY} FROM {_TEST_VOTES})"""

BAYES_CLASS_REPORT = f"""
SELECT k.label, count(*) FILTER (t.label = k.label) AS actual,
    count(*) FILTER (prediction = k.label) AS predicted,
    count(*) FILTER (t.label = k.label AND prediction = k.label) AS correct,
    correct / nullif(predicted, 0) AS precision_rate, correct / nullif(actual, 0) AS recall_rate
FROM (SELECT DISTINCT label FROM {sql.BINNED} WHERE folder IN ('train', 'test')) k
LEFT JOIN {_TEST_VOTES} t ON true GROUP BY k.label"""

BAYES_CROSS_VALIDATION = f"""
WITH folded AS MATERIALIZED (SELECT *, (id % 5 + 5) % 5 AS fold FROM {sql.BINNED})
{" UNION ALL ".join(map(_fold_accuracy, range(5)))}"""

BAYES_BIN_SWEEP = f"""
WITH train AS MATERIALIZED (FROM {sql.LABELED} WHERE id % 5 <> 0)
{" UNION ALL ".join(map(_accuracy_for_bins, (4, 16, 64, 128)))}"""
