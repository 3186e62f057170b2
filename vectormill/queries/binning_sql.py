"""DuckDB reference SQL for the ranking and binning queries."""

from vectormill.queries import inputs_sql as sql


def _bin_proportions(relation: str) -> str:
    return f"""(
    SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM {sql.cells(sql.with_bins(relation, "cuts"), "bins", "bin")} GROUP BY feature, bin)"""


RANK_FEATURE_VALUES = f"""
SELECT id, feature, value,
    row_number() OVER (PARTITION BY feature ORDER BY value, id) - 1 AS value_rank
FROM {sql.cells(sql.MEASUREMENTS)}"""

QUANTILE_CUTS = f"SELECT * FROM {sql.exact_cuts(sql.TRAINING_TEXT)}"

APPLY_BINS = (
    f"SELECT id, label, bins FROM {sql.with_bins(sql.MEASUREMENTS, 'bin_edges')}"
)

BIN_DRIFT = f"""
WITH cuts AS {sql.exact_cuts(sql.MEASUREMENTS)}
SELECT feature, count(known.share)::INT AS bins_used, if(count(recent.share) > 0,
    sum(abs(coalesce(known.share, 0) - coalesce(recent.share, 0))) / 2, NULL) AS drift
FROM {_bin_proportions(sql.MEASUREMENTS)} known FULL JOIN {_bin_proportions(sql.MESSAGES)} recent USING (feature, bin)
GROUP BY feature"""
