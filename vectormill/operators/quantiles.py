"""Cut points of equal-frequency bins, found by selection instead of a full sort.

With n rows and B bins, a feature's cuts are its values at ascending ranks `i * (n div B)` for
`i = 1..B-1`. There is no interpolation, duplicate cuts are kept, and the last bin holds the
remainder.

The method follows Munro and Paterson, "Selection and sorting with limited storage" (1980). A first
scan builds mergeable summaries, which bracket every cut with a guaranteed rank error. A second scan
counts the few values inside the brackets, and a running total over those finds the exact cuts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from vectormill.batches import BatchStream
from vectormill.frames import local_table, materialize, partition_count
from vectormill.functions.matrices import to_matrix
from vectormill.operators import ordering

N_BINS = 64
CUTS_SCHEMA = "feature int, cut_index int, cut double"

# A summary lists ascending values with weights. The cumulative weight at any value underestimates
# the true cumulative count by at most `slack`.
SUMMARY_SCHEMA = (
    "feature int, values array<double>, weights array<bigint>, slack bigint"
)
BRACKETS_SCHEMA = "feature int, n bigint, low array<double>, high array<double>"

# Number of values a task sorts and summarizes at a time (64 MB).
SORTED_VALUES = 1 << 23

# Maximum number of tasks or earlier merges whose summaries feed into one merge.
MERGE_FAN_IN = 128

# Target fraction of all values that fall inside the brackets in the exact method.
BRACKETED_FRACTION = 1 / 32


def quantile_cuts(df: DataFrame, dim: int, n_bins: int = N_BINS) -> DataFrame:
    """Return exact cuts of valid vectors as (feature, cut_index, cut). Scans `df` at most twice."""
    cuts = quantile_cuts_by_size(df, dim, [n_bins])
    if not cuts:
        raise ValueError(_too_few_rows_message(n_bins))
    return cuts[n_bins]


def quantile_cuts_by_size(
    df: DataFrame, dim: int, bin_counts: Sequence[int]
) -> dict[int, DataFrame]:
    """Compute exact cuts for several bin counts in shared scans, skipping counts above n."""
    rank_error = BRACKETED_FRACTION / (2 * sum(bin_counts))
    brackets = sorted(_compute_brackets(df, dim, bin_counts, rank_error).collect())
    n = brackets[0].n if brackets else 0
    bin_counts = [n_bins for n_bins in bin_counts if n_bins <= n]
    ranks = _all_cut_ranks(n, bin_counts)
    low, high = (
        np.array([row[bound] for row in brackets]) for bound in ("low", "high")
    )
    values = (
        high
        if (low == high).all()
        else _select_exact_cuts(df, n, bin_counts, low, high)
    )

    def build_cuts_df(n_bins: int) -> DataFrame:
        cuts = values[:, np.searchsorted(ranks, _cut_ranks(n, n_bins))]
        rows = ((*position, cut) for position, cut in np.ndenumerate(cuts))
        return local_table(df.sparkSession, rows, CUTS_SCHEMA)

    return {n_bins: build_cuts_df(n_bins) for n_bins in bin_counts}


def approx_quantile_cuts(
    df: DataFrame, dim: int, n_bins: int = N_BINS, rank_error: float = 1e-3
) -> DataFrame:
    """Estimate cuts in one scan. Each is an observed value at most `rank_error * n` ranks off."""
    brackets = _compute_brackets(df, dim, [n_bins], rank_error).collect()
    if not brackets or brackets[0].n < n_bins:
        raise ValueError(_too_few_rows_message(n_bins))
    rows = (
        (row.feature, index, cut)
        for row in brackets
        for index, cut in enumerate(row.high)
    )
    return local_table(df.sparkSession, rows, CUTS_SCHEMA)


def _too_few_rows_message(n_bins: int) -> str:
    return f"{n_bins} equal-frequency bins need at least {n_bins} rows"


def _cut_ranks(n: int, n_bins: int) -> np.ndarray:
    return np.arange(1, n_bins) * (n // n_bins)


def _all_cut_ranks(n: int, bin_counts: Sequence[int]) -> np.ndarray:
    ranks = {
        rank for n_bins in bin_counts if n_bins <= n for rank in _cut_ranks(n, n_bins)
    }
    return np.array(sorted(ranks), dtype=np.int64)


def _compute_brackets(
    df: DataFrame, dim: int, bin_counts: Sequence[int], rank_error: float
) -> DataFrame:
    """Return one row per feature, with bounds `low <= cut <= high` for each of `_all_cut_ranks`."""
    features_df = df.select("features")
    n_tasks = max(2, partition_count(features_df))
    # Each level of the merge tree compresses its summaries once, adding up to n / size rank error.
    levels = math.ceil(math.log(n_tasks, MERGE_FAN_IN))
    size = math.ceil(levels / rank_error)

    def summarize(batches: BatchStream) -> BatchStream:
        for columns in _sorted_columns(batches, dim):
            counts = np.arange(1, columns.shape[1] + 1)
            summaries = [
                _compress_summary(j, column, counts, 0, size)
                for j, column in enumerate(columns)
            ]
            yield pa.concat_batches(summaries)

    def merge(key: tuple[pa.Scalar, ...], summaries: pa.Table) -> pa.Table:
        merged = _compress_summary(key[0].as_py(), *_merge_summaries(summaries), size)
        return pa.table(merged).append_column("group", pa.array([key[1]]))

    def compute_bounds(key: tuple[pa.Scalar, ...], summaries: pa.Table) -> pa.Table:
        values, counts, slack = _merge_summaries(summaries)
        target_counts = _all_cut_ranks(counts[-1], bin_counts) + 1
        low = values[np.searchsorted(counts, target_counts - slack)]
        high = values[np.searchsorted(counts, target_counts)]
        return pa.table(
            {"feature": [key[0]], "n": counts[-1:], "low": [low], "high": [high]}
        )

    summaries_df = features_df.mapInArrow(summarize, SUMMARY_SCHEMA)
    summaries_df = summaries_df.withColumn("group", spark_partition_id())
    for _ in range(levels - 1):
        keyed_df = summaries_df.withColumn("group", expr(f"`group` div {MERGE_FAN_IN}"))
        summaries_df = keyed_df.groupBy("feature", "group").applyInArrow(
            merge, f"{SUMMARY_SCHEMA}, group bigint"
        )
    return summaries_df.groupBy("feature").applyInArrow(compute_bounds, BRACKETS_SCHEMA)


def _select_exact_cuts(
    df: DataFrame, n: int, bin_counts: Sequence[int], low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the exact cut within each bracket, as a matrix with one row per feature."""
    dim = len(low)

    def count_bracketed(batches: BatchStream) -> BatchStream:
        for columns in _sorted_columns(batches, dim):
            yield pa.concat_batches(
                list(map(_count_in_brackets, range(dim), columns, low, high))
            )

    counts_df = (
        df.select("features")
        .mapInArrow(count_bracketed, "feature int, value double, weight bigint")
        .groupBy("feature", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    if n * BRACKETED_FRACTION <= ordering.ROWS_PER_RANGE:
        ranked_df = counts_df.withColumn(
            "rank", expr(ordering.preceding_sum_sql("weight", ["feature"], ["value"]))
        )
    else:
        ranked_df = ordering.with_running_total(
            materialize(counts_df), ["feature", "value"], "weight", "rank"
        ).withColumn("rank", expr(f"rank - feature * {n}L"))

    # A value is a cut if its rank range includes a multiple of the bin size. Collect only those.
    is_cut = " OR ".join(
        f"pmod(-rank, {n // n_bins}L) < weight" for n_bins in bin_counts
    )
    cuts = ranked_df.filter(is_cut).toArrow()
    starts = cuts["feature"].to_numpy().astype(np.int64) * n + cuts["rank"].to_numpy()
    order = np.argsort(starts)
    target_ranks = np.arange(dim)[:, None] * n + _all_cut_ranks(n, bin_counts)
    return cuts["value"].to_numpy()[
        order[np.searchsorted(starts[order], target_ranks, "right") - 1]
    ]


def _sorted_columns(batches: BatchStream, dim: int) -> Iterator[np.ndarray]:
    """Yield a task's vectors in bounded-size chunks, with one sorted row of values per feature."""
    while True:
        chunk, size = [], 0
        for batch in batches:
            # Adding zero normalizes -0.0 to 0.0.
            chunk.append(to_matrix(batch["features"], dim).T + 0.0)
            size += chunk[-1].size
            if size >= SORTED_VALUES:
                break
        if not size:
            return
        columns = np.empty((dim, size // dim))
        np.concatenate(chunk, axis=1, out=columns)
        columns.sort()
        yield columns


def _compress_summary(
    feature: int, values: np.ndarray, counts: np.ndarray, slack: int, size: int
) -> pa.RecordBatch:
    """Compress sorted `values` with cumulative weights `counts` to about `size` entries."""
    is_last_occurrence = np.append(values[1:] != values[:-1], True)
    values = values[is_last_occurrence]
    counts = counts[is_last_occurrence]
    if len(values) > size:
        stride = -(-counts[-1] // size)
        target_counts = np.append(np.arange(0, counts[-1], stride), counts[-1])
        keep_mask = np.zeros(len(values), dtype=bool)
        keep_mask[np.searchsorted(counts, target_counts)] = True
        values = values[keep_mask]
        counts = counts[keep_mask]
        slack = slack + stride - 1
    return pa.record_batch(
        {
            "feature": np.int32([feature]),
            "values": [values],
            "weights": [np.diff(counts, prepend=0)],
            "slack": np.int64([slack]),
        }
    )


def _merge_summaries(summaries: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge summaries into sorted values, cumulative weights and total slack."""
    values, weights = (
        summaries[name].combine_chunks().flatten().to_numpy()
        for name in ("values", "weights")
    )
    order = np.argsort(values)
    return values[order], weights[order].cumsum(), summaries["slack"].to_numpy().sum()


def _count_in_brackets(
    feature: int, column: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.RecordBatch:
    """Count the values of the sorted `column` that fall inside the brackets.

    A value outside counts toward the start of the next bracket, or toward infinity after the last
    one, which keeps running totals exact at every possible cut.
    """
    spans = map(
        slice,
        np.searchsorted(column, low, "right"),
        np.searchsorted(column, high, "left"),
    )
    values = np.unique(
        np.concatenate([low, high, [np.inf], *(column[span] for span in spans)])
    )
    weights = np.diff(np.searchsorted(column, values, "right"), prepend=0)
    features = np.full(len(values), feature, np.int32)
    value_counts = pa.record_batch(
        {"feature": features, "value": values, "weight": weights}
    )
    return value_counts.filter(weights > 0)
