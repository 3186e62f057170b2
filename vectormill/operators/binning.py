"""Feature value ranking and equal-frequency binning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from vectormill.frames import collect_bounded, persisted
from vectormill.functions.draws import DEFAULT_SEED
from vectormill.functions.matrices import matrix_udf, to_vectors
from vectormill.operators.ordering import with_row_index
from vectormill.operators.quantiles import N_BINS, quantile_cuts
from vectormill.operators.sampling import SAMPLE_FRACTION, sample_fraction
from vectormill.operators.vectors import explode_features


class Discretized(NamedTuple):
    cuts: DataFrame
    train: DataFrame
    test: DataFrame


def rank_feature_values(df: DataFrame, dim: int) -> DataFrame:
    """Rank the values within each feature, returning (id, feature, value, value_rank).

    Vectors must be valid. Ranks are unique within a feature, with ties broken by ascending id.
    """
    n_rows = df.count()
    # Spark sorts fastest when the first sort key resolves most comparisons, so combine the
    # feature index and an approximate value into one key.
    sort_prefix = expr("feature * 4e6 + least(greatest(value, -1e6), 1e6)")
    exploded = explode_features(df.select("id", "features")).withColumn(
        "rough", sort_prefix
    )
    ranked = with_row_index(
        exploded, ["rough", "value", "id"], "position", n_rows * dim
    )
    return ranked.selectExpr(
        "id", "feature", "value", f"position - feature * {n_rows}L AS value_rank"
    )


@dataclass(frozen=True)
class BinEdges:
    """In-memory cut points for binning, stored as one ascending array per feature."""

    by_feature: Sequence[np.ndarray]

    @classmethod
    def from_frame(cls, cuts: DataFrame, dim: int) -> BinEdges:
        """Load a (feature, cut) DataFrame. A feature without cut points always maps to bin 0."""
        valid_cuts = cuts.filter(f"feature BETWEEN 0 AND {dim - 1}").select(
            "feature", "cut"
        )
        by_feature = [[] for _ in range(dim)]
        for feature, cut in collect_bounded(valid_cuts, 2, "cuts"):
            by_feature[feature].append(cut)
        return cls([np.sort(feature_cuts) + 0.0 for feature_cuts in by_feature])

    def bins(self) -> Column:
        """Return a `bins` column with the bin index of each value in `features`.

        The index is the number of that feature's cut points strictly below the value, so a value
        equal to a cut point falls in the lower bin, and the outer bins are unbounded.
        """
        edges = self.by_feature

        def find_bins(points: np.ndarray) -> pa.Array:
            bin_indices = list(map(np.searchsorted, edges, points.T))
            return to_vectors(np.stack(bin_indices, axis=1, dtype=np.int32))

        return matrix_udf(find_bins, len(edges), "array<int>")("features").alias("bins")


def apply_bins(df: DataFrame, cuts: DataFrame, dim: int) -> DataFrame:
    """Replace `features` with `bins` using a (feature, cut) DataFrame. See `BinEdges.bins`."""
    return df.withColumn("bins", BinEdges.from_frame(cuts, dim).bins()).drop("features")


def discretize(
    train: DataFrame,
    test: DataFrame,
    dim: int,
    n_bins: int = N_BINS,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Discretized:
    """Fit cut points on a sample of `train` only, then apply them to both datasets."""
    with persisted(sample_fraction(train, fraction, seed).select("features")) as sample:
        cuts = quantile_cuts(sample, dim, n_bins)
    return Discretized(cuts, apply_bins(train, cuts, dim), apply_bins(test, cuts, dim))


def bin_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Measure drift between two binned datasets, returning (feature, bins_used, drift).

    `bins_used` counts the non-empty bins in `baseline`. `drift` is the total variation distance
    between the bin distributions: 0 if equal, 1 if disjoint, null if either dataset is empty.
    """
    combined = baseline.selectExpr("bins", "true AS is_known").union(
        recent.selectExpr("bins", "false")
    )
    counts = (
        explode_features(combined, "bins", "bin")
        .groupBy("feature", "bin")
        .agg(
            expr("count_if(is_known) AS known"),
            expr("count_if(NOT is_known) AS recent"),
        )
    )
    baseline_fraction, recent_fraction = (
        try_divide(count_col, F.sum(count_col).over(Window.partitionBy("feature")))
        for count_col in ("known", "recent")
    )
    return (
        counts.withColumn("gap", F.abs(baseline_fraction - recent_fraction))
        .groupBy("feature")
        .agg(
            expr("int(count_if(known > 0)) AS bins_used"), expr("sum(gap) / 2 AS drift")
        )
    )
