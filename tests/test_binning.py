import numpy as np
import pytest

from tests import brute_force
from tests.building import points
from vectormill import apply_bins, approx_quantile_cuts, quantile_cuts
from vectormill.operators import ordering, quantiles
from vectormill.operators.binning import bin_drift


@pytest.fixture(scope="module")
def awkward_values():
    """Return five features: continuous, presorted, skewed (a third identical), constant and heavy-tailed."""
    rng, n = np.random.default_rng(3), 20_011
    skewed = np.where(rng.random(n) < 1 / 3, 0.25, rng.normal(size=n))
    heavy_tailed = rng.standard_cauchy(n) ** 9
    return np.column_stack(
        [rng.normal(size=n), np.arange(n), skewed, np.ones(n), heavy_tailed]
    )


def _as_matrix(cuts_df, dim):
    return np.reshape([row.cut for row in sorted(cuts_df.collect())], (dim, -1))


@pytest.mark.parametrize(
    ("sample", "cuts", "bins"),
    [
        (range(10, 90, 10), [30, 50, 70], {5: 0, 30: 0, 31: 1, 70: 2, 99: 3}),
        ([1, 1, 1, 1, 1, 1, 2, 3], [1, 1, 2], {1: 0, 2: 2, 3: 3}),
        (range(1, 11), [3, 5, 7], {10: 3}),
    ],
    ids=["right-closed", "repeated cuts", "last bin takes the rest"],
)
def test_computes_and_applies_quartile_bins(spark, sample, cuts, bins):
    cuts_df = quantile_cuts(points(spark, [[value] for value in sample]), 1, n_bins=4)
    assert _as_matrix(cuts_df, 1).tolist() == [cuts]
    binned_df = apply_bins(points(spark, [[value] for value in bins]), cuts_df, 1)
    assert [row.bins[0] for row in sorted(binned_df.collect())] == list(bins.values())


@pytest.mark.parametrize("learn", [quantile_cuts, approx_quantile_cuts])
@pytest.mark.parametrize("n_rows", [0, 3])
def test_rejects_fewer_rows_than_bins(spark, learn, n_rows):
    with pytest.raises(ValueError, match="at least 4 rows"):
        learn(points(spark, [[1.0]] * n_rows), 1, n_bins=4)


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_cuts_are_exact_with_lossy_summaries(
    spark, monkeypatch, awkward_values, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(quantiles, "MERGE_FAN_IN", 2)
        monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    df = points(spark, awkward_values).repartitionByRange(7, "id")
    cuts_by_size = quantiles.quantile_cuts_by_size(df, 5, [3, 8])
    for n_bins in (3, 8):
        assert (
            _as_matrix(cuts_by_size[n_bins], 5)
            == brute_force.compute_bin_edges(awkward_values, n_bins)
        ).all()


def test_cuts_are_exact_when_a_task_sorts_in_several_chunks(
    spark, monkeypatch, awkward_values
):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 1)
    cuts_df = quantile_cuts(points(spark, awkward_values).coalesce(1), 5)
    assert (
        _as_matrix(cuts_df, 5) == brute_force.compute_bin_edges(awkward_values)
    ).all()


def test_rank_error_is_bounded_after_multilevel_merge(
    spark, monkeypatch, awkward_values
):
    monkeypatch.setattr(quantiles, "MERGE_FAN_IN", 2)
    df = points(spark, awkward_values).repartition(13)
    cuts = _as_matrix(approx_quantile_cuts(df, 5, rank_error=0.01), 5)
    n = len(awkward_values)
    target_ranks = np.arange(1, 64) * (n // 64)
    for column, column_cuts in zip(np.sort(awkward_values.T), cuts):
        assert np.isin(column_cuts, column).all()
        assert (
            np.searchsorted(column, column_cuts, "left") <= target_ranks + 0.01 * n
        ).all()
        assert (np.searchsorted(column, column_cuts, "right") > target_ranks).all()


def test_drift_ranges_from_zero_to_one_and_is_null_for_empty_input(spark):
    baseline_df = spark.sql("SELECT array(int(id), 0) AS bins FROM range(2)")
    recent_df = spark.sql("SELECT array(int(id % 2), 1) AS bins FROM range(6)")
    assert sorted(bin_drift(baseline_df, recent_df).collect()) == [(0, 2, 0), (1, 1, 1)]
    assert sorted(bin_drift(baseline_df, recent_df.limit(0)).collect()) == [
        (0, 2, None),
        (1, 1, None),
    ]
