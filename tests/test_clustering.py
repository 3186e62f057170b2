import logging

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force
from tests.building import points
from vectormill import Centers, assign_nearest, kmeans, kmedoids
from vectormill.frames import local_table
from vectormill.operators import seeding
from vectormill.operators.cluster_reports import cluster_silhouette
from vectormill.operators.shortlist import build_shortlist_index
from vectormill.sources.files import ASSIGNMENTS_SCHEMA

TWO_TRIANGLES = [[0, 0], [2, 0], [1, 3], [10, 10], [12, 10], [11, 13]]
FIRST_TWO = Centers.numbered(TWO_TRIANGLES[:2])


def _assign_clusters(df, centers):
    return [row.cluster_no for row in sorted(assign_nearest(df, centers).collect())]


def test_kmeans_convergence_uses_total_center_shift(spark):
    fit = kmeans(points(spark, TWO_TRIANGLES), 2, init=FIRST_TWO)
    assert fit.centers.vectors.tolist() == [[1, 1], [11, 11]]
    assert [step.change for step in fit.history] == pytest.approx(
        [12.240642, 4.260274, 0]
    )
    assert sorted(fit.history, key=lambda step: -step.cost) == list(fit.history)


def test_kmedoids_convergence_uses_mean_sqrt_shift_and_ties_use_lowest_id(spark):
    fit = kmedoids(points(spark, TWO_TRIANGLES), 2, init=FIRST_TWO)
    assert fit.centers.ids.tolist() == [0, 3]
    assert [step.change for step in fit.history] == pytest.approx([1.789291, 0])


def test_points_are_reassigned_to_final_centers(spark):
    df = points(spark, TWO_TRIANGLES)
    assert _assign_clusters(df, FIRST_TWO) == [0, 1, 0, 1, 1, 1]
    assert _assign_clusters(df, kmeans(df, 2, max_iter=1, init=FIRST_TWO).centers) == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_empty_cluster_is_dropped_without_renumbering(spark):
    initial_centers = Centers.numbered([[0, 0], [-0.0, 0], [9, 9]])
    assert kmeans(
        points(spark, TWO_TRIANGLES), 2, init=initial_centers
    ).centers.numbers.tolist() == [0, 2]


@pytest.mark.parametrize("fit", [kmeans, kmedoids])
@pytest.mark.parametrize("n_points", [0, 3])
def test_fewer_points_than_clusters(spark, fit, n_points):
    df = points(spark, TWO_TRIANGLES[:n_points])
    assert sorted(_assign_clusters(df, fit(df, 2).centers)) == list(range(n_points))


@pytest.mark.parametrize(
    "broken", [[[1], [1, 2, 3]], [[1, np.nan]], [[1, None]], [None]]
)
def test_fit_rejects_invalid_vectors(spark, broken):
    with pytest.raises(Exception, match="exactly 2 elements, all finite"):
        kmeans(points(spark, broken).coalesce(1), 2, init=FIRST_TWO)


@settings(deadline=None, derandomize=True, database=None)
@given(
    arrays(float, (40, 3), elements=st.integers(-2, 2), fill=st.nothing()),
    st.integers(1, 12),
    st.sampled_from([0, 1e6, 1e15]),
)
def test_nearest_is_exact_with_ties_and_large_offsets(grid_points, k, offset):
    vectors = grid_points + offset
    expected = brute_force.distances(vectors, vectors[:k]).argmin(axis=1)
    assert Centers.numbered(vectors[:k]).nearest(vectors).tolist() == expected.tolist()


@pytest.mark.parametrize("n_distinct", [0, 1, 4, 10])
def test_spread_init_finds_rare_points_among_duplicates(spark, n_distinct):
    vectors = [[float(i)] for i in range(n_distinct)]
    centers, totals = seeding.kmeans_spread(
        points(spark, vectors + vectors[:2] * 1000), 1
    )
    assert sorted(centers.vectors.tolist()) == vectors
    assert (totals.n > 0).all() and not totals.cost.any()


def test_spread_init_reseeds_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        seeding, "spread_centers", lambda *_: Centers.numbered([[5, 5], [99, 99]])
    )
    _, totals = seeding.kmeans_spread(points(spark, TWO_TRIANGLES), 2, k=2)
    assert len(totals.n) == 2 and totals.n.all() and totals.n.sum() == 6


@pytest.mark.parametrize("last_point", [0.0, 1e9])
def test_sampled_fit_uses_full_data_only_if_sample_is_unrepresentative(
    spark, caplog, last_point
):
    caplog.set_level(logging.INFO, "vectormill")
    vectors = np.array([[0], [1], [10], [11]] * 1000 + [[last_point]])
    initial_centers = Centers.numbered([[-1], [4]])
    _, totals = seeding.kmeans_sampled(
        points(spark, vectors), initial_centers, points_per_center=200
    )
    assert totals.cost.sum() <= 1.1 * brute_force.reference_kmeans_cost(
        vectors, initial_centers.vectors
    )
    assert ("runs on all points" in caplog.text) == (last_point > 0)


def test_shortlists_prune_most_centers_for_clustered_data():
    rng = np.random.default_rng(5)
    vectors = 10 * rng.normal(size=(20, 8))[rng.integers(20, size=6400)]
    centers, sample, holdout = np.split(
        vectors + rng.normal(size=vectors.shape), [400, 2400]
    )
    exact = Centers.numbered(centers)
    index = build_shortlist_index(exact, sample, recall=0.985, excess=0.003)
    assert index.shortlists.shape[1] < len(centers) / 4
    assert np.mean(index.nearest(holdout) == exact.nearest(holdout)) >= 0.95


@pytest.mark.parametrize(
    "members",
    [
        [(1, [0.0]), (1, [5.0])],
        [(1, [0.0]), (2, [5.0])],
        [(1, [0.1])] * 3 + [(2, [0.1])] * 7,
    ],
    ids=["one cluster", "single members", "all equal"],
)
def test_silhouette_is_zero_when_undefined(spark, members):
    df = local_table(
        spark, ((i, *member) for i, member in enumerate(members)), ASSIGNMENTS_SCHEMA
    )
    assert {row[2:] for row in cluster_silhouette(df, 1).collect()} == {(0, 0)}
