"""Check queries that use sampling, approximation or search against NumPy reference results."""

import re

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import (
    collect_arrays,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    sql_arrays,
)
from vectormill.queries import (
    binning,
    clustering,
    inspection,
    loading,
    logistic,
    sampling,
    streams,
    vectors,
)
from vectormill.queries import inputs_sql as sql
from vectormill.queries.vectors_sql import EXACT_FEATURE_PROFILE


def _load_points(tables):
    return sql_arrays(f"FROM {sql.POINTS}", tables)


def _load_centers(tables, name):
    return sql_arrays(f"SELECT cluster_no, center FROM {sql.centers(name)}", tables)


def _load_messages(tables, condition="true"):
    day_expr = "epoch_us(arrived_at) // 86400000000"
    query = (
        f"SELECT id, {day_expr}, label, features FROM {sql.MESSAGES} WHERE {condition}"
    )
    return sql_arrays(query, tables)


def _assert_assigned(result, points, cluster_nos, centers):
    _, actual_clusters, actual_distances = collect_arrays(
        result, "id", "cluster_no", "distance"
    )
    distances = brute_force.distances(points, centers)
    assert actual_clusters.tolist() == cluster_nos[distances.argmin(axis=1)].tolist()
    assert actual_distances == pytest.approx(distances.min(axis=1))


def _assert_exact_totals(result, points):
    _, centers, sizes, costs = collect_arrays(
        result, "cluster_no", "center", "n", "cost"
    )
    distances = brute_force.distances(points, centers)
    nearest = distances.argmin(axis=1)
    assert sizes.tolist() == np.bincount(nearest, minlength=len(centers)).tolist()
    assert costs == pytest.approx(
        np.bincount(nearest, distances.min(axis=1) ** 2, len(centers))
    )
    return costs.sum()


@pytest.mark.parametrize("job", [clustering.kmeans_job, clustering.kmedoids_job])
def test_clustering_job_matches_reference_with_same_initial_centers(spark, tables, job):
    ids, points = sql_arrays(f"FROM {sql.FORMS}", tables)
    result = job(spark, tables)
    rows = sorted(result.collect())
    assert [(row.id, row.features) for row in rows] == list(zip(ids, points.tolist()))

    seeds = sorted(
        (row.start_of, row.features) for row in rows if row.start_of is not None
    )
    initial_cluster_nos, initial_centers = zip(*seeds)
    assert initial_cluster_nos == tuple(range(10))
    use_medoids = job is clustering.kmedoids_job
    cluster_nos, centers, medoid_indices, iterations = brute_force.reference_cluster(
        points, initial_centers, use_medoids
    )
    _assert_assigned(result, points, cluster_nos, centers)
    assert {row["rounds"] for row in rows} == {iterations}
    if use_medoids:
        assert {(row.cluster_no, row.medoid_id) for row in rows} == set(
            zip(cluster_nos, ids[medoid_indices])
        )


@pytest.mark.parametrize("fit", [clustering.kmeans, clustering.kmedoids])
def test_fit_initializes_centers_from_sampled_rows(spark, tables, fit):
    ids, points = _load_points(tables)
    sample_df = sampling.sample_rows(spark, tables)
    draw_nos, sampled_ids, initial_centers = collect_arrays(
        sample_df, "draw_no", "id", "features"
    )
    assert draw_nos.tolist() == list(range(10)) and len(set(sampled_ids)) == 10
    assert (points[np.searchsorted(ids, sampled_ids)] == initial_centers).all()

    cluster_nos, centers, _, _ = brute_force.reference_cluster(
        points, initial_centers, fit is clustering.kmedoids
    )
    _assert_assigned(fit(spark, tables), points, cluster_nos, centers)


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"], indirect=True)
def test_spread_init_yields_ten_nonempty_low_cost_clusters(spark, tables):
    _, points = _load_points(tables)
    result = clustering.kmeans_spread_start(spark, tables)
    cluster_nos, sizes = collect_arrays(result, "cluster_no", "n")
    assert cluster_nos.tolist() == list(range(10)) and sizes.all()
    cost = _assert_exact_totals(result, points)
    assert cost <= 1.1 * brute_force.reference_kmeans_cost(points, points[:10])


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"], indirect=True)
def test_sampled_fit_cost_is_close_to_full_fit(spark, tables):
    (_, points), (cluster_nos, initial_centers) = _load_points(tables), _load_centers(
        tables, "retry_a"
    )
    result = clustering.kmeans_sampled_fit(spark, tables)
    assert [row.cluster_no for row in result.collect()] == cluster_nos.tolist()
    cost = _assert_exact_totals(result, points)
    assert cost <= 1.1 * brute_force.reference_kmeans_cost(points, initial_centers)


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"], indirect=True)
def test_approximate_nearest_center_has_high_recall(spark, tables):
    (ids, points), (cluster_nos, centers) = _load_points(tables), _load_centers(
        tables, "codebook"
    )
    result = clustering.approx_nearest_center(spark, tables)
    actual_ids, actual_clusters, distances = collect_arrays(
        result, "id", "cluster_no", "distance"
    )
    min_distances = brute_force.distances(points, centers).min(axis=1)
    assert actual_ids.tolist() == ids.tolist()
    true_distances = np.linalg.norm(
        points - centers[np.searchsorted(cluster_nos, actual_clusters)], axis=1
    )
    np.testing.assert_allclose(distances, true_distances)
    assert np.isclose(distances, min_distances).mean() >= 0.95
    assert distances.sum() <= 1.01 * min_distances.sum()
    distinct_assignments = np.unique(np.column_stack([points, actual_clusters]), axis=0)
    assert len(distinct_assignments) == len(np.unique(points, axis=0))


def test_2d_projection_matches_top_principal_components(spark, tables):
    ids, points = sql_arrays(f"FROM {sql.FORMS}", tables)
    centered = points - points.mean(axis=0)
    axes = np.linalg.svd(centered, full_matrices=False).Vh[:2]
    actual_ids, *coordinates = collect_arrays(
        inspection.project_to_plane(spark, tables), "id", "x", "y"
    )
    assert actual_ids.tolist() == ids.tolist()
    for actual, axis in zip(coordinates, axes):
        assert actual == pytest.approx(
            centered @ axis * np.sign(axis[abs(axis).argmax()])
        )


def test_assignments_round_trip_exactly(spark, tables):
    (_, points), (cluster_nos, centers) = _load_points(tables), _load_centers(
        tables, "main"
    )
    nearest = cluster_nos[brute_force.distances(points, centers).argmin(axis=1)]
    rows = loading.write_assignments(spark, tables).collect()
    assert sorted(row[1:] for row in rows) == sorted(zip(nearest, points.tolist()))
    for row in rows:
        cluster_no, values = re.fullmatch(
            r"\((-?\d+),\(\[(\S+)\],1\)\)", row.line
        ).groups()
        assert (int(cluster_no), list(map(float, values.split(",")))) == row[1:]


def test_discretize_uses_bin_edges_from_sample(spark, tables):
    *expected_cols, points = sql_arrays(f"FROM {sql.LABELED_TEXT}", tables)
    result = binning.discretize_job(spark, tables)
    ids, folders, labels, sampled, bins = collect_arrays(result, *result.columns)
    assert all(
        (actual == expected).all()
        for actual, expected in zip((ids, folders, labels), expected_cols)
    )

    n_train = np.count_nonzero(folders == "train")
    assert set(folders[sampled]) == {"train"}
    assert abs(sampled.sum() - n_train / 10) <= 1.5 * np.sqrt(n_train)
    assert (
        bins == brute_force.bins(points, brute_force.compute_bin_edges(points[sampled]))
    ).all()
    assert collect_sorted_rows(
        binning.discretize(spark, tables)
    ) == collect_sorted_rows(result.drop("sampled"))


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"], indirect=True)
def test_approximate_quantiles_stay_within_rank_error_bound(spark, tables):
    _, points = sql_arrays(f"SELECT id, features FROM {sql.TRAINING_TEXT}", tables)
    n, sorted_cols = len(points), np.sort(points.T)
    rows = sorted(binning.approx_quantile_cuts(spark, tables).collect())
    assert [row[:2] for row in rows] == [(j, i) for j in range(18) for i in range(63)]
    for feature, index, edge in rows:
        left_rank, right_rank = (
            np.searchsorted(sorted_cols[feature], edge, side)
            for side in ("left", "right")
        )
        assert left_rank < right_rank
        assert left_rank - n / 1000 <= (index + 1) * (n // 64) < right_rank + n / 1000


def test_feature_profile_is_exact_except_for_distinct_counts(spark, tables):
    _, exact = run_sql(EXACT_FEATURE_PROFILE, tables)
    rows = sorted(vectors.feature_profile(spark, tables).collect())
    assert_same_rows([row[:-1] for row in rows], [row[:-1] for row in exact])
    assert [row[-1] for row in rows] == pytest.approx(
        [row[-1] for row in sorted(exact)], rel=0.05
    )


def test_sample_is_uniform_across_labels_and_id_ranges(spark, larger_tables):
    result = sampling.sample_fraction(spark, larger_tables)
    ids, labels, sampled = collect_arrays(result, "id", "label", "sampled")
    assert (
        ids.tolist()
        == sql_arrays("SELECT id FROM labeled_vectors", larger_tables)[0].tolist()
    )
    by_label = [sampled[labels == label] for label in set(labels)]
    for subset in [sampled, *np.array_split(sampled, 10), *by_label]:
        assert abs(subset.sum() - len(subset) / 10) <= 1.5 * np.sqrt(len(subset)) + 3


def test_converged_model_has_near_zero_gradient(spark, tables):
    query = f"SELECT id, label, features FROM {sql.TRAINING_TEXT} WHERE label IN (0, 1)"
    _, labels, points = sql_arrays(query, tables)
    features, weights = collect_arrays(
        logistic.logistic_converged(spark, tables), "feature", "weight"
    )
    assert features.tolist() == list(range(-1, 18))
    gradient = brute_force.regularized_gradient(points, labels, weights[1:], weights[0])
    assert np.linalg.norm(gradient) <= 1e-5


def test_grid_search_matches_separate_fits(spark, tables):
    query = f"SELECT id, label, features FROM {sql.LABELED} WHERE label IN (0, 1)"
    ids, labels, points = sql_arrays(query, tables)
    expected = []
    param_grid = [(0.1, 0), (0.1, 0.05), (0.5, 0), (0.5, 0.05), (2, 0), (2, 0.05)]
    for param_index, (rate, decay) in enumerate(param_grid):
        for fold in range(5):
            holdout_mask = ids % 5 == fold
            weights, iterations = brute_force.gradient_ascent(
                points[~holdout_mask], labels[~holdout_mask], rate, decay
            )
            correct = (points[holdout_mask] @ weights) * (
                2 * labels[holdout_mask] - 1
            ) > 0
            expected.append(
                (
                    param_index,
                    fold,
                    iterations,
                    int(correct.sum()),
                    len(correct),
                    correct.mean(),
                )
            )
    assert_same_rows(
        collect_sorted_rows(logistic.logistic_grid_search(spark, tables)), expected
    )


def test_one_vs_rest_matches_fits_on_one_hot_features(spark, tables):
    ids, folders, labels, bins = sql_arrays(f"FROM {sql.BINNED}", tables)
    one_hot = np.eye(64)[bins].reshape(len(bins), -1)
    train_mask = folders == "train"
    test_mask = folders == "test"
    classes = np.unique(labels[train_mask])
    weights = [
        brute_force.gradient_ascent(one_hot[train_mask], labels[train_mask] == c, 1.0)[
            0
        ]
        for c in classes
    ]
    margins = one_hot[test_mask] @ np.transpose(weights)
    expected = (
        ids[test_mask],
        labels[test_mask],
        classes[margins.argmax(axis=1)],
        margins.max(axis=1),
    )
    result = logistic.logistic_one_vs_rest(spark, tables)
    assert_same_rows(
        collect_sorted_rows(result), zip(*(column.tolist() for column in expected))
    )


def test_online_centers_are_exponentially_weighted_means(spark, tables):
    (_, days, _, points), (_, centers) = _load_messages(tables), _load_centers(
        tables, "main"
    )
    assignments = np.full(len(points), -1)
    expected = []
    for day in np.unique(days):
        assignments[days == day] = brute_force.distances(
            points[days == day], centers
        ).argmin(axis=1)
        for center_index in np.unique(assignments[days == day]):
            in_cluster = assignments == center_index
            centers[center_index] = np.average(
                points[in_cluster], axis=0, weights=0.5 ** (day - days[in_cluster])
            )
        expected.extend(centers.copy())
    result = streams.stream_online_kmeans(spark, tables)
    _, _, sizes, center_history = collect_arrays(
        result, "arrived_day", "cluster_no", "n", "center"
    )
    assert sizes.sum() == len(points)
    np.testing.assert_allclose(center_history, expected, atol=1e-12)


def test_online_logistic_approaches_batch_accuracy_on_unseen_rows(spark, larger_tables):
    _, _, labels, points = _load_messages(larger_tables, "label IN (0, 1)")
    weights, _ = brute_force.gradient_ascent(points, labels, rate=2)
    batch_accuracy = np.mean((points @ weights > 0) == labels)
    result = streams.stream_online_logistic(spark, larger_tables)
    metrics = collect_arrays(result, "arrived_day", "total", "accuracy", "log_loss")
    _, totals, accuracies, losses = metrics
    assert totals.sum() == len(points)
    assert accuracies[0] == 0 and losses[0] == pytest.approx(np.log(2))
    assert accuracies[3:].mean() >= batch_accuracy - 0.02
