"""NumPy reference implementations of the algorithms, sharing no code with the library."""

import numpy as np


def distances(points, centers):
    return np.array(
        [np.sqrt(np.square(points - center).sum(axis=1)) for center in centers]
    ).T


def reference_cluster(points, initial_centers, medoids=False, tol=None):
    """Return cluster ids, centers, medoid indices and iteration count for id-ordered `points`."""
    tol = (1.0 if medoids else 0.1) if tol is None else tol
    cluster_ids = np.arange(len(initial_centers))
    centers = np.array(initial_centers)
    for iteration in range(1, 16):
        nearest = distances(points, centers).argmin(axis=1)
        non_empty = np.unique(nearest)
        groups = [np.flatnonzero(nearest == index) for index in non_empty]
        new_centers = np.array([points[group].mean(axis=0) for group in groups])
        medoid_indices = [
            group[distances(points[group], [m]).argmin()]
            for group, m in zip(groups, new_centers)
        ]
        new_centers = points[medoid_indices] if medoids else new_centers
        shifts = np.linalg.norm(new_centers - centers[non_empty], axis=1)
        cluster_ids = cluster_ids[non_empty]
        centers = new_centers
        if (np.sqrt(shifts).mean() if medoids else shifts.sum()) <= tol:
            break
    return cluster_ids, centers, np.array(medoid_indices), iteration


def reference_kmeans_cost(points, initial_centers):
    _, centers, _, _ = reference_cluster(points, initial_centers, tol=-1)
    return np.square(distances(points, centers).min(axis=1)).sum()


def compute_bin_edges(points, n_bins=64):
    """Return the quantile bin edges, one row per feature."""
    return np.sort(points, axis=0)[np.arange(1, n_bins) * (len(points) // n_bins)].T


def bins(points, bin_edges):
    return (bin_edges < points[:, :, None]).sum(axis=2)


def sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2


def gradient_ascent(points, labels, rate, decay=0.0):
    """Return the final weights and iteration count. `rate` scales the mean gradient."""
    weights = np.zeros(points.shape[1])
    for iteration in range(1, 101):
        step = rate * (labels - sigmoid(points @ weights)) @ points / len(points)
        weights = (1 - decay) * weights + step
        if np.linalg.norm(step) <= 0.075 * np.linalg.norm(weights):
            break
    return weights, iteration


def regularized_gradient(points, labels, weights, intercept):
    errors = sigmoid(points @ weights + intercept) - labels
    return np.append(errors @ points / len(points) + 0.01 * weights, errors.mean())
