"""Clustering and classification of large tables of dense numeric vectors, on Spark."""

import logging
import sys

from pyspark import cloudpickle

from vectormill.operators.bayes import (
    bayes_fit,
    bayes_predict,
    bin_likelihoods,
    class_priors,
)
from vectormill.operators.bin_scores import BinGrid
from vectormill.operators.binning import apply_bins, discretize, rank_feature_values
from vectormill.operators.cluster_reports import cluster_means, cluster_medoids
from vectormill.operators.clustering import kmeans, kmedoids
from vectormill.operators.evaluation import accuracy
from vectormill.operators.logistic import (
    AscentSettings,
    LinearModel,
    logistic_fit,
    logistic_gradient,
    logistic_predict,
)
from vectormill.operators.nearest import Centers, assign_nearest
from vectormill.operators.ordering import with_row_index
from vectormill.operators.plotting import attach_coordinates
from vectormill.operators.quantiles import approx_quantile_cuts, quantile_cuts
from vectormill.operators.sampling import holdout_split, sample_fraction, sample_rows
from vectormill.operators.vectors import (
    combine_vectors,
    dataset_shape,
    explode_features,
    invalid_vectors,
    measure_vectors,
    valid_vectors,
)
from vectormill.progress import enable_default_logging
from vectormill.session import build_session
from vectormill.sources.files import (
    read_assignments,
    read_binned,
    read_labeled,
    read_points,
    write_assignments,
    write_binned,
)

__all__ = [
    "AscentSettings",
    "BinGrid",
    "Centers",
    "LinearModel",
    "accuracy",
    "apply_bins",
    "approx_quantile_cuts",
    "assign_nearest",
    "attach_coordinates",
    "bayes_fit",
    "bayes_predict",
    "bin_likelihoods",
    "build_session",
    "class_priors",
    "cluster_means",
    "cluster_medoids",
    "combine_vectors",
    "dataset_shape",
    "discretize",
    "explode_features",
    "holdout_split",
    "invalid_vectors",
    "kmeans",
    "kmedoids",
    "logistic_fit",
    "logistic_gradient",
    "logistic_predict",
    "measure_vectors",
    "quantile_cuts",
    "rank_feature_values",
    "read_assignments",
    "read_binned",
    "read_labeled",
    "read_points",
    "sample_fraction",
    "sample_rows",
    "valid_vectors",
    "with_row_index",
    "write_assignments",
    "write_binned",
]

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
enable_default_logging(logging.getLogger(__name__))
