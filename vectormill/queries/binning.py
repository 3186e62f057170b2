"""Queries that rank feature values, fit equal-frequency bins and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectormill.frames import persisted
from vectormill.operators import binning, quantiles
from vectormill.operators.sampling import is_sampled, split_train_test
from vectormill.plans.classification import run_discretize
from vectormill.queries.inputs import SENSOR_DIM, SENSOR_GRID, Tables
from vectormill.sources.files import read_binned
from vectormill.storage import make_unique_path


def rank_feature_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the measured values within each feature."""
    return binning.rank_feature_values(Tables(spark, sf_dir).measurements(), SENSOR_DIM)


def quantile_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact cut points for 64 equal-frequency bins per feature from all training text."""
    with persisted(Tables(spark, sf_dir).training_text().select("features")) as train:
        return quantiles.quantile_cuts(train, SENSOR_DIM)


def approx_quantile_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate `quantile_cuts` in one uncached scan, with relative rank error at most 0.001."""
    return quantiles.approx_quantile_cuts(
        Tables(spark, sf_dir).training_text(), SENSOR_DIM
    )


def apply_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin the valid measurements using the manually defined bin edges."""
    tables = Tables(spark, sf_dir)
    binned = binning.apply_bins(
        tables.measurements(), tables.read("bin_edges"), SENSOR_DIM
    )
    return binned.select("id", "label", "bins")


def bin_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the feed's per-feature distribution drift over bins fitted on stored measurements."""
    tables = Tables(spark, sf_dir)
    baseline = tables.measurements()
    cuts = quantiles.quantile_cuts(baseline, SENSOR_DIM)
    bins = binning.BinEdges.from_frame(cuts, SENSOR_DIM).bins()
    recent = tables.messages().select("msg_id", bins).distinct()
    return binning.bin_drift(baseline.select(bins), recent)


def discretize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin the training and test text using edges fitted on a sample, without writing output."""
    train, test = split_train_test(Tables(spark, sf_dir).labeled_text())
    binned = binning.discretize(train, test, SENSOR_DIM)
    return binned.train.union(binned.test)


def discretize_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin and write the classification text; `sampled` flags the rows used to fit the bins."""
    output_dir = make_unique_path(spark, "discretize")
    run_discretize(
        Tables(spark, sf_dir).lines("labeled_lines"), SENSOR_GRID, output_dir
    )
    binned = read_binned(spark, f"{output_dir}/binned")
    in_sample = (binned["folder"] == "train") & is_sampled()
    return binned.select("id", "folder", "label", in_sample.alias("sampled"), "bins")
