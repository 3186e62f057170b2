"""Deterministic sampling, holdout splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when

from vectormill.functions.draws import DEFAULT_SEED, uniform
from vectormill.operators.ordering import top_rows_with_index

SAMPLE_FRACTION = 0.1
HOLDOUT_EVERY = 5
N_FOLDS = 5


def is_sampled(fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    """Return a Bernoulli sampling predicate that depends only on the seed and the row's `id`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie in 0..1, not {fraction}")
    return uniform(seed, "id") < fraction


def sample_fraction(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability `fraction`."""
    return df.filter(is_sampled(fraction, seed))


def sample_rows(df: DataFrame, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly `k` rows without replacement, or all if fewer, numbered by `draw_no`."""
    keyed_df = df.withColumn("_ticket", uniform(seed, "id"))
    sample_df = top_rows_with_index(keyed_df, ["_ticket", "id"], k, "draw_no")
    return sample_df.selectExpr("int(draw_no)", "* EXCEPT (draw_no, _ticket)")


def assign_split(every: int = HOLDOUT_EVERY, index: str = "id") -> Column:
    """Return 'test' where `index` is a multiple of `every`, otherwise 'train'."""
    return when(assign_fold(every, index) == 0, "test").otherwise("train")


def holdout_split(
    df: DataFrame, every: int = HOLDOUT_EVERY, index: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into (train, test) using `assign_split`; neither random nor stratified."""
    split = assign_split(every, index)
    return df.filter(split == "train"), df.filter(split == "test")


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test) using the existing `folder` column."""
    return df.filter("folder = 'train'"), df.filter("folder = 'test'")


def assign_fold(n_folds: int = N_FOLDS, index: str = "id") -> Column:
    """Return a row's cross-validation fold, in `0..n_folds - 1` even for negative ids."""
    return pmod(index, lit(n_folds)).cast("int")
