"""Classify binned rows using a table of weights per class, feature and bin.

A class's score is its base score plus the weights of the row's bins. Additive Bayes, standard
naive Bayes and one-vs-rest logistic regression differ only in how they populate the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vectormill import storage
from vectormill.frames import materialize
from vectormill.functions.matrices import matrix_udf, row_blocks, to_matrix, to_vectors
from vectormill.functions.vectors import is_binned
from vectormill.operators.quantiles import N_BINS

# Target number of distinct binned rows that one task scores against one slice of a large model.
ROWS_PER_SALT = 200_000


@dataclass(frozen=True)
class BinGrid:
    """The shape of a binned dataset: `dim` features, each in `0..n_bins - 1`."""

    dim: int
    n_bins: int = N_BINS

    @property
    def n_cells(self) -> int:
        return self.dim * self.n_bins

    def fits(self) -> Column:
        """Return a predicate for rows whose `bins` match this shape."""
        return is_binned("bins", self.dim, self.n_bins)

    def usable(self) -> Column:
        """Return a predicate for labeled rows with valid bins, as needed to train or evaluate."""
        return F.col("label").isNotNull() & self.fits()

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Map each (feature, bin) in a binned matrix to a flat index in `0..n_cells - 1`."""
        if ((bins < 0) | (bins >= self.n_bins)).any():
            raise ValueError(f"every bin must lie in 0..{self.n_bins - 1}")
        return bins + np.arange(self.dim) * self.n_bins


@dataclass(frozen=True)
class ScoreTable:
    """Ascending `labels`, their `base` scores, and `weights` with one row per grid cell."""

    labels: np.ndarray
    base: np.ndarray
    weights: np.ndarray


def sum_weights(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Sum the rows of `weights` indexed by each row of `cells`."""
    return sum(weights.take(feature_cells, axis=0) for feature_cells in cells.T)


def with_best_class(
    binned: DataFrame,
    grid: BinGrid,
    tables: Iterable[ScoreTable],
    score: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add the top-scoring class as `prediction`, and its score in the column named by `score`.

    Each of `tables` covers a range of labels, in ascending order. Ties within `tolerance` of the
    highest score go to the lowest label. Rows with null bins get nulls.
    """
    slices = ({0: table} for table in tables)
    return with_best_class_by(binned, grid, slices, lit(0), score, tolerance)


def with_best_class_by(
    binned: DataFrame,
    grid: BinGrid,
    slices: Iterable[Mapping[int, ScoreTable]],
    model: Column,
    score: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Like `with_best_class`, but select each row's model using the integer column `model`."""
    slices = iter(slices)
    if len(first_two := list(islice(slices, 2))) == 1:
        scored = binned.withColumn(
            "_best", _best_class_udf(grid, *first_two, tolerance)("bins", model)
        )
    else:
        classes = _store_slices(binned.sparkSession, chain(first_two, slices))
        scored = _join_best_class(
            binned.withColumn("_model", model), grid, classes, tolerance
        )
    output_cols = {"prediction": F.col("_best.label"), score: F.col("_best.score")}
    return scored.withColumns(output_cols).drop("_best", "_model")


def _iter_scored_blocks(
    table: ScoreTable, cells: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of `row_indices` together with their scores for every class."""
    for block in row_blocks(len(row_indices), len(table.labels)):
        yield row_indices[block], table.base + sum_weights(
            table.weights, cells[row_indices[block]]
        )


def _best_class_udf(
    grid: BinGrid, tables: Mapping[int, ScoreTable], tolerance: float
) -> Callable[..., Column]:
    def predict_batch(bins: np.ndarray, model_ids: np.ndarray) -> pa.Array:
        cells = grid.cells(bins)
        labels = np.zeros(len(bins), np.int32)
        best_scores = np.full(len(bins), np.nan)
        for model_id, table in tables.items():
            for rows, scores in _iter_scored_blocks(
                table, cells, np.flatnonzero(model_ids == model_id)
            ):
                best_idx = (
                    scores >= scores.max(axis=1, keepdims=True) - tolerance
                ).argmax(axis=1)
                labels[rows] = table.labels[best_idx]
                best_scores[rows] = scores[np.arange(len(rows)), best_idx]
        null_mask = pa.array(np.isnan(best_scores))
        return pa.StructArray.from_arrays(
            [labels, best_scores], ["label", "score"], mask=null_mask
        )

    return matrix_udf(predict_batch, grid.dim, "struct<label: int, score: double>")


def _store_slices(
    spark: SparkSession, slices: Iterable[Mapping[int, ScoreTable]]
) -> DataFrame:
    """Write the slices to a temporary table with one row per (model, class) and return it."""
    temp_dir = storage.create_temp_folder(spark)
    for slice_id, tables in enumerate(slices):
        for model_id, table in tables.items():
            weights = to_vectors(table.weights.T)
            classes = pa.table(
                {"label": table.labels, "base": table.base, "weights": weights}
            )
            keys = {"slice": lit(slice_id), "model": lit(int(model_id))}
            spark.createDataFrame(classes).withColumns(keys).write.parquet(
                temp_dir, mode="append"
            )
    return spark.read.parquet(temp_dir)


def _join_best_class(
    binned: DataFrame, grid: BinGrid, classes: DataFrame, tolerance: float
) -> DataFrame:
    """Add `_best` using a salted join that scores each bounded group of rows once per slice.

    Each slice emits every class that could still be selected, so ties are resolved against the
    global maximum score.
    """
    distinct_df = materialize(
        binned.filter("bins IS NOT NULL").select("_model", "bins").distinct()
    )
    n_salts = max(1, math.ceil(distinct_df.count() / ROWS_PER_SALT))
    last_slice = classes.selectExpr("max(slice)").first()[0]
    salted_rows = distinct_df.selectExpr(
        "*",
        f"pmod(hash(bins), {n_salts}) AS salt",
        f"explode(sequence(0, {last_slice})) AS slice",
    )
    salted_classes = classes.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS salt"
    )

    def find_candidates(group: pa.Table, model_slice: pa.Table) -> pa.Table:
        model_slice = model_slice.sort_by("label")
        results = [(np.empty(0, int), np.empty(0, np.int32), [])]
        weights = np.ascontiguousarray(
            to_matrix(model_slice["weights"], grid.n_cells).T
        )
        table = ScoreTable(
            model_slice["label"].to_numpy(), model_slice["base"].to_numpy(), weights
        )
        cells = grid.cells(to_matrix(group["bins"], grid.dim))
        for block, scores in _iter_scored_blocks(
            table, cells, np.arange(len(cells) if len(model_slice) else 0)
        ):
            is_candidate = scores >= scores.max(axis=1, keepdims=True) - tolerance
            is_candidate[:, 1:] &= (
                scores[:, 1:] > np.maximum.accumulate(scores, axis=1)[:, :-1]
            )
            row, col = np.nonzero(is_candidate)
            results.append(
                (block[row], table.labels[col].astype(np.int32), scores[is_candidate])
            )
        row_indices, labels, scores = map(np.concatenate, zip(*results))
        keys = {name: group[name].take(row_indices) for name in join_keys}
        return pa.table({**keys, "label": labels, "score": scores})

    join_keys = distinct_df.columns
    schema = distinct_df.selectExpr(
        "*", "int(NULL) AS label", "double(NULL) AS score"
    ).schema
    cogrouped = salted_rows.groupBy("_model", "slice", "salt").cogroup(
        salted_classes.groupBy("model", "slice", "salt")
    )
    grouped = cogrouped.applyInArrow(find_candidates, schema).groupBy(join_keys)
    candidates = grouped.agg(
        expr("collect_list(struct(label, score)) own"), expr("max(score) top")
    )
    best_expr = (
        f"array_min(filter(own, each -> each.score >= top - {tolerance!r}D)) AS _best"
    )
    predictions = candidates.selectExpr(*join_keys, best_expr)
    return binned.join(predictions, join_keys, "left").select(binned["*"], "_best")
