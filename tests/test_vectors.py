import numpy as np
import pytest

from tests.building import labeled, points
from vectormill import (
    cluster_means,
    cluster_medoids,
    combine_vectors,
    dataset_shape,
    invalid_vectors,
    measure_vectors,
)
from vectormill.frames import local_table
from vectormill.operators.vectors import feature_moments, standardize_vectors


def test_arithmetic_with_columns_and_constants(spark):
    df = local_table(
        spark, [([3, 4], [1, 2], 0)], "a array<double>, `b c` array<double>, z double"
    )
    cases = [
        ("add", "b c"),
        ("subtract", [1, 2]),
        ("multiply", 2),
        ("divide", 2),
        ("divide", "z"),
    ]
    for index, (op, right) in enumerate(cases):
        df = combine_vectors(df, op, "a", right, f"result{index}")
    assert df.first()[3:] == ([4, 6], [2, 2], [6, 8], [1.5, 2], [None, None])
    with pytest.raises(ValueError, match="unknown operation"):
        combine_vectors(df, "cross", "a", "a", "result")


@pytest.mark.parametrize("dim", [2, 100])
def test_measure_vectors_in_low_and_high_dimensions(spark, dim):
    left, right = np.random.default_rng(dim).normal(size=(2, dim))
    row = measure_vectors(points(spark, [left]), dim, right=right).first()
    expected = np.linalg.norm(left), left @ right, np.linalg.norm(left - right)
    assert (row.norm, row.dot, row.distance) == pytest.approx(expected)


def test_invalid_vectors_report_first_failed_check(spark):
    vectors = [
        None,
        [],
        [None],
        [np.nan, None],
        [1, np.nan],
        [-np.inf, 1],
        [np.inf, 1],
        [0, 0],
    ]
    assert [
        row[1:] for row in sorted(invalid_vectors(points(spark, vectors), 2).collect())
    ] == [
        (None, "null_vector"),
        (0, "wrong_size"),
        (1, "wrong_size"),
        (2, "null_element"),
        *[(2, "not_finite")] * 3,
    ]


def test_constant_feature_standardizes_to_zero(spark):
    # 1.0 / 49 * 49 is inexact in floating point, so the merged moments have rounding error.
    df = spark.range(0, 196, 1, 4).selectExpr("array(1D, 1e9 + id % 2 * 2) AS features")
    rows = standardize_vectors(df, feature_moments(df, 2)).collect()
    assert {row.scaled[0] for row in rows} == {0}
    assert [abs(row.scaled[1]) for row in rows] == pytest.approx([1] * 196)


def test_shape_skips_null_vectors(spark):
    df = labeled(spark, [(None, None), (1, [1, None, 3]), (1, []), (-1, [1] * 5)])
    assert dataset_shape(df).first() == (4, 2, 3, 0, 5)
    assert dataset_shape(df.filter("id = 0")).first() == (1, 0, None, None, None)


@pytest.mark.parametrize("dim", [2, 32, 33])
@pytest.mark.parametrize(
    "ending", [[], [0.0, 5.0], [None]], ids=["short", "long", "null"]
)
def test_invalid_vectors_raise_same_error_across_dimensions(spark, dim, ending):
    df = points(spark, [[0.0] * (dim - 1) + ending]).selectExpr("*", "0 AS cluster_no")
    for compute in (
        lambda: measure_vectors(df, dim),
        lambda: measure_vectors(df, dim, right=[1] * dim).select("dot"),
        lambda: combine_vectors(df, "add", "features", [1] * dim, "sum"),
        lambda: cluster_means(df, dim),
    ):
        with pytest.raises(
            Exception, match=f"must have exactly {dim} elements, none null"
        ):
            compute().collect()


def test_null_vector_returns_null_results(spark):
    df = combine_vectors(
        points(spark, [None]), "subtract", "features", [1, 2], "shifted"
    )
    assert measure_vectors(df, 2, right=[1, 2]).first()[1:] == (None,) * 5


def test_medoid_ties_resolve_to_lowest_id(spark):
    pairs = points(spark, np.random.default_rng(0).normal(size=(200, 3)))
    medoids = cluster_medoids(
        pairs.selectExpr("*", "int(id div 2) AS cluster_no"), 3
    ).collect()
    assert sorted(row.medoid_id for row in medoids) == list(range(0, 200, 2))
