"""Arithmetic and validation for `array<double>` columns, evaluated entirely in the JVM.

A vector operand is a column name or a constant sequence of numbers. Sums run in feature order, so
equal vectors always produce bit-identical results. Arithmetic returns null for a null vector and
fails the job if a vector has the wrong size or contains a null element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

from vectormill.functions.literals import quoted

Vector = str | Sequence[float]
Scalar = str | float

# Sums are unrolled up to this dimension so that they use codegen. Longer sums would exceed the
# JVM's compilation size limit and run faster as higher-order functions.
MAX_UNROLLED_DIM = 32

# SQL aggregates that are exact for constant groups, where rounding would add spurious variance.
MEAN = "if(min({0}) = max({0}), min({0}), sum({0}) / count(*))"
VARIANCE = "if(min({0}) = max({0}), 0D, var_pop({0}))"


def add(left: Vector, right: Vector) -> Column:
    return _zip_elements(left, right, "_a + _b")


def subtract(left: Vector, right: Vector) -> Column:
    return _zip_elements(left, right, "_a - _b")


def multiply(vector: Vector, factor: Scalar) -> Column:
    return _map_elements(vector, f"_a * {_scalar_sql(factor)}")


def divide(vector: Vector, divisor: Scalar) -> Column:
    """Divide a vector by a scalar. Division by zero produces null elements."""
    return _map_elements(vector, f"try_divide(_a, {_scalar_sql(divisor)})")


def divide_each(vector: Vector, divisors: Vector) -> Column:
    """Divide `vector` by `divisors` element-wise."""
    return _zip_elements(vector, divisors, "try_divide(_a, _b)")


def dot(left: Vector, right: Vector, dim: int) -> Column:
    return _sum_terms("{0} * {1}", left, right, dim)


def norm(vector: Vector, dim: int) -> Column:
    return sqrt(_sum_terms("pow({0}, 2)", vector, vector, dim))


def distance(left: Vector, right: Vector, dim: int) -> Column:
    return sqrt(_sum_terms("pow({0} - {1}, 2)", left, right, dim))


def per_feature(template: str, column: str, dim: int) -> Column:
    """Apply a SQL `template`, such as `avg({0})`, to each element of a vector column.

    The column must satisfy `require_complete`.
    """
    return expr(f"array({', '.join(map(template.format, _elements_sql(column, dim)))})")


def is_finite(column: str) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(f"coalesce(abs({quoted(column)}) < double('inf'), false)")


def is_valid(column: str, dim: int) -> Column:
    """Whether a vector has exactly `dim` elements, all finite."""
    return expr(is_valid_sql(column, dim))


def is_valid_sql(column: str, dim: int) -> str:
    vector = quoted(column)
    # array_contains returns null for an array with nulls and no match, which rejects null elements.
    return (
        f"coalesce(size({vector}) = {dim} AND array_max({vector}) < double('inf')"
        f" AND NOT array_contains({vector}, double('-inf')), false)"
    )


def require_valid(column: str, dim: int) -> Column:
    """Return the vector unchanged, failing the job if it is non-null and invalid."""
    vector = quoted(column)
    error_sql = (
        f"raise_error('every vector must have exactly {dim} elements, all finite')"
    )
    return expr(
        f"if({vector} IS NULL OR {is_valid_sql(column, dim)}, {vector}, {error_sql})"
    )


def require_complete(column: str, dim: int) -> Column:
    """Return the vector unchanged, failing the job unless it has `dim` elements and no nulls."""
    return expr(_require_complete_sql(quoted(column), str(dim)))


def invalid_reason(column: str, dim: int) -> Column:
    """Return the reason a vector fails validation, or null if it is valid."""
    vector = quoted(column)
    return expr(f"""CASE
        WHEN {is_valid_sql(column, dim)} THEN NULL
        WHEN {vector} IS NULL THEN 'null_vector'
        WHEN size({vector}) <> {dim} THEN 'wrong_size'
        WHEN sort_array({vector})[0] IS NULL THEN 'null_element'
        ELSE 'not_finite'
    END""")


def is_binned(column: str, dim: int, n_bins: int) -> Column:
    """Check that an `array<int>` has exactly `dim` elements, all in `0..n_bins - 1`."""
    bins = quoted(column)
    return expr(
        f"coalesce(size({bins}) = {dim} AND array_min({bins}) >= 0"
        f" AND array_max({bins}) < {n_bins} AND NOT array_contains({bins}, -1), false)"
    )


def _zip_elements(left: Vector, right: Vector, element_sql: str) -> Column:
    left_sql = _array_sql(left)
    right_sql = _array_sql(right)
    operands = ", ".join(
        _require_complete_sql(vector, f"size({right_sql})")
        for vector in (left_sql, right_sql)
    )
    return _propagate_nulls(
        f"zip_with({operands}, (_a, _b) -> {element_sql})", left, right
    )


def _map_elements(vector: Vector, element_sql: str) -> Column:
    operand = _require_complete_sql(_array_sql(vector), f"size({_array_sql(vector)})")
    return _propagate_nulls(f"transform({operand}, _a -> {element_sql})", vector)


def _sum_terms(term: str, left: Vector, right: Vector, dim: int) -> Column:
    if dim <= MAX_UNROLLED_DIM:
        pairs = zip(_elements_sql(left, dim), _elements_sql(right, dim))
        total = " + ".join(["0D", *(term.format(a, b) for a, b in pairs)])
    else:
        terms = f"zip_with({_array_sql(left)}, {_array_sql(right)}, (_a, _b) -> {term.format('_a', '_b')})"
        total = f"aggregate({terms}, 0D, (_sum, _term) -> _sum + _term)"
    # A null element makes the whole sum null, so no separate null check is needed.
    sizes_match = (
        f"size({_array_sql(left)}) = {dim} AND size({_array_sql(right)}) = {dim}"
    )
    checked_total = (
        f"coalesce(if({sizes_match}, {total}, NULL), {_raise_error_sql(str(dim))})"
    )
    return _propagate_nulls(checked_total, left, right)


def _propagate_nulls(result: str, *operands: Vector) -> Column:
    all_non_null = " AND ".join(
        f"{_array_sql(vector)} IS NOT NULL" for vector in operands
    )
    return expr(f"if({all_non_null}, {result}, NULL)")


def _require_complete_sql(vector: str, size: str) -> str:
    no_nulls = f"array_contains(array_remove({vector}, 0), 0) IS NOT NULL"
    return f"if(size({vector}) = {size} AND {no_nulls}, {vector}, {_raise_error_sql(size)})"


def _raise_error_sql(size: str) -> str:
    return f"raise_error('every vector must have exactly ' || {size} || ' elements, none null')"


def _scalar_sql(value: Scalar) -> str:
    return quoted(value) if isinstance(value, str) else f"double('{float(value)!r}')"


def _array_sql(vector: Vector) -> str:
    if isinstance(vector, str):
        return quoted(vector)
    return f"array({', '.join(map(_scalar_sql, vector))})"


def _elements_sql(vector: Vector, dim: int) -> list[str]:
    if isinstance(vector, str):
        return [f"{quoted(vector)}[{index}]" for index in range(dim)]
    return [_scalar_sql(value) for value in vector]
