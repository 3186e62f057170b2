"""Parse text lines into typed vectors and quarantine malformed lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, desc, expr

from vectormill.frames import with_pushdown_barrier
from vectormill.functions import text
from vectormill.functions.vectors import is_valid_sql

log = logging.getLogger(__name__)

SOURCE_COLUMNS = ("id", "file_path", "line_no", "line")

# Number of lines to sample for a cheap check before processing the full input.
SAMPLE_LINE_COUNT = 10_000


class MalformedInputError(ValueError):
    """Raised when strict mode finds `count` malformed lines. The message identifies the first."""

    def __init__(self, count: int, first_error: str) -> None:
        super().__init__(f"{first_error} ({count} in all)")
        self.count = count


class LineCounts(NamedTuple):
    read: int
    rejected: int
    train: int


@dataclass(frozen=True)
class ParsedLines:
    """Parse results for all input lines, both valid and malformed.

    In `rows`, typed columns are populated only for `well_formed` rows, and the raw `line` only for
    malformed rows. `fault` maps error column names to SQL expressions describing the parse failure.
    """

    rows: DataFrame
    fault: dict[str, str]

    def accepted(self, strict: bool = False, with_source: bool = False) -> DataFrame:
        """Return the valid typed rows, including `file_path` and `line_no` if `with_source` is set.

        In strict mode, a malformed line fails the job with an error that reports its location.
        """
        assertion_sql = f"if(well_formed, true, raise_error({self._complaint()}))"
        valid_df = self.rows.filter(assertion_sql if strict else "well_formed").drop(
            "line", "well_formed"
        )
        return valid_df if with_source else valid_df.drop("file_path", "line_no")

    def without(self, *columns: str) -> ParsedLines:
        return replace(self, rows=self.rows.drop(*columns))

    def opens_well(self) -> bool:
        """Return whether the first `SAMPLE_LINE_COUNT` lines are valid. The rest are not checked."""
        return all(
            row.well_formed
            for row in self.rows.select("well_formed").take(SAMPLE_LINE_COUNT)
        )

    def require_well_formed(self) -> None:
        """Eagerly scan all lines and raise `MalformedInputError` if any are malformed."""
        malformed_df = self.rows.filter("NOT well_formed")
        count, first_error = malformed_df.selectExpr(
            "count(*)", f"min_by({self._complaint()}, id)"
        ).first()
        if count:
            raise MalformedInputError(count, first_error)

    def rejected(self) -> DataFrame:
        """Return the malformed lines with their source location and error details."""
        error_exprs = (
            f"{expression} AS {name}" for name, expression in self.fault.items()
        )
        return self.rows.filter("NOT well_formed").selectExpr(
            *SOURCE_COLUMNS, *error_exprs
        )

    def quarantine(self, path: str, train_condition: str = "true") -> LineCounts:
        """Write the malformed lines to a new table, counting all lines in the same scan.

        `train_condition` is a SQL predicate selecting which valid rows count as training rows.
        """
        observation = Observation()
        observed_df = self.rows.observe(
            observation,
            expr("count(*) AS read"),
            expr("count_if(NOT well_formed) AS rejected"),
            expr(f"count_if(well_formed AND {train_condition}) AS train"),
        )
        replace(self, rows=observed_df).rejected().write.parquet(path)
        log.info("read %(read)d lines and quarantined %(rejected)d", observation.get)
        return LineCounts(**observation.get)

    def _complaint(self) -> str:
        format_args = (
            f"'malformed line %d of %s: %s', line_no, file_path, {self.fault['reason']}"
        )
        return f"format_string({format_args})"


def parse_points(lines_df: DataFrame, dim: int) -> ParsedLines:
    """Parse `name,v1,...,vd`. The record name may be any text and is ignored."""
    numeric_df = _parse_numeric_fields(lines_df, text.after_first_field("line"), dim)
    parsed_df = _with_typed_columns(numeric_df, dim, features="_numbers")
    return ParsedLines(parsed_df, text.field_errors("line", dim + 1, skip=1))


def parse_labeled(lines_df: DataFrame, dim: int) -> ParsedLines:
    """Parse `label,v1,...,vd`. The label must be numeric and is truncated to an int."""
    numeric_df = _parse_numeric_fields(lines_df, "line", dim + 1)
    label_sql = text.class_label("_numbers[0]")
    features_sql = f"slice(_numbers, 2, {dim})"
    parsed_df = _with_typed_columns(
        numeric_df, dim + 1, label=label_sql, features=features_sql
    )
    return ParsedLines(parsed_df, text.field_errors("line", dim + 1, skip=0))


def parse_assignments(lines_df: DataFrame, dim: int) -> ParsedLines:
    """Parse `(cluster,([v1,...,vd],1))`. Whitespace is not allowed."""
    numeric_df = with_pushdown_barrier(
        lines_df, text.parse_assignment_vector("line"), "_numbers"
    )
    parsed_df = _with_typed_columns(
        numeric_df,
        dim,
        cluster_no=text.parse_assignment_cluster("line"),
        features="_numbers",
    )
    return ParsedLines(parsed_df, text.assignment_errors("line", dim))


def infer_field_count(lines_df: DataFrame) -> int:
    """Return the most common number of comma-separated fields, ignoring trailing empty fields."""
    field_counts_df = lines_df.groupBy(
        expr(f"{text.field_count('line')} AS width")
    ).count()
    most_common = field_counts_df.orderBy(
        col("width") <= 1, desc("count"), "width"
    ).first()
    if most_common is None or most_common.width <= 1:
        raise ValueError("no line has any features, so their number must be given")
    log.info("taking %d fields as the right width, which %d lines have", *most_common)
    return most_common.width


def _parse_numeric_fields(
    lines_df: DataFrame, values_sql: str, n_fields: int
) -> DataFrame:
    fields_df = lines_df.selectExpr("*", f"{values_sql} AS _values").selectExpr(
        "*", f"{text.leading_fields('_values', n_fields)} AS _fields"
    )
    numbers_sql = text.field_numbers("_values", "_fields", n_fields)
    return with_pushdown_barrier(fields_df, numbers_sql, "_numbers").drop(
        "_values", "_fields"
    )


def _with_typed_columns(
    numeric_df: DataFrame, n_fields: int, **columns: str
) -> DataFrame:
    flagged_df = with_pushdown_barrier(
        numeric_df, is_valid_sql("_numbers", n_fields), "well_formed"
    )
    return flagged_df.selectExpr(
        "* EXCEPT (line, _numbers)",
        *(
            f"if(well_formed, {expression}, NULL) AS {name}"
            for name, expression in columns.items()
        ),
        "if(well_formed, NULL, line) AS line",
    )
