"""Readers and writers for points, labeled vectors, assignments and binned datasets.

Writers never overwrite existing data. Text readers accept a directory of files or a table of lines.
`dim` is the number of features; if omitted, it is inferred from the most common field count.
Malformed lines are never dropped silently: they are written to the `quarantine` table, and fail
the job if no quarantine is given or `strict` is set. In either case the text is parsed only once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vectormill import storage
from vectormill.frames import materialize
from vectormill.functions.text import format_assignment
from vectormill.sources import parsing
from vectormill.sources.lines import read_lines

ASSIGNMENTS_SCHEMA = "id bigint, cluster_no int, features array<double>"
BINNED_SCHEMA = "id bigint, folder string, label int, bins array<int>"


def read_points(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load headerless `name,v1,...,vd` text as (id, features)."""
    lines = read_lines(spark, path)
    parsed = parsing.parse_points(lines, dim or parsing.infer_field_count(lines) - 1)
    return _get_valid_rows(parsed, quarantine, strict)


def read_labeled(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load headerless `label,v1,...,vd` text as (id, folder, label, features)."""
    lines = read_lines(spark, path, with_folder=True)
    parsed = parsing.parse_labeled(lines, dim or parsing.infer_field_count(lines) - 1)
    return _get_valid_rows(parsed, quarantine, strict)


def read_assignments(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load `(cluster,([v1,...,vd],1))` text as (id, cluster_no, features)."""
    lines = read_lines(spark, path)
    parsed = parsing.parse_assignments(
        lines, dim or parsing.infer_field_count(lines) - 2
    )
    return _get_valid_rows(parsed, quarantine, strict)


def write_assignments(assigned: DataFrame, path: str, ordered: bool = False) -> None:
    """Write one text line per point, omitting the id. If `ordered` is set, sort by id first."""
    storage.require_absent(assigned.sparkSession, path)
    rows = assigned.orderBy("id") if ordered else assigned
    rows.selectExpr(format_assignment("cluster_no", "features")).write.text(path)


def write_assignment_table(assigned: DataFrame, path: str) -> None:
    """Write (id, cluster_no, features) as Parquet."""
    storage.require_absent(assigned.sparkSession, path)
    assigned.select("id", "cluster_no", "features").write.parquet(path)


def read_assignment_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ASSIGNMENTS_SCHEMA).parquet(path)


def write_binned(binned: DataFrame, path: str) -> None:
    """Write binned datasets as Parquet in one scan, partitioned by `folder` (train or test)."""
    storage.require_absent(binned.sparkSession, path)
    binned.select("id", "folder", "label", "bins").write.partitionBy("folder").parquet(
        path
    )


def read_binned(spark: SparkSession, path: str) -> DataFrame:
    """Load (id, folder, label, bins). Filtering on `folder` enables partition pruning."""
    return (
        spark.read.schema(BINNED_SCHEMA)
        .parquet(path)
        .select("id", "folder", "label", "bins")
    )


def _get_valid_rows(
    parsed: parsing.ParsedLines, quarantine: str | None, strict: bool
) -> DataFrame:
    if not quarantine:
        return parsed.accepted(strict=True)
    materialized = replace(parsed, rows=materialize(parsed.rows))
    materialized.quarantine(quarantine)
    return materialized.accepted(strict)
