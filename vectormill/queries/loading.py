"""Queries that load, validate and export data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vectormill.operators.binning import apply_bins
from vectormill.operators.nearest import assign_nearest
from vectormill.operators.sampling import assign_split
from vectormill.queries.inputs import (
    ARCHIVE_DIM,
    CODED_GRID,
    FORM_DIM,
    SENSOR_DIM,
    Tables,
)
from vectormill.sources import files, parsing
from vectormill.storage import make_unique_path


def read_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the questionnaire forms into typed points, quarantining malformed lines."""
    path = Tables(spark, sf_dir).path("point_lines")
    return files.read_points(
        spark, path, FORM_DIM, make_unique_path(spark, "quarantine")
    )


def read_labeled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the classification text into typed, labeled vectors, quarantining malformed lines."""
    path = Tables(spark, sf_dir).path("labeled_lines")
    return files.read_labeled(
        spark, path, SENSOR_DIM, make_unique_path(spark, "quarantine")
    )


def read_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse archived assignments into cluster numbers and vectors, quarantining malformed lines."""
    path = Tables(spark, sf_dir).path("assignment_lines")
    return files.read_assignments(
        spark, path, ARCHIVE_DIM, make_unique_path(spark, "quarantine")
    )


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line the clustering or classification jobs would reject, with the reason."""
    tables = Tables(spark, sf_dir)
    parsed_by_table = {
        "point_lines": parsing.parse_points(tables.lines("point_lines"), FORM_DIM),
        "labeled_lines": parsing.parse_labeled(
            tables.lines("labeled_lines"), SENSOR_DIM
        ),
    }
    rejected_points, rejected_labeled = (
        parsed.rejected().select(lit(name).alias("dataset"), "*").drop("line")
        for name, parsed in parsed_by_table.items()
    )
    return rejected_points.union(rejected_labeled)


def write_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the points with their nearest 'main' center as text, and read the files back."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "assignments")
    files.write_assignments(
        assign_nearest(tables.points(), tables.centers("main")), path
    )
    lines = spark.read.text(path).withColumn("line", col("value"))
    assignments = parsing.parse_assignments(lines, SENSOR_DIM).accepted()
    return assignments.withColumnRenamed("value", "line")


def write_binned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin labeled measurements with predefined edges, write train/test sets, and read them back."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "binned")
    binned = apply_bins(tables.labeled(), tables.read("bin_edges"), SENSOR_DIM)
    files.write_binned(binned.withColumn("folder", assign_split()), path)
    return files.read_binned(spark, path)


def read_binned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the binned rows whose `bins` array has the expected length and value range."""
    path = Tables(spark, sf_dir).path("binned_vectors")
    return files.read_binned(spark, path).filter(CODED_GRID.fits())
