"""Helpers for building small test DataFrames."""

from vectormill.frames import local_table


def points(spark, vectors):
    return local_table(spark, enumerate(vectors), "id bigint, features array<double>")


def labeled(spark, rows):
    indexed_rows = ((index, *row) for index, row in enumerate(rows))
    return local_table(
        spark, indexed_rows, "id bigint, label int, features array<double>"
    )


def binned(spark, rows):
    indexed_rows = ((index, *row) for index, row in enumerate(rows))
    return local_table(spark, indexed_rows, "id bigint, label int, bins array<int>")


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def read_output_lines(output_dir):
    """Read the lines of Spark's part files in filename order."""
    parts = sorted(output_dir.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]
