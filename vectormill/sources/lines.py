"""Read raw text files into a DataFrame of (id, file_path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, xxhash64

from vectormill import storage
from vectormill.frames import lookup_join, materialize, pin_partitions
from vectormill.operators.ordering import (
    preceding_sum_sql,
    with_row_index,
    with_running_total,
)
from vectormill.sources.tables import read_table, create_stream_reader

LINES_SCHEMA = "id bigint, file_path string, line_no bigint, line string"
FOLDER_LINES_SCHEMA = (
    "id bigint, folder string, file_path string, line_no bigint, line string"
)

FILE_ORDER = ("file_path", "line_no", "id")

# Minimum amount of compressed text that justifies the overhead of a separate task.
TEXT_BYTES_PER_TASK = 200 << 10

SPLIT_NAMES = ("train", "test")


def read_lines(spark: SparkSession, path: str, with_folder: bool = False) -> DataFrame:
    """Read lines from all text files under `path`, or from a table if `path` ends in `.parquet`.

    Text lines get sequential ids starting at 0, with files ordered by path. `with_folder` adds a
    `folder` column: the top-level subfolder of `path` containing the file, such as 'train' or
    'test', or the file's parent folder if there is no such subfolder.
    """
    if path.rstrip("/").endswith(".parquet"):
        schema = FOLDER_LINES_SCHEMA if with_folder else LINES_SCHEMA
        return read_table(spark, path, schema, TEXT_BYTES_PER_TASK)
    lines_df = _read_numbered_lines(spark, path)
    if not with_folder:
        return lines_df
    parts_sql = "split(regexp_replace(file_path, '^[^/]*(//[^/]*)?/', ''), '/')"
    folder_sql = f"get({parts_sql}, least({storage.depth(spark, path)}, size({parts_sql}) - 2)) AS folder"
    return lines_df.selectExpr("id", folder_sql, "file_path", "line_no", "line")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files from `folder` as (file_path, line) rows."""
    text_df = create_stream_reader(spark).text(folder, recursiveFileLookup=True)
    return text_df.selectExpr("_metadata.file_path", "value AS line")


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add `line_pos`, a contiguous zero-based index across all files."""
    return with_row_index(lines_df, FILE_ORDER, "line_pos")


def write_splits(lines_df: DataFrame, path: str, order_by: str = "id") -> None:
    """Write raw lines to a new folder at `path`, partitioned by `folder` (train or test)."""
    spark = lines_df.sparkSession
    storage.require_absent(spark, path)
    sorted_df = lines_df.sortWithinPartitions("folder", order_by).select(
        "folder", "line"
    )
    sorted_df.write.partitionBy("folder").text(path)
    rename_split_folders(spark, path)


def rename_split_folders(spark: SparkSession, path: str) -> None:
    """Rename the `folder=train` and `folder=test` partition folders to `train` and `test`."""
    for split_name in SPLIT_NAMES:
        storage.make_folder(spark, f"{path}/folder={split_name}")
        storage.rename(spark, f"{path}/folder={split_name}", f"{path}/{split_name}")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number text lines without materializing or shuffling them.

    Relies on tasks reading each file block in order. A lightweight first pass counts the lines per
    block, and later scans apply the resulting offsets.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS start", "value AS line"
    )
    indexed_df = pin_partitions(text_df).withColumn(
        "serial", monotonically_increasing_id()
    )
    by_block = indexed_df.groupBy("file_path", "start")
    block_sizes_df = materialize(
        by_block.agg(count("*").alias("size"), F.min("serial").alias("first"))
    )
    offsets_df = with_running_total(
        block_sizes_df, ["file_path", "start"], "size", "earlier"
    ).selectExpr(
        "xxhash64(file_path, start) AS block",
        "earlier - first AS to_id",
        f"{preceding_sum_sql('size', ['file_path'], ['start'])} - first AS to_line_no",
    )
    keyed_df = indexed_df.withColumn("block", xxhash64("file_path", "start"))
    return lookup_join(
        keyed_df, offsets_df, ["block"], len(offsets_df.columns), "serial"
    ).selectExpr(
        "serial + to_id AS id", "file_path", "serial + to_line_no AS line_no", "line"
    )
