"""Document row keys and helpers for adding columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

# The row key is the document ID (nulls last) plus a hash of the text. It is also the sort key.
ROW_KEY = ["place", "text_hash"]
NULL_ID_SENTINEL = (1 << 63) - 1


def row_key() -> list[Column]:
    return [
        expr(f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS place"),
        expr("xxhash64(text, text IS NULL) AS text_hash"),
    ]


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Add the row key, nesting all input columns in a `doc` struct to avoid name collisions."""
    return docs_df.select(*row_key(), expr("struct(*) AS doc"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, overwriting any with the same name.

    The struct is passed through `explode` so that downstream filters do not recompute it.
    """
    nested_df = df.select(
        expr("struct(*) AS row"), explode(array(struct_col)).alias("result")
    )
    row = col("row")
    for name in nested_df.schema["result"].dataType.names:
        row = row.withField(name, col("result")[name])
    return nested_df.select(row.alias("row")).select("row.*")
