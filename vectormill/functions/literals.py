"""Helpers for literals that are too large to build from individual `lit` calls."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, map_from_entries
from pyspark.sql.types import DataType


def nested_literal(value: Any, data_type: str | DataType) -> Column:
    """Encode nested lists and dicts as one literal that Catalyst constant-folds during planning."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def lookup_value(column: str, keys: Iterable[int], values: Iterable[int]) -> Column:
    """Look up `column` in a map of `keys` to `values`, returning null for a missing key."""
    entries = [
        {"key": int(key), "value": int(value)} for key, value in zip(keys, values)
    ]
    lookup = map_from_entries(
        nested_literal(entries, "array<struct<key: bigint, value: bigint>>")
    )
    return lookup[col(column).cast("bigint")]


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
