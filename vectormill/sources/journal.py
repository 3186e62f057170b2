"""Persistent job state: an append-only journal and incrementally updated tables.

Data is never modified in place. Each write goes to a new directory and becomes visible only once
committed to the journal, so an interrupted job leaves the last committed state intact. Concurrent
writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from vectormill import storage
from vectormill.frames import local_table, max_model_rows

# Compact a table once it has more than this many parts.
MAX_PARTS = 8

# Retain superseded parts for this many table versions so in-flight reads can finish.
KEPT_VERSIONS = 8


class Journal:
    """A log of numbered JSON entries in one directory. `latest` is the last entry, or None."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._length = self._count_entries()
        self.latest = (
            storage.read_json(spark, self._path(self._length)) if self._length else None
        )

    def append(self, entry: dict[str, Any]) -> None:
        """Add an entry, failing if another writer has added one since this journal was opened."""
        storage.write_json(self.spark, self._path(self._length + 1), entry)
        self._length, self.latest = self._length + 1, entry

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"

    def _count_entries(self) -> int:
        """Count entries by exponential search to avoid listing a large directory.

        This relies on entries being numbered consecutively from 1.
        """

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


class JournaledTable:
    """A merge-on-read Parquet table whose journal tracks its current parts and committed batches.

    `merge` reduces the parts' rows to one per key and must be order-independent. This makes the
    cost of a write proportional to the batch size and avoids a full table rewrite. If `key` is
    set, rows in the base (first) part with no matching key in a later part bypass the merge.

    A writer deletes only its own superseded parts, not those written by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        key: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge, self.key = merge, key
        self._journal = Journal(spark, f"{folder}/journal")
        self._written = storage.TempFolderManager(spark, f"{folder}/data")
        self._recent_versions = deque(maxlen=KEPT_VERSIONS)

    @property
    def parts(self) -> list[str]:
        return self._journal.latest["parts"] if self._journal.latest else []

    @property
    def batches(self) -> list[str]:
        return self._journal.latest["batches"] if self._journal.latest else []

    def read(self) -> DataFrame:
        return (
            self._merged(self.parts)
            if self.parts
            else local_table(self.spark, [], self.schema)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self._commit([self._write(rows)], self.batches)
        self._tidy()

    def add(self, batch: str, rows: DataFrame) -> None:
        """Append a batch with one row per key, skipping it if its name is already committed."""
        if batch not in self.batches:
            self._commit([*self.parts, self._write(rows)], [*self.batches, batch])
            self._tidy()

    def add_each(
        self, rows: DataFrame, date_col: str, version: str | None = None
    ) -> None:
        """Append one batch per value of `date_col`, in date order, scanning `rows` once.

        Batches are named `<date>@<version>`, where the version defaults to a hash of the batch's
        rows. Replaying the same rows is then idempotent, while different rows for the same date
        form a new batch.
        """
        staged = self._write(rows, date_col)
        digest = expr(f"hex(bit_xor(xxhash64(to_json(struct(* EXCEPT ({date_col}))))))")
        staged_rows = self.spark.read.schema(rows.schema).parquet(
            f"{self.folder}/{staged}"
        )
        versions = staged_rows.groupBy(date_col).agg(
            lit(version) if version else digest
        )
        for date, batch_version in sorted(versions.collect()):
            if (batch := f"{date}@{batch_version}") not in self.batches:
                self._commit(
                    [*self.parts, f"{staged}/{date_col}={date}"], [*self.batches, batch]
                )
        self._tidy()

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{part}" for part in parts]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merged(self, parts: Sequence[str]) -> DataFrame:
        base = self._scan(parts[:1])
        if len(parts) == 1:
            return base
        changes = self._scan(parts[1:])
        if self.key is None or changes.count() > max_model_rows(1):
            return self.merge(base.union(changes))
        changed_keys = broadcast(changes.select(self.key))
        rows_to_merge = base.join(changed_keys, self.key, "left_semi").unionByName(
            changes
        )
        return self.merge(rows_to_merge).unionByName(
            base.join(changed_keys, self.key, "left_anti")
        )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        part = f"data/{self._written.new_name()}"
        rows.write.parquet(f"{self.folder}/{part}", partitionBy=partition_by)
        return part

    def _commit(self, parts: list[str], batches: list[str]) -> None:
        self._journal.append({"parts": parts, "batches": batches})

    def _tidy(self) -> None:
        """Compact the delta parts if the table exceeds `MAX_PARTS`, then delete expired parts.

        The base part is rewritten only when the deltas' total size is at least its own.
        """
        if len(parts := self.parts) > MAX_PARTS:
            base_size, *delta_sizes = (
                storage.size_in_bytes(self.spark, f"{self.folder}/{p}") for p in parts
            )
            start = 1 if sum(delta_sizes) < base_size else 0
            self._commit(
                [*parts[:start], self._write(self._merged(parts[start:]))], self.batches
            )
        self._recent_versions.append({part.split("/")[1] for part in self.parts})
        self._written.remove_all_but(set().union(*self._recent_versions))
