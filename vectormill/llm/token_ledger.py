"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Every measure is additive. An insert adds a document's counts, a delete subtracts them, and an
update does both, so the cost scales with the batch size and the corpus is never recounted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from vectormill.frames import local_table, scratch_tables, store
from vectormill.sources.journal import Journal

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_chars", "n_tokens")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_chars bigint, n_tokens bigint"


def document_counts(docs: DataFrame, tokenizers: Mapping[str, Column]) -> DataFrame:
    """Return (doc_id, source, lang, n_chars, tokenizer, n_tokens) per document and tokenizer.

    `tokenizers` maps each version name to an expression that counts a document's tokens. Null
    text counts as zero characters. Duplicate rows are preserved, and other columns are ignored.
    """
    counts = [
        struct(lit(version).alias("tokenizer"), count.cast("bigint").alias("n_tokens"))
        for version, count in tokenizers.items()
    ]
    n_chars = expr("bigint(coalesce(length(text), 0)) AS n_chars")
    return docs.select("doc_id", "source", "lang", n_chars, inline(array(*counts)))


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted `document_counts` rows, treating null counts as 0."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted `document_counts` rows."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace `before` with `after`. Source and language may also change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenLedger:
    """Persistent token totals, with each batch of deltas applied exactly once per batch ID.

    A commit writes a new snapshot and then publishes it with an atomic journal entry. A job that
    fails at any point is safe to retry, and the later of two concurrent writers fails instead of
    overwriting the other's batch. Previous snapshots remain on disk.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._journal = Journal(spark, f"{folder}/journal")

    @property
    def batches(self) -> dict[str, str]:
        """Mapping from each committed batch ID to the digest of its net deltas."""
        return self._journal.latest["batches"] if self._journal.latest else {}

    def totals(self) -> DataFrame:
        """Return one `TOTALS_SCHEMA` row for each key with at least one nonzero measure.

        A null source or language forms its own group. Batches can be applied in any order, so a
        delete that precedes its insert appears as a negative total until the insert arrives.
        """
        if not self._journal.latest:
            return local_table(self.spark, [], TOTALS_SCHEMA)
        path = f"{self.folder}/{self._journal.latest['totals']}"
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(path)

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a possibly empty batch and return whether it was new. Works with `foreachBatch`.

        Replaying a batch is a no-op. Reusing a batch ID with different deltas raises `ValueError`.
        """
        with scratch_tables(self.spark) as materialize:
            net_deltas = materialize(_aggregate_deltas(deltas))
            name, digest = str(batch_id), _digest(net_deltas)
            if name in self.batches:
                if self.batches[name] != digest:
                    raise ValueError(
                        f"batch {name!r} was already committed with other changes"
                    )
                return False
            snapshot = f"totals/{uuid.uuid4().hex}"
            store(
                _aggregate_deltas(self.totals().unionByName(net_deltas)),
                f"{self.folder}/{snapshot}",
            )
        self._journal.append(
            {"totals": snapshot, "batches": {**self.batches, name: digest}}
        )
        return True


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *(f"string({key}) AS {key}" for key in KEYS),
        f"{sign}L AS n_docs",
        f"{sign} * bigint(coalesce(n_chars, 0)) AS n_chars",
        f"{sign} * bigint(coalesce(n_tokens, 0)) AS n_tokens",
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas by key and drop all-zero rows.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    sums = deltas.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


def _digest(net_deltas: DataFrame) -> str:
    return str(
        net_deltas.selectExpr("bit_xor(xxhash64(to_json(struct(*))))").first()[0]
    )
