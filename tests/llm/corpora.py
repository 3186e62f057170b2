"""Helpers for small synthetic corpora, and a reference connected components implementation."""

import string

import pyarrow.parquet as pq
from pyspark import TaskContext

from vectormill.frames import local_table


def make_documents(spark, rows, n_partitions=2):
    return local_table(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def read_parquet_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def random_words(rng, count, alphabet=string.ascii_lowercase):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def replace_random_words(rng, words, count):
    result = list(words)
    for i, word in zip(rng.sample(range(len(words)), count), random_words(rng, count)):
        result[i] = word
    return result


def reference_components(n_nodes, edges):
    """Label each node in `0..n_nodes - 1` with the lowest node id in its connected component."""
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
