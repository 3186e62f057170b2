"""DataFrame helpers for caching, truncating lineage, and bounded collects and broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vectormill import storage
from vectormill.functions.literals import quoted

Materializer = Callable[[DataFrame], DataFrame]

# Maximum number of values to collect or broadcast at once (32 MB of doubles).
MAX_MODEL_VALUES = 4_000_000

# Number of salt buckets per join key when a lookup table is too large to broadcast.
JOIN_SALTS = 64

# Without this, shuffle files stay on disk until the driver next runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def task_slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in the physical plan of `df`."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    # Executing an adaptive plan would trigger its shuffles, so use its initial plan instead.
    initial_plan = (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )
    return initial_plan.execute().getNumPartitions()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context. Lineage is preserved, so lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def with_pushdown_barrier(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add an expensive SQL expression as a column that downstream filters do not recompute.

    Catalyst pushes a filter through a projection by inlining the expression once per reference.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the current partitioning of `df` so later scans and retries see identical partitions.

    Otherwise Spark reshuffles for each action and recomputes file splits from the config and core
    count at that time. Nothing is persisted, and the rows stay inside the JVM.
    """
    spark = df.sparkSession
    str_cols = [name for name, dtype in df.dtypes if dtype == "string"]

    def cast_string_columns(dtype: str, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: col(quoted(name)).cast(dtype) for name in str_cols}
        )

    # Cast strings to binary to skip decoding and preserve values that are not valid UTF-8.
    binary_jdf = cast_string_columns("binary", df)._jdf
    pinned_jdf = spark._jsparkSession.createDataFrame(
        binary_jdf.rdd(), binary_jdf.schema()
    )
    return cast_string_columns("string", DataFrame(pinned_jdf, spark))


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to shared storage for the duration of the run."""
    return store(df, f"{storage.create_temp_folder(df.sparkSession)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Shuffle files are cleaned up after each write so they do not accumulate on disk across steps.
    """
    with storage.temporary_folder(spark) as folder:
        table_ids = count()

        def materialize_scratch(df: DataFrame) -> DataFrame:
            with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
                return store(df, f"{folder}/{next(table_ids)}")

        yield materialize_scratch


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def max_model_rows(values_per_row: int) -> int:
    """Return the maximum number of rows of the given width that can be collected safely."""
    return max(1, MAX_MODEL_VALUES // values_per_row)


def collect_bounded(df: DataFrame, values_per_row: int, description: str) -> list[Row]:
    """Collect a table of user-controlled size, raising if it exceeds the model size limit."""
    limit = max_model_rows(values_per_row)
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"too many {description}: at most {limit} are supported")
    return rows


class ModelSlices:
    """A model table, computed once and then collected in slices of bounded size.

    Most models fit in one slice. A model whose size depends on the data, such as one with rows for
    every class, is sliced as needed in ascending `key` order. A key never spans multiple slices.
    """

    def __init__(
        self, model: DataFrame, key: str, values_per_key: int, rows_per_key: int = 1
    ):
        self._key = key
        self._max_keys = max_model_rows(values_per_key)
        max_rows = self._max_keys * rows_per_key
        head = model.limit(max_rows + 1).toArrow()
        within_limit = (
            head.num_rows <= max_rows and len(head[key].unique()) <= self._max_keys
        )
        self._whole, self._model = (
            (head, model) if within_limit else (None, materialize(model))
        )

    @property
    def is_small(self) -> bool:
        return self._whole is not None

    def table(self) -> DataFrame:
        """Return the model as a DataFrame with no lineage to its source data."""
        if self.is_small:
            return self._model.sparkSession.createDataFrame(
                self._whole, self._model.schema
            )
        return self._model

    def __iter__(self) -> Iterator[pa.Table]:
        if self.is_small:
            yield self._whole
            return
        key, remaining = col(self._key), self._model
        while (
            keys := remaining.select(key)
            .distinct()
            .orderBy(key)
            .limit(self._max_keys)
            .collect()
        ):
            [last_key] = keys[-1]
            yield remaining.where(key <= last_key).toArrow()
            remaining = self._model.where(key > last_key)


def with_best_candidate(
    df: DataFrame,
    name: str,
    candidates: Iterable[Column],
    reducer: Callable[[Column, Column], Column] = least,
) -> DataFrame:
    """Add the best of one or more candidate columns, each computed from one model slice.

    Rows are materialized between candidates so no task holds two slices in memory.
    """
    candidates = iter(candidates)
    df = df.withColumn(name, next(candidates))
    for candidate in candidates:
        df = materialize(df).withColumn("_candidate", candidate)
        df = df.withColumn(name, reducer(col(name), col("_candidate"))).drop(
            "_candidate"
        )
    return df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    values_per_row: int,
    salt_by: str = "id",
) -> DataFrame:
    """Inner-join `df`, whose join keys may be skewed, to a `lookup` table with one row per key.

    A small lookup table is broadcast. Otherwise keys are salted to spread their rows across tasks.
    """
    slices = ModelSlices(lookup, on[0], values_per_row)
    if slices.is_small:
        return df.join(broadcast(slices.table()), list(on))
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(JOIN_SALTS)))
    replicated = slices.table().selectExpr(
        "*", f"explode(sequence(0, {JOIN_SALTS - 1})) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")
