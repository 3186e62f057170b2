"""Utilities for folders and small JSON files on the cluster's shared file system."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Set
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vectormill-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder that ends in `name`."""
    return f"{get_shared_folder(spark)}/vectormill-{uuid.uuid4().hex}/{name}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder for intermediate tables that is deleted on exit."""
    folder = f"{get_shared_folder(spark)}/vectormill-scratch-{uuid.uuid4().hex}"
    require_absent(spark, folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from `create_temp_folder` and delete it when the context exits."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        _remove_temp_folder(spark, folder)


class TempFolderManager:
    """Allocates unique folder names under `parent` and only deletes folders it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._names = set()

    def new_name(self) -> str:
        name = uuid.uuid4().hex
        require_absent(self._spark, f"{self._parent}/{name}")
        self._names.add(name)
        return name

    def remove_all_but(self, names: Set[str]) -> None:
        for name in self._names - names:
            _remove_temp_folder(self._spark, f"{self._parent}/{name}")
        self._names &= names


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if `path` exists, to avoid computing output that cannot be written."""
    if exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    require_absent(spark, target)
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """If `path` is absent, create it atomically: call `write_fn` on a staging path, then rename."""
    if not exists(spark, path):
        staging_path = _make_staging_path(path)
        write_fn(staging_path)
        rename(spark, staging_path, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write `content` to a new JSON file."""
    staging_path = _make_staging_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def save_or_validate_settings(
    spark: SparkSession, folder: str, **settings: str | float
) -> None:
    """Save the settings for the state in `folder`, or raise if they differ from the saved ones."""
    path = f"{folder}/settings.json"
    if not exists(spark, path):
        write_json(spark, path, settings)
    saved_settings = read_json(spark, path)
    if changed_keys := [
        name for name in settings if saved_settings.get(name) != settings[name]
    ]:
        raise ValueError(
            f"{folder} was made with other settings: {', '.join(changed_keys)}"
        )


def _remove_temp_folder(spark: SparkSession, temp_folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, temp_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _make_staging_path(path: str) -> str:
    """Return a unique sibling of `path`, prefixed with an underscore so Spark readers ignore it."""
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(sc: SparkContext):
    return sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration()
