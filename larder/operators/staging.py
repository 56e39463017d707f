"""Staging an intermediate result once in the shared scratch folder.

A result that several branches of one plan read (a parsed table, a fact
feeding four rollup levels, a dimension that several marts join) is written
once as Parquet and read back, instead of being recomputed by every branch.
The copy lives under the folder the cluster names in ``spark.checkpoint.dir``,
so it survives the loss of any executor, it cuts the lineage behind it, and
readers of the copy still get column pruning and filter pushdown.

Copies are removed when the process ends, or earlier by a job that knows that
nothing reads them any more.
"""

from __future__ import annotations

import atexit
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame

from larder.session import new_run_folder

# Folders that stage() made in this process and that still exist.
_made: list[str] = []


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a new folder under the scratch root and read it back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    _made.append(folder)
    df.write.parquet(f"{folder}/data")
    return spark.read.parquet(f"{folder}/data")


def staged_folders() -> list[str]:
    """The folders that stage() made in this process and that still exist."""
    return list(_made)


def release(folders: Iterable[str]) -> None:
    """Remove those of ``folders`` that stage() made in this process."""
    jvm = SparkContext._jvm
    for folder in [f for f in folders if f in _made]:
        _made.remove(folder)
        if jvm is not None:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Remove on exit what was staged inside: for jobs that have written their result by then."""
    before = set(_made)
    try:
        yield
    finally:
        release([f for f in _made if f not in before])


@atexit.register
def _release_all() -> None:
    try:
        release(staged_folders())
    except Exception:  # the JVM may be gone already, and with it the way to the folders
        _made.clear()
