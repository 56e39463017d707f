"""Storing layers as Parquet folders under a warehouse root.

A warehouse is a folder tree ``<root>/<layer>/<table>``. Tables are written by
executors straight to the shared file system; nothing passes through the
driver. Three write modes cover the jobs:

- full refresh (``write_table``), optionally range-partitioned and sorted on
  a key so readers can skip row groups;
- append (``append_table``), for landing raw batches;
- versioned replace (``replace_versioned``), which writes a new folder and only
  then replaces a small pointer file in one step, so readers never see a
  half-written table and a failed run leaves the previous version in place.
  Old versions stay until the folder's owner removes them, as readers may
  still be on them.

``larder.sources.layers`` versions all tables of a layer together.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = (),
                partitions: int | None = None) -> None:
    """Replace the table at ``path``; with ``sort_by``, store it range-partitioned and sorted.

    The old files go before the new ones are complete. Where readers must keep
    the old table if a write fails, write a new version instead.
    """
    out = df
    if sort_by:
        out = (out.repartitionByRange(partitions, *sort_by) if partitions
               else out.repartitionByRange(*sort_by)).sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the current version of a versioned table, or None before the first write."""
    pointer = f"{table_root}/_CURRENT"
    if not path_exists(spark, pointer):
        return None
    name = read_text_file(spark, pointer)
    if not name:
        raise ValueError(f"{pointer} names no version")
    return f"{table_root}/{name}"


def new_version() -> str:
    return f"v-{uuid.uuid4().hex[:16]}"


def make_current(spark: SparkSession, table_root: str, version: str, pointer: str = "_CURRENT") -> None:
    """Point the file ``pointer`` at a written version.

    The new pointer is written beside the old one and renamed over it, so an
    interruption leaves one of the two, never an empty file.
    """
    written = f"{table_root}/.current-{version}"
    write_text_file(spark, written, version)
    fs, source = _fs(spark, written)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(source), fs.makeQualified(hadoop.Path(f"{table_root}/{pointer}")), options)


def replace_versioned(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version, then point ``_CURRENT`` at it.

    The data is fully written before the pointer moves, so a reader sees the
    old version or the new one, never a mix.
    """
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{table_root}/{version}")
    make_current(spark, table_root, version)
    return f"{table_root}/{version}"


def read_versioned(spark: SparkSession, table_root: str, schema: str | None = None) -> DataFrame:
    """The current version, or an empty frame of ``schema`` before the first write."""
    folder = current_version(spark, table_root)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(table_root)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Dynamic partition overwrite: folders for values absent from ``df`` stay
    as they are, so a batch rewrites just the dates it touches.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def recreate_and_append(spark: SparkSession, path: str, schema: str,
                        batches: list[DataFrame]) -> DataFrame:
    """Replace the table at ``path`` with an empty typed table, then append batches.

    Each batch is matched to the table's columns by position and cast to
    their types, as an ``INSERT ... SELECT`` into a freshly created table
    would do. Returns the table as stored.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(path)
    fields = empty.schema.fields
    for batch in batches:
        if len(batch.columns) != len(fields):
            raise ValueError(f"batch has {len(batch.columns)} columns, table has {len(fields)}")
        typed = batch.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                               for src, f in zip(batch.columns, fields)])
        typed.write.mode("append").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)
