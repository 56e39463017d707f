"""Landing extracts into the raw layer as all-text tables.

A raw table is named ``<dataset>___<resource>`` and only ever appended to, so
rerunning a load lands its rows again (the raw audit reports such repeats).
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import union_all
from larder.sources.landing import read_csv_as_text, read_tsv_as_text
from larder.sources.storage import append_table, table_path


def raw_table_name(dataset: str, resource: str) -> str:
    return f"{dataset}___{resource}"


def land_csv_extracts(spark: SparkSession, extracts: Mapping[str, str | Sequence[str]],
                      columns: Mapping[str, Sequence[str]], root: str,
                      dataset: str, multi_line: Collection[str] = ()) -> DataFrame:
    """Append each resource's CSV files to ``raw/<dataset>___<resource>``.

    ``multi_line`` names the resources whose values may hold line breaks.
    Returns (table_name, row_count) with the rows each raw table holds after
    this run.
    """
    names = []
    for resource, paths in extracts.items():
        name = raw_table_name(dataset, resource)
        append_table(read_csv_as_text(spark, paths, columns[resource], resource in multi_line), table_path(root, "raw", name))
        names.append(name)
    return raw_row_counts(spark, root, names)


def land_tsv_extract(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     root: str, dataset: str, resource: str, null_token: str = "\\N") -> str:
    """Append tab-separated files to ``raw/<dataset>___<resource>``; returns the table path."""
    path = table_path(root, "raw", raw_table_name(dataset, resource))
    append_table(read_tsv_as_text(spark, paths, columns, null_token), path)
    return path


def raw_row_counts(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    return union_all(
        spark.read.parquet(table_path(root, "raw", n)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count") for n in names)
