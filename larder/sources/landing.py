"""Landing delimited text extracts as all-text raw tables.

Every column is read as a nullable string with an explicit schema in header
order; nothing is inferred, so a malformed value lands unchanged and is dealt
with by the clean layer. Files are split across tasks by Spark's file
scanner, so the driver only lists them. Only CSV files whose values may hold
line breaks have to be read whole, one task each.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_as_text(spark: SparkSession, paths: str | Sequence[str],
                     columns: Sequence[str], multi_line: bool = False) -> DataFrame:
    """Headered RFC-4180 CSV (UTF-8): an empty unquoted field is NULL, ``""`` is ''.

    Quoted values may hold commas and doubled quotes, and with ``multi_line``
    also newlines. Without it such a value stops the job, as does a header that
    doesn't name ``columns`` in their order.
    """
    raw = csv_text_reader(spark.read, columns, multi_line).csv(paths if isinstance(paths, str) else list(paths))
    return restore_empty_strings(raw, columns)


# Spark turns every value equal to ``nullValue`` into NULL, so a quoted empty
# field is first read as this marker, which no extract holds, and then turned
# back into ''.
EMPTY_MARKER = "\u0001quoted-empty-field\u0001"


def csv_text_reader(reader, columns: Sequence[str], multi_line: bool = False):
    """CSV reader options for all-text landing (batch or stream reader)."""
    return (reader.schema(text_schema(columns))
            .option("header", True)
            .option("enforceSchema", False)
            .option("encoding", "UTF-8")
            .option("multiLine", multi_line)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", EMPTY_MARKER)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST"))


def restore_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c))
                       .alias(c) for c in columns])


def read_tsv_as_text(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     null_token: str = "\\N") -> DataFrame:
    """Headered, unquoted tab-separated text (gzip or plain); ``null_token`` becomes NULL.

    Lines are split on tabs exactly, so quotes, padding and empty strings stay
    as written. Each file's header line (the column names joined by tabs) is
    dropped once: data lines that read the same are kept.
    """
    header = F.lit("\t".join(columns))
    text = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    # Lines are alike, so it doesn't matter which of a file's header lines goes.
    repeats = (text.where(F.col("value") == header).groupBy("_metadata.file_path")
               .agg(F.count(F.lit(1)).cast("int").alias("n"))
               .select(F.explode(F.array_repeat(header, F.col("n") - 1)).alias("value")))
    lines = text.where(F.col("value") != header).unionByName(repeats)
    fields = F.split(F.col("value"), "\t", -1)
    return lines.select(*[F.when(fields[i] == F.lit(null_token), F.lit(None).cast("string"))
                          .otherwise(fields[i]).alias(c) for i, c in enumerate(columns)])


def with_load_metadata(df: DataFrame, load_id: str, loaded_at: Column | datetime) -> DataFrame:
    """Stamp rows with a load id, a load time and the base name of their source file.

    Must be applied to a frame read straight from files, where Spark exposes
    the hidden ``_metadata`` column.
    """
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    return df.select(*df.columns,
                     F.lit(load_id).alias("load_id"),
                     stamp.alias("loaded_at"),
                     F.col("_metadata.file_name").alias("source_file"))
