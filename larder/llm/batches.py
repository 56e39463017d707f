"""Running a function over whole texts in Arrow batches, and telling texts apart by content."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.operators.staging import stage

# Working column that tells rows apart, whatever their ids are. Names that begin with _corpus_ are reserved for such columns.
ROW = "_corpus_row"
# Texts that are Python objects at the same time, and rows of a batch between the JVM and Python.
SLICE_ROWS = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def content_key(text: str | Column = "text") -> Column:
    """32 bytes that two texts share exactly when they are equal; a null text counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(column, F.lit("")).cast("binary"), 256))


def map_texts(docs: DataFrame, keep: Sequence[str | Column], compute: Callable[..., Sequence], added: str,
              explode: bool = False, text: str | Column = "text", also: Sequence[Column] = ()) -> DataFrame:
    """``keep`` columns of ``docs`` beside what ``compute`` makes of the UTF-8 texts.

    ``compute`` gets the texts of a slice of rows as a list of bytes (None for
    null), then a list for each column in ``also``. It returns one list for
    each column that ``added`` declares. With ``explode`` it first returns, for
    each new row, the position of the row it comes from.

    Whole texts are long, so the session's Arrow batches are kept to
    SLICE_ROWS rows from here on.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= SLICE_ROWS:
        conf.set(BATCH_ROWS, SLICE_ROWS)
    column = F.col(text) if isinstance(text, str) else text
    kept = docs.select(*keep).schema
    new = StructType.fromDDL(added)
    schema = StructType([*kept.fields, *new.fields])
    arrow = to_arrow_schema(schema)
    n = len(kept.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = compute(*(c.to_pylist() for c in part.columns[n:]))
                old = part.columns[:n]
                if explode:
                    rows = pa.array(made[0], pa.int64())
                    old, made = [c.take(rows) for c in old], made[1:]
                columns = [c.cast(f.type) for c, f in zip(old, arrow)]
                columns += [pa.array(v, f.type) for v, f in zip(made, list(arrow)[n:])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    inputs = docs.select(*keep, column.cast("binary"), *also)
    return inputs.toDF(*(f"c{i}" for i in range(n + 1 + len(also)))).mapInArrow(run, schema)


def with_row_number(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row in column ROW, so that later joins find the row again."""
    return stage(docs.withColumn(ROW, F.monotonically_increasing_id()), "documents")
