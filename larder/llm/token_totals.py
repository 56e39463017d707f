"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A batch inserts, revises and deletes documents. It adds signed entries to a
ledger: what a changed document counted so far with a minus, what it counts
now with a plus. Their sums are the batch's delta, and the totals are the sum
of all deltas, so unchanged documents are never read again.

A batch counts from the moment its commit file exists. That file can be
created only once and names the attempt whose entries are valid. A batch that
is sent again changes nothing, and what a broken attempt left is ignored.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import map_texts
from larder.llm.tokens import ChunkEncoder
from larder.operators.staging import stage

GROUP = ["source", "lang", "version"]
ENTRY = "doc_id long, source string, lang string, version string, tokens long, sign int"
DELTA = "source string, lang string, version string, documents long, tokens long"
# The version that counts UTF-8 bytes, as byte-level models see them.
BYTES = "utf8_bytes"


class TokenLedger:
    """A ledger in one folder; ``tokenizers`` gives the file of each tokenizer version, None for BYTES."""

    def __init__(self, spark: SparkSession, folder: str, tokenizers: dict[str, str | None]):
        self.spark, self.folder, self.tokenizers = spark, folder.rstrip("/"), tokenizers

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.folder, *parts)))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> dict[str, str]:
        """The valid attempt of each committed batch."""
        path, files = self._path("commits")
        if not files.exists(path) or not files.listStatus(path):
            return {}
        return dict(r.value.split("\t") for r in self.spark.read.text(path.toString()).collect())

    def _read(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/{kind}/{attempt}" for attempt in self.committed().values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer version that has any."""
        sums = self._read("deltas", DELTA).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0")

    def counts(self) -> DataFrame:
        """What each present document counts: doc_id, source, lang, version, tokens."""
        keys = ["doc_id", *GROUP]
        return self._read("entries", ENTRY).groupBy(*keys).agg(
            F.sum(F.col("tokens") * F.col("sign")).alias("tokens"), F.sum("sign").alias("present")).where("present > 0").drop("present")

    def _count(self, changes: DataFrame) -> DataFrame:
        versions = self.tokenizers

        def compute(texts):
            counted = {v: [len(t or b"") for t in texts] if path is None else
                       [len(ChunkEncoder.of(path).encode(t)) // 4 for t in texts] for v, path in versions.items()}
            return [list(zip(*counted.values()))]

        live = F.when(F.col("op") != "delete", F.col("text"))
        return map_texts(changes, ["doc_id", "seq", "op", "source", "lang"], compute, "counted array<long>", text=live)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply ``changes`` (doc_id, seq, op, source, lang, text) once; False if the batch is known.

        op is insert, revise or delete. Of several changes to a document the
        one with the highest seq holds. An insert of a known document revises
        it, and a delete of an unknown one does nothing. Rows without a doc_id
        are ignored, a null text has no tokens, and a null source or language
        is a group of its own.
        """
        if batch in self.committed():
            return False
        latest = stage(self._count(changes.where("doc_id is not null")).groupBy("doc_id").agg(
            F.max(F.struct("seq", "op", "source", "lang", "counted")).alias("now")), "counted")
        names = F.array(*map(F.lit, self.tokenizers))
        fresh = latest.where("now.op <> 'delete'").select(
            "doc_id", "now.source", "now.lang", F.explode(F.arrays_zip(names.alias("version"), F.col("now.counted").alias("tokens"))).alias("c")).select(
            "doc_id", "source", "lang", F.col("c")["version"].alias("version"), F.col("c")["tokens"].alias("tokens"), F.lit(1).alias("sign"))
        # A semi join moves below the sums, so only entries of changed documents are summed.
        old = self.counts().join(latest, "doc_id", "left_semi").withColumn("sign", F.lit(-1))
        attempt = f"{batch}-{uuid.uuid4().hex}"
        fresh.unionByName(old).write.parquet(f"{self.folder}/entries/{attempt}")
        signed = self.spark.read.schema(ENTRY).parquet(f"{self.folder}/entries/{attempt}")
        signed.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("tokens") * F.col("sign")).alias("tokens")).write.parquet(
            f"{self.folder}/deltas/{attempt}")
        return self._mark(batch, attempt)

    def _mark(self, batch: str, attempt: str) -> bool:
        """Name the valid attempt in a finished file that takes the batch's name, unless one has it."""
        written, files = self._path("commits", f".{attempt}")
        out = files.create(written, False)
        out.write(bytearray(f"{batch}\t{attempt}".encode()))
        out.close()
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        plain = context._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            hadoop.FileContext.getFileContext(files.getUri(), context._jsc.hadoopConfiguration()).rename(
                files.makeQualified(written), files.makeQualified(self._path("commits", batch)[0]), plain)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in str(error.java_exception):
                raise
            return False
        return True
