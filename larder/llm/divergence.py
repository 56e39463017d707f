"""How the wording of each source differs from other sources and from its language.

Terms are counted under a digest of fixed width, and the counts are shuffled
without any text. The least and the greatest text under a digest show whether
it stands for several terms; those few are told apart by their text. Texts are
joined back at the end, for the terms that the report names.

A term's share of a group is smoothed, so that terms a group lacks count too.
Shares are whole numbers, in parts of ``SCALE``, and all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from larder.llm.batches import BATCH_ROWS, SLICE_ROWS
from larder.operators.staging import stage
from larder.sources import Tables

SCALE = 10**9
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Terms that a task counts before it hands them on, and shares that it compares at a time.
HELD = 400_000
COMPARED = 1 << 19

# ASCII letters in lower case and all bytes above ASCII; anything else separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())

Groups = dict[str, dict[str, int]]


def number_groups(docs: DataFrame) -> Groups:
    """The sources of each language with their numbers from 0, by name.

    They are few: the report has a row for each pair of sources of a language.
    """
    found: Groups = {}
    for lang, source in sorted(map(tuple, docs.select("lang", "source").distinct().collect())):
        found.setdefault(lang, {})[source] = len(found.get(lang, {}))
    return found


def count_terms(docs: DataFrame, groups: Groups, digest_bits: int = 64) -> DataFrame:
    """Partial counts of ``docs`` (lang, source, text): in how many documents a term occurs, and how often."""
    langs = {lang: at for at, lang in enumerate(groups)}

    def flush(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, times) in found.items():
            n = len(times)
            digests = [xxh3_64_intdigest(t) >> 64 - digest_bits for t in times]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, langs[lang], np.int32)), pa.array(np.full(n, groups[lang][source], np.int32)),
                pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array([t.decode("utf-8", "replace") for t in times], pa.string()),
                pa.array([documents[t] for t in times], pa.int64()), pa.array(list(times.values()), pa.int64())],
                names=["lang", "source", "digest", "term", "documents", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    terms = text.translate(TERM_BYTES).split()
                    documents, times = found[lang, source]
                    held -= len(times)
                    times.update(terms)
                    documents.update(set(terms))
                    held += len(times)
                    if held > HELD:
                        yield from flush(found)
                        found.clear()
                        held = 0
        yield from flush(found)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang int, source int, digest long, term string, documents long, times long")


def shares(times: np.ndarray, total: int | np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (times + 1) / total), three digits at a time so that large counts don't overflow."""
    found, rest = np.divmod(times + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + more
    return found + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)² / q)."""
    return (p - q) ** 2 // q


def compare_terms(terms: DataFrame, groups: Groups) -> DataFrame:
    """The excess of each source over each other one, and of each term that a source uses more than its language.

    ``terms`` has a row for each kept term: lang, digest, split, times and
    ``by``, its times in each source that has it. Rows with ``other`` are
    partial sums over all kept terms; the rest have the term's digest and split.
    """
    sizes = [len(sources) for sources in groups.values()]
    whole, of_source = {}, [np.zeros(n, np.int64) for n in sizes]
    for r in terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("times").alias("times")).collect():
        whole[r["lang"]] = (r["terms"], r["terms"] + r["times"])
    for r in terms.select("lang", F.explode("by").alias("by")).groupBy("lang", "by.source").agg(F.sum("by.times").alias("times")).collect():
        of_source[r["lang"]][r["source"]] = r["times"]

    def rows(lang: int, part: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
        kept, total = whole[lang]
        lists = part.column("by")
        line = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
        source, times = (f.to_numpy() for f in lists.flatten().flatten())
        table = np.tile(shares(np.zeros_like(of_source[lang]), of_source[lang] + kept), (part.num_rows, 1))
        p = table[line, source] = shares(times, (of_source[lang] + kept)[source])
        for other in range(sizes[lang]):
            sums[:, other] += excess(table, table[:, other:other + 1]).sum(axis=0)
        q = shares(part.column("times").to_numpy(), total)[line]
        more = np.flatnonzero(p > q)
        return batch(lang, source[more], None, part.column("digest").take(pa.array(line[more])),
                     part.column("split").take(pa.array(line[more])), excess(p[more], q[more]))

    def batch(lang, source, other, digest, split, value) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n, lang, np.int32)), pa.array(source.astype(np.int32)),
            pa.nulls(n, pa.int32()) if other is None else pa.array(other.astype(np.int32)),
            pa.nulls(n, pa.int64()) if digest is None else digest, pa.nulls(n, pa.string()) if split is None else split.cast(pa.string()),
            pa.array(value)], names=["lang", "source", "other", "digest", "split", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for found in batches:
            langs = found.column("lang").to_numpy()
            for lang in np.unique(langs).tolist():
                own = found.take(pa.array(np.flatnonzero(langs == lang)))
                step = max(1, COMPARED // sizes[lang])
                for at in range(0, own.num_rows, step):
                    yield rows(lang, own.slice(at, step), sums.setdefault(lang, np.zeros((sizes[lang],) * 2, np.int64)))
        for lang, table in sums.items():
            source, other = np.nonzero(table)
            yield batch(lang, source, other, None, None, table[source, other])

    return terms.select("lang", "digest", "split", "times", "by").mapInArrow(
        compare, "lang int, source int, other int, digest long, split string, value long")


def audit_sources(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Columns lang, source, part, item, value and rank for ``docs`` (lang, source, text).

    Part 'pair' ranks the other sources of the language by how far this
    source's shares lie from theirs; part 'term' ranks the TOP_TERMS terms that
    the source uses more than its language does. Terms count from
    MIN_DOCUMENTS documents of a language on. A null counts as an empty text, a
    source or language of its own. Repeated rows are separate documents. Ties
    are ranked by item. The session's Arrow batches are kept small from here
    on, as in ``map_texts``.
    """
    spark = docs.sparkSession
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= SLICE_ROWS:
        spark.conf.set(BATCH_ROWS, SLICE_ROWS)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = number_groups(docs)
    counted = stage(count_terms(docs, groups, digest_bits), "counted")
    texts = stage(counted.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest")), "texts")
    several = stage(texts.where("least <> greatest").select("digest", F.lit(True).alias("several")), "several")
    told = counted.join(several, "digest", "left").groupBy("lang", "source", "digest", F.when(F.col("several"), F.col("term")).alias("split")).agg(
        F.sum("documents").alias("documents"), F.sum("times").alias("times"))
    terms = stage(told.groupBy("lang", "digest", "split").agg(
        F.sum("documents").alias("documents"), F.sum("times").alias("times"), F.collect_list(F.struct("source", "times")).alias("by"))
        .where(F.col("documents") >= MIN_DOCUMENTS), "terms")
    found = stage(compare_terms(terms, groups), "excess")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = stage(found.where("other is null").drop("other").withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= TOP_TERMS), "best")
    named = best.join(texts, "digest").select("lang", "source", F.lit("term").alias("part"), F.coalesce("split", "least").alias("item"), "value")
    names = spark.createDataFrame([(at, number, lang, source) for at, (lang, sources) in enumerate(groups.items()) for source, number in sources.items()],
                                  "lang int, source int, lang_name string, source_name string")
    sums = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = names.select("lang", F.col("source").alias("other"), F.col("source_name").alias("item"))
    pairs = names.select("lang", "source").join(others, "lang").where("source <> other").join(sums, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    ranked = pairs.union(named).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)).join(names, ["lang", "source"]).select(
        F.col("lang_name").alias("lang"), F.col("source_name").alias("source"), "part", "item", "value", "rank")


def source_audit_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of all documents differ in wording, per language."""
    return audit_sources(Tables(spark, base)["documents"])
