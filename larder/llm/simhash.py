"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked.

Two fingerprints of 64 bits that differ in at most ``max_bits`` bits differ in
at most as many of their blocks, so they agree on all the others. Each
fingerprint is therefore filed once for every choice of blocks that may
differ, under the bits of the blocks that must agree. Fingerprints filed
together are compared exactly. No bucket is capped: copies count as one
fingerprint, and agreeing on most bits keeps the buckets of near copies small.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from larder.llm.batches import content_key, map_texts
from larder.llm.components import connected_components
from larder.operators.staging import stage
from larder.sources import Tables

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 6
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle. A bit is set if it is set in
    more than half of the shingles' hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)), "<u8", len(last))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(last), bitorder="little").view("<i8")[0])


def block_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """For every choice of ``max_bits`` blocks: a signed mask of the bits outside them."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    spans = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [(1 << 64) - 1 - sum(free) for free in combinations(spans, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fp`` that differ in at most ``max_bits`` bits."""
    masks = F.array(*(F.lit(m).cast("long") for m in block_masks(max_bits, blocks)))
    filed = fingerprints.select("fp", F.posexplode(masks).alias("choice", "mask")).select(
        "fp", "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("bucket"))
    a, b = filed.alias("a"), filed.alias("b")
    return a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.fp") < F.col("b.fp"))
                  & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
                  ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          keep: tuple = ("doc_id",)) -> DataFrame:
    """``keep`` columns, fp (signed 64 bits) and component_id: the smallest doc_id that links reach.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated; a component whose ids are all null has a null
    id. Other columns of ``docs`` are not read.
    """
    def compute(texts):
        return [[fingerprint(t, shingle_words) for t in texts]]

    rows = stage(map_texts(docs, keep, compute, "fp long"), "fingerprints")
    nodes = stage(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_pairs(nodes, max_bits))
    rooted = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stage(rooted.join(ids, "root").select("fp", "component_id"), "components")
    return rows.join(named, "fp")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest id stays.

    A group without any id keeps one of its null-id documents, and of several
    rows with the smallest id one stays, chosen by its text's hash.
    """
    keyed = docs.withColumn("_corpus_key", content_key())
    groups = near_duplicate_groups(keyed, keep=("doc_id", "_corpus_key"))
    # Groups whose ids are all null differ by fingerprint; those few stay apart.
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("apart")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_corpus_key")).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("_corpus_id"), F.col("first._corpus_key").alias("_corpus_kept"))
    joined = keyed.join(kept, (F.col("_corpus_key") == F.col("_corpus_kept")) & F.col("doc_id").eqNullSafe(F.col("_corpus_id")), "left_semi")
    return joined.dropDuplicates(["_corpus_key", "doc_id"]).select(*docs.columns)


def near_duplicates_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and near-duplicate group."""
    groups = near_duplicate_groups(Tables(spark, base)["documents"])
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
