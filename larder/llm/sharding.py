"""Shards of nearly equal bytes for groups of documents that must stay together.

Karmarkar-Karp differencing keeps partial partitions: each gives the bytes of
every shard so far. The two with the largest spread are combined, the fullest
shard of one with the emptiest of the other, until one partition is left. A
task does this for a bounded number of groups. Its result is one partial
partition, and those are combined the same way, level by level, so no task
sees more than ``BUCKET`` of them whatever the number of groups.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import content_key
from larder.llm.numbering import running_total
from larder.operators.staging import stage
from larder.sources import Tables

SHARDS = 40
ROW_OVERHEAD = 16
# Groups, or partial partitions, that one task combines on average.
BUCKET = 8_000


def differencing(partials: np.ndarray) -> np.ndarray:
    """For every partial partition (a row of bytes per part): the final shard of each of its parts."""
    n, k = partials.shape
    order = np.argsort(-partials, axis=1, kind="stable")
    sums = list(np.take_along_axis(partials, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heappop(heap), heappop(heap)
        both = sums[a] + sums[b][::-1]
        by_size = np.argsort(-both, kind="stable")
        sums[a] = sums[b] = None
        sums.append(both := both[by_size])
        merges.append((a, b, by_size))
        heappush(heap, (int(both[-1] - both[0]), len(sums) - 1))
    final = np.empty((len(sums), k), np.int16)
    final[-1] = np.arange(k)
    for at in range(len(merges) - 1, -1, -1):
        a, b, by_size = merges[at]
        final[a, by_size] = final[n + at]
        final[b, k - 1 - by_size] = final[n + at]
    found = np.empty((n, k), np.int64)
    np.put_along_axis(found, order, final[:n], axis=1)
    return found


def balance_groups(groups: DataFrame, shards: int = SHARDS, bucket: int = BUCKET) -> DataFrame:
    """Columns of ``groups`` (key, bytes) with the shard of each; keys are distinct."""
    buckets = max(1, -(-groups.count() // bucket))
    dealt = groups.withColumn("b0", F.pmod(F.xxhash64("key"), F.lit(buckets)))

    def deal(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key", ignore_index=True)
        single = np.zeros((len(part), shards), np.int64)
        single[:, 0] = part["bytes"]
        return part.assign(p0=differencing(single)[:, 0])

    placed = stage(dealt.groupBy("b0").applyInPandas(deal, "key binary, bytes long, b0 long, p0 long"), "balanced")
    sums = placed.groupBy("b0", "p0").agg(F.sum("bytes").alias("bytes"))

    def combine(part: pd.DataFrame) -> pd.DataFrame:
        table = part.pivot(index="id", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0).astype("int64").sort_index()
        final = differencing(table.to_numpy())
        return pd.DataFrame({"up": int(part["up"].iloc[0]), "id": np.repeat(table.index, shards),
                             "part": np.tile(np.arange(shards), len(table)), "next": final.ravel(), "bytes": table.to_numpy().ravel()})

    level = 0
    while True:
        above = max(1, -(-buckets // bucket))
        merged = stage(sums.toDF("id", "part", "bytes").withColumn("up", F.pmod("id", F.lit(above)).cast("long"))
                       .groupBy("up").applyInPandas(combine, "up long, id long, part long, next long, bytes long"), "combined")
        step = merged.select(F.col("id").alias(f"b{level}"), F.col("part").alias(f"p{level}"),
                             F.col("up").alias(f"b{level + 1}"), F.col("next").alias(f"p{level + 1}"))
        placed = placed.join(step, [f"b{level}", f"p{level}"])
        level += 1
        if above == 1:
            return placed.select("key", "bytes", F.col(f"p{level}").cast("int").alias("shard"))
        buckets, sums = above, merged.groupBy("up", "next").agg(F.sum("bytes").alias("bytes"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row's size, text_crc32, shard and slot; rows with equal texts share a shard.

    A row's size is its text's UTF-8 bytes plus a fixed overhead; a null text
    has no bytes and goes with the empty ones. Slots count from 0 in each
    shard. Other columns are not read.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stage(docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), content_key().alias("key")), "sizes")
    groups = stage(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "groups")
    placed = balance_groups(groups, shards).drop("bytes")
    sharded = stage(rows.join(placed, "key"), "sharded")
    return running_total(sharded, ["shard"], F.lit(1), ["doc_id", "key"], "slot").drop("key")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` to one folder per shard, ``path``/shard=N, by the same assignment."""
    keyed = docs.withColumn("_corpus_key", content_key())
    sizes = stage(keyed.groupBy(F.col("_corpus_key").alias("key")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("bytes")), "groups")
    placed = balance_groups(sizes, shards).select(F.col("key").alias("_corpus_key"), "shard")
    keyed.drop("shard").join(placed, "_corpus_key").drop("_corpus_key").write.partitionBy("shard").parquet(path)


def sharded_documents_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    found = shard_documents(Tables(spark, base)["documents"])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
