"""Mixing sources to target weights by drawing fixed-length blocks of words.

The words of a source, document after document, are cut into blocks of one
length. The mix is a row of slots, each for one block, dealt to output shards.
For each shard a multinomial draw says how many slots every source gets. The
slots of a source are numbered through all shards. A pseudorandom permutation
of the source's block numbers turns a slot's number into a block, and the next
pass over the source uses another permutation, so no block is taken an (n+1)th
time before all were taken n times. Only per-source totals reach the driver;
slots and documents meet in a join on the block's number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.batches import ROW, content_key, map_texts, with_row_number
from larder.llm.numbering import running_total
from larder.operators.staging import stage
from larder.sources import Tables

BLOCK_WORDS = 128
SHARD_SLOTS = 8192
WEIGHTS = (3, 1, 2)
SHARE_OF_INPUT = 1.5
MOST_REPEATS = 2
SEED = 11


@dataclass(frozen=True)
class Quota:
    """What the mix takes from one source; ``number`` orders sources by name, null last."""

    number: int
    source: str | None
    size: int
    target: float
    blocks: int
    slots: int
    last_words: int  # words taken of the last slot's block


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_repeats: float = MOST_REPEATS) -> list[float]:
    """``total`` shared by weight; none exceeds ``most_repeats`` times its size, the others share the excess."""
    found = [0.0] * len(sizes)
    free, left = {i for i, s in enumerate(sizes) if s}, total
    while free:
        each = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * each >= most_repeats * sizes[i]}
        for i in full or free:
            found[i] = float(most_repeats * sizes[i]) if full else weights[i] * each
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def permuted(slots: np.ndarray, blocks: int, key: int, back: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of range(blocks), chosen by ``key``, takes ``slots``.

    Four Feistel rounds permute the next power of four; a value outside the
    range is permuted again until it falls inside. ``back`` inverts it.
    """
    half = np.uint64(max(1, ((blocks - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng([SEED, key]).integers(1, 2**63, 4, np.uint64)

    def mixed(x, k):
        x = (x + k) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64) - half & mask

    out = np.asarray(slots, np.uint64).copy()
    todo = np.ones(out.shape, bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys[::-1] if back else keys:
            left, right = (right ^ mixed(left, k), left) if back else (right, left ^ mixed(right, k))
        out[todo] = left << half | right
        todo &= out >= blocks
    return out.astype(np.int64)


def quotas(sizes: dict[str | None, int], block_words: int = BLOCK_WORDS, weights: Sequence[float] = WEIGHTS,
           share: float = SHARE_OF_INPUT) -> list[Quota]:
    """The slots of every source, so that it gives its rounded target to the word."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes.values()))
    found = []
    for number, (source, target) in enumerate(zip(names, wanted)):
        size, words = sizes[source], round(target)
        blocks = -(-size // block_words)
        passes, rest = divmod(words, size) if size else (0, 0)
        slots, last = passes * blocks, block_words
        if rest:  # the source's last block may be short; where it comes in this pass decides the number of slots
            missing = blocks * block_words - size
            short = int(permuted(np.array([blocks - 1]), blocks, _pass_key(number, passes), back=True)[0])
            more = -(-rest // block_words)
            if more > short:
                more = max(short + 1, -(-(rest + missing) // block_words))
            before = (more - 1) * block_words - missing * (more - 1 > short)
            slots, last = slots + more, rest - before
        found.append(Quota(number, source, size, target, blocks, slots, last))
    return found


def _pass_key(number: int, passes: int) -> int:
    return number * 1000 + passes


def draw_slots(spark: SparkSession, plan: list[Quota], shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix: columns shard, number (of the source), slot, block, pass and words (taken of the block)."""
    total = sum(q.slots for q in plan)
    shards = max(1, -(-total // shard_slots))
    shares = np.array([q.slots for q in plan], float) / max(1, total)

    def draw(parts):
        for part in parts:
            for shard in part["id"]:
                counts = np.random.default_rng([SEED, int(shard)]).multinomial(min(shard_slots, total - shard * shard_slots), shares)
                yield pd.DataFrame({"shard": shard, "number": np.arange(len(plan)), "count": counts})

    drawn = stage(spark.range(shards).mapInPandas(draw, "shard long, number int, count long"), "draws") if total else \
        spark.createDataFrame([], "shard long, number int, count long")
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quota = spark.createDataFrame([(q.number, q.slots) for q in plan] or [(0, 0)], "number int, quota long")
    ranges = drawn.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).join(quota, "number").select(
        "shard", "number", "first", F.least(F.col("first") + F.col("count"), "quota").alias("end"))
    # Draws differ from a source's quota by chance: slots above it are void, missing ones are spread over the shards.
    short = quota.join(drawn.groupBy("number").agg(F.sum("count").alias("drawn")), "number").where("drawn < quota")
    spread = short.select("number", "quota", F.explode(F.expr("sequence(drawn, quota - 1, 16)")).alias("first")).select(
        F.pmod(F.xxhash64("number", "first"), F.lit(shards)).alias("shard"), "number", "first", F.least(F.col("first") + 16, "quota").alias("end"))
    slots = ranges.where("first < end").unionByName(spread).select(
        "shard", "number", F.explode(F.expr("sequence(first, end - 1)")).alias("slot"))
    known = {q.number: (q.blocks, q.slots, q.last_words) for q in plan}

    def locate(parts):
        for part in parts:
            block, passes = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
            words = np.full(len(part), np.iinfo(np.int64).max)
            slot, of = part["slot"].to_numpy(), part["number"].to_numpy()
            for number in np.unique(of).tolist():
                blocks, count, last = known[number]
                mine = of == number
                passes[mine] = slot[mine] // blocks
                for p in np.unique(passes[mine]).tolist():
                    now = mine & (passes == p)
                    block[now] = permuted(slot[now] % blocks, blocks, _pass_key(number, p))
                words[mine & (slot == count - 1)] = last
            yield part.assign(block=block, **{"pass": passes}, words=words)

    return slots.mapInPandas(locate, "shard long, number int, slot long, block long, pass long, words long")


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, weights: Sequence[float] = WEIGHTS,
                  share: float = SHARE_OF_INPUT) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each row of ``docs`` (doc_id, source, text and ROW).

    First, one row per row: doc_id, source, size in words, source_size, target
    and taken. Second, the spans taken: ROW, pass, begin and end (words of the
    document). A null source is a source of its own, last in order. Documents
    without words take no part. Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    sized = stage(map_texts(docs.withColumn("_key", content_key()), [ROW, "doc_id", "source", "_key"],
                            lambda texts: [[len((t or b"").split()) for t in texts]], "size long"), "sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    plan = quotas(sizes, block_words, weights, share)
    sources = spark.createDataFrame([astuple(q)[:4] for q in plan], "number int, name string, source_size long, target double")
    numbered = stage(sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "numbered")
    placed = running_total(numbered, ["number"], F.col("size"), ["doc_id", "_key"], "start").where("size > 0")
    parts = placed.select(ROW, "number", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    at = F.col("block") * block_words - F.col("start")  # the block's first word, counted from the document's
    spans = parts.join(draw_slots(spark, plan), ["number", "block"]).select(
        ROW, "shard", "slot", "pass", F.greatest(at, F.lit(0)).alias("begin"),
        F.least(at + F.least("words", F.lit(block_words)), "size").alias("end")).where("begin < end")
    spans = stage(spans, "spans")
    taken = spans.groupBy(ROW).agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    return numbered.join(taken, ROW, "left").select(
        ROW, "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")), spans


def join_spans(spans: Sequence[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans (pass, begin, end) with neighbours of the same pass joined, in order."""
    joined: list[list[int]] = []
    for number, begin, end in sorted(spans):
        if joined and joined[-1][0] == number and joined[-1][2] == begin:
            joined[-1][2] = end
        else:
            joined.append([number, begin, end])
    return [(begin, end) for _, begin, end in joined]


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix with the columns of ``docs``: a row for each copy, or part of a document, that it takes.

    Blocks next to each other that the same pass takes stay one text, so most
    rows are whole documents. A part keeps its id and the white space between
    its words; n_chars follows the text. Rows without words are left out.
    """
    docs = with_row_number(docs)
    _, spans = mix_documents(docs, block_words)
    taken = spans.groupBy(ROW).agg(F.collect_list(F.array("pass", "begin", "end")).alias("_corpus_spans")).withColumnRenamed(ROW, "_corpus_taken")

    def compute(texts, spans):
        rows = []
        for at, (text, parts) in enumerate(zip(texts, spans)):
            words, ends = text.split(), None
            for begin, end in join_spans(parts):
                part = text
                if begin or end < len(words):
                    if ends is None:
                        ends, where = [], 0
                        for word in words:
                            where = text.index(word, where) + len(word)
                            ends.append(where)
                    part = text[ends[begin] - len(words[begin]):ends[end - 1]]
                part = part.decode("utf-8", "replace")
                rows.append((at, part, len(part)))
        return list(zip(*rows))

    columns = [c for c in docs.columns if c != ROW]
    same = [c for c in columns if c not in ("text", "n_chars")]
    return map_texts(docs.join(taken, F.col(ROW) == F.col("_corpus_taken")), same, compute, "text string, n_chars long",
                     explode=True, also=[F.col("_corpus_spans")]).select(*columns)


def mixed_documents_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a 3 : 1 : 2 mix of its sources takes."""
    docs = Tables(spark, base)["documents"].withColumn(ROW, F.monotonically_increasing_id())
    return mix_documents(docs)[0].drop(ROW, "source")
