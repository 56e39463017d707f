"""Removing long passages that occur more than once, found on a Burrows-Wheeler transform.

A passage of ``LENGTH`` bytes that also starts anywhere else in the corpus is
repeated, and every byte that such a passage covers is removed.

Where to look: each passage is filed under the smallest hash among its parts
of ``PART`` bytes. Equal passages have equal parts, so they are filed together
wherever they stand. Neighbouring passages mostly share that part and form one
segment of text. Only segments filed with another one can hold a repeat.

What repeats: a task strings its different segments together, sorts their
suffixes and keeps the transform, the byte before each suffix. Starting from
the interval of all suffixes, each level puts every possible byte in front of
the current intervals. The ends of the new intervals are where neighbouring
suffixes share exactly that many bytes, so common prefixes come out by
increasing length. The search stops at ``LENGTH``: neighbours without an end
between them share at least that much.

Passages of a number of words are found in the same way: each word becomes a
code of WORD bytes, so that a passage of n words is one of n * WORD bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from larder.llm.batches import content_key, map_texts
from larder.operators.staging import release, stage, staged_folders
from larder.sources import Tables

LENGTH = 400
PART = 64
# Bytes of a word's code.
WORD = 8
# Bytes whose passages are filed at a time, and bytes of segments that are sorted together.
WINDOW = 1 << 20
BLOCK = 1 << 20
# Different segments under one hash that one task searches.
CROWD = 20_000
# Low bits that hold a part's place while the smallest hash is sought.
PLACE = np.uint64((1 << 21) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _part_hashes(data: np.ndarray, part: int) -> np.ndarray:
    """A mixed 64-bit hash of each run of ``part`` bytes (a power of two)."""
    found, base = data.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        while part > 1:
            half = len(data) - len(found) + 1
            found = found[:-half] * base + found[half:]
            base, part = base * base, part // 2
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(29)


def segments(text: bytes, length: int = LENGTH, part: int = PART) -> tuple[np.ndarray, ...]:
    """Segments that cover all passages of a text: filing hash, start, end, and how many such parts.

    Passages with the same smallest part that follow each other form one
    segment, which ends where the last of them ends. Only a segment that holds
    its smallest part more than once can repeat a passage by itself; the last
    column is then 2 or more.
    """
    found = []
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, WINDOW):
        hashes = _part_hashes(data[at:at + WINDOW + length - 1], part)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _least(hashes & ~PLACE | places, length - part + 1) & PLACE  # the first smallest part of each passage
        moves = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        names = hashes[least[moves]]
        fresh = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        starts = moves[fresh]
        ends = np.append(starts[1:], len(least)) + length - 1
        found.append((names[fresh].view(np.int64), starts + at, ends + at, np.diff(np.append(fresh, len(moves)))))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``length`` symbols (of 9 bits)."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(7, data.dtype))).astype(np.int64)
    rank = np.zeros(n, np.int64)
    for i in range(7):
        rank = rank << 9 | padded[i:i + n]
    order = np.argsort(rank, kind="stable")
    fresh = np.concatenate(([True], rank[order[1:]] != rank[order[:-1]]))
    group = np.empty(n, np.int64)
    group[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    done = 7
    while done < length:
        # Only suffixes that still share their group with a neighbour are sorted on.
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(tied):
            break
        at = order[tied]
        after = np.where(at + done < n, group[np.minimum(at + done, n - 1)] + 1, 0)
        key = group[at] * np.int64(n + 1) + after
        again = np.argsort(key, kind="stable")
        order[tied], key = at[again], key[again]
        fresh[tied[1:]] |= key[1:] != key[:-1]
        group[order[tied]] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        done *= 2
    return order


def shared_from_transform(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each sorted suffix: does it share ``length`` or more bytes with the one before it?

    Breadth-first backward extension. An interval holds the suffixes that begin
    with one string; level k finds the strings of k bytes by putting a byte in
    front of those of k - 1. Only intervals whose end is new are extended.
    """
    n = len(order)
    before = data[order - 1]  # the transform; the first suffix is preceded by the last byte
    step = np.empty(n, np.int64)  # from each suffix to the one that starts a byte earlier
    by_byte = np.argsort(before, kind="stable")
    step[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)  # next and last suffix with the same byte before it
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    ended = np.zeros(n + 1, bool)
    ended[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        first = np.repeat(low, sizes)
        inside = first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        low = np.sort(step[inside[previous[inside] < first]])
        high = np.sort(step[inside[following[inside] >= np.repeat(high, sizes)]]) + 1
        new = ~ended[high]
        low, high = low[new], high[new]
        ended[high] = True
        if not len(high):
            break
    return ~ended[:n]


def repeated_starts(parts: list[bytes], times: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each segment: where in it passages begin that occur at least twice, counting ``times``."""
    sizes = np.array([len(p) for p in parts])
    # Bytes become 2 to 257; a segment ends with 1, and the last one with 0, which comes nowhere else.
    data = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8).astype(np.int16) + np.int16(2)
    data[np.cumsum(sizes + 1) - 1] = 1
    data[-1] = 0
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_order(data, length)
    shared = shared_from_transform(data, order, length)
    run = np.cumsum(~shared) - 1
    owner = np.searchsorted(begins, order, "right") - 1
    whole = order + length <= begins[owner] + sizes[owner]  # passages don't run over the end of a segment
    count = np.bincount(run[whole], np.array(times)[owner[whole]], minlength=run[-1] + 1)
    repeated = np.zeros(len(data), bool)
    repeated[order[whole & (count[run] > 1)]] = True
    return [np.flatnonzero(repeated[b:b + s]) for b, s in zip(begins, sizes)]


def spans_of(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """The joined bytes that passages beginning at the sorted ``starts`` cover."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, len(starts) - 1)] + length).tolist()))


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans found in rows (name, content, times, bytes) that come sorted by name."""
    def found(rows):
        spans = [spans_of(s, length) for s in repeated_starts([r[3] for r in rows], [r[2] for r in rows], length)]
        hits = [(r[0], r[1], [list(s) for s in found]) for r, found in zip(rows, spans) if found]
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.list_(pa.int64())))
        return pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], kind) for i, kind in enumerate(kinds)],
                                          names=["name", "content", "found"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > BLOCK and row[0] != rows[-1][0]:  # segments filed together are searched together
                yield found(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield found(rows)


def word_codes(text: bytes) -> bytes:
    """A hash of WORD bytes for each word of ``text``."""
    return b"".join(map(xxh3_64_digest, text.split()))


def spans_of_words(text: bytes, spans: list[list[int]]) -> list[list[int]]:
    """The bytes of ``text`` that hold the whole words of ``spans`` in its word codes."""
    places = [m.span() for m in re.finditer(rb"\S+", text)] if spans else []
    return [[places[-(-begin // WORD)][0], places[end // WORD - 1][1]] for begin, end in spans]


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD, by_word: bool = False) -> DataFrame:
    """For the texts of ``docs``: key (see content_key) and the spans to remove, as [begin, end] in bytes.

    Spans may overlap or touch, and stand once for equal texts. Texts without
    a repeat are left out. More than ``crowd`` different segments under one
    hash, as around a passage that a large part of the corpus quotes, are not
    searched in one task: their passages are counted by a 128-bit hash each.

    With ``by_word``, ``length`` counts words, and the spans are those of the
    text's word codes.
    """
    code, unit = (word_codes, WORD) if by_word else (bytes, 1)
    length *= unit
    texts = docs.select(content_key().alias("key"), "text")

    def file(texts):
        rows = [(at, name, xxh3_128_digest(text[begin:end]), begin, end, parts)
                for at, text in enumerate(code(t or b"") for t in texts) if text
                for name, begin, end, parts in zip(*(c.tolist() for c in segments(text, length)))]
        return list(zip(*rows)) or [[]] * 6

    filed = stage(map_texts(texts, ["key"], file, "name long, content binary, begin long, end long, parts long", explode=True), "segments")
    shared = filed.groupBy("name").agg(F.sum(F.least("parts", F.lit(2))).alias("total")).where("total > 1").select("name")
    # One row for each different segment: how often it occurs, and one text that holds it.
    different = stage(filed.groupBy("name", "content").agg(F.count("*").alias("times"), F.min(F.struct("key", "begin", "end")).alias("at"))
                      .join(shared, "name").select("name", "content", "times", "at.*"), "different")
    crowded = different.groupBy("name").count().where(F.col("count") > crowd).select("name", F.lit(True).alias("crowded"))
    asked = different.join(crowded, "name", "left").groupBy("key").agg(
        F.collect_list(F.struct("name", "content", "times", "begin", "end", "crowded")).alias("asked"))

    def cut(texts, asked):
        rows = []
        for at, (text, wanted) in enumerate(zip(map(code, texts), asked)):
            for w in wanted:
                part = text[w["begin"]:w["end"]]
                if w["crowded"]:
                    rows += [(at, w["name"], w["content"], w["times"], xxh3_128_digest(part[i:i + length]), i)
                             for i in range(-w["begin"] % unit, len(part) - length + 1, unit)]
                else:
                    rows.append((at, w["name"], w["content"], w["times"], part, None))
        return list(zip(*rows)) or [[]] * 6

    held = stage(map_texts(texts.dropDuplicates(["key"]).join(asked, "key"), [], cut,
                           "name long, content binary, times long, bytes binary, passage long", explode=True, also=[F.col("asked")]), "held")
    searched = held.where("passage is null").drop("passage").repartition("name").sortWithinPartitions("name").mapInArrow(
        lambda batches: _search(batches, length), "name long, content binary, found array<array<long>>")
    passages = held.where("passage is not null")
    again = passages.groupBy("bytes").agg(F.sum("times").alias("all")).where("all > 1").select("bytes")
    counted = passages.join(again, "bytes").groupBy("name", "content").agg(
        F.collect_list(F.array("passage", F.col("passage") + length)).alias("found"))
    spans = filed.join(searched.unionByName(counted), ["name", "content"]).select("key", "begin", F.explode("found").alias("span"))
    return spans.distinct().groupBy("key").agg(F.collect_list(
        F.array(F.col("begin") + F.col("span")[0], F.col("begin") + F.col("span")[1])).alias("spans"))


def remove_spans(text: bytes, spans: list[list[int]]) -> tuple[bytes, int]:
    """What is left of ``text``, and how many separate runs of it are removed."""
    kept, at, runs, end = [], 0, 0, -1
    for begin, stop in sorted(spans):
        if begin > end:
            runs += 1
            kept.append(text[at:begin])
        at = end = max(end, stop)
    return b"".join([*kept, text[at:]]), runs


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    named = spans.select(*(F.col(c).alias(f"_corpus_{c}") for c in spans.columns))
    return docs.join(named, content_key() == F.col("_corpus_key"), "left")


def _stored_spans(docs: DataFrame, length: int, by_word: bool) -> DataFrame:
    """``repeated_spans``, stored, without what the search itself had to store."""
    before = staged_folders()
    spans = stage(repeated_spans(docs, length, by_word=by_word), "spans")
    release(f for f in staged_folders()[:-1] if f not in before)
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut out of its text; no row is dropped.

    A passage has ``length`` bytes or, if given, ``words`` words in however few
    bytes. Spans are bytes, so a character that a cut splits goes with it. Null
    texts become empty, and n_chars follows the text.
    """
    spans = _stored_spans(docs, length, False)
    if words:
        spans = spans.join(_stored_spans(docs, words, True).withColumnRenamed("spans", "words"), "key", "full")
    else:
        spans = spans.withColumn("words", F.lit(None).cast("array<array<long>>"))

    def compute(texts, spans, in_words):
        left = [remove_spans(t or b"", (s or []) + spans_of_words(t or b"", w or []))[0].decode("utf-8", "ignore")
                for t, s, w in zip(texts, spans, in_words)]
        return left, [len(t) for t in left]

    same = [c for c in docs.columns if c not in ("text", "n_chars")]
    return map_texts(_with_spans(docs, spans), same, compute, "text string, n_chars long",
                     also=[F.col("_corpus_spans"), F.col("_corpus_words")]).select(*docs.columns)


def measure_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (separate removed runs) and kept_sha256 for every row."""
    def compute(texts, spans):
        rows = []
        for text, found in zip(texts, spans):
            left, runs = remove_spans(text := text or b"", found or [])
            rows.append((len(text), len(text) - len(left), runs, sha256(left).hexdigest()))
        return list(zip(*rows))

    return map_texts(_with_spans(docs.select("doc_id", "text"), repeated_spans(docs, length)), ["doc_id"], compute,
                     "n_bytes long, n_removed long, n_spans long, kept_sha256 string", also=[F.col("_corpus_spans")])


def repeats_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """What removing repeated passages of 400 bytes takes from every document."""
    return measure_repeats(Tables(spark, base)["documents"])
