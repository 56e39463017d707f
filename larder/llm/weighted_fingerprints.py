"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its words, each weighing the bytes that
it covers in the text. For each position of the fingerprint, gamma-distributed
draws that belong to a term alone pick one (term, weight level) of the
document. Two documents pick the same one with a probability equal to their
generalised Jaccard similarity: the sum of smaller weights over the sum of
larger ones. Each term takes its three kinds of draws from three tables, by
separate parts of its hash, so two terms have all of them in common only once
in 2 ** (3 * TABLE_BITS) times.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from larder.sources import Tables

SAMPLES = 128
TABLE_BITS = 14
SEED = 7
# Longer words, as in scripts without spaces, are cut into terms of this many bytes.
TERM_BYTES = 24
# Terms whose draws fit the processor's cache together.
TERMS_AT_ONCE = 256
# Slices of the id order for each shuffle partition, and texts that a task handles at a time.
SLICES_EACH = 4
CHUNK = 500


@cache
def _draws() -> tuple[np.ndarray, ...]:
    """Tables of r and 1 / r, of log c, and of b for every sample, with r and c from Gamma(2, 1) and b uniform."""
    rng = np.random.default_rng(SEED)
    shape = (1 << TABLE_BITS, SAMPLES)
    step = rng.standard_gamma(2, shape, np.float32)
    return np.stack([step, 1 / step], axis=1), np.log(rng.standard_gamma(2, shape, np.float32)), rng.random(shape, np.float32)


def fingerprint(text: bytes) -> np.ndarray:
    """One byte per sample; a text without words has all zeros."""
    words = Counter(text.split())
    if not words:
        return np.zeros(SAMPLES, np.uint8)
    weights: dict[bytes, int] = {}
    for word, times in words.items():
        if len(word) <= TERM_BYTES:
            weights[word] = weights.get(word, 0) + times * len(word)
        else:
            for at in range(0, len(word), TERM_BYTES):
                term = word[at:at + TERM_BYTES]
                weights[term] = weights.get(term, 0) + times * len(term)
    hashes = np.fromiter(map(xxh3_64_intdigest, weights), np.uint64, len(weights))
    rows = [(hashes >> np.uint64(TABLE_BITS * i) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64) for i in range(3)]
    logs = np.log(np.fromiter(weights.values(), np.float32, len(weights)))[:, None]
    steps, levels, shifts = _draws()
    least = np.full(SAMPLES, np.inf, np.float32)
    for at in range(0, len(hashes), TERMS_AT_ONCE):
        some = slice(at, at + TERMS_AT_ONCE)
        step, shift = steps[rows[0][some]], shifts[rows[2][some]]
        # log a = log c - r (t - b) - r with t = floor(log(weight) / r + b); the least a is the sample.
        found = step[:, 1] * logs[some]
        found += shift
        np.floor(found, out=found)
        found -= shift
        found += 1
        found *= step[:, 0]
        np.subtract(levels[rows[1][some]], found, out=found)
        np.minimum(least, found.min(axis=0), out=least)
    return (least.view(np.uint32) * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated similarity, corrected for bytes that agree by chance; 1 for equal fingerprints."""
    return max(0.0, float((np.mean(a == b) - 1 / 256) / (1 - 1 / 256)))


def compare_with_edits(text: str, following: str) -> tuple[str, bytes]:
    """``text`` with its last quarter replaced by the start of ``following``, as text and UTF-8."""
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + following[:quarter]
    return edited, edited.encode("utf-8", "replace")


def _in_order(docs: DataFrame) -> DataFrame:
    """Texts in slices of the id order, each slice followed by the document after it.

    Slices begin at ids that exist. Those documents are sent to the slice
    before as well, so each task reads on one document without a global sort.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    slices = SLICES_EACH * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, cuts = ids.agg(F.min("id"), F.percentile_approx("id", [i / slices for i in range(1, slices)], 20 * slices)).first()
    starts = np.unique(np.array([] if first is None else [first, *cuts], np.int64))

    @F.pandas_udf("array<int>")
    def slices_of(id: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, id.to_numpy(), "right") - 1
        begins = starts[at] == id.to_numpy()
        before = (at - 1) % len(starts)
        return pd.Series([[a, p] if b else [a] for a, p, b in zip(at.tolist(), before.tolist(), begins)])

    dealt = ids.select("*", F.posexplode(slices_of("id")).alias("ahead", "slice"))
    return dealt.repartition("slice").sortWithinPartitions("slice", "ahead", "id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The next document follows in ascending doc_id, the first after the last;
    null ids come first and equal ids follow by text. Null texts are empty. A
    single document is its own next one.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").fields])
    arrow = to_arrow_schema(schema)

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                yield from zip(*(part.column(c).to_pylist() for c in ("slice", "ahead", "doc_id", "text")))

    def compare(batches):
        made, last = [], None
        for slice_, ahead, doc_id, text in rows(batches):
            if last and last[0] != slice_:
                last = None
            if ahead and not last:
                continue  # another document with the id that begins the next slice
            own = fingerprint(text.encode("utf-8", "replace"))
            if last:
                _, before_id, before, print_ = last
                edited, edited_bytes = compare_with_edits(before, text)
                changed = fingerprint(edited_bytes)
                made.append((before_id, len(before), sha256(edited_bytes).hexdigest(), print_.tobytes().hex(),
                             changed.tobytes().hex(), likeness(print_, changed), likeness(print_, own)))
            last = None if ahead else (slice_, doc_id, text, own)
            if len(made) >= CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

    return _in_order(docs).mapInArrow(compare, schema)


def fingerprints_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents beside those of their edited texts and of the next document."""
    return fingerprint_documents(Tables(spark, base)["documents"])
