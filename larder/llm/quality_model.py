"""Scoring text quality with word vectors from random indexing and a small network.

Every word has a fixed index vector with a few random signs. A word's own
vector is the sum of the index vectors around all its occurrences in the corpus,
so words used alike have vectors alike. Symbols between words are words too,
and case counts, because both tell prose from junk. Words are filed under
``WORDS`` numbers by their hash, which keeps the table at one size, whatever the
corpus.

A document is the mean of its words' vectors and the mean product of
neighbouring ones, which is high where words repeat. A network of two layers
learns from labelled documents, and a temperature, fitted on rows that it did
not learn from, turns its output into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.batches import SLICE_ROWS, map_texts
from larder.operators.staging import stage
from larder.sources import Tables

WORDS = 1 << 15
SIZE = 32
SIGNS = 6
SEED = 5
# Labelled documents that the network learns from at most; more hardly change so small a network.
MAX_TRAINING = 20_000
HIDDEN = 32
ROUNDS = 40
THRESHOLD = 0.3

# Runs of letters, and runs of anything else that is no white space.
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[^A-Za-z\x80-\xff\s]+")
# Stands between documents; its vectors are zero. As many are put there as words are looked at to one side.
GAP = WORDS
REACH = 2
# Words whose vectors are in memory at the same time.
AT_ONCE = 1 << 17


def word_numbers(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words, with gaps around each text, and how many words each text has."""
    gap, parts, sizes = np.full(REACH, GAP, np.int64), [], []
    for text in texts:
        words = TOKEN.findall(text or b"")
        sizes.append(len(words))
        parts += [gap, np.fromiter(map(crc32, words), np.int64, len(words)) % WORDS]
    return np.concatenate([*parts, gap]), np.array(sizes)


def index_vectors() -> np.ndarray:
    """For each word's number: SIGNS random places with a random sign each; zeros for a gap."""
    rng = np.random.default_rng(SEED)
    found = np.zeros((WORDS + 1, SIZE), np.int16)
    for _ in range(SIGNS):
        found[np.arange(WORDS), rng.integers(0, SIZE, WORDS)] += rng.choice(np.array([-1, 1], np.int16), WORDS)
    return found


def add_contexts(sums: np.ndarray, numbers: np.ndarray, index: np.ndarray) -> None:
    """Add to each word's row in ``sums`` the index vectors around its occurrences."""
    for at in range(REACH, len(numbers) - REACH, AT_ONCE):
        near = numbers[at - REACH:at + AT_ONCE + REACH]
        own = near[REACH:-REACH]
        around = sum(index[near[REACH + d:len(near) - REACH + d]] for d in range(-REACH, REACH + 1) if d)
        order = np.argsort(own.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(np.diff(own[order], prepend=-1))
        sums[own[order[starts]]] += np.add.reduceat(around[order], starts, dtype=np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of each word's number, of length 1, from all texts of ``docs``."""
    columns = [f"v{i}" for i in range(SIZE)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, index = np.zeros((WORDS + 1, SIZE), np.int64), index_vectors()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                add_contexts(sums, word_numbers(batch.column(0).slice(at, SLICE_ROWS).to_pylist())[0], index)
        seen = np.flatnonzero(sums[:WORDS].any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(sums[seen, i]) for i in range(SIZE))], names=["word", *columns])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(gather, "word long, " + ", ".join(f"{c} long" for c in columns))
    found = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    table = np.zeros((WORDS + 1, SIZE), np.float32)
    sums = found[columns].to_numpy(np.float64)
    table[found["word"].to_numpy(np.int64)] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return table


def pool(texts: list[bytes | None], table: np.ndarray) -> np.ndarray:
    """For each text: the mean vector of its words, the mean product of neighbours, and the logarithm of its length."""
    numbers, sizes = word_numbers(texts)
    starts = np.cumsum(np.append(0, sizes[:-1] + REACH)) if len(sizes) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(numbers))
    sums = np.zeros((len(sizes), 2 * SIZE), np.float64)
    first = 0
    while first < len(sizes):  # whole texts together, up to AT_ONCE words; a longer one in parts
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + AT_ONCE, "right")))
        for at in range(starts[first], ends[last - 1], AT_ONCE):
            vectors = table[numbers[at:min(at + AT_ONCE, ends[last - 1]) + 1]]
            both = np.hstack((vectors[:-1], vectors[:-1] * vectors[1:])) if len(vectors) > 1 else np.zeros((1, 2 * SIZE), np.float32)
            cuts = starts[first:last] - at if last > first + 1 else np.zeros(1, np.int64)
            sums[first:last] += np.add.reduceat(both, cuts, dtype=np.float64)
        first = last
    return np.hstack((sums / np.maximum(sizes, 1)[:, None], np.log1p(sizes)[:, None])).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; ``weights`` are those of the hidden units and of the output."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        hidden, bias, out, shift = self.weights
        return np.tanh((inputs - self.mean) / self.spread @ hidden + bias) @ out + shift

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(inputs) / self.temperature, -30, 30)))


def log_loss(outputs: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, outputs) - labels * outputs))


def train(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """A network that gives the probability of label 1, from rows in random order.

    The last fifth of the rows only sets the temperature. Rows of one label, or
    none, give their smoothed share as every document's probability.
    """
    width, rng = inputs.shape[1], np.random.default_rng(SEED)
    learn = max(1, len(inputs) * 4 // 5)
    if len(set(labels[:learn].tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Network(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))))
    mean, spread = inputs[:learn].mean(axis=0), inputs[:learn].std(axis=0) + 1e-6
    x, y = (inputs[:learn] - mean) / spread, labels[:learn].astype(float)
    weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    steps = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    count = 0
    for _ in range(max(ROUNDS, 400_000 // learn)):
        for rows in np.array_split(rng.permutation(learn), max(1, learn // 128)):
            hidden = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            slopes = (x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True))
            count += 1
            for w, s, (first, second) in zip(weights, slopes, steps):  # Adam's moving means
                first += 0.1 * (s - first)
                second += 0.001 * (s * s - second)
                w -= 0.003 * (first / (1 - 0.9 ** count)) / (np.sqrt(second / (1 - 0.999 ** count)) + 1e-8)
    network = Network(mean, spread, tuple(weights))
    if len(inputs) == learn:
        return network
    rest = network.outputs(inputs[learn:])
    temperature = min(np.geomspace(0.25, 16, 61), key=lambda t: log_loss(rest / t, labels[learn:]))
    return Network(mean, spread, tuple(weights), float(temperature))


def score_documents(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """doc_id and score for each row of ``docs``: the probability that its text would be labelled 1.

    ``labels`` (doc_id, label) names the documents to learn from, at most
    ``max_training`` of them, picked by a hash of their id. Word vectors come
    from all texts. Null texts are empty, and empty ones are scored like others.
    """
    table = word_vectors(docs)
    pooled = stage(map_texts(docs, ["doc_id"], lambda texts: [list(pool(texts, table))], "inputs array<float>"), "pooled")
    known = labels.where("label is not null").select(F.col("doc_id").alias("_labelled"), F.col("label").cast("int").alias("label"))
    order = [F.xxhash64("_labelled"), "_labelled"]
    sample = pooled.join(known.orderBy(*order).limit(max_training), F.col("doc_id") == F.col("_labelled")).orderBy(*order).select(
        "inputs", "label").limit(max_training).toPandas()
    inputs = np.array(sample["inputs"].tolist(), np.float64).reshape(-1, 2 * SIZE + 1)
    network = train(inputs, sample["label"].to_numpy(np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("inputs").flatten().to_numpy().reshape(-1, 2 * SIZE + 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.probabilities(inputs))], names=["doc_id", "score"])

    return pooled.mapInArrow(score, StructType([docs.schema["doc_id"], *StructType.fromDDL("score double").fields]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents, by a checksum of their id, whose labels are not learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def scored_documents_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The quality of all documents; a fifth of the labels is held out to measure it."""
    tables = Tables(spark, base)
    known = tables["labels"].where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return score_documents(tables["documents"], known).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
