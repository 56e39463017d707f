"""Packing token sequences of many lengths into as few fixed-size sequences as possible.

Best-fit decreasing places the longest pieces first, each into the fullest
open sequence that still has room. All pieces of one length are alike, so the
plan needs only how many there are of each length: at most ``capacity``
numbers, whatever the size of the corpus. Spark counts and numbers the pieces
and looks up each one's place in the plan.
"""

from __future__ import annotations

from collections import defaultdict, deque
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.batches import map_texts
from larder.llm.numbering import running_total
from larder.llm.tokens import ChunkEncoder, tokenizer_file
from larder.operators.staging import stage
from larder.sources import Tables

CAPACITY = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "word_bpe_49k.json"


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.spans: dict[int, deque] = defaultdict(deque)

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.spans[room].append((first, count))
            self._change(room, count)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to ``most`` consecutive sequences with exactly ``room`` left: first number and count."""
        first, count = self.spans[room].popleft()
        if count > most:
            self.spans[room].appendleft((first + most, count - most))
            count = most
        self._change(room, -count)
        return first, count

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.tree[at] += by
            at //= 2

    def tightest(self, length: int) -> int:
        """The smallest remaining capacity of ``length`` or more, 0 if no open sequence fits."""
        at = length + self.leaves
        while not self.tree[at]:
            while at & 1:  # a right child: what follows lies further up
                at //= 2
            if not at:
                return 0
            at += 1
        while at < self.leaves:
            at *= 2
            at += not self.tree[at]
        return at - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first piece, first sequence, pieces per sequence, offset) in that order.

    Piece k of a length, counted from the row's first, goes to the row's first
    sequence plus k // per-sequence, behind the offset and k % per-sequence
    others. The number of rows depends on the capacity, not on the counts.
    """
    plan, opened, sequences = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = opened.tightest(length)
            each = (room or capacity) // length
            wanted = -(-left // each)
            if room:
                first, count = opened.take(room, wanted)
            else:
                room, first, count = capacity, sequences, wanted
                sequences += wanted
            placed = min(left, count * each)
            plan.append((length, done, first, each, capacity - room))
            full = placed // each
            opened.add(room - each * length, first, full)
            if placed % each:
                opened.add(room - placed % each * length, first + full, 1)
            done, left = done + placed, left - placed
    return np.array(plan, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the end marker, cut into pieces of at most ``capacity``.

    Columns doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def compute(texts):
        encoder = ChunkEncoder.of(tokenizer)
        rows = []
        for at, text in enumerate(texts):
            ids = encoder.encode(text) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                cut = ids[start:start + 4 * capacity]
                row = (at, piece, start // 4, len(cut) // 4, crc32(cut))
                rows.append((*row, np.frombuffer(cut, "<i4")) if with_ids else row)
        return list(zip(*rows))

    added = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_texts(docs, ["doc_id"], compute, added, explode=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ids_crc32 and more) with sequence_id and offset.

    Sequences are gapless from offset 0 and hold at most ``capacity`` tokens.
    Rows may repeat and ids may be null: each row gets a place of its own.
    """
    pieces = stage(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    lengths, firsts = plan[:, 0], plan[:, 1]
    # One ascending key for (shorter later, piece number): rows of a length are consecutive.
    begins = {int(n): int(np.searchsorted(-lengths, -n)) for n in np.unique(lengths)}
    ends = {int(n): int(np.searchsorted(-lengths, -n, "right")) for n in np.unique(lengths)}
    numbered = running_total(pieces, ["length"], F.lit(1), ["doc_id", "piece", "ids_crc32"], "_number")
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])
    arrow = to_arrow_schema(schema)

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            row = np.empty(len(length), np.int64)
            for n in np.unique(length).tolist():
                of = length == n
                lo, hi = begins[n], ends[n]
                row[of] = lo + np.searchsorted(firsts[lo:hi], number[of], "right") - 1
            k, each = number - firsts[row], plan[row, 3]
            made = [pa.array(plan[row, 2] + k // each), pa.array(plan[row, 4] + k % each * length)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*batch.columns[:-1], *made], arrow)], schema=arrow)

    return numbered.mapInArrow(place, schema)


def packed_documents_from_tables(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = Tables(spark, base)["documents"]
    return pack(token_pieces(docs, tokenizer or tokenizer_file(TOKENIZER)))
