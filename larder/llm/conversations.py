"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system message followed by pairs of a user
and an assistant message. Rows may be kept, given another role or deleted, and
empty messages may be inserted. Every edit has an integer cost, so the ways to
repair a conversation form a lattice: a node says how many rows are used up and
which role was written last, an arc is an edit.

An auction finds the cheapest way. Each node has a price, a lower bound of what
is left to pay. A path grows from its start along the arc that costs least
together with the price behind it. Where every arc costs more than the node's
price, the price rises to the least of them and the path steps back. When the
path reaches an end, the prices along it are exact. Every cheapest repair uses
tight arcs alone, those whose cost equals the difference of two exact prices,
and of those the one with the least letter is followed.

Long conversations are searched in blocks from the last to the first, so the
time grows with their length, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.batches import BATCH_ROWS, SLICE_ROWS, content_key
from larder.operators.staging import stage

SPACE = r"[\x20\x09-\x0D]"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What was written last: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that may follow, other than a first system message, and its name.
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What is left to insert behind the last row.
AT_END = (0, 2 * INSERT, INSERT, 0)
# A row's code: its role's initial (0 if none fits), then whether it must go or is truncated.
MUST_GO, CUT_SHORT = 4, 8
BLOCK = 32

COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def after(last: int, initial: int) -> int | None:
    """What is written last once a message with this initial follows, or None if it may not."""
    return initial if initial and (initial == FOLLOWING[last] or initial == SYSTEM and last == NOTHING) else None


class Block:
    """The lattice of some consecutive rows; ``behind`` holds the exact prices of the four nodes after them."""

    def __init__(self, rows: bytes, behind: tuple[int, ...]):
        self.rows, self.end = rows, 4 * len(rows)
        least = min(behind)
        self.price = [0] * self.end + list(behind)
        self.exact = [False] * self.end + [True] * 4
        for at in range(len(rows) - 1, -1, -1):  # every row costs at least this much, whatever is done with it
            least += DELETE if rows[at] & MUST_GO else TRUNCATED if rows[at] & CUT_SHORT else 0
            self.price[4 * at:4 * at + 4] = [least] * 4

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edits at a node as (letter, cost, next node), by letter."""
        code, last = self.rows[node // 4], node % 4
        base = node - last
        found = [("D", DELETE, node + 4), ("I", INSERT, base + FOLLOWING[last])]
        if not code & MUST_GO:
            extra = TRUNCATED if code & CUT_SHORT else 0
            kept = after(last, code & 3)
            if kept is not None:
                found.append(("K", extra, base + 4 + kept))
            found.append(("R", REROLE + extra, base + 4 + FOLLOWING[last]))
        return found

    def settle(self, start: int) -> int:
        """The exact price of a node, found by growing and shrinking a path from it."""
        price, path = self.price, [start]
        while not self.exact[path[-1]]:
            node = path[-1]
            best, to = min((cost + price[n], n) for _, cost, n in self.arcs(node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for node in path:
            self.exact[node] = True
        return price[start]

    def trace(self, last: int) -> tuple[str, int]:
        """The least letters of a cheapest repair from the first row on, and what it writes last."""
        node, letters = last, []
        self.settle(node)
        while node < self.end:
            for letter, cost, to in self.arcs(node):
                if self.price[node] == cost + self.price[to] and self.price[node] == cost + self.settle(to):
                    letters.append(letter)
                    node = to
                    break
        return "".join(letters), node - self.end


@lru_cache(maxsize=100_000)
def _repair_short(rows: bytes) -> tuple[int, str]:
    return _repair(rows)


def _repair(rows: bytes) -> tuple[int, str]:
    starts = range(0, len(rows), BLOCK)
    behind = [AT_END]
    for at in reversed(starts[1:]):
        block = Block(rows[at:at + BLOCK], behind[-1])
        behind.append(tuple(block.settle(last) for last in range(4)))
    cost, last, audit = 0, NOTHING, []
    for at, prices in zip(starts, reversed(behind)):
        block = Block(rows[at:at + BLOCK], prices)
        if not at:
            cost = block.settle(last)
        letters, last = block.trace(last)
        audit.append(letters)
    return cost, "".join(audit) + "I" * (AT_END[last] // INSERT)


def cheapest_repair(rows: bytes) -> tuple[int, str]:
    """The least cost of repairing rows of these codes, and the edits' initials, the first in ASCII order."""
    return _repair_short(rows) if len(rows) <= BLOCK else _repair(rows)


class Summary:
    """What is known of a conversation after its rows went by; it grows by one byte for each row."""

    def __init__(self):
        self.codes, self.turns, self.first, self.turn = bytearray(), 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.turn
            self.turn = turn
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        self.codes.append(INITIALS.get(initial, 0) | {None: 0, "truncated": CUT_SHORT}.get(fault, MUST_GO))

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.turns
        cost, audit = cheapest_repair(bytes(self.codes))
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit


class RepairedText:
    """Hashes the repaired messages while the rows go by."""

    def __init__(self, audit: str):
        self.hash, self.audit, self.at, self.last, self.any = sha256(), audit, 0, NOTHING, False

    def _write(self, role: str, text: str) -> None:
        self.hash.update(("\n" * self.any + f"{role}:{text}").encode("utf-8", "replace"))
        self.any = True

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.last = FOLLOWING[self.last]
            self._write(NAMES[self.last], "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.last = INITIALS[role[0]] if edit == "K" else FOLLOWING[self.last]
            self._write(role if edit == "K" else NAMES[self.last], text)

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    made = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

    for row in rows:
        made.append(row)
        if len(made) == SLICE_ROWS:
            yield batch()
            made = []
    if made:
        yield batch()


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    summary, of = None, None
    for conversation, turn, initial, fault in rows:
        if summary is None or conversation != of:
            if summary:
                yield of, *summary.row()
            summary, of = Summary(), conversation
        summary.add(turn, initial, fault)
    if summary:
        yield of, *summary.row()


def _hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
    text = head = None
    for conversation, counts, audit, role, said in rows:
        if counts is not None:
            if text:
                yield *head, text.digest()
            head, text = (conversation, *counts.values(), audit), RepairedText(audit)
        else:
            text.add(role, said)
    if text:
        yield *head, text.digest()


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conv_id of ``messages`` (conv_id, turn, role, text) with its faults and cheapest repair.

    Rows follow each other by turn, then role, then text; null turns come
    first, and a null role or text is one space. A row's first fault counts:
    blank (nothing but white space), duplicate (role and text came before in
    the conversation) or truncated (no ``.``, ``!`` or ``?`` at the end). gaps
    is the number of missing turns, illegal the number of neighbours whose
    roles don't follow each other. audit has a letter for each edit: Keep,
    Rerole, Delete or Insert. repaired_sha256 is the hash of the repaired
    ``role:text`` lines. Messages without a conv_id form one conversation.

    Messages are put in order by range, so a very long conversation is spread
    over many tasks while its duplicates are sought. One task then streams
    through it, keeping a byte for each row, because its hash can only be made
    in order. The session's Arrow batches are kept small from here on, as in
    ``map_texts``.
    """
    conf = messages.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= SLICE_ROWS:
        conf.set(BATCH_ROWS, SLICE_ROWS)
    said = messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = stage(said.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        F.monotonically_increasing_id().alias("at"), "*", content_key().alias("key"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?]{SPACE}*\z")).alias("cut")), "messages")
    first = ordered.groupBy("conv_id", "role", "key").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    slim = ordered.join(first, "at", "left").select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "at")
    id_type = messages.schema["conv_id"]
    summed = StructType([id_type, *StructType.fromDDL(f"{COUNTS}, audit string").fields])
    sums = stage(slim.repartition("conv_id").sortWithinPartitions("conv_id", "at").drop("at").mapInArrow(
        lambda batches: _in_batches(_summaries(_rows(batches)), to_arrow_schema(summed)), summed), "repairs")
    names = [c.split()[0] for c in COUNTS.split(", ")]
    heads = sums.select("conv_id", F.lit(-1).cast("long").alias("at"), F.struct(*names).alias("counts"), "audit",
                        F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    lines = ordered.select("conv_id", "at", F.lit(None).cast(heads.schema["counts"].dataType).alias("counts"),
                           F.lit(None).cast("string").alias("audit"), "role", "text")
    hashed = StructType([*summed.fields, *StructType.fromDDL("repaired_sha256 string").fields])
    return heads.union(lines).repartition("conv_id").sortWithinPartitions("conv_id", "at").drop("at").mapInArrow(
        lambda batches: _in_batches(_hashes(_rows(batches)), to_arrow_schema(hashed)), hashed)
