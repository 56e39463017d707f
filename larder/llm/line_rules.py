"""Quality rules: wording rules inside a text, and lines that one host repeats everywhere.

Menus, notices and other page furniture are lines that many different
documents of one host share. Each document's lines are hashed, and distinct
documents are counted per host and line. Lines above the limit are removed. A
document that loses most of its words that way has no content of its own and
is rejected.

Equal documents count once. So do near copies of one text, so that a clean text
that was copied often stays. A document is such a copy if it has no words of its
own: every line of it, or a part of the line, is known from several other
documents. Copies count under the longest line that they share.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from larder.llm.batches import ROW, map_texts, with_row_number
from larder.operators.staging import stage
from larder.sources import Tables

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distinct documents of one host that may share a line.
LINE_LIMIT = 50
# A line, or a part of one, is known if more than this part of the limit, and more than one document, has it.
KNOWN_PART = 0.1
# Words in lines that are not known, not even in part, which make a document more than a copy.
MIN_OWN_WORDS = 8
# Parts that a line is compared by, if it has twice as many words.
PARTS = 4
# Share of its words that a document must still have without the removed lines.
MIN_SHARE_LEFT = 0.3

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lines array<long>, line_words array<long>, parts array<array<long>>")


def line_hash(words: list[bytes]) -> int:
    """Signed hash of a line without regard to white space and ASCII case."""
    return xxh3_64_intdigest(b" ".join(words).lower()) - 2**63


def line_parts(lines: list[list[bytes]], hashes: list[int], at: int) -> list[int]:
    """Hashes that a changed line still shares with the original: its parts or, for a short line, both neighbours together."""
    words = lines[at]
    if len(words) < 2 * PARTS:
        return [line_hash([b"%d" % h for h in (*hashes[max(0, at - 1):at], 0, *hashes[at + 1:at + 2])])]
    return [line_hash(words[len(words) * i // PARTS:len(words) * (i + 1) // PARTS]) for i in range(PARTS)]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure(text: bytes | None) -> tuple:
    """The columns of MEASURES for one text; ``lines`` holds each different line with a word once."""
    text = text or b""
    words = text.split()
    seen, repeats, lines = set(), 0, []
    for line in text.split(b"\n"):
        if found := line.split():
            repeats += line in seen
            seen.add(line)
            lines.append(found)
    hashes, counts, parts = [line_hash(w) for w in lines], Counter(), {}
    for at, (name, found) in enumerate(zip(hashes, lines)):
        counts[name] += len(found)
        if name not in parts:
            parts[name] = line_parts(lines, hashes, at)
    letters = len(text.translate(None, SPACES).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), letters, symbols, repeats, repeated_words(words), list(counts), list(counts.values()), list(parts.values())


def _renamed(counted: DataFrame) -> DataFrame:
    return counted.withColumnsRenamed({"source": "host", "line": "common"})


def _same_line() -> Column:
    return F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common"))


def judge_documents(docs: DataFrame, line_limit: int = LINE_LIMIT, min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text and ROW) with its measures and verdict.

    Adds base_failed, words_removed, removed_lines (hashes) and kept. A null
    text counts as empty and fails the rules; documents without a source form a
    host of their own. Repeated rows are judged alike.
    """
    rows = stage(map_texts(docs, [ROW, "doc_id", "source"], lambda texts: list(zip(*map(measure, texts))), MEASURES), "measures")
    known_from = max(1, int(KNOWN_PART * line_limit))
    content = F.xxhash64(F.array_sort("lines")).alias("content")
    lines = rows.select(ROW, "source", content, F.inline(F.arrays_zip("lines", "line_words"))).withColumnsRenamed(
        {"lines": "line", "line_words": "words"})
    shared = stage(lines.select("source", "line", "content").distinct().groupBy("source", "line").count().where(
        F.col("count") > known_from), "known-lines")
    # Only documents with a line that might go are looked at more closely.
    asked = stage(lines.join(_renamed(shared.where(F.col("count") > line_limit)), _same_line()).groupBy(ROW, "source", "content").agg(
        F.collect_list(F.struct("line", "words")).alias("wide")), "shared-lines")
    closer = rows.select(ROW, F.arrays_zip("lines", "line_words", "parts").alias("all")).join(asked, ROW).select(
        ROW, "source", "content", F.inline("all")).withColumnsRenamed({"lines": "line", "line_words": "words"})
    parts = closer.select("source", F.explode("parts").alias("line"), "content").distinct().groupBy("source", "line").count().where(
        F.col("count") > known_from)
    fresh = closer.join(_renamed(shared), _same_line(), "left_anti").select(ROW, "source", "words", F.col("line").alias("whole"), F.explode("parts").alias("line"))
    own = fresh.join(_renamed(parts), _same_line(), "left").groupBy(ROW, "whole").agg(
        F.first("words").alias("words"), F.count("common").alias("known")).where("known = 0").groupBy(ROW).agg(F.sum("words").alias("own_words"))
    document = F.when(F.col("own_words") >= MIN_OWN_WORDS, F.col("content")).otherwise(F.array_max(F.transform("wide", lambda w: F.struct(w["words"], w["line"])))["line"])
    told = stage(asked.join(own, ROW, "left").select(ROW, "source", document.alias("document"), F.inline("wide")), "told-apart")
    common = told.select("source", "line", "document").distinct().groupBy("source", "line").count().where(F.col("count") > line_limit)
    removed = told.join(_renamed(common), _same_line()).groupBy(ROW).agg(
        F.sum("words").alias("words_removed"), F.collect_list("line").alias("removed_lines"))
    left = F.col("n_words") - F.col("words_removed")
    return rows.drop("lines", "line_words", "parts").join(removed, ROW, "left").withColumn(
        "words_removed", F.coalesce("words_removed", F.lit(0))).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).withColumn(
        "kept", ~F.col("base_failed") & (left >= min_share_left * F.col("n_words")))


def clean_documents(docs: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """The kept rows of ``docs`` without the lines that their host repeats; n_chars follows the text."""
    docs = with_row_number(docs)
    verdicts = judge_documents(docs, line_limit).where("kept").select(F.col(ROW).alias("_corpus_judged"), F.col("removed_lines").alias("_corpus_removed"))
    judged = docs.join(verdicts, F.col(ROW) == F.col("_corpus_judged"))

    def compute(texts, removed):
        out = []
        for text, lines in zip(texts, removed):
            if lines:
                lines = set(lines)
                text = b"\n".join(x for x in text.split(b"\n") if not (w := x.split()) or line_hash(w) not in lines)
            out.append(text.decode("utf-8", "replace"))
        return out, [len(t) for t in out]

    columns = [c for c in docs.columns if c != ROW]
    same = [c for c in columns if c not in ("text", "n_chars")]
    return map_texts(judged, same, compute, "text string, n_chars long", also=[F.col("_corpus_removed")]).select(*columns)


def judged_documents_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = Tables(spark, base)["documents"].withColumn(ROW, F.monotonically_increasing_id())
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept", "words_removed")
