import random
from collections import Counter
from hashlib import sha256

import pytest

from larder.llm import repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow_removal(texts, length):
    """Every text without the bytes of passages that start at least twice, and its removed runs."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(1 for r in bytes(gone).split(b"\0") if r)))
    return out


def test_passages_on_the_transform_match_counting():
    rng = random.Random(1)
    for _ in range(200):
        length = rng.choice([1, 2, 3, 8, 20])
        parts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(40))) for _ in range(5)] + [b"ab" * rng.randrange(1, 20)]
        times = [rng.choice([1, 1, 2]) for _ in parts]
        seen = Counter()
        for p, n in zip(parts, times):
            for i in range(len(p) - length + 1):
                seen[p[i:i + length]] += n
        assert [s.tolist() for s in repeats.repeated_starts(parts, times, length)] == [
            [i for i in range(len(p) - length + 1) if seen[p[i:i + length]] > 1] for p in parts]


@pytest.fixture(scope="module")
def texts():
    quote, rng = prose(77, 120, 9999), random.Random(5)
    made = [f"{prose(i, 30 + i * 3, 9999)} é{quote[:350 + 3 * i]} {prose(-i, 50, 9999)}" for i in range(40)]
    for i in range(20):
        edited = made[i].split()
        edited[rng.randrange(len(edited))] = "edit"
        made.append(" ".join(edited))
    return ODD_TEXTS + made + [made[0]] * 3 + ["ab" * 210, "x" * 399, prose(1, 90) * 3]


def test_removal_matches_counting_every_passage(spark, texts):
    got = {r.doc_id: r for r in repeats.measure_repeats(documents(spark, texts)).collect()}
    for i, (left, runs) in enumerate(slow_removal(texts, 400)):
        size = len((texts[i] or "").encode())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            size, size - len(left), runs, sha256(left).hexdigest()), i
    assert sum(r.n_spans > 0 for r in got.values()) > 40


def test_crowded_segments_give_the_same_spans(spark, texts):
    docs = documents(spark, texts)

    def covered(found):
        return {bytes(r.key): {b for begin, end in r.spans for b in range(begin, end)} for r in found.collect()}

    assert covered(repeats.repeated_spans(docs, crowd=2)) == covered(repeats.repeated_spans(docs))


def test_texts_are_cut_and_rows_stay(spark, texts):
    docs = documents(spark, texts, ids=[None, *range(1, len(texts))])
    cleaned = repeats.without_repeats(docs)
    assert cleaned.columns == docs.columns
    wanted = Counter(left.decode("utf-8", "ignore") for left, _ in slow_removal(texts, 400))
    rows = cleaned.collect()
    assert Counter(r.text for r in rows) == wanted and all(r.n_chars == len(r.text) for r in rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_passages_of_enough_words_are_cut_too(spark):
    shared = {n: prose(1000 + n, n, 99) for n in (50, 51, 60)}
    bytes_only = prose(7, 1, 9) + "y" * 420
    parts = [*shared.values(), bytes_only]
    texts = [f"{prose(i, 30, 9999)}\n{parts[i % 4]}  {prose(-i - 1, 30, 9999)}" for i in range(8)] + ODD_TEXTS + ["a b " * 27]
    assert all(len(p) < 400 for p in shared.values())
    for part in parts:
        assert sum(part in (t or "") for t in texts) == 2
    found = {r.doc_id: r.text for r in repeats.without_repeats(documents(spark, texts), words=51).collect()}
    for i in range(8):
        assert "y" * 20 not in found[i]
        if i % 4 < 3:
            assert found[i] == (texts[i].replace(parts[i % 4], "") if i % 4 else texts[i])
    assert [found[8 + i] for i in (3, 4, 5, 8, 9)] == [ODD_TEXTS[i] for i in (3, 4, 5, 8, 9)]
    assert found[18].strip() == ""


def test_crowded_words_give_the_same_spans(spark, texts):
    def covered(found):
        return {bytes(r.key): {w for begin, end in r.spans for w in range(-(-begin // 8), end // 8)} for r in found.collect()}

    docs = documents(spark, texts)
    assert covered(repeats.repeated_spans(docs, 51, 2, True)) == covered(repeats.repeated_spans(docs, 51, by_word=True)) != {}


def test_removed_bytes_equal_a_count_of_every_passage(spark, small_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    times = Counter(hash(t[i:i + 400]) for t in texts.values() for i in range(len(t) - 399))
    for r in repeats.repeats_from_tables(spark, small_dir).collect():
        text, end, kept = texts[r.doc_id], 0, bytearray()
        for i in range(len(text)):
            if i + 400 <= len(text) and times[hash(text[i:i + 400])] > 1:
                end = i + 400
            if i >= end:
                kept.append(text[i])
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), len(text) - len(kept), sha256(kept).hexdigest())
