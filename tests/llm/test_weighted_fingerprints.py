from collections import Counter
from hashlib import sha256

from larder.llm import weighted_fingerprints as wf
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow_likeness(a, b):
    a, b = (Counter({w: n * len(w) for w, n in Counter(t.split()).items()}) for t in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_estimates_generalised_jaccard():
    errors = []
    for seed in range(40):
        words = prose(seed, 300, 5000).split()
        a, b = " ".join(words), " ".join(words[:seed * 7] + prose(seed + 100, 300 - seed * 7, 5000).split())
        found = wf.likeness(wf.fingerprint(a.encode()), wf.fingerprint(b.encode()))
        errors.append(found - slow_likeness(a, b))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.02


def test_edited_texts_follow_the_order_of_ids(spark):
    texts = ODD_TEXTS + [prose(i, 30 + i) for i in range(90)]
    ids = [7 * i for i in range(len(texts))]
    got = {r.doc_id: r for r in wf.fingerprint_documents(documents(spark, texts, ids)).collect()}
    assert len(got) == len(texts)
    for i, text in zip(ids, texts):
        text, following, r = text or "", texts[(i // 7 + 1) % len(texts)] or "", got[i]
        cut = len(text) // 4
        assert r.n_chars == len(text)
        assert r.edited_sha256 == sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and (len(text) < 100 or r.near_edited > r.near_next or text == following)
    assert got[56].fingerprint == got[63].fingerprint and got[56].near_next == 1


def test_null_repeated_and_missing_ids(spark):
    rows = wf.fingerprint_documents(documents(spark, ["a b", "c d", "c d", None], [None, 4, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 3), (4, 0), (4, 3), (4, 3)]
    assert wf.fingerprint_documents(documents(spark, ["only one"])).first().near_next == 1
    assert wf.fingerprint_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_long_texts_without_a_common_word_are_unlike():
    texts = [" ".join(f"{letter}{i}" for i in range(100_000)).encode() for letter in "xy"]
    assert wf.likeness(*map(wf.fingerprint, texts)) < 0.05
