import os
from collections import Counter

from larder.llm.token_totals import BYTES, TokenLedger

CHANGE = "doc_id long, seq int, op string, source string, lang string, text string, version string"


def totals(ledger):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in ledger.totals().collect() if r.version == BYTES}


def recount(documents):
    found = Counter()
    for source, lang, text in documents.values():
        found[source, lang, "n"] += 1
        found[source, lang, "t"] += len((text or "").encode())
    return {(s, g): (found[s, g, "n"], found[s, g, "t"]) for s, g, _ in found}


def test_batches_add_up_to_a_full_recount(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), {"words": tokenizer, BYTES: None})
    assert ledger.totals().count() == 0
    batches = {
        "one": [(1, 1, "insert", "a", "en", "hello there", "x"), (2, 1, "insert", "a", None, None, "x"), (3, 1, "insert", None, "de", "é", "x"),
                (None, 1, "insert", "a", "en", "no id", "x"), (1, 1, "insert", "a", "en", "hello there", "x")],
        "two": [(1, 2, "revise", "b", "en", "moved", "x"), (3, 2, "delete", None, "de", None, "x"), (9, 1, "delete", "z", "en", None, "x"),
                (4, 1, "insert", "a", "en", "old", "x"), (4, 5, "revise", "a", "en", "the newest", "x"), (4, 3, "delete", "a", "en", None, "x")],
        "three": [],
    }
    present = {}
    for name, rows in batches.items():
        changes = spark.createDataFrame(rows, CHANGE)
        assert ledger.commit(name, changes) and not ledger.commit(name, changes)
        for doc_id, _, op, source, lang, text, _ in sorted((r for r in rows if r[0]), key=lambda r: r[1]):
            present.pop(doc_id, None)
            if op != "delete":
                present[doc_id] = (source, lang, text)
        assert totals(ledger) == recount(present)
    assert {r.doc_id for r in ledger.counts().collect()} == set(present)


def test_a_broken_attempt_does_not_count(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), {BYTES: None})
    changes = spark.createDataFrame([(1, 1, "insert", "a", "en", "abc", "x")], CHANGE)
    mark, ledger._mark = ledger._mark, lambda *_: False
    ledger.commit("one", changes)
    assert totals(ledger) == {}
    ledger._mark = mark
    assert ledger.commit("one", changes) and totals(ledger) == {("a", "en"): (1, 3)}
    assert not ledger._mark("one", "late attempt") and totals(ledger) == {("a", "en"): (1, 3)}
