import re
from collections import Counter, defaultdict

import numpy as np

from larder.llm import divergence
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs):
    """All rows of the report, with Python's whole numbers."""
    documents_with, counts, rows = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        words = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        documents_with[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    for lang, source in counts:
        kept = [t for t, n in documents_with[lang].items() if n >= 3]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def share(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p, shares, q = share(own[source]), {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        pairs = [(s, sum((p[t] - o[t]) ** 2 // o[t] for t in kept)) for s, o in shares.items() if s != source]
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if own[source][t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda r: (-r[1], r[0].encode()))
            rows |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(found, 1) if part == "pair" or i <= 200}
    return rows


def made_documents(spark):
    texts = ODD_TEXTS * 3 + [prose(i, 40, 900).replace("w", "Wé") .translate(str.maketrans("0123456789", "abcdefghij")) for i in range(90)]
    sources = [[None, "", "a", "b", "ß"][i % 5] for i in range(len(texts))]
    docs = documents(spark, texts, sources=sources)
    return docs.selectExpr("if(doc_id % 3 = 0, null, if(doc_id % 7 = 1, 'empty', 'en')) as lang", "source",
                           "if(doc_id % 7 = 1, '12 !', text) as text", "n_chars as value", "fp as term")


def test_report_equals_a_plain_version_even_where_terms_share_a_digest(spark):
    docs = made_documents(spark)
    wanted = plain_audit([tuple(r)[:3] for r in docs.collect()])
    for bits in (64, 4):
        got = [tuple(r) for r in divergence.audit_sources(docs, bits).collect()]
        assert set(got) == wanted and len(got) == len(wanted)


def test_shares_are_exact_for_large_counts():
    counts = [0, 5, 10**12, 7 * 10**14]
    total = 9 * 10**14 + 7
    assert divergence.shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_no_documents(spark):
    assert divergence.audit_sources(made_documents(spark).limit(0)).count() == 0
