import random
import re

from larder.llm import licenses
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_places(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    found = [(i, label) for label, p in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(p.split())] == p.split()]
    return len(words), found


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    vocabulary = "under the mit license apache license version 2 cc by nc other é".split()
    texts = ODD_TEXTS + [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(400))) for _ in range(60)]
    texts += ["x under the MIT-License; under the mit license", "Apache License, Version 2.0 | CC BY-NC 4.0", "under the mit\x7flicense"]
    for r in licenses.scan_licences(documents(spark, texts)).collect():
        n, found = slow_places(texts[r.doc_id])
        starts = [i for i, _ in found]
        base = {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and base <= {x for x in r.labels.split(",") if x} and 0 <= r.score <= 1


def test_changed_notices_are_found_with_their_span():
    notices = [(label, text) for label, _, text in licenses.NOTICES if len(text.split()) > 25]
    for label, text in notices:
        words = text.split()
        words[3] = "changed"
        row = licenses.LicenceScanner().scan(f"{prose(1, 50)} {' '.join(words)} {prose(2, 50)}".encode())
        assert label in row[5].split(",") and 0.8 <= row[6] <= 1
        assert any(s["label"] == label and 50 <= s["first"] <= 54 for s in row[7])
    assert licenses.LicenceScanner().scan(b"the software is in the public version of any other license")[5] == ""


def test_every_notice_names_its_own_licence_alone():
    scanner = licenses.LicenceScanner()
    for label, _, text in licenses.NOTICES:
        row = scanner.scan(f"first {text} last".encode())
        assert set(row[5].split(",")) == {label, *filter(None, row[4].split(","))}


def test_the_end_of_a_phrase_is_not_the_phrase():
    for text in ("4.0 International License", "version 2", "nc", "by nc", "the mit license", "license version 2"):
        assert licenses.LicenceScanner().scan(f"other words {text}".encode())[1:5] == (0, None, None, "")


def test_matching_statistics_are_the_longest_known_runs():
    scanner, rng = licenses.LicenceScanner(), random.Random(4)
    runs = {tuple(t[i:j]) for t in scanner.texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    vocabulary = [w for t in scanner.texts for w in t]
    for _ in range(50):
        words = []
        while len(words) < 60:
            text = rng.choice(scanner.texts)
            at = rng.randrange(len(text))
            words += text[at:at + rng.randrange(1, 15)] + [rng.choice(vocabulary)]
        longest = [max((n for n in range(end + 1) if tuple(words[end - n:end]) in runs), default=0) for end in range(len(words) + 1)]
        wanted = [(e, n) for e, n in enumerate(longest) if n >= 4 and (e == len(words) or longest[e + 1] <= n)]
        assert [(e, n) for e, n, _ in scanner.matches(words)[1]] == wanted
