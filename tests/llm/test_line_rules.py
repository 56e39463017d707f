import random
import re
from collections import Counter

from pyspark.sql import functions as F

from larder.llm import line_rules
from larder.llm.batches import ROW
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(1 for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i]), len(repeated))


def test_measures_match_their_definition(spark):
    texts = ODD_TEXTS + ["a b c a b c d a b c\n# x\n# x\n\n \n \né* ü<>|", prose(1, 200, 4), "x\ry\x0bz\nx\ry\x0bz"]
    docs = documents(spark, texts).withColumn(ROW, F.monotonically_increasing_id())
    for r in line_rules.judge_documents(docs).collect():
        words, *_, repeated = wanted = slow_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted
        assert r.base_failed == (words < 50 or 100 * repeated > 50 * words)


def test_shared_lines_go_and_empty_shells_are_rejected(spark):
    menu = "Home | News | Contact\nAll pages of this made-up site carry this long notice " + prose(5, 60)
    own = [f"{prose(i, 70, 9999)}\n{menu}" for i in range(8)]
    shells = [f"{menu}\nonly {i}" for i in range(3)]
    copied = [f"{prose(99, 60, 9999)}\n{prose(98, 60, 9999)}"] * 12
    texts = own + shells + copied + [own[0]]
    sources = ["site"] * (len(texts) - 1) + [None]
    cleaned = line_rules.clean_documents(documents(spark, texts, sources=sources), line_limit=5)
    found = {r.doc_id: r for r in cleaned.collect()}
    assert set(found) == {*range(8), *range(11, 24)}
    assert [found[i].text for i in range(8)] == [t.split("\n")[0] for t in own]
    assert all(found[i].text == copied[0] for i in range(11, 23)) and found[23].text == own[0]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert line_rules.clean_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_many_shared_lines_do_not_hide_each_other(spark):
    texts, sources = [], []
    for host in range(5):
        menu = [prose(1000 * host + i, 8, 9999) for i in range(12)]
        texts += ["\n".join([*menu, prose(1000 * host + 100 + page, 8, 9999)]) for page in range(60)]
        sources += [f"site {host}"] * 60
    docs = documents(spark, texts, sources=sources).withColumn(ROW, F.monotonically_increasing_id())
    judged = line_rules.judge_documents(docs).collect()
    assert {(r.words_removed, r.kept) for r in judged} == {(96, False)}


def test_near_copies_count_as_one_document(spark):
    lines = [prose(i, 10, 9999) for i in range(40)]
    texts = ["\n".join([*lines[:i % 40], f"edit {i}", *lines[i % 40 + 1:]]) for i in range(70)]
    docs = documents(spark, texts).withColumn(ROW, F.monotonically_increasing_id())
    assert all(r.kept and r.words_removed == 0 for r in line_rules.judge_documents(docs).collect())


def test_menus_go_however_little_text_a_page_has(spark):
    for own_words in (9, 50, 400):
        menu = [prose(i, 100, 9999) for i in range(5)]
        texts = ["\n".join([*menu[:2], prose(page + 100, own_words, 9999), *menu[2:]]) for page in range(60)]
        docs = documents(spark, texts).withColumn(ROW, F.monotonically_increasing_id())
        assert {(r.words_removed, r.kept) for r in line_rules.judge_documents(docs).collect()} == {(500, own_words == 400)}


def test_near_copies_with_changed_words_stay(spark):
    rng, words = random.Random(8), prose(1, 400, 9999).split()
    texts = []
    for _ in range(80):
        changed = [rng.choice(("new", "other", "more")) + str(rng.randrange(99)) if rng.random() < 0.02 else w for w in words]
        texts.append("\n".join(" ".join(changed[i:i + n]) for i, n in zip(range(0, 400, 40), [40] * 10)))
    docs = documents(spark, texts).withColumn(ROW, F.monotonically_increasing_id())
    assert all(r.kept and r.words_removed == 0 for r in line_rules.judge_documents(docs).collect())
