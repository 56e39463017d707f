import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from larder.llm import quality_model as qm
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_contexts_and_pools_equal_a_plain_version(monkeypatch):
    texts = [None, b"", b"a b c", b"word", b"!! x,y " * 40, " ".join(ODD_TEXTS[5:8]).encode()]
    index = qm.index_vectors()
    numbers = [[crc32(w) % qm.WORDS for w in qm.TOKEN.findall(t or b"")] for t in texts]
    sums = np.zeros((qm.WORDS + 1, qm.SIZE), np.int64)
    for words in numbers:
        for i, w in enumerate(words):
            for near in words[max(0, i - qm.REACH):i] + words[i + 1:i + 1 + qm.REACH]:
                sums[w] += index[near]
    table = np.random.default_rng(0).random(sums.shape, np.float32)
    table[qm.GAP] = 0
    for at_once in (1 << 17, 7):
        monkeypatch.setattr(qm, "AT_ONCE", at_once)
        found = np.zeros_like(sums)
        qm.add_contexts(found, qm.word_numbers(texts)[0], index)
        assert (found[:qm.WORDS] == sums[:qm.WORDS]).all()
        for row, words in zip(qm.pool(texts, table), numbers):
            mean = sum((table[w] for w in words), np.zeros(qm.SIZE)) / max(1, len(words))
            both = sum((table[a] * table[b] for a, b in zip(words, words[1:])), np.zeros(qm.SIZE)) / max(1, len(words))
            assert np.allclose(row, [*mean, *both, np.log1p(len(words))], atol=1e-4)


def test_network_learns_a_bend_and_gives_calibrated_probabilities():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 4))
    chance = np.where(x[:, 0] * x[:, 1] > 0, 0.9, 0.2)  # no straight line parts the two
    y = (rng.random(6000) < chance).astype(int)
    found = qm.train(x[:4000], y[:4000]).probabilities(x[4000:])
    assert np.mean((found > 0.5) == (chance[4000:] > 0.5)) > 0.9
    assert abs(found.mean() - y[4000:].mean()) < 0.05 and np.mean((found - chance[4000:]) ** 2) < 0.03


def test_held_out_junk_is_told_from_prose(spark):
    # made-up junk: shouting, symbols and one word over and over
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: " ".join([t.split()[0]] * 60)]
    rng = random.Random(5)
    texts = [prose(i, 60) if i % 3 else rng.choice(junk)(prose(i, 60)) for i in range(500)]
    docs = documents(spark, texts + ODD_TEXTS + [texts[0]], [*range(500 + len(ODD_TEXTS)), None])
    labels = docs.where("doc_id < 400").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("label"))
    rows = qm.score_documents(docs, labels.unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, label int"))).collect()
    assert len(rows) == 501 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    unseen = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if r.doc_id is not None and 400 <= r.doc_id < 500]
    assert sum(unseen) / len(unseen) > 0.95


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["a b", None])
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert [r.score for r in qm.score_documents(docs, labels.limit(0)).collect()] == [0.5, 0.5]
    assert all(r.score > 0.5 for r in qm.score_documents(docs, labels).collect())
    assert qm.score_documents(docs.limit(0), labels).count() == 0
