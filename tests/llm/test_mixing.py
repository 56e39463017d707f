from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import mixing
from larder.llm.batches import ROW
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_targets_share_the_excess():
    assert mixing.targets([100, 10, 10], [3, 1, 2], 180) == [140, 20, 20]
    assert mixing.targets([0, 100], [3, 1], 150) == [0, 150]
    assert mixing.targets([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])


def test_permutations_are_exact_and_invertible():
    for blocks in (1, 2, 3, 5, 64, 1000):
        found = mixing.permuted(np.arange(blocks), blocks, 5)
        assert sorted(found) == list(range(blocks))
        assert (mixing.permuted(found, blocks, 5, back=True) == np.arange(blocks)).all()
    assert (mixing.permuted(np.arange(1000), 1000, 5) != mixing.permuted(np.arange(1000), 1000, 6)).any()


def test_sources_reach_their_targets_to_the_word(spark):
    texts = ODD_TEXTS + [prose(i, i % 97 * 5) for i in range(300)]
    sources = [[None, "a", "b", "Z", "tiny"][i % 5 if i % 50 else 4] if i % 5 != 4 else "a" for i in range(len(texts))]
    docs = documents(spark, texts, sources=sources).withColumn(ROW, F.monotonically_increasing_id())
    rows, spans = mixing.mix_documents(docs, block_words=16)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in (rows := rows.collect()):
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(taken[s] == round(target[s]) <= 2 * size[s] for s in target)
    assert sum(taken.values()) == pytest.approx(1.5 * sum(size.values()), abs=3)
    assert {r.source: r.source_size for r in rows} == dict(size)
    again, _ = mixing.mix_documents(docs.repartition(5), block_words=16)
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in rows}


def test_mixed_texts_are_the_taken_words(spark):
    texts = ODD_TEXTS + [prose(i, i * 3).replace(" w1", " \n w1") for i in range(80)]
    docs = documents(spark, texts, ids=[None, *range(1, len(texts))], sources=["a", "b", None] * 30)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    found = defaultdict(list)
    for r in mixed.collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        found[r.doc_id].append(len(r.text.split()))
    rows, _ = mixing.mix_documents(docs.withColumn(ROW, F.monotonically_increasing_id()), block_words=16)
    assert {k: sum(v) for k, v in found.items()} == {r.doc_id: r.taken for r in rows.collect() if r.taken}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
