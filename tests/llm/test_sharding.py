from collections import defaultdict
from zlib import crc32

import numpy as np

from larder.llm import sharding
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_differencing_matches_a_known_case_and_keeps_every_part():
    items = np.zeros((5, 2), np.int64)
    items[:, 0] = [8, 7, 6, 5, 4]
    part = sharding.differencing(items)[:, 0]
    assert sorted(items[part == p, 0].sum() for p in range(2)) == [14, 16]
    sizes = np.random.default_rng(1).integers(0, 10**6, (300, 7))
    found = sharding.differencing(sizes)
    assert (np.sort(found, axis=1) == np.arange(7)).all()
    totals = np.bincount(found.ravel(), sizes.ravel())
    assert totals.max() - totals.min() < totals.mean() / 50_000


def test_shards_are_even_whole_and_gapless(spark):
    texts = ODD_TEXTS + [prose(i, 5 + i % 90) for i in range(900)] + [prose(3, 40)] * 20
    rows = sharding.shard_documents(documents(spark, texts, ids=[None, *range(1, len(texts))]), 6).collect()
    assert len(rows) == len(texts)
    total, slots, of_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id or 0] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, crc32(text))
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[text].add(r.shard)
    assert max(total.values()) - min(total.values()) < 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())


def test_levels_of_partial_partitions(spark):
    groups = spark.range(1000).selectExpr("cast(cast(id as string) as binary) key", "id * 7919 % 1000 + 1 bytes")
    rows = sharding.balance_groups(groups, 4, bucket=6).collect()
    total = np.bincount([r.shard for r in rows], [r["bytes"] for r in rows])
    assert len(rows) == 1000 and total.max() - total.min() < 50
    assert sharding.balance_groups(groups.limit(0), 4).count() == 0


def test_written_shards_hold_every_document(spark, tmp_path):
    sharding.write_shards(documents(spark, ODD_TEXTS), str(tmp_path / "out"), 3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.doc_id, r.text) for r in back.collect()) == list(enumerate(ODD_TEXTS))
