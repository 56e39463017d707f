import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from larder.llm import simhash
from larder.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def slow_groups(ids, prints):
    group = {i: {i} for i in ids}
    for (a, x), (b, y) in combinations(zip(ids, prints), 2):
        if (x ^ y).bit_count() <= 2 and group[a] is not group[b]:
            merged = group[a] | group[b]
            group.update(dict.fromkeys(merged, merged))
    return {i: min(group[i]) for i in ids}


def test_groups_match_comparing_all_pairs(spark):
    texts = ODD_TEXTS + [prose(1, 300)] * 3
    for i in range(60):
        words = prose(i % 6, 400).split()
        words[i % 390] = f"edit{i}"
        texts.append(" ".join(words))
    prints = [slow_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[i].fp % 2**64 for i in range(len(texts))] == prints
    assert {i: r.component_id for i, r in got.items()} == slow_groups(range(len(texts)), prints)
    assert len({r.component_id for r in got.values()}) < len(texts) - 30


def test_close_pairs_are_complete(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(5)]
    prints = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(40)} | set(base)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    wanted = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d", "a b c d", "other words here now", None, "", "a b c d", "a b c d"],
                     ids=[5, 3, 7, 9, None, 3, None])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, "a b c d"), (7, "other words here now"), (9, None)]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_long_chains_become_one_component(spark):
    chain = spark.range(1, 200).select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    more = chain.union(spark.createDataFrame([(500, 501), (501, 500), (7, 7)], "a long, b long"))
    found = {r.node: r.root for r in connected_components(more).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}
