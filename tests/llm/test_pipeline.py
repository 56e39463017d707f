from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages_hand_on_what_they_keep(spark, tmp_path):
    quote = prose(500, 150, 9999)
    clean = [prose(i, 200, 9999) for i in range(12)]
    texts = clean + [clean[0], clean[0].replace(" w1", " w2", 1), "too short", None] + [f"{prose(i, 90, 9999)} {quote}" for i in range(50, 52)]
    docs = documents(spark, texts, sources=["a", "b", None] * 6)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == spark.read.parquet(str(tmp_path / "documents.parquet")).columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"]) == {*range(14), 16, 17}
    assert {*range(12), 16, 17} <= set(kept["near copies"]) and 12 not in kept["near copies"]
    assert all(kept["repeated passages"][i] == clean[i] for i in range(1, 12))
    assert all(quote[:400] not in t for t in kept["repeated passages"].values())
    assert all(text in kept["repeated passages"][i] for i, text in kept["source mix"].items())
    sequences = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert len(r.ids) == r.length
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(sequences.values()) // 2048)


def test_repeats_of_many_short_words_are_cut(spark, tmp_path):
    quote = prose(600, 60, 99)
    docs = documents(spark, [f"{prose(i, 90, 9999)} {quote}" for i in range(2)])
    left = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()
    assert len(quote) < 400 and [r.text for r in sorted(left)] == [f"{prose(i, 90, 9999)} " for i in range(2)]


def test_extra_columns_pass_through_whatever_their_names(spark, tmp_path):
    extra = {"spans": "1", "removed_lines": "2", "_key": "3", "_id": "4", "words": "5", "size": "6"}
    docs = documents(spark, [prose(i, 200, 9999) for i in range(6)])
    for name, value in extra.items():
        docs = docs.withColumn(name, F.lit(value))
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert {tuple(r[c] for c in extra) for r in docs.collect()} == {tuple(extra.values())}
