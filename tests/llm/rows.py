"""Small made-up documents with odd rows, shared by the tests of corpus preparation."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, _text string"


def documents(spark, texts, ids=None, sources=None):
    """A documents table with two extra columns whose names clash with working names."""
    ids = ids if ids is not None else range(len(texts))
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), "x", "y") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", " \n\t", "One", "one two", "Ünï çødé über", "a " * 500, "x" * 5000, "same text here", "same text here"]
