import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from larder.llm import packing
from larder.llm.tokens import ChunkEncoder, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def slow_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_plan_equals_best_fit_decreasing():
    for seed in range(30):
        rng = random.Random(seed)
        lengths = [min(50, int(rng.expovariate(0.1)) + 1) for _ in range(rng.choice([1, 10, 300]))]
        counts, filled = Counter(lengths), defaultdict(list)
        plan = packing.best_fit_plan(counts, 50)
        for row, (length, first, sequence, each, offset) in enumerate(plan.tolist()):
            last = plan[row + 1, 1] if row + 1 < len(plan) and plan[row + 1, 0] == length else counts[length]
            for k in range(int(last) - first):
                filled[sequence + k // each].append((offset + k % each * length, length))
        for spans in filled.values():
            spans.sort()
            assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
        assert sorted(50 - sum(n for _, n in s) for s in filled.values()) == slow_best_fit(lengths, 50)


def test_ids_equal_those_of_the_tokenizer():
    texts = [t for t in ODD_TEXTS if t] + ["It's we're 'S'S don''t", "A.B,, c!?", "İstanbul ΑΣ ΑΣ. É é",
                                           "1234 x2y ½ ² _a_b", "<|endoftext|>", "a b\x1cc\x85d", "日本語 текст", "ªº µ"]
    encoder, tokenizer = ChunkEncoder(PATH), Tokenizer.from_file(PATH)
    for text in texts * 2:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pieces_give_back_every_document(spark):
    texts = ODD_TEXTS + [prose(i, i * 7) for i in range(40)] + [prose(1, 4000)]
    ids = [None, *range(1, len(texts))]
    pieces = packing.token_pieces(documents(spark, texts, ids), tokenizer_file("word_bpe_49k.json"), 256, with_ids=True)
    rows = packing.pack(pieces, 256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids) <= 256
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in zip(ids, texts)}
    for spans in sequences.values():
        assert sum(n for _, n in spans) <= 256
        assert all(o == sum(n for p, n in spans if p < o) for o, _ in spans)
    assert packing.pack(pieces.limit(0)).count() == 0
