import random
from collections import Counter
from hashlib import sha256

from larder.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, at string, key string"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def plain_repair(rows):
    """Cost and letters of the cheapest repair, from the last row to the first, keeping whole strings."""
    best = [(0, ""), (4, "II"), (2, "I"), (0, "")]
    for code in reversed(rows):
        found = []
        for last in range(4):
            ways = [(3 + best[last][0], "D" + best[last][1])]
            if not code & cv.MUST_GO:
                extra, to = bool(code & cv.CUT_SHORT), cv.FOLLOWING[last]
                ways.append((2 + extra + best[to][0], "R" + best[to][1]))
                kept = code & 3
                if kept and (kept == to or kept == cv.SYSTEM and last == cv.NOTHING):
                    ways.append((extra + best[kept][0], "K" + best[kept][1]))
            found.append(min(ways))
        for _ in range(4):
            found = [min(found[q], (2 + found[cv.FOLLOWING[q]][0], "I" + found[cv.FOLLOWING[q]][1])) for q in range(4)]
        best = found
    return best[0]


def test_auction_finds_the_least_of_the_cheapest_repairs():
    rng = random.Random(1)
    for size in [*range(12)] * 200 + [100, 200]:
        rows = bytes(rng.choice((0, 1, 2, 2, 3, 3)) | rng.choice((0, 0, 0, 4, 8)) for _ in range(size))
        assert cv.cheapest_repair(rows) == plain_repair(rows)


def plain_row(messages):
    """What the operator returns for one conversation, worked out row by row."""
    rows = sorted(((t, *(" " if x is None else x for x in said)) for t, *said in messages), key=lambda m: (m[0] is not None, m[0] or 0, m[1:]))
    seen, codes, faults = set(), [], Counter()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\r\x0b\x0c")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        codes.append(cv.INITIALS.get(role[:1], 0) | {None: 0, "truncated": cv.CUT_SHORT}.get(fault, cv.MUST_GO))
    cost, audit = plain_repair(bytes(codes))
    kept, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            kept.append((role if edit == "K" else "assistant" if kept and kept[-1][0][0] == "u" else "user", text))
    turns = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def test_repairs_equal_a_plain_version(spark):
    # made-up messages with missing, repeated, empty and cut ones
    rng, rows = random.Random(3), []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randrange(1, 9)) if conversation != 7 else range(300):
            role = rng.choice([None, "", "system", "tool", "user", "assistant"]) if rng.random() < 0.3 else "ua"[turn % 2]
            text = rng.choice([None, "", " \n", "Cut", "Same.", "Ça va? ", "x" * 3000 + "!"]) if rng.random() < 0.4 else f"Number {turn}."
            rows += [(conversation, rng.choice([turn, turn, turn, None]), ROLES.get(role, role), text, "x", "y")] * rng.choice([1, 1, 1, 2])
    got = cv.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    wanted = {c: plain_row([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r[0]: tuple(r)[1:] for r in got} == wanted and len(got) == len(wanted)


def test_no_messages(spark):
    assert cv.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
