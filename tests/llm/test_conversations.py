"""All conversations here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from cardlens.llm.conversations import START, WHOLE, best_edits, repaired_conversations

SPACE = " \t\n\x0b\f\r"


def cheapest(turns):
    """Cost and edits by trying all edits in order of (cost, edits); turns are (initial, must go, breaks off)."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (i, roles[-1:], "s" in roles)
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", i, roles + role))
        if i < len(turns):
            initial, gone, broken = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, roles))
            if not gone:
                heapq.heappush(heap, (cost + broken, edits + "K", i + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + broken, edits + "R", i + 1, roles + role))


def by_hand(rows):
    """Expected row of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits = cheapest(turns)
    repaired, at, needed = [], iter(rows), "user"
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(at)[1:]
        if edit == "D":
            continue
        if edit == "K" and role[0] == "s":
            repaired.append(f"{role}:{text}")
            continue
        repaired.append(f"{role if edit == 'K' else needed}:{text}")
        needed = "assistant" if needed == "user" else "user"
    return (gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_equals_trying_all_edits(spark):
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Hi.", "Why?", "And", "", None, " \n", "Yes! ", "é…", "b.\x0b"]
    rows = [
        (conv, draw.choice([None, *range(12)]) if conv % 3 == 0 else turn, draw.choice(roles if conv % 2 else roles[:2]), draw.choice(texts) if conv % 5 else f"{turn}.")
        for conv in range(200)
        for turn in range(draw.randrange(1, 14))
    ]
    rows += [(500, 1, "user", "w " * 200_000 + "end."), (500, 2, "assistant", "w " * 200_000), (None, 1, "user", "lost")] + rows[:20]
    df = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(999,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(df, ids).collect()}
    want = {conv: by_hand([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows} - {None}}
    want[999] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_long_conversation_is_repaired_in_stretches(spark):
    draw = random.Random(2)
    rows = [(turn, draw.choice(["user", "assistant"]), draw.choice([f"{turn}.", f"{turn}", "Again."])) for turn in range(1500)]
    df = spark.createDataFrame([(1, *r) for r in rows], "conv_id long, turn long, role string, text string")
    assert tuple(repaired_conversations(df).first())[1:] == by_hand(rows)


@pytest.mark.parametrize("turns", ["u" * 400, "sx" * 200, "uUaAd" * 80])
def test_search_stays_small(turns):
    want = cheapest([("?" if t == "d" else t.lower(), t == "d", t.isupper()) for t in turns])
    assert best_edits(turns, START, WHOLE) == want


def test_empty_table(spark):
    assert repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
