"""Repair of damaged conversations at the least cost.

A conversation is whole when an optional system turn is followed by user and
assistant turns in alternation. Turns can be kept, given the other role,
deleted, or inserted empty, each at its cost; blank and repeated turns must go.
The cheapest edits are found by a depth-first branch-and-bound: an explicit
stack holds prefixes of edits, a bound on what the remaining turns cost at least
cuts prefixes that cannot beat the best repair so far, and a table per place and
role order cuts those that another prefix already dominates. Of equally cheap
repairs the one whose edits spell the smallest word wins.

Long conversations are searched a stretch at a time: the best edits from each
role order to each other are found per stretch and chained, so the search never
grows with the conversation. Tasks read turns in order as a stream and hold a
few letters for each, never a conversation's texts.

Defined cases: nulls read as one space. Turns come in order of their number
(nulls first); those of one number by role, then by the first characters of
their texts, then by hash. Repeated rows are repeated turns. Very long
texts are read whole. Rows without conversation are left out. A conversation
without turns has zeros and an empty repair. An empty table gives an empty
result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.scratch import stored
from cardlens.llm.words import WHITE_SPACE

ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
STRETCH = 256
#: Characters of a text that order turns of the same number.
ORDER_CHARACTERS = 64

# Role orders reached so far: nothing yet, after system, after user, after assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
WHOLE = (START, AFTER_ASSISTANT)
# The turn that must come next, and the order that it leads to.
NEXT = {START: ("u", AFTER_USER), AFTER_SYSTEM: ("u", AFTER_USER), AFTER_USER: ("a", AFTER_ASSISTANT), AFTER_ASSISTANT: ("u", AFTER_USER)}

# A turn as one letter: s, u, a, or x for other roles; a capital if its text breaks off; d if it must be deleted.
Repair = tuple[int, str]


def _edits(turn: str, order: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the role order it leads to."""
    yield "D", DELETE, order
    if turn == "d":
        return
    role, then = NEXT[order]
    broken = TRUNCATED if turn.isupper() else 0
    if turn.lower() == role:
        yield "K", broken, then
    else:
        yield "R", broken + REROLE, then
    if turn.lower() == "s" and order == START:
        yield "K", broken, AFTER_SYSTEM


def _bounds(turns: str, ends: tuple[int, ...]) -> list[list[float]]:
    """What the turns from each place on cost at least, for each role order reached before them."""
    bounds = [[math.inf] * 4 for _ in turns] + [[0 if order in ends else math.inf for order in range(4)]]
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            bounds[i] = [min(cost + bounds[i + 1][then] for _, cost, then in _edits(turns[i], order)) for order in range(4)]
        for order in (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT) * 2:
            bounds[i][order] = min(bounds[i][order], INSERT + bounds[i][NEXT[order][1]])
    return bounds


@lru_cache(maxsize=100_000)
def best_edits(turns: str, start: int, ends: tuple[int, ...]) -> Repair | None:
    """Cheapest edits of a stretch that lead from one role order to one of ``ends``, and their cost."""
    bounds = _bounds(turns, ends)
    best: Repair | None = None
    reached: dict[tuple[int, int], Repair] = {}
    stack = [(0, start, 0, "")]
    while stack:
        i, order, cost, edits = stack.pop()
        least = cost + bounds[i][order]
        if least == math.inf or best is not None and least > best[0]:
            continue
        if (i, order) in reached and reached[i, order] <= (cost, edits):
            continue
        reached[i, order] = (cost, edits)
        if i == len(turns) and order in ends and (best is None or (cost, edits) < best):
            best = (cost, edits)
        steps = [("I", i, INSERT, NEXT[order][1])]
        if i < len(turns):
            steps += [(edit, i + 1, extra, then) for edit, extra, then in _edits(turns[i], order)]
        # The last pushed is tried first: the most promising edit, or the first in the alphabet.
        steps.sort(key=lambda step: (step[2] + bounds[step[1]][step[3]], step[0]), reverse=True)
        stack += [(place, then, cost + extra, edits + edit) for edit, place, extra, then in steps]
    return best


@dataclass
class _Conversation:
    """What is known of a conversation while its turns pass by."""

    turns: list[str] = field(default_factory=list)
    repairs: dict[int, Repair] = field(default_factory=lambda: {START: (0, "")})
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    role: str | None = None
    numbers: int = 0
    lowest: int | None = None
    highest: int | None = None

    def add(self, number: int | None, role: str, fault: str) -> None:
        if number is not None and number != self.highest:
            self.numbers, self.highest = self.numbers + 1, number
            self.lowest = number if self.lowest is None else self.lowest
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = role
        turn = "d" if fault in ("blank", "duplicate") else role if role and role in "sua" else "x"
        self.turns.append(turn.upper() if fault == "truncated" else turn)
        if len(self.turns) == STRETCH:
            self._chain([(end,) for end in range(4)])

    def _chain(self, ends: list[tuple[int, ...]]) -> None:
        """Extend the best repairs up to here by the stretch that has been gathered."""
        turns, self.turns = "".join(self.turns), []
        longer: dict[int, Repair] = {}
        for start, (cost, edits) in self.repairs.items():
            for end in ends:
                found = best_edits(turns, start, end)
                if found is not None:
                    repair = (cost + found[0], edits + found[1])
                    longer[end[0]] = min(longer.get(end[0], repair), repair)
        self.repairs = longer

    def result(self) -> dict:
        self._chain([WHOLE])
        cost, audit = self.repairs[START]
        gaps = 0 if self.highest is None else self.highest - self.lowest + 1 - self.numbers
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": audit}


#: What orders turns of the same number.
_TIES = ["role", "head", "digest"]
_FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Figures and edits of each conversation of a partition, whose turns come in order."""
    current, state, last = None, None, None

    def row():
        return {"conv_id": current, **state.result()}

    for pdf in batches:
        done = []
        for conv, number, known, role, fault, digest, first in pdf.itertuples(index=False):
            if state is None or conv != current:
                if state is not None:
                    done.append(row())
                current, state, last = conv, _Conversation(), None
            # Equal turns are neighbours within their number, so the first of all is the one after a change.
            place = (number, known, digest)
            repeated = not first or place == last
            last = place
            state.add(number if known else None, role, fault if fault == "blank" else "duplicate" if repeated else fault)
        yield pd.DataFrame(done, columns=["conv_id", *_FIGURES, "audit"])
    if state is not None:
        yield pd.DataFrame([row()])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each repaired conversation: its edits come first, then its turns in order."""
    current, digest, edits, at, order, written = None, None, "", 0, START, False

    def write(role: str, text: str) -> None:
        nonlocal written
        digest.update((("\n" if written else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        written = True

    def insert() -> None:
        nonlocal at, order
        while at < len(edits) and edits[at] == "I":
            role, order = NEXT[order]
            write(ROLES[role], "")
            at += 1

    for pdf in batches:
        done = []
        for conv, is_turn, role, text in pdf.itertuples(index=False):
            if not is_turn:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, edits, at, order, written = conv, hashlib.sha256(), text, 0, START, False
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                needed, then = NEXT[order]
                if edit == "K" and role[:1] == "s":
                    then = AFTER_SYSTEM
                write(ROLES[needed] if edit == "R" else role, text)
                order = then
            insert()
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame({"conv_id": [current], "repaired_sha256": [digest.hexdigest()]})


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the repaired text's hash per conversation.

    ``turns``: conv_id, turn, role, text. ``conversations``: ids that get a row
    even without turns (default: those of the turns).
    """
    kind = dict(turns.dtypes)["conv_id"]
    read = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    read = read.withColumn("head", F.left("text", F.lit(ORDER_CHARACTERS))).withColumn("digest", F.sha2(F.concat("role", F.lit("\x00"), "text"), 256))
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    ending = F.right(trimmed, F.lit(1))
    fault = F.when(trimmed == "", "blank").when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    small = read.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), *_TIES)
    # Only turns said more than once need to know where they came first; the order is that of the stream below.
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    first = small.groupBy("conv_id", "digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where(F.col("times") > 1).drop("times")
    marked = small.withColumn("place", place).join(first, ["conv_id", "digest"], "left")
    stream = marked.select(
        "conv_id", F.col("place.turn").alias("number"), F.col("place.known").alias("known"), "initial", "fault", *_TIES,
        F.coalesce(F.col("place") == F.col("first"), F.lit(True)).alias("first"),
    )
    ordered = stream.repartition("conv_id").sortWithinPartitions("conv_id", "known", "number", *_TIES).drop("role", "head")
    audits = ordered.mapInPandas(
        _audited, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in _FIGURES) + ", audit string"
    )
    return _with_hashes(audits, read, kind, conversations if conversations is not None else turns)


def _with_hashes(audits: DataFrame, read: DataFrame, kind: str, conversations: DataFrame) -> DataFrame:
    audits = stored(audits, "audits")
    none = F.lit(None)
    heads = audits.select("conv_id", F.lit(0).alias("part"), none.cast("long").alias("turn"), *[F.lit("").alias(c) for c in _TIES], F.col("audit").alias("text"))
    rows = heads.unionByName(read.withColumn("part", F.lit(1)))
    streamed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), *_TIES)
    hashes = streamed.select("conv_id", F.col("part").cast("boolean").alias("is_turn"), "role", "text").mapInPandas(_hashed, f"conv_id {kind}, repaired_sha256 string")
    ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    return ids.join(audits, "conv_id", "left").join(hashes, "conv_id", "left").na.fill(0, _FIGURES).na.fill(
        {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    )
