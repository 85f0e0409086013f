"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or has an optional system turn and then pairs of user and assistant turns.  Edits
keep a row, give it another role, delete it, or insert an empty turn.  After any number of rows a repair is in one
of four states (nothing kept yet, last turn system, user or assistant), so the cheapest repair follows from vectors
of four costs.  Hirschberg's method rebuilds it without a table of all rows: costs from the front and from the back
meet in the middle, the best crossing is fixed, and both halves are solved in the same way.

Of equally cheap repairs the one whose letters (D, I, K, R, row by row) come first in the alphabet is chosen.  Up to
any row, different repairs differ in a letter before either ends, so the order of the four states' repairs decides
between crossings and no text of letters is ever compared.

Conversations may have any length.  Rows are sorted over the whole cluster and cut into segments; each segment is
summed up by the costs between its four first and four last states, the sums of a conversation fix the states at
its segments' ends, and every segment is then rebuilt on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemine.llm.stored import stored

SEGMENT_ROWS = 4096
SEGMENT_CHARS = 1 << 22
WHITE = " \t\n\v\f\r"
ENDS = ".!?"

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The turn that can be inserted or given to a row in each state, as the state after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Inserts after the last row that complete the last pair.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NEVER = 1 << 60


@lru_cache(maxsize=None)
def moves(kind: str) -> list[tuple[int, int, int, str]]:
    """``(state before, state after, cost, letters)`` for a row of a kind, inserts before it included.

    Kinds are the role's first letter (x for others), upper-case if the text is truncated, and d for rows that must go.
    More than one insert before a row, or one before a deleted row, is never part of the chosen repair.
    """
    found = [(s, s, DELETE, "D") for s in STATES]
    if kind == "d":
        return found
    keeps = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT), "x": ((), None)}
    before, after = keeps[kind.lower()]
    extra = TRUNCATED * kind.isupper()
    for s in STATES:
        for at, cost, letters in ((s, extra, ""), (NEXT[s], extra + INSERT, "I")):
            if at in before:
                found.append((s, after, cost, letters + "K"))
            found.append((s, NEXT[at], cost + REROLE, letters + "R"))
    return found


@lru_cache(maxsize=1 << 16)
def _forward(kind: str, costs: tuple, order: tuple) -> tuple[int, tuple, tuple]:
    best = {}
    for s, t, cost, letters in moves(kind):
        if costs[s] < NEVER:
            best[t] = min(best.get(t, (NEVER,)), (costs[s] + cost, order[s], letters))
    ranked = sorted(best, key=lambda t: best[t][1:])
    least = min(b[0] for b in best.values())
    return (least, tuple(best[t][0] - least if t in best else NEVER for t in STATES),
            tuple(ranked.index(t) if t in best else 4 for t in STATES))


def forward(kinds: str, state: int) -> tuple[list[int], tuple]:
    """Costs of reaching each state over all rows from ``state``, and the alphabetical order of those repairs."""
    total, costs, order = 0, tuple(0 if s == state else NEVER for s in STATES), (0, 0, 0, 0)
    for kind in kinds:
        more, costs, order = _forward(kind, costs, order)
        total += more
    return [total + c if c < NEVER else NEVER for c in costs], order


@lru_cache(maxsize=1 << 16)
def _backward(kind: str, costs: tuple) -> tuple[int, tuple]:
    reach = [min((c + costs[t] for s, t, c, _ in moves(kind) if s == state), default=NEVER) for state in STATES]
    least = min(reach)
    return least, tuple(c - least if c < NEVER else NEVER for c in reach)


def backward(kinds: str, state: int) -> list[int]:
    """Costs of reaching ``state`` over all rows from each state."""
    total, costs = 0, tuple(0 if s == state else NEVER for s in STATES)
    for kind in reversed(kinds):
        more, costs = _backward(kind, costs)
        total += more
    return [total + c if c < NEVER else NEVER for c in costs]


def rebuild(kinds: str, first: int, last: int) -> list[str]:
    """The letters of the chosen repair between two states, one text for each row."""
    if len(kinds) == 1:
        return [min((cost, letters) for s, t, cost, letters in moves(kinds) if (s, t) == (first, last))[1]]
    half = len(kinds) // 2
    there, order = forward(kinds[:half], first)
    back = backward(kinds[half:], last)
    crossing = min(STATES, key=lambda s: (there[s] + back[s], order[s]))
    return rebuild(kinds[:half], first, crossing) + rebuild(kinds[half:], crossing, last)


def cross_segments(costs: list[list[list[int]]], orders: list[list[list[int]]]) -> tuple[list[int], int]:
    """The states between the segments of a conversation, its first and last included, and the cost of the repair."""
    reached, order, origins = [0, NEVER, NEVER, NEVER], [0, 4, 4, 4], []
    for cost, inner in zip(costs, orders):
        best = {t: min((reached[s] + cost[s][t], order[s], inner[s][t], s) for s in STATES) for t in STATES}
        ranked = sorted(STATES, key=lambda t: (best[t][0] >= NEVER, *best[t][1:3]))
        reached, order = [min(best[t][0], NEVER) for t in STATES], [ranked.index(t) for t in STATES]
        origins.append([best[t][3] for t in STATES])
    total = [reached[s] + INSERT * len(CLOSING[s]) for s in STATES]
    states = [min(STATES, key=lambda s: (total[s], order[s]))]
    cost = total[states[0]]
    for origin in reversed(origins):
        states.append(origin[states[-1]])
    return states[::-1], cost


def prepared(rows: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, later)``: ``later`` marks rows whose role and text occur at an earlier turn."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = [F.xxhash64(F.lit(k), "conv_id", "role", "text").alias(f"same_{k}") for k in (0, 1)]
    # A null turn comes before all others.
    first = rows.groupBy(*same).agg(F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("no_turn"))
    later = F.col("turn").isNotNull() & (F.col("no_turn") | (F.col("turn") > F.col("first")))
    return rows.select("*", *same).join(first, ["same_0", "same_1"]).select("conv_id", "turn", "role", "text", later.alias("later"))


def kind_of(row: dict) -> tuple[str, str]:
    """The kind of a row for ``moves``, and its first fault: blank, duplicate, truncated or none."""
    text, role = row["text"].rstrip(WHITE), row["role"][:1]
    if not text or row["later"]:
        return "d", "duplicate" if text else "blank"
    kind = role if role and role in "sua" else "x"
    return (kind, "") if text[-1] in ENDS else (kind.upper(), "truncated")


def segment(rows: list[dict], part: int, nth: int) -> dict:
    """Consecutive rows of one conversation with everything that later steps need to know about them."""
    kinds, faults = zip(*map(kind_of, rows))
    roles, turns = [r["role"] for r in rows], [r["turn"] for r in rows if r["turn"] is not None]
    reached = [forward(kinds, s) for s in STATES]
    return {"conv_id": rows[0]["conv_id"], "part": part, "nth": nth, "kinds": "".join(kinds), "roles": roles,
            "texts": [r["text"] for r in rows], "costs": [c for c, _ in reached], "orders": [list(o) for _, o in reached],
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(illegal(a, b) for a, b in zip(roles, roles[1:])), "first_role": roles[0], "last_role": roles[-1],
            "first_turn": min(turns, default=None), "last_turn": max(turns, default=None), "turns": len(set(turns))}


def illegal(role: str, following: str) -> bool:
    return role[:1] + following[:1] not in ("su", "ua", "au")


def arrow_rows(make, schema: str, id_type):
    """A function for ``mapInArrow`` that turns an iterator of rows (dicts) into another; values keep their exact types."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType

    fields = to_arrow_schema(StructType([StructField("conv_id", id_type), *StructType.fromDDL(schema).fields]))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        held, weight = [], 0
        for row in make(r for batch in batches for k in range(0, batch.num_rows, 256) for r in batch.slice(k, 256).to_pylist()):
            held.append(row)
            weight += 1 + sum(len(t) for t in row.get("texts") or [row.get("text") or ""]) // 256
            if weight >= 1 << 14:
                yield pa.RecordBatch.from_pylist(held, fields)
                held, weight = [], 0
        yield pa.RecordBatch.from_pylist(held, fields)

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in StructType.fromDDL(schema))
    return run, f"conv_id {id_type.simpleString()}, {types}"


def segments(rows: DataFrame) -> DataFrame:
    """All rows in order, cut into segments; a long conversation has many, in several tasks."""
    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        from pyspark import TaskContext

        part, nth, held, chars, last = TaskContext.get().partitionId(), 0, [], 0, None
        for row in rows:
            # Equal rows of one turn follow each other, in the same task.
            own = (row["conv_id"], row["turn"], row["role"], row["text"])
            row["later"] |= own == last
            last = own
            if held and (row["conv_id"] != held[0]["conv_id"] or len(held) >= SEGMENT_ROWS or chars >= SEGMENT_CHARS):
                yield segment(held, part, nth)
                nth, held, chars = nth + 1, [], 0
            held.append(row)
            chars += len(row["text"])
        if held:
            yield segment(held, part, nth)

    turn = rows.schema["turn"].dataType.simpleString()
    run, schema = arrow_rows(cut, f"part int, nth int, kinds string, roles array<string>, texts array<string>, costs array<array<long>>, "
                             f"orders array<array<int>>, blank long, duplicate long, truncated long, illegal long, first_role string, "
                             f"last_role string, first_turn {turn}, last_turn {turn}, turns long", rows.schema["conv_id"].dataType)
    keys = ["conv_id", "turn", "role"]
    return prepared(rows).repartitionByRange(*keys).sortWithinPartitions(*keys, "text").mapInArrow(run, schema)


def crossings(parts: DataFrame) -> DataFrame:
    """The repair's states at both ends of every segment, and counts that add up to those of its conversation."""
    counts = ["blank", "duplicate", "truncated", "illegal"]

    def cross(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=itemgetter("conv_id")):
            own = list(own)
            states, cost = cross_segments([r["costs"] for r in own], [r["orders"] for r in own])
            turned = [r for r in own if r["turns"]]
            distinct = sum(r["turns"] for r in own) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(turned, turned[1:]))
            gaps = turned[-1]["last_turn"] - turned[0]["first_turn"] + 1 - distinct if turned else 0
            for k, row in enumerate(own):
                between = k > 0 and illegal(own[k - 1]["last_role"], row["first_role"])
                yield {"conv_id": conv_id, "part": row["part"], "nth": row["nth"], "first": states[k], "last": states[k + 1],
                       "closing": CLOSING[states[-1]] if k == len(own) - 1 else "", **{c: row[c] for c in counts},
                       "illegal": row["illegal"] + between, "cost": 0 if k else cost, "gaps": 0 if k else gaps}

    run, schema = arrow_rows(cross, "part int, nth int, first int, last int, closing string, blank long, duplicate long, truncated long, "
                             "illegal long, cost long, gaps long", parts.schema["conv_id"].dataType)
    return (parts.drop("kinds", "roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth").mapInArrow(run, schema))


def repair_turns(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edited rows and counts for conversations given as ``(conv_id, turn, role, text)`` rows.

    The first table has ``(conv_id, part, nth, place, edit, role, text)``: every row with its edit K, R or D, and
    inserted rows with edit I, in the order of ``part, nth, place`` within a conversation.  Without the rows of edit
    D it is the repaired corpus.  The second has, in one or more rows for a conversation that add up, the counts
    ``gaps, blank, duplicate, truncated, illegal`` and the ``cost`` of the repair.

    Rows are taken by turn, null turns first, then by role and text.  A null role or text counts as one space, a null
    conversation id as an id of its own.  Rows that repeat role and text are duplicates.  Roles are judged by their first
    letter; other roles than system, user and assistant can't be kept.  Long texts are kept whole.  Other columns are
    not read.  An empty table gives empty results.
    """
    parts = stored(segments(rows), "conversation_segments")
    states = stored(crossings(parts), "conversation_states")

    def edit(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            state, place, own = row["first"], 0, zip(row["roles"], row["texts"])
            key = {k: row[k] for k in ("conv_id", "part", "nth")}
            for letter in "".join([*rebuild(row["kinds"], row["first"], row["last"]), row["closing"]]):
                role, text = next(own) if letter != "I" else ("", "")
                if letter in "IR":
                    state = NEXT[state]
                    role = NAMES[state]
                elif letter == "K":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                yield key | {"place": place, "edit": letter, "role": role, "text": text}
                place += 1

    run, schema = arrow_rows(edit, "part int, nth int, place int, edit string, role string, text string", rows.schema["conv_id"].dataType)
    known = parts.select("conv_id", "part", "nth", "kinds", "roles", "texts").join(
        states.select("part", "nth", "first", "last", "closing"), ["part", "nth"])
    return known.mapInArrow(run, schema), states


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``conversations`` or ``rows``: its counts, edits and the digest of its repaired text.

    ``audit`` has the letters of all edits in order, ``repaired_sha256`` is the digest of the lines ``role:text`` that
    stay.  A conversation without rows has zeros, no edits and the digest of an empty text.
    """
    edited, states = repair_turns(rows)

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        # Texts stream through the digest; only the letters of one conversation are held.
        for conv_id, own in groupby(rows, key=itemgetter("conv_id")):
            audit, sha, line = [], hashlib.sha256(), ""
            for row in own:
                audit.append(row["edit"])
                if row["edit"] != "D":
                    sha.update(f"{line}{row['role']}:{row['text']}".encode())
                    line = "\n"
            yield {"conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}

    run, schema = arrow_rows(digest, "audit string, repaired_sha256 string", rows.schema["conv_id"].dataType)
    digests = edited.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth", "place").mapInArrow(run, schema)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    parts = [digests, states.select("conv_id", *counts), conversations.select("conv_id").distinct()]
    together = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    nothing = hashlib.sha256().hexdigest()
    return together.groupBy("conv_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256"))
