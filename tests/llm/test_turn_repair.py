"""Repaired conversations against a search of all edits."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import types as T

from tablemine.llm import turn_repair

SCHEMA = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
                       T.StructField("text", T.StringType()), T.StructField("part", T.StringType())])


def cheapest(rows):
    """Cost, letters and lines of the best repair: repairs leave the queue by cost, then by their letters.

    ``rows`` are (role, text, fault); roles that were kept or given are checked with the pattern itself.
    """
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, lines
        if (at, roles[-2:]) in seen or not re.match("(s?(ua)*u?)?$", roles):
            continue
        # An insert may only lead on, so a state is closed once a repair that consumed its row leaves the queue.
        seen.add((at, roles[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, letters + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def plain_report(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, judged = set(), []
    for _, _, role, text in rows:
        solid = re.sub("[ \t-\r]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {t for known, t, _, _ in rows if known}
    cost, letters, lines = cheapest(judged)
    faults = [f for _, _, f in judged]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("size", [turn_repair.SEGMENT_ROWS, 3])
def test_reports_match_a_search_of_all_edits(spark, size, monkeypatch):
    monkeypatch.setattr(turn_repair, "SEGMENT_ROWS", size)
    draw, conversations = random.Random(4), {}
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["a.", "b!", "c", "d? \n", " \t", "", None, "e.", "f.", "g"]
    for conv_id in [None, *range(150)]:
        conversations[conv_id] = [(draw.choice([None, *range(12)]), draw.choice(roles[:draw.choice([3, 5, 8])]), draw.choice(texts))
                                  for _ in range(draw.randint(1, 11))]
    rows = [(c, *row, "x") for c, own in conversations.items() for row in own]
    draw.shuffle(rows)
    asked = spark.createDataFrame([(c,) for c in [*conversations, 999, 999]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA), asked).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: plain_report(own) for c, own in conversations.items()}


def test_very_long_conversation_and_text(spark):
    long = "x" * 3_000_000 + "."
    rows = [(1, t, ["user", "assistant"][t % 2], f"{t}." if t != 5 else long, "") for t in range(9001)]
    edited, counts = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA))
    assert counts.selectExpr("sum(cost)").first()[0] == 3 and edited.where("edit = 'I'").count() == 1
    assert edited.where(f"length(text) = {len(long)} AND edit = 'K'").count() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(empty, empty).count() == 0
