"""Source mixes against water-filling done by hand."""

import pytest
from pyspark.sql import functions as F

from tablemine.llm import mixing


def plain_targets(sizes, weights, cap=3):
    total, held = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        level = (total - sum(held.values())) / sum(free.values()) if free else 0
        over = {s: cap * sizes[s] for s, w in free.items() if w * level > cap * sizes[s]}
        if not over:
            return held | {s: w * level for s, w in free.items()}
        held |= over


def test_mix_meets_targets(documents, words):
    rows = [(i, words(i, 1 + i % 50), s) for i, s in enumerate(["a"] * 300 + ["B"] * 40 + [None] * 30 + ["é"] * 5 + ["b"] * 60)]
    rows += [(1000, None, "a"), (1001, "", "empty")]
    docs = documents(rows)
    got = mixing.mix_sources(docs, mixing.word_count("text")).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    sizes = {}
    for i, text, s in rows:
        sizes[s] = sizes.get(s, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]]) and r["source_size"] == sizes[source[r["doc_id"]]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7), mixing.word_count("text")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_taken_texts(documents, words):
    docs = documents([(i, words(i, 20) + "\n end", "ab"[i % 4 == 0]) for i in range(40)])
    plan = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, mixing.word_count("text")).collect()}
    out = mixing.take_mix(docs)
    assert out.columns == docs.columns
    got = {r[0]: r[1] for r in out.groupBy("doc_id").agg(F.sum(mixing.word_count("text"))).collect()}
    assert got == {i: t for i, t in plan.items() if t}


def test_empty_table(documents):
    assert mixing.mix_sources(documents([]), mixing.word_count("text")).count() == 0


def test_taken_texts_when_ids_repeat_or_are_null(documents, words):
    rows = [(None if i % 3 else 7, words(i // 2, 20), "ab"[i % 4 == 0]) for i in range(40)] + [(7, words(50, 20), "a")] * 3
    docs = documents(rows)
    taken = mixing.mix_sources(docs, mixing.word_count("text")).agg(F.sum("taken")).first()[0]
    assert mixing.take_mix(docs).agg(F.sum(mixing.word_count("text"))).first()[0] == taken
