"""Removed passages against a count of every string."""

from collections import Counter

import numpy as np
import pytest

from tablemine.llm import suffix_dedup


def plain_removal(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        stay = np.ones(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                stay[i:i + length] = False
        kept.append(bytes(b for b, s in zip(t, stay) if s))
    return kept


@pytest.mark.parametrize("shard", [suffix_dedup.SHARD_BYTES, 2000])
def test_removal_matches_string_counts(documents, words, shard, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
    passage = words(99, 40)
    texts = [None, "", "short", passage[:99], passage[:100], "ab" * 400, "é" * 150, words(5, 300), words(5, 300), words(5, 300)]
    texts += [words(i, 30) + passage[i:] + words(50 + i, 30) for i in range(25)]
    texts += [passage[:120] + "x" + passage[121:], words(70, 2000) + passage]
    rows = [(i % 30, t, None) for i, t in enumerate(texts)]  # some ids repeat
    got = sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"]) for r in suffix_dedup.remove_repeats(documents(rows), length=100).collect())
    data = [(t or "").encode() for t in texts]
    want = sorted((i % 30, k, len(d), len(d) - len(k)) for i, (d, k) in enumerate(zip(data, plain_removal(data, 100))))
    assert got == want


def test_suffix_array_and_common_prefixes():
    text = np.frombuffer(b"banana bandana banana" * 3, dtype=np.uint8)
    order = suffix_dedup.suffix_array(text, 64)
    data = text.tobytes()
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:].ljust(99, b"\0"))
    shared = suffix_dedup.common_prefixes(text, order, np.array([0]), np.array([len(text)]), 64)
    for a, b, n in zip(order, order[1:], shared[1:]):
        common = next((k for k in range(64) if data[a + k:a + k + 1] != data[b + k:b + k + 1] or b"" == data[a + k:a + k + 1]), 64)
        assert n == common or max(a, b) + n >= len(data)


def test_documents_without_repeats_stay_as_they_are(documents, words):
    long = words(3, 200)
    docs = documents([(1, words(1, 20), "a"), (2, long, None), (3, long, None), (4, "é " + long, "b")])
    assert {(r["doc_id"], r["text"]) for r in suffix_dedup.drop_repeats(docs).collect()} == {(1, words(1, 20)), (4, "é ")}


def test_empty_table(documents):
    assert suffix_dedup.remove_repeats(documents([])).count() == 0


def test_rows_with_repeated_and_null_ids_stay_once_each(documents, words):
    rows = [(None, words(1, 20), "a"), (None, words(2, 200), "a"), (3, words(3, 20), "a"), (3, words(3, 20), "a"), (3, words(4, 200), None)]
    assert sorted(r["text"] for r in suffix_dedup.drop_repeats(documents(rows)).collect()) == sorted(t for _, t, _ in rows)


def test_many_rows_with_one_id_and_text(documents, words):
    # Together the repeated rows are longer than a suffix array can be.
    passage = words(1, 90)
    rows = [(7, f"{words(2, 40)} {passage} {words(3, 40)}", None)] * 5000 + [(8, f"{words(4, 40)} {passage} {words(5, 40)}", None)]
    got = suffix_dedup.remove_repeats(documents(rows)).where("doc_id = 8").first()
    assert bytes(got["kept"]).decode() == f"{words(4, 40)}{words(5, 40)}"
    with pytest.raises(ValueError):
        suffix_dedup.suffix_array(np.zeros((1 << suffix_dedup.POSITION_BITS) + 1, np.uint8), 400)
