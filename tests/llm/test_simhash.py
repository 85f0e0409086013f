"""SimHash groups against fingerprints and links computed pair by pair."""

import numpy as np
import pytest
import xxhash

from tablemine.llm import simhash
from tablemine.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=3):
    """Smallest id reachable from each id."""
    lowest = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


@pytest.mark.parametrize("tile", [simhash.TILE, 3])
def test_groups_match_all_pairs(documents, words, tile, monkeypatch):
    monkeypatch.setattr(simhash.near_links, "__defaults__", (simhash.MAX_BITS, tile))
    texts = [None, "", " \t\n", "One two", "one TWO", "é É", "x" * 70_000]
    for seed in range(8):
        base = words(seed, 400).split()
        texts.append(" ".join(base))
        texts += [" ".join([*base[:k], "edit", *base[k + 1:]]) for k in range(0, 60, 10)]
    texts += texts[7:9]
    rows = [(len(texts) - i, t, None) for i, t in enumerate(texts)]
    got = {r[0]: r[1:] for r in simhash.group_near_duplicates(documents(rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r[0] % 2**64 for i, r in got.items()} == prints
    lowest = plain_groups(prints)
    assert {i: r[1] for i, r in got.items()} == lowest
    assert 8 < len(set(lowest.values())) < len(rows) - 20


def test_links_of_random_fingerprints(spark):
    source = np.random.default_rng(1)
    values = source.integers(0, 2**64, 60, dtype=np.uint64)
    for _ in range(4):
        values = np.concatenate([values, values ^ (np.uint64(1) << source.integers(0, 64, len(values), dtype=np.uint64))])
    prints = {int(v.astype(np.int64)): int(v) for v in np.unique(values)[:500]}
    links = simhash.near_links(spark.createDataFrame([(k,) for k in prints], "fingerprint long"), tile=7)
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    want = plain_groups(prints)
    assert all(found.get(k, k) == low for k, low in want.items())


def test_one_row_of_each_group_stays(documents, words):
    kept = simhash.drop_near_duplicates(documents([(3, words(1, 50), "a"), (2, words(1, 50), "b"), (7, words(2, 50), None), (9, None, None)]))
    assert {r["doc_id"] for r in kept.collect()} == {2, 7, 9} and kept.columns == ["doc_id", "text", "source", "id"]


def test_empty_table(documents):
    assert simhash.group_near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_one_row_stays_when_ids_repeat_or_are_null(documents, words):
    rows = [(None, words(1, 50), "a"), (None, words(2, 50), "a"), (3, words(3, 50), "a"), (3, words(3, 50), "a"), (3, words(3, 50), "b"), (3, words(4, 50), "a")]
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert sorted(r["text"] for r in kept) == sorted(words(k, 50) for k in (1, 2, 3, 4))
