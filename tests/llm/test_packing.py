"""Packed sequences hold every token once, without gaps."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablemine.llm import packing

FILE = packing.default_tokenizer()


def test_pieces_fill_sequences(documents, words):
    texts = [None, "", " ", "<|endoftext|> x", "é　 \n\n ok 'll", *(words(i, 1 + 37 * i % 400) for i in range(60)), words(7, 5000)]
    rows = [(i % 60, t, None) for i, t in enumerate(texts)]
    got = packing.pack_documents(documents(rows), FILE, length=256, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(FILE)
    want = sorted((i % 60, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, (_, t, _) in enumerate(rows))
    whole, current = [], []
    sequences = {}
    for r in got:
        assert zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"] <= 256
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in got) == sum(len(ids) for _, ids in want)
    single = {k: ids for k, ids in want if [w[0] for w in want].count(k) == 1}
    for key, ids in single.items():
        pieces = sorted((r["piece"], r["start"], r["ids"]) for r in got if r["doc_id"] == key)
        assert sum((p[2] for p in pieces), []) == ids and all(len(p[2]) == 256 for p in pieces[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 256) + 2


def test_fullest_combination():
    source = random.Random(3)
    for _ in range(50):
        counts = {source.randint(1, 40): source.randint(1, 3) for _ in range(5)}
        room = source.randint(0, 90)
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in chosen.items())


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), FILE).count() == 0


def test_tokenizer_path_comes_from_the_environment():
    assert os.path.exists(FILE)


def test_long_white_space_is_encoded_like_any_text():
    # The fast encoder cannot take these runs.
    tokenizer, encode = Tokenizer.from_file(FILE), packing.encoder(open(FILE, encoding="utf-8").read())
    for text in (" " * 3_000_000, "a" + "\n" * 3_000_000 + "b", "a b" + " \n\t" * 1_000_000 + " end"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
