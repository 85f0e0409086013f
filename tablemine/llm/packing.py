"""Packing tokenised documents into training sequences by minimum bin slack.

Documents are tokenised and cut into pieces of at most one sequence.  Only the number of pieces of each
length matters for packing, so the plan is made from at most ``length`` counts, whatever the size of the
corpus: the longest open length starts a sequence, and subset sums over the available lengths, held as a
bitset, find the combination that leaves the least slack.  That combination is removed as often as the counts
allow.  Pieces then find their place by their number among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine.session import cut_lineage
from tablemine.sources.tables import load

SEQUENCE_LENGTH = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level BPE vocabularies.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe_encoding(tokenizer_json: str):
    """A fast encoder with the ids of a byte-level BPE tokenizer file whose ids follow its merge order."""
    import tiktoken

    model = json.loads(tokenizer_json)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encoder(tokenizer_json: str):
    """A function from any text to its ids.

    The fast encoder gives up on a text with about a million white-space characters in a row; the tokenizers
    library takes any text, at an eighth of the speed.
    """
    fast, plain = byte_bpe_encoding(tokenizer_json), None

    def encode(text: str) -> np.ndarray:
        nonlocal plain
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            plain = plain or Tokenizer.from_str(tokenizer_json)
            return np.array(plain.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def cut_points(n: int, length: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document of ``n`` ids; only the first may be short."""
    first = (n - 1) % length + 1
    return [(0, first), *((start, length) for start in range(first, n, length))]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, part, nth)`` for every piece, and its token ids if asked.

    ``part`` is the task that made the piece and ``nth`` its number among that task's pieces of its length.
    A null text counts as empty: one piece that holds the end id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, part = encoder(tokenizer.value), TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                for k, (start, n) in enumerate(cut_points(len(ids), length)):
                    own = ids[start:start + n]
                    rows.append((key, k, start, n, zlib.crc32(own.tobytes()), part, seen[n], *([own] if with_ids else [])))
                    seen[n] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
              "part int, nth long" + ", ids array<long>" * with_ids)
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pieces, schema)


def plan_sequences(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[int, dict[int, int]]]:
    """``(repeats, {piece length: pieces})``: kinds of sequences that together use up ``counts``."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        fill = fullest(left | {longest: left[longest] - 1}, length - longest)
        fill[longest] = fill.get(longest, 0) + 1
        repeats = min(left[n] // c for n, c in fill.items())
        plan.append((repeats, fill))
        for n, c in fill.items():
            left[n] -= repeats * c
            if not left[n]:
                del left[n]
    return plan


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces, by length, whose total comes closest to ``room`` without exceeding it.

    Bit s of ``sums[k]`` says that total s can be made from the first k lengths, longest first.
    """
    lengths, sums = [], [1]
    for n in sorted((n for n in counts if n <= room), reverse=True):
        reach = sums[-1]
        for _ in range(min(counts[n], room // n)):
            more = reach | reach << n & (1 << room + 1) - 1
            if more == reach:
                break
            reach = more
        lengths.append(n)
        sums.append(reach)
        if reach >> room & 1:
            break
    total, chosen = sums[-1].bit_length() - 1, {}
    for n, before in zip(reversed(lengths), reversed(sums[:-1])):
        while not before >> total & 1:
            total -= n
            chosen[n] = chosen.get(n, 0) + 1
    return chosen


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, sequence_id, offset)`` per piece, and ``ids`` if asked.

    Every document, ended by ``end_id``, lies whole in one sequence unless it is longer than a sequence.
    Pieces of a sequence follow each other from offset 0 without gaps.  Null and empty texts take one token;
    rows that repeat an id are packed each.  Other columns are not read.  An empty table gives an empty result.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, id_col, text_col, length, end_id, with_ids))
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = cut_lineage(counts.withColumn("ahead", ahead))
    # At most one row for each length up to the sequence length.
    plan = plan_sequences(dict(counts.groupBy("length").agg(F.sum("n")).collect()), length)

    # One entry for each use of a length: its first piece number, first sequence, pieces in a sequence, offset.
    entries, used, first = [], {}, 0
    for repeats, fill in plan:
        offset = 0
        for n, c in fill.items():
            entries.append((n, used.get(n, 0), first, c, offset))
            used[n] = used.get(n, 0) + repeats * c
            offset += n * c
        first += repeats
    entries = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = entries[:, 0] << 48 | entries[:, 1]
        for frame in frames:
            n, number = frame["length"].to_numpy(), frame.pop("number").to_numpy()
            _, begin, sequence, c, offset = entries[np.searchsorted(starts, n << 48 | number, side="right") - 1].T
            yield frame.assign(sequence_id=sequence + (number - begin) // c, offset=offset + (number - begin) % c * n)

    columns = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    numbered = pieces.join(counts.drop("n"), ["part", "length"]).select(*columns, (F.col("ahead") + F.col("nth")).alias("number"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number")
    return numbered.mapInPandas(place, types + ", sequence_id long, offset long").withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), default_tokenizer())
