"""Removing long repeated passages with suffix arrays over shards of the corpus.

A byte is removed when it lies in a string of ``length`` bytes that also starts anywhere else, in another
document or the same one.  All strings of that length would be far too many rows, so equal strings are first
brought together cheaply: of all short grams in a string the one with the smallest hash is its anchor, and
neighbouring strings mostly share an anchor.  A document becomes a few stretches, each with one anchor, and
equal strings always lie in stretches with equal anchors.

* Stretches whose anchor occurs once hold no repeats and end here.
* Stretches that are equal in full are repeated in full; they collapse in a grouped count.
* Different stretches with one anchor go to a shard.  There a suffix array is built by Larsson-Sadakane
  refinement (ranks for prefixes of double the length from pairs of ranks, only where ties are left), common
  prefixes of neighbours follow by Kasai's method, run over all stretches at once, and strings with a common
  prefix of ``length`` are repeats.

The stretches of a very frequent anchor are spread over several shards.  Each pair of shards is merged by
binary search of the sorted strings of one among those of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.llm.simhash import whole_sets
from tablemine.llm.stored import stored
from tablemine.sources.tables import load

MATCH_BYTES = 400
GRAM_BYTES = 32
# Positions of a suffix array; two ranks and a position then fit one sortable 64-bit number.
POSITION_BITS = 21
SHARD_BYTES = 1 << 20
# Stretches with one anchor that a task takes in a join; more are spread over several tasks.
SPREAD_ROWS = 10_000
# What tells documents apart: a hash of id and text, and the number of bytes.
DOCUMENT = ["row", "size"]


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """``(row, size, start, n, anchor, content)``: ``n`` strings from ``start`` on whose anchor is the same."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows, offsets, block in text_blocks(frame["text"], length):
                row, start, n, anchor, content = anchored(block, rows, offsets, length)
                yield pd.DataFrame({"row": frame["row"].to_numpy()[row], "size": frame["size"].to_numpy()[row],
                                    "start": start, "n": n, "anchor": anchor, "content": content})

    return docs.select(*DOCUMENT, "text").mapInPandas(cut, "row long, size int, start int, n int, anchor long, content long")


def text_blocks(texts, length: int, size: int = SHARD_BYTES) -> Iterator[tuple[list, list, list]]:
    """Texts in blocks of about ``size`` bytes: row numbers, offsets and parts; parts of one text overlap."""
    rows, offsets, parts, total = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, size):
            part = text[offset:offset + size + length - 1]
            rows.append(row)
            offsets.append(offset)
            parts.append(part)
            total += len(part)
            if total >= size:
                yield rows, offsets, parts
                rows, offsets, parts, total = [], [], [], 0
    if rows:
        yield rows, offsets, parts


def anchored(parts: list[bytes], rows: list[int], offsets: list[int], length: int) -> tuple:
    """The stretches of a block of texts as arrays of row, start, number of strings, anchor and content hash."""
    import xxhash

    joined = b"".join(parts)
    grams = np.frombuffer(joined, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    width, factor = 1, np.uint64(0x9E3779B97F4A7C15)
    while width < GRAM_BYTES:
        grams = (grams[:-width] * factor) ^ (grams[width:] + (grams[:-width] >> np.uint64(29)))
        width *= 2
    grams *= factor
    grams ^= grams >> np.uint64(32)
    # The smallest hash of each window, leftmost on ties: hash in the high bits, position in the low ones.
    low = np.uint64((1 << POSITION_BITS + 1) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM_BYTES + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    at = (least & low).astype(np.int64)

    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(parts)), sizes)[:len(at)]
    valid = np.arange(len(at)) + length <= ends[part]
    first = valid.copy()
    first[1:] &= (at[1:] != at[:-1]) | (part[1:] != part[:-1])
    begin = np.flatnonzero(first)
    n = np.add.reduceat(valid, begin).astype(np.int64) if begin.size else begin
    view = memoryview(joined)
    content = np.array([xxhash.xxh3_64_intdigest(view[b:e]) for b, e in zip(begin.tolist(), (begin + n + length - 1).tolist())],
                       dtype=np.uint64)
    own = part[begin]
    start = begin - (ends - sizes)[own] + np.array(offsets, dtype=np.int64)[own]
    return np.array(rows)[own], start, n, grams[at[begin]].view(np.int64), content.view(np.int64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` bytes that follow, by Larsson-Sadakane refinement."""
    n, shift = len(text), np.uint64(POSITION_BITS)
    if n > 1 << POSITION_BITS:
        raise ValueError(f"{n} bytes are more than the {1 << POSITION_BITS} positions of a suffix array")
    mask = np.uint64((1 << POSITION_BITS) - 1)
    place = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key = key << np.uint64(8) | padded[i:i + n]
    # Ranks are the first place of a group of equal prefixes, so refining one group leaves the others alone.
    rank = np.zeros(n + depth, np.uint64)
    group = np.zeros(n, np.uint64)
    key, done = np.sort(key << shift | place), 5
    while True:
        where = (key & mask).astype(np.int64)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] >> shift != key[:-1] >> shift
        heads = np.flatnonzero(new)
        # Number of each subgroup's first member within its old group, added to the old group's rank.
        old = np.ones(len(heads), bool)
        old[1:] = group[heads[1:]] != group[heads[:-1]]
        base = np.maximum.accumulate(np.where(old, heads, 0))
        sizes = np.diff(np.append(heads, len(key)))
        ranks = group[heads] + (heads - base).astype(np.uint64)
        rank[where] = np.repeat(ranks, sizes)
        tied = where[np.repeat(sizes > 1, sizes)]
        if done >= depth or not tied.size:
            return (np.sort(rank[:n] << shift | place) & mask).astype(np.int64)
        step = min(done, depth - done)
        key = np.sort(rank[tied] << shift + shift | rank[tied + step] << shift | tied.astype(np.uint64))
        group, done = key >> shift + shift, done + step


def common_prefixes(text: np.ndarray, order: np.ndarray, begins: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """For each place in ``order``, the length of the prefix shared with the place before, up to ``depth``.

    Kasai's method: the string one byte further on shares at least one byte less with its neighbour.  All
    stretches (``counts`` positions from ``begins`` on, together those of ``order``) advance in step.
    """
    before, place = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)
    before[order[1:]] = order[:-1]
    place[order] = np.arange(len(order))
    words = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(words, 8)
    shared = np.zeros(len(text), np.int64)
    longest_first = np.argsort(-counts, kind="stable")
    begins, counts = begins[longest_first], counts[longest_first]
    known = np.zeros(len(begins), np.int64)
    for t in range(int(counts.max(initial=0))):
        live = int(np.searchsorted(-counts, -t, side="left"))
        i = begins[:live] + t
        j = before[i]
        known = np.where(j >= 0, known[:live], 0)
        open_ = np.flatnonzero((j >= 0) & (known < depth))
        while open_.size:
            differ = words[i[open_] + known[open_]] != words[j[open_] + known[open_]]
            same = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
            known[open_] += same
            open_ = open_[(same == 8) & (known[open_] < depth)]
        known = np.minimum(known, depth)
        shared[i] = known
        # The bound needs the neighbour's next position to be sorted before this one's: it may start no string,
        # and strings that are equal up to ``depth`` are in no order beyond it.
        known = np.where((j >= 0) & (place[j + 1] >= 0) & (place[j + 1] < place[i + 1]), np.maximum(known - 1, 0), 0)
    return shared[order]


class Shard:
    """Stretches of text with the sorted strings of ``length`` bytes that start in them."""

    def __init__(self, parts: list[bytes], length: int):
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        self.length, self.text = length, np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.begins, self.counts = np.cumsum(sizes) - sizes, sizes - length + 1
        starts = np.zeros(len(self.text), bool)
        for b, c in zip(self.begins.tolist(), self.counts.tolist()):
            starts[b:b + c] = True
        order = suffix_array(self.text, length)
        self.order = order[starts[order]]
        self.repeated = np.zeros(len(self.text), bool)
        shared = common_prefixes(self.text, self.order, self.begins, self.counts, length)
        twice = np.flatnonzero(shared >= length)
        self.repeated[self.order[twice]] = True
        self.repeated[self.order[twice - 1]] = True
        # One string of each set of equal ones is enough to find them from another shard.
        self.heads = np.flatnonzero(shared < length)

    def merge(self, other: "Shard") -> None:
        """Mark the strings that both shards hold, by binary search among the sorted strings of ``other``."""
        width = f"S{self.length}"
        mine, theirs = (np.lib.stride_tricks.sliding_window_view(s.text, s.length) for s in (self, other))
        step = max(1, (8 << 20) // self.length)
        for k in range(0, len(self.heads), step):
            heads = self.heads[k:k + step]
            wanted = np.ascontiguousarray(mine[self.order[heads]])
            low, high = np.zeros(len(heads), np.int64), np.full(len(heads), len(other.heads))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(other.heads) - 1)
                found = np.ascontiguousarray(theirs[other.order[other.heads[middle]]])
                less = (found.view(width) < wanted.view(width)).ravel() & (low < high)
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            inside = np.minimum(low, len(other.heads) - 1)
            equal = (low < len(other.heads)) & (theirs[other.order[other.heads[inside]]] == wanted).all(axis=1)
            self._mark(heads[equal])
            other._mark(other.heads[inside[equal]])

    def _mark(self, heads: np.ndarray) -> None:
        """Mark every string equal to one of the given first ones."""
        following = np.append(self.heads, len(self.order))[np.searchsorted(self.heads, heads) + 1]
        for b, e in zip(heads.tolist(), following.tolist()):
            self.repeated[self.order[b:e]] = True

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretch number, first and last repeated string of each run, counted from the stretch's start."""
        flags = np.diff(np.concatenate([[False], self.repeated, [False]]).astype(np.int8))
        first, last = np.flatnonzero(flags == 1), np.flatnonzero(flags == -1) - 1
        part = np.searchsorted(self.begins, first, side="right") - 1
        return part, first - self.begins[part], last - self.begins[part]


def repeated_spans(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """``(row, size, start, stop)`` byte ranges that are covered by repeated strings; ranges may overlap.

    ``docs`` has the texts as bytes in ``text``, not null, and the columns ``DOCUMENT``.
    """
    pieces = stored(stretches(docs, length), "stretches")
    # Most anchors occur once, and their stretches end here.  The second key follows from the first; it makes Spark deal
    # the grouped side anew, and only then does it split the rows of a very frequent anchor over several tasks.
    anchors = (pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("copies"), (F.min("content") == F.max("content")).alias("alike"))
               .where("copies > 1").select("anchor", "alike", F.ceil(F.col("copies") / SPREAD_ROWS).cast("int").alias("spread"),
                                           F.shiftright("anchor", 32).alias("half")))
    shared = stored(pieces.withColumn("half", F.shiftright("anchor", 32)).join(anchors, ["anchor", "half"]).drop("half"), "shared")
    stop = (F.col("start") + F.col("n") + (length - 1)).alias("stop")
    mixed = shared.where("not alike")
    kinds = mixed.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("spread").alias("spread"), F.min(F.struct(*DOCUMENT, "start", "n")).alias("one"))
    parts = F.explode(F.sequence(F.lit(0), F.col("spread") - 1)).alias("part")
    equal = (mixed.withColumn("part", F.pmod(F.xxhash64(*DOCUMENT, "start"), "spread").cast("int"))
             .join(kinds.where("copies > 1").select("anchor", "content", parts), ["anchor", "content", "part"]))
    equal = equal.select(*DOCUMENT, "start", stop).union(shared.where("alike").select(*DOCUMENT, "start", stop))

    # Different stretches with one anchor: fetch their texts and compare them in shards.
    per_shard = SHARD_BYTES // (2 * length)
    shards = kinds.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / per_shard).cast("int").alias("shards"))
    wanted = (kinds.join(shards, "anchor").select("one.*", "anchor", "content", "shards")
              .groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "n", "anchor", "content", "shards")).alias("wanted")))
    # A hash of the columns that are not needed here: with it, this join reads what the one that removes the ranges
    # reads, and Spark shuffles the texts once for both.
    others = [F.col(f"`{f.name}`") for f in docs.schema if f.name not in (*DOCUMENT, "text") and "map<" not in f.dataType.simpleString()]
    texts = (by_document(docs).join(wanted, DOCUMENT)
             .select(*DOCUMENT, "text", F.xxhash64(F.lit(0), *others).alias("others"), F.explode("wanted").alias("w"))
             .select(*DOCUMENT, "others", "w.*", F.substring("text", F.col("w.start") + 1, F.col("w.n") + (length - 1)).alias("text")))
    own = F.pmod("content", "shards").cast("int")
    texts = (texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                     *DOCUMENT, "start", "text", "others"))
    keys = ["anchor", "low", "high"]
    stretch = [*keys, "own", *DOCUMENT, "start"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in shard_frames(whole_sets(without_copies(frames, stretch), keys), keys):
            two = (frame["low"] != frame["high"]).iloc[0]
            sides = [side for _, side in frame.groupby("own")] if two else [frame]
            shards = [Shard(side["text"].tolist(), length) for side in sides]
            if len(shards) == 2:
                shards[0].merge(shards[1])
            for side, shard in zip(sides, shards):
                part, first, last = shard.spans()
                start = side["start"].to_numpy()[part]
                yield pd.DataFrame({"row": side["row"].to_numpy()[part], "size": side["size"].to_numpy()[part],
                                    "start": start + first, "stop": start + last + length})

    return equal.union(texts.repartition(*keys).sortWithinPartitions(*stretch).mapInPandas(
        compare, "row long, size int, start int, stop int"))


def by_document(docs: DataFrame) -> DataFrame:
    """``docs`` dealt by document, for joins on ``DOCUMENT``."""
    return docs.repartition(*DOCUMENT)


def without_copies(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches with one row for each value of ``columns``: rows that repeat id and text bring the same stretch."""
    last = None
    for frame in frames:
        if len(frame):
            seen = pd.concat([last, frame[columns]]) if last is not None else frame[columns]
            last = frame[columns].iloc[-1:]
            yield frame[~seen.duplicated().to_numpy()[-len(frame):]]


def shard_frames(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Split frames of whole anchor sets into shards that a suffix array can hold.

    Small sets share a shard; the two halves of a frequent anchor's pair come alone.
    """
    for frame in frames:
        pair = frame["low"] != frame["high"]
        for _, rows in frame[pair].groupby(keys, sort=False):
            yield rows
        rows = frame[~pair]
        sizes = rows["text"].str.len().to_numpy()
        sets = rows.groupby(keys, sort=False).ngroup().to_numpy()
        if not len(rows):
            continue
        totals = np.bincount(sets, sizes)
        shard, filled = np.zeros(len(totals), np.int64), 0.0
        for k, size in enumerate(totals):
            fresh = filled + size > SHARD_BYTES and filled > 0
            filled = size if fresh else filled + size
            shard[k] = shard[k - 1] + fresh if k else 0
        for _, part in rows.groupby(shard[sets]):
            yield part


def with_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``docs`` with the texts as bytes in ``text`` and their repeated ranges in ``spans``, null if there are none.

    Other columns keep their values under the names ``_0``, ``_1`` and so on, in their order.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))
    rows = docs.select(*(F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(docs.columns) if c != text_col), text.alias("text"),
                       F.xxhash64(F.lit(0), f"`{id_col}`", text).alias("row"), F.octet_length(text).alias("size"))
    spans = repeated_spans(rows, length).groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return by_document(rows).join(spans, DOCUMENT, "left")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MATCH_BYTES) -> DataFrame:
    """``(id_col, kept, n_bytes, n_removed, n_spans)`` per row of ``docs``; ``kept`` are the bytes that stay.

    Texts are taken as UTF-8 bytes, null as empty; matches never cross documents.  Every copy of a repeated
    string is removed, the first included.  Rows that repeat an id are documents of their own.  Other columns
    are not read.  An empty table gives an empty result.
    """
    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cut = [without(text, spans) for text, spans in zip(frame["text"], frame["spans"])]
            kept, n_spans = [c[0] for c in cut], [c[1] for c in cut]
            size, left = frame["text"].str.len(), np.array([len(k) for k in kept], dtype=np.int64)
            yield pd.DataFrame({"id": frame["id"], "kept": kept, "n_bytes": size, "n_removed": size - left, "n_spans": n_spans})

    found = with_spans(docs.select(id_col, text_col), id_col, text_col, length)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    return found.select(F.col("_0").alias("id"), "text", "spans").mapInPandas(remove, schema).withColumnRenamed("id", id_col)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MATCH_BYTES) -> DataFrame:
    """``docs`` without repeated passages, and without the rows of which nothing but white space is left.

    A character that is cut through at the edge of a passage goes with it.  Ids may repeat or be null.
    """
    @F.pandas_udf("string")
    def left_over(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(text, own)[0].decode("utf-8", "ignore") for text, own in zip(texts, spans)], dtype=object)

    found = with_spans(docs, id_col, text_col, length).withColumn("left", left_over("text", "spans")).where(F.trim("left") != "")
    return found.select(*(F.col("left" if c == text_col else f"_{k}").alias(c) for k, c in enumerate(docs.columns)))


def without(text: bytes, spans) -> tuple[bytes, int]:
    """The bytes of ``text`` outside the spans, and the number of maximal removed runs."""
    kept, position, runs = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans) if spans is not None else ():
        if start > position or not runs:
            kept.append(text[position:start])
            runs += 1
        position = max(position, stop)
    return b"".join([*kept, text[position:]]), runs


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    cut = remove_repeats(load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
