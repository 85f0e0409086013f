"""SimHash near-duplicate detection with pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles; documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

Equal fingerprints collapse first, so a text with a million copies is one fingerprint.  Distinct
fingerprints meet in small sets: the 64 bits are cut into ``max_bits + 2`` blocks, and two fingerprints
within ``max_bits`` bits agree on at least two blocks, so sets of fingerprints that agree on a pair of
blocks hold every link.  Within a set, the distances to many reference fingerprints (pivots) are computed
once per fingerprint.  Distances to a pivot differ by no more than the distance of the pair itself, so a
pair whose largest coordinate difference exceeds ``max_bits`` is discarded; the first coordinate is sorted
on, which skips most pairs unseen.  Survivors are verified on their fingerprints.  A set with many members
is cut into tiles that are compared pairwise in separate tasks, and each task returns a spanning forest of
its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.llm.components import connected_components
from tablemine.llm.row_keys import ROW_KEY, keyed
from tablemine.session import cut_lineage
from tablemine.sources.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
# Fingerprints that one task compares with each other at a time; larger sets are cut into tiles.
TILE = 8192


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, others: Sequence[str] = ()) -> DataFrame:
    """``(id, fingerprint)`` per row; the fingerprint is a signed long.

    Words are runs of characters other than space and the control characters 9 to 13, with A-Z lowered.  A
    text with fewer words than a shingle counts as one shingle; a null or wordless text has fingerprint 0.
    """
    def fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(fingerprint=[fingerprint(text, shingle_words) for text in frame.pop("text")])

    rows = docs.select(F.col(id_col).alias("id"), *others, F.col(text_col).cast("binary").alias("text"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(fingerprints, types + ", fingerprint long")


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit integer."""
    import xxhash

    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints that connect all that lie within ``max_bits`` bits.

    ``fingerprints`` has one column ``fingerprint`` without repeats.  Two fingerprints within ``max_bits``
    bits are always connected, directly or through other returned links.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    members = fingerprints.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).cast("short").alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])))
    large = (members.groupBy("band", "bits").count().where(F.col("count") > tile)
             .select("band", "bits", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    tiled = (members.join(large, ["band", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("band", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint"))
    keys = ["band", "bits", "low", "high"]

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_sets(frames, keys):
            group = frame.groupby(keys, sort=False).ngroup().to_numpy()
            a, b = links_in_sets(group, frame["fingerprint"].to_numpy(np.int64), max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links, "a long, b long").distinct()


def whole_sets(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that the rows of one key are never cut apart."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        if last.all() and rest and (rest[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            rest.append(frame)
            continue
        start = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
        yield pd.concat([*rest, frame.iloc[:start]])
        rest = [frame.iloc[start:]]
    if rest:
        yield pd.concat(rest)


def links_in_sets(group: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between members of the same group."""
    bits = values.view(np.uint64)
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)
    table = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, bits, table = group[order], bits[order], table[order]
    root, rows, step = np.arange(len(bits)), np.arange(len(bits)), 1
    while rows.size:
        rows = rows[rows + step < len(bits)]
        rows = rows[(group[rows] == group[rows + step]) & (table[rows + step, 0] - table[rows, 0] <= max_bits)]
        i = rows[root[rows] != root[rows + step]]
        i = i[np.abs(table[i] - table[i + step]).max(axis=1, initial=0) <= max_bits]
        i = i[np.bitwise_count(bits[i] ^ bits[i + step]) <= max_bits]
        _unite(root, i, i + step)
        step += 1
    linked = root != np.arange(len(root))
    return bits[linked].view(np.int64), bits[root[linked]].view(np.int64)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i]; afterwards every entry of ``root`` is a root again."""
    while a.size:
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most ``max_bits`` differing
    bits, the row's own included.  Null and empty texts share fingerprint 0 and link like any other.  Rows
    that repeat an id each get a row; null ids never name a group unless it has no other.  Other columns are
    not read.  An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprint_documents(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    linked = groups.join(distinct, groups["node"] == distinct["fingerprint"])
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    classes = distinct.join(linked.join(lowest, "component").select("fingerprint", "group_id"), "fingerprint", "left")
    classes = classes.select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep exactly one row of every near-duplicate group, with all its columns: the one with the smallest id.

    Null ids come last; among rows that repeat an id, a hash of the row decides.
    """
    rows = keyed(docs)
    prints = cut_lineage(fingerprint_documents(rows, id_col, text_col, shingle_words, ROW_KEY))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", *ROW_KEY)).alias("first")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(first))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    chosen = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select(*(f"first.{k}" for k in ROW_KEY)))
    return rows.join(chosen, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
