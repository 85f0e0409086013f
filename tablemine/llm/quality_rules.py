"""Quality rules: lines that many documents of a host share, and documents with little else.

Lines are normalised (A-Z lowered, white space collapsed) and hashed, and the distinct documents that hold each
line are counted per host.  A line above the limit, which does not rise with the size of a large host, is boilerplate
and is removed; a document that keeps too little is depleted and rejected.  Texts that are equal count as one document,
so a text is never taken for boilerplate because it was copied.  Independent of that, very short documents and
documents that mostly repeat their own phrases fail at once.

Many documents hold the same line of a few words by chance: a heading, a closing bracket, a short sentence.  Such a
line is judged together with the nearest full line before or after it.  It is boilerplate only if it stands at that
place in most of the documents that have this full line, and the full line is boilerplate itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine.llm.row_keys import ROW_KEY, keyed
from tablemine.session import cut_lineage
from tablemine.sources.tables import load

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PHRASE_WORDS = 5
SYMBOLS = "#*$%&|<>"
# A line is boilerplate on a host if so many of its different documents hold it, however large the host is.
MIN_DOCUMENTS = 20
# On a small host this share of its documents is enough, but at least so many.
SMALL_HOST_SHARE = 0.5
SMALL_HOST_DOCUMENTS = 3
# A document is depleted if boilerplate makes up more than this share of its words.
MAX_REMOVED_SHARE = 0.7
# A line with so many different words is a full line, which documents do not share by chance.
FULL_LINE_WORDS = 5
# A short line belongs to a full line beside it if it stands there in this share of the documents with the full line.
BELONGING_SHARE = 0.5


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  others: Sequence[str] = ()) -> DataFrame:
    """``(id, host, *others, digest, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lines)`` per row.

    ``lines`` has the marks of each different line (see ``line_marks``) as ``mark`` and ``full``, the number of words of all
    its copies, and its ``place``, which the two marks of a short line share.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [measures(text or "") for text in frame.pop("text")]
            yield pd.concat([frame, pd.DataFrame(rows, columns=names, index=frame.index)], axis=1)

    names = ["digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "mark", "full", "place", "line_words"]
    kinds = [*["long"] * 6, *["array<long>"] * 4]
    schema = ", ".join([f"id {docs.schema[id_col].dataType.simpleString()}", f"host {docs.schema[host_col].dataType.simpleString()}",
                        *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others), *(f"{n} {k}" for n, k in zip(names, kinds))])
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), *others, F.col(text_col).alias("text"))
    return rows.mapInPandas(measure, schema).withColumn("lines", F.arrays_zip(*names[6:])).drop(*names[6:])


def measures(text: str) -> tuple:
    import xxhash

    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    seen, duplicates, places = set(), 0, {}
    for line, (marks, size) in zip(lines, line_marks(lines)):
        if size:
            duplicates += line in seen
            seen.add(line)
            places[marks] = places.get(marks, 0) + size
    marked = [(*mark, place, size) for place, (marks, size) in enumerate(places.items()) for mark in marks]
    return (int(np.uint64(xxhash.xxh3_64_intdigest(data)).astype(np.int64)), len(words),
            len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            duplicates, repeated_words(words), *([row[k] for row in marked] for k in range(4)))


def line_marks(lines: list[bytes]) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """For each line the marks that can show it to be boilerplate, and its number of words.

    A mark is a hash with that of the full line it rests on.  A full line has one mark, itself.  A short line has one
    with the nearest full line before it and one with the nearest after it; without any full line it has none.
    """
    import xxhash

    def signed(data: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(data)
        return value - (1 << 64) if value >> 63 else value

    known = []
    for line in lines:
        words = line.lower().split()
        known.append((signed(b" ".join(words)), len(words), len(words) >= FULL_LINE_WORDS and len(set(words)) >= FULL_LINE_WORDS))
    marks: list[tuple] = [()] * len(lines)
    for order, side in ((range(len(lines)), b"after"), (range(len(lines) - 1, -1, -1), b"before")):
        full = None
        for k in order:
            own, size, is_full = known[k]
            if is_full:
                full, marks[k] = own, ((own, own),)
            elif size and full is not None:
                marks[k] += ((signed(b"%d %s %d" % (own, side, full)), full),)
    return [(mark, size) for mark, (_, size, _) in zip(marks, known)]


def repeated_words(words: list[bytes], phrase: int = PHRASE_WORDS) -> int:
    """Number of words inside phrases that occur twice or more, the first occurrence included."""
    if len(words) <= phrase:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - phrase + 1
    keys = np.zeros(n, np.uint64)
    for i in range(phrase):
        keys = (keys ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    found = np.isin(keys, twice)
    covered = np.zeros(len(words), bool)
    for i in range(phrase):
        covered[i:i + n] |= found
    return int(covered.sum())


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_documents: int = MIN_DOCUMENTS, small_host_share: float = SMALL_HOST_SHARE,
                    max_removed_share: float = MAX_REMOVED_SHARE, others: Sequence[str] = ()) -> DataFrame:
    """``(id_col, *others, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, removed_lines, kept)``.

    ``removed_lines`` are the marks of the row's boilerplate lines, null if it has none.  ``base_failed`` says
    that the row is too short or repeats itself; such rows are never kept.  Null texts have no words and fail.
    Rows with a null host form a host of their own; rows that repeat an id are judged each.  Columns
    that are not in ``others`` are not read.  An empty table gives an empty result.
    """
    rows = cut_lineage(measure_texts(docs, id_col, text_col, host_col, others).withColumn("row", F.monotonically_increasing_id()))
    distinct = rows.select("host", "digest", "lines").dropDuplicates(["host", "digest"])
    sizes = distinct.groupBy(F.col("host").alias("h")).agg(F.count(F.lit(1)).alias("documents"))
    marks = F.array_distinct(F.transform("lines", lambda line: F.struct(line["mark"].alias("mark"), line["full"].alias("full"))))
    shared = (distinct.select("host", F.inline(marks)).groupBy("host", "mark", "full").count()
              .where(F.col("count") >= min(min_documents, SMALL_HOST_DOCUMENTS)))
    enough = F.least(F.lit(min_documents), F.greatest(F.lit(SMALL_HOST_DOCUMENTS), F.col("documents") * small_host_share))
    # Of all marks that rest on a full line, its own is in the most documents.
    most = F.max("count").over(Window.partitionBy("host", "full"))
    boilerplate = (shared.join(sizes, F.col("host").eqNullSafe(F.col("h"))).where(F.col("count") >= enough)
                   .withColumn("most", most).where(F.col("count") >= F.col("most") * BELONGING_SHARE).select("h", F.col("mark").alias("m")))
    removed = (rows.select("row", "host", F.inline("lines"))
               .join(boilerplate, F.col("host").eqNullSafe(F.col("h")) & (F.col("mark") == F.col("m")))
               .groupBy("row", "place").agg(F.collect_list("mark").alias("marks"), F.max("line_words").alias("line_words"))
               .groupBy("row").agg(F.flatten(F.collect_list("marks")).alias("removed_lines"), F.sum("line_words").alias("removed_words")))
    judged = rows.join(removed, "row", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_words") > F.col("n_words") * max_removed_share, F.lit(False))
    return judged.select(F.col("id").alias(id_col), *others, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "removed_lines", (~failed & ~depleted).alias("kept"))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are kept, without their boilerplate lines; ids may repeat or be null."""
    @F.pandas_udf("string")
    def strip_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([text if lines is None else without_lines(text, set(lines)) for text, lines in zip(texts, removed)])

    rows = keyed(docs)
    kept = judge_documents(rows, id_col, text_col, others=ROW_KEY, **options).where("kept").select(*ROW_KEY, "removed_lines").dropDuplicates(ROW_KEY)
    return rows.join(kept, ROW_KEY).withColumn(text_col, strip_lines(text_col, "removed_lines")).select(*docs.columns)


def without_lines(text: str, removed: set[int]) -> str:
    lines = text.split("\n")
    marks = line_marks([line.encode() for line in lines])
    return "\n".join(line for line, (own, _) in zip(lines, marks) if not any(mark in removed for mark, _ in own))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_documents(load(spark, data_dir, "documents")).drop("removed_lines")
