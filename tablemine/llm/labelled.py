"""Labelled documents for training, without moving the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``parts``: a split that anyone can recompute."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(text, label)`` for about ``max_rows`` of the labelled documents, chosen by a hash of the id.

    All of them are used if there are fewer.  Rows without a label are left out, null texts count as empty.  The
    chosen ids are few by construction, so they are broadcast and the texts stay where they are.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("__id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
            .select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), "label"))
