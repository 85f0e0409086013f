"""Comparing queries with rows in cells of bounded size.

Queries and rows that belong together share a ``leaf``.  However many a leaf has, both are dealt into parts, and every
part of the queries meets every part of the rows in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_ROWS = 8192


def compare_in_cells(asked: DataFrame, held: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(asked, held)`` on Arrow tables for all queries and rows with the same ``leaf``.

    Both tables have the columns ``leaf`` and ``id``.  The number of leaves must be bounded: one small row for each is
    sent to all tasks.
    """
    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias(name))

    grid = F.broadcast(parts(asked, "blocks").join(parts(held, "parts"), "leaf"))
    part, block = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.pmod(F.xxhash64("id"), "blocks").cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = asked.join(grid, "leaf").withColumn("block", block).withColumn("part", every("parts")).drop("parts", "blocks")
    held = held.join(grid, "leaf").withColumn("part", part).withColumn("block", every("blocks")).drop("parts", "blocks")
    keys = ["leaf", "part", "block"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, schema)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``(id, vector, *others)`` with vectors as doubles, without those that are null or hold a null or non-finite component.

    Rows without an id or with a null in ``others`` are left out, and rows that repeat an id count once, with the
    greatest of their vectors.
    """
    rows = table.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"), *others)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = rows.dropna(subset=["id", "vector", *others]).where(finite).groupBy("id").agg(F.max(F.struct("vector", *others)).alias("one"))
    return one.select("id", "one.*")


def padded(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors filled up with zeros to one length."""
    zero = F.lit(0).cast(vectors.schema["vector"].dataType.elementType)
    return vectors.withColumn("vector", F.concat("vector", F.array_repeat(zero, F.lit(width) - F.size("vector"))))


def matrix(column):
    """The vectors of an Arrow list column, all of one length, as a matrix."""
    import pyarrow as pa

    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 0)
