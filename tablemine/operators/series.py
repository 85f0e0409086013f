"""Row positions in an explicit order, and the latest version of each keyed series.

Spark rows have no order, so a position needs an explicit sort.  A window over
the whole table would run in one task; instead the rows are range-partitioned
on the sort key, each partition is sorted and numbered locally, the sorted
partitions are checkpointed to the shared folder (so the numbering and the
partition counts come from one materialisation and survive executor loss), and
each partition's offset is the sum of the counts before it, joined as a small
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemine.session import cut_lineage, target_partitions


def with_positions(df: DataFrame, order_cols, pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in the given order (Columns or names, NULLs first for names)."""
    n = partitions or target_partitions(df)
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]
    ranked = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id() -
                          F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranked = cut_lineage(ranked)
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"))
               .select("__pid", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    return (ranked.join(offsets, "__pid").withColumn(pos, F.col("__offset") + F.col("__local"))
            .drop("__pid", "__local", "__offset"))


def indexed_series(df: DataFrame, order_cols, series) -> DataFrame:
    """``(pos, series, value)`` for each listed column against the row position."""
    positioned = with_positions(df, order_cols)
    return positioned.select("pos", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series])))


def latest_version(df: DataFrame, key: str, order_struct_fields, count_name: str | None = "n_versions") -> DataFrame:
    """One row per key: the row with the greatest ordering tuple, plus the number of distinct rows.

    ``order_struct_fields`` are Columns compared left to right (NULLs lowest);
    the remaining columns break any tie deterministically.  Both the winner and
    the version count are partial (map-side) aggregates, so a key holding many
    rows never gathers them in one task.  ``count_name=None`` skips the count
    (and the de-duplication it needs).
    """
    cols = [c for c in df.columns]
    rest = [F.col(c) for c in cols if c != key]
    ordering = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_struct_fields)],
                        F.struct(*rest).alias("__row"))
    if count_name is None:
        best = df.groupBy(key).agg(F.max(ordering).alias("__best"))
        return best.select(key, *[F.col(f"__best.__row.{c}").alias(c) for c in cols if c != key])
    distinct = df.dropDuplicates()
    best = distinct.groupBy(key).agg(F.max(ordering).alias("__best"), F.count(F.lit(1)).alias(count_name))
    return best.select(key, *[F.col(f"__best.__row.{c}").alias(c) for c in cols if c != key], count_name)
