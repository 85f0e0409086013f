"""Joins of indicator tables on a natural key.

``outer_merge`` joins any number of tables in full and shuffles each of them once.  A chain of full outer joins would
shuffle every intermediate result again, because no side of a full outer join keeps its place.  So the keys of all
tables are united first, and each table is then joined to them from the left, which leaves the result where it is.

A key that holds very many rows would still end in one task.  Such keys are found by a heavy-hitter summary of each
table's key column, a sketch of fixed size that tasks make and merge, so nothing on the way grows with the number of
keys.  The rows of a heavy key take the same way under a longer key: exact copies are collapsed to one row with a
multiplicity, the rows of the table that has most of them are dealt into ``salts`` buckets by their content, and those
of the other tables are repeated in every bucket.  Every combination of rows is made exactly once, in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one table from which a key counts as heavy.
HOT_ROWS = 2_000_000
# Keys that a summary tracks, and the most it reports for one table.
TRACKED_KEYS = 20_000
HEAVY_KEYS = 1_000
# Copies of a row that one array element stands for while they are expanded.
COPY_BLOCK = 100_000
SALTS = 64


def _check_names(dfs: list[DataFrame], on: str) -> None:
    names = [c for df in dfs for c in df.columns if c != on]
    clash = {c for c in names if names.count(c) > 1}
    if clash:
        raise ValueError(f"non-key columns appear in several tables: {sorted(clash)}")


def heavy_keys(dfs: list[DataFrame], on: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``(on, __most)``: keys with more than ``hot_rows`` rows in some table, and the number of the table with most.

    At most ``HEAVY_KEYS`` keys for each table.  Others, as well as keys too rare to stand out in a summary, are left to
    the ordinary join, which sorts and spills.
    """
    keys = reduce(DataFrame.unionByName, [df.where(F.col(on).isNotNull()).select(on, F.lit(i).alias("__i")) for i, df in enumerate(dfs)])
    top = keys.groupBy("__i").agg(F.expr(f"approx_top_k(`{on}`, {HEAVY_KEYS}, {TRACKED_KEYS})").alias("__top"))
    counts = top.select("__i", F.inline("__top")).toDF("__i", on, "__rows")
    return (counts.groupBy(on).agg(F.max("__rows").alias("__rows"), F.max_by("__i", F.struct("__rows", "__i")).alias("__most"))
            .where(F.col("__rows") > hot_rows).drop("__rows"))


def _attach(keys: DataFrame, dfs: list[DataFrame], on: list[str]) -> DataFrame:
    """All combinations of the tables' rows for each key; the keys' place is kept from join to join."""
    return reduce(lambda out, df: out.join(df, on, "left"), dfs, keys)


def _merge_heavy(dfs: list[DataFrame], on: str, heavy: DataFrame, salts: int) -> DataFrame:
    """The merge of the rows with a heavy key."""
    parts = []
    for i, df in enumerate(dfs):
        rows = df.join(heavy, on).groupBy(*df.columns, "__most").agg(F.count(F.lit(1)).alias(f"__m{i}"))
        own = F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int")
        buckets = F.when(F.col("__most") == i, F.array(own)).otherwise(F.sequence(F.lit(0), F.lit(salts - 1)))
        parts.append(rows.withColumn("__salt", F.explode(buckets)))
    # Only the buckets that the table with most rows fills; every row of the others meets all of them.
    keys = reduce(DataFrame.unionByName, [p.where(F.col("__most") == i).select(on, "__salt") for i, p in enumerate(parts)]).distinct()
    times = reduce(lambda a, b: a * b, [F.coalesce(f"__m{i}", F.lit(1)) for i in range(len(dfs))])
    return repeat_rows(_attach(keys, [p.drop("__most") for p in parts], [on, "__salt"]), times)


def repeat_rows(df: DataFrame, times) -> DataFrame:
    """Each row ``times`` times, in blocks, so no array grows with the number of copies."""
    block = F.lit(COPY_BLOCK).cast("long")
    blocks = df.withColumn("__left", times).withColumn("__at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__left") - 1, block)))
    return blocks.withColumn("__rep", F.explode(F.sequence(F.lit(1).cast("long"), F.least(block, F.col("__left") - F.col("__at")))))


def outer_merge(dfs, on: str, hot_rows: int = HOT_ROWS, salts: int = SALTS) -> DataFrame:
    """Full outer equi-join of the frames on an exact key, which comes first in the result.

    Non-key names must not clash.  A key repeated in several inputs yields every combination; a key in one input
    keeps its rows with NULLs elsewhere.  NULL keys match nothing, and their rows are kept.
    """
    dfs = list(dfs)
    _check_names(dfs, on)
    columns = [on, *(c for df in dfs for c in df.columns if c != on)]
    heavy = heavy_keys(dfs, on, hot_rows)
    found = heavy.collect()  # at most HEAVY_KEYS for each table
    usual, parts = dfs, []
    if found:
        heavy = F.broadcast(dfs[0].sparkSession.createDataFrame(found, heavy.schema))
        usual = [df.join(heavy, on, "left_anti") for df in dfs]
        parts.append(_merge_heavy(dfs, on, heavy, salts).select(*columns))
    keys = reduce(DataFrame.unionByName, [df.where(F.col(on).isNotNull()).select(on) for df in usual]).distinct()
    parts.append(_attach(keys, usual, [on]).select(*columns))
    for df in dfs:
        parts.append(df.where(F.col(on).isNull()))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*columns)


def inner_align(rows: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Inner equi-join on an exact key; repeated keys multiply (skewed keys are split by AQE)."""
    return rows.join(other, on, "inner")
