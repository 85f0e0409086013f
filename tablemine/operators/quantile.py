"""Exact order statistics per group, by selection between brackets from a mergeable sketch.

Sorting all values to read a few of them is wasteful, and a window or a percentile aggregate over a group that holds
a large share of the rows breaks.  Here the rows are scanned twice:

1. A quantile sketch per group, merged from every task's part, gives each wanted rank a bracket: two observed values
   that surely lie on either side of it.  Small groups are bracketed whole.
2. Values outside the brackets are replaced by the nearest end below, which keeps their order, and equal values are
   counted before the shuffle.  What is shuffled and sorted is what lies inside the brackets, a few values in a thousand.

A bracket that still holds more than ``range_rows`` values is narrowed first: a second sketch cuts it into pieces, the
pieces are counted, and only the one with the wanted rank stays.

The lower quantile at p is the smallest observed v with at least p of the values <= v; the interpolated quantile at p
is linear interpolation between the order statistics around the 0-based position p (n - 1).

``cumulative_counts`` gives the running count of every value instead, for jobs that need all ranks.  It cuts groups
with many distinct values into value ranges that are sorted on their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tablemine.session import cut_lineage

# Distinct values one task sorts for one group before the group is split.
RANGE_ROWS = 1_000_000

# The sketch's ranks are off by at most one in so many; brackets reach MARGIN times as far.
ACCURACY = 10_000
MARGIN = 10
# Pieces into which a bracket is cut to narrow it.
PIECES = 64
# Groups up to which the brackets, a few numbers each, are sent to all tasks.
BROADCAST_GROUPS = 100_000

_G = "__grp"
_V = "__v"
_C = "__c"


def _with_group(df: DataFrame, value, group_cols) -> tuple[DataFrame, list[str]]:
    v = F.col(value) if isinstance(value, str) else value
    gcols = list(group_cols)
    if not gcols:
        df = df.withColumn(_G, F.lit(0))
        gcols = [_G]
    out = df.select(*[F.col(g) for g in gcols], v.cast("double").alias(_V))
    return out.where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V))), gcols


def cumulative_counts(df: DataFrame, value, group_cols=(), range_rows: int = RANGE_ROWS) -> DataFrame:
    """Distinct values per group with their multiplicity and running count.

    Returns ``group_cols + [__v, __c, __cum, __n]``: value, its count, the number
    of values <= it in the group, and the group's total count.  NULL and NaN are
    left out.
    """
    base, gcols = _with_group(df, value, group_cols)
    vc = base.groupBy(*gcols, _V).agg(F.count(F.lit(1)).alias(_C))
    finite = F.when(F.abs(F.col(_V)) != F.lit(float("inf")), F.col(_V))
    stats = vc.groupBy(*gcols).agg(
        F.sum(_C).alias("__n"), F.count(F.lit(1)).alias("__d"),
        F.min(finite).alias("__lo"), F.max(finite).alias("__hi"))
    # Number of value ranges per group: 1 unless the group has many distinct values.
    stats = stats.withColumn(
        "__b", F.greatest(F.lit(1), F.ceil(F.col("__d") / F.lit(float(range_rows)))).cast("int"))
    x = vc.join(stats, on=gcols, how="inner")
    # Ranges are equal-width over the finite values; -inf and +inf take the outermost ranges.
    x = x.withColumn(
        "__sub",
        F.when((F.col("__b") <= 1) | ~(F.col("__hi") > F.col("__lo")), F.lit(0).cast("long"))
        .when(F.col(_V) == F.lit(float("-inf")), F.lit(0).cast("long"))
        .when(F.col(_V) == F.lit(float("inf")), (F.col("__b") + 2).cast("long"))
        .otherwise(F.width_bucket(F.col(_V), F.col("__lo"), F.col("__hi"), F.col("__b").cast("long"))))
    # Offsets of each value range inside its group: a table of at most
    # (groups + ranges) rows.
    sub_tot = x.groupBy(*gcols, "__sub").agg(F.sum(_C).alias("__st"))
    w_sub = (Window.partitionBy(*gcols).orderBy("__sub")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sub_tot.withColumn("__off", F.coalesce(F.sum("__st").over(w_sub), F.lit(0)))
    x = x.join(offsets.select(*gcols, "__sub", "__off"), on=[*gcols, "__sub"], how="inner")
    # Sort each (group, range) on its own task, even if the group is hot.
    x = x.repartition(*[F.col(g) for g in gcols], F.col("__sub"))
    w = (Window.partitionBy(*gcols, "__sub").orderBy(_V)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("__cum", F.col("__off") + F.sum(_C).over(w))
    return x.select(*gcols, _V, _C, "__cum", "__n")


def _lower_rank(n: Column, p: float) -> tuple[Column, Column]:
    """At least p n values are <= v exactly if v's running count reaches this rank."""
    rank = F.greatest(F.lit(1.0), F.ceil(n * F.lit(float(p))))
    return rank, rank


def _neighbour_ranks(n: Column, p: float) -> tuple[Column, Column]:
    """The ranks on both sides of the 0-based position p (n - 1)."""
    rank = F.floor((n - 1) * F.lit(float(p))) + 1
    return rank, F.least(rank + 1, n)


def _sketched_brackets(base: DataFrame, gcols: list[str], probs) -> DataFrame:
    """``gcols + [__n, __lo, __hi]``: per group its size, and for each p the ends of its bracket."""
    reach = MARGIN / ACCURACY
    ends = [min(1.0, max(0.0, p + side)) for side in (-reach, reach) for p in probs]
    sketch = base.groupBy(*gcols).agg(F.count(F.lit(1)).alias("__n"), F.percentile_approx(_V, ends, ACCURACY).alias("__e"))
    whole = lambda end: F.array(*[F.lit(end)] * len(probs))
    side = lambda start, end: F.when(F.col("__n") <= ACCURACY, whole(end)).otherwise(F.slice("__e", start, len(probs)))
    return sketch.select(*gcols, "__n", side(1, float("-inf")).alias("__lo"), side(len(probs) + 1, float("inf")).alias("__hi"))


def _narrowed(base: DataFrame, gcols: list[str], brackets: DataFrame, probs, ranks) -> tuple[DataFrame, int]:
    """Every bracket cut to the piece that holds its ranks, and the most values that are left inside one.

    Ends of brackets are observed values, or infinite for a group that is bracketed whole.
    """
    each = brackets.select(*gcols, "__n", F.posexplode(F.arrays_zip("__lo", "__hi")).alias("__i", "__b"))
    rows = base.join(each, gcols)
    inside = rows.where((F.col(_V) > F.col("__b.__lo")) & (F.col(_V) < F.col("__b.__hi")))
    cuts = inside.groupBy(*gcols, "__i").agg(F.percentile_approx(_V, [k / PIECES for k in range(PIECES + 1)], ACCURACY).alias("__cuts"))
    rows = base.join(cut_lineage(each.join(cuts, [*gcols, "__i"], "left")), gcols)
    edges = F.array_distinct(F.concat(F.array("__b.__lo"), F.coalesce("__cuts", F.array().cast("array<double>")), F.array("__b.__hi")))
    # Twice the number of edges below a value, and one more for an edge itself.
    rows = rows.withColumn("__edges", edges).withColumn("__at", F.expr(
        f"2 * size(filter(__edges, e -> e < {_V})) + int(array_contains(__edges, {_V}))"))
    counted = rows.groupBy(*gcols, "__n", "__i", "__at").agg(F.count(F.lit(1)).alias(_C), F.max(_V).alias(_V))
    upto = F.sum(_C).over(Window.partitionBy(*gcols, "__i").orderBy("__at"))
    counted = counted.withColumn("__cum", upto).withColumn("__before", F.col("__cum") - F.col(_C))
    pick = lambda k: F.element_at(F.array(*[ranks(F.col("__n"), p)[k].cast("double") for p in probs]), F.col("__i") + 1)
    edge = F.col("__at") % 2 == 1
    found = counted.groupBy(*gcols, "__n", "__i").agg(
        F.max(F.when(edge & (F.col("__before") < pick(0)), F.struct(_V, "__cum"))).alias("__from"),
        F.min(F.when(edge & (F.col("__cum") >= pick(1)), F.struct(_V, "__before"))).alias("__to"))
    low, high = F.coalesce(f"__from.{_V}", F.lit(float("-inf"))), F.coalesce(f"__to.{_V}", F.lit(float("inf")))
    left = F.coalesce("__to.__before", "__n") - F.coalesce("__from.__cum", F.lit(0))
    found = cut_lineage(found.groupBy(*gcols, "__n").agg(
        F.sort_array(F.collect_list(F.struct("__i", low.alias("lo"), high.alias("hi"), left.alias("left")))).alias("__b"))
        .select(*gcols, "__n", F.col("__b.lo").alias("__lo"), F.col("__b.hi").alias("__hi"), F.array_max("__b.left").alias("__left")))
    return found.drop("__left"), found.agg(F.max("__left")).first()[0]


def _counts_near_ranks(df: DataFrame, value, probs, group_cols, ranks, range_rows: int) -> tuple[DataFrame, list[str]]:
    """``group_cols + [__v, __cum, __n]`` with right running counts for the values at the wanted ranks."""
    base, gcols = _with_group(df, value, group_cols)
    order = sorted({float(p) for p in probs})
    sizes = Observation()
    brackets = cut_lineage(_sketched_brackets(base, gcols, order).observe(
        sizes, F.count(F.lit(1)).alias("groups"), F.coalesce(F.max("__n"), F.lit(0)).alias("largest")))
    groups, largest = sizes.get["groups"], sizes.get["largest"]
    inside, before = max(min(largest, ACCURACY), 2 * (MARGIN + 1) * largest // ACCURACY), None
    while inside > range_rows and inside != before:
        before = inside
        brackets, inside = _narrowed(base, gcols, brackets, order, ranks)
    near, below = None, F.lit(float("-inf"))
    for i in range(len(order)):
        low, high = F.col("__lo")[i], F.col("__hi")[i]
        near = (near.when if near is not None else F.when)(F.col(_V) < low, below).when(F.col(_V) <= high, F.col(_V))
        below = high
    if groups <= BROADCAST_GROUPS:
        brackets = F.broadcast(brackets)
    counts = base.join(brackets, gcols).groupBy(*gcols, "__n", near.otherwise(below).alias(_V)).agg(F.count(F.lit(1)).alias(_C))
    running = F.sum(_C).over(Window.partitionBy(*gcols).orderBy(_V))
    return counts.withColumn("__cum", running), gcols


def _value_at_rank(rank: Column) -> Column:
    """Smallest value whose running count reaches the 1-based rank."""
    return F.min(F.when(F.col("__cum") >= rank, F.col(_V)))


def lower_quantiles(df: DataFrame, value, probs, group_cols=(), names=None,
                    range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per group: ``n`` and, for each p, the smallest observed v with at least p·n values <= v.

    ``names`` gives the output column per probability (default ``q_<p>``).
    Groups with no non-NULL value are absent; callers left-join when needed.
    """
    names = names or [f"q_{p}" for p in probs]
    near, gcols = _counts_near_ranks(df, value, probs, group_cols, _lower_rank, range_rows)
    found = [_value_at_rank(_lower_rank(F.col("__n"), p)[0]).alias(name) for p, name in zip(probs, names)]
    out = near.groupBy(*gcols).agg(F.max("__n").alias("n"), *found)
    return out.drop(_G) if not group_cols else out


def interpolated_quantiles(df: DataFrame, value, probs, group_cols=(), names=None,
                           range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per group: ``n`` and, for each p, linear interpolation at 0-based position p·(n-1)."""
    names = names or [f"q_{p}" for p in probs]
    near, gcols = _counts_near_ranks(df, value, probs, group_cols, _neighbour_ranks, range_rows)
    aggs = [F.max("__n").alias("n")]
    for i, p in enumerate(probs):
        pos = (F.col("__n") - 1) * F.lit(float(p))
        for side, rank in zip(("lo", "hi"), _neighbour_ranks(F.col("__n"), p)):
            aggs.append(_value_at_rank(rank).alias(f"__{side}{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"__fr{i}"))
    out = near.groupBy(*gcols).agg(*aggs)
    sel = [F.col(g) for g in gcols if g != _G] + [F.col("n")]
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__fr{i}")
        sel.append(F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo)).alias(name))
    return out.select(*sel)


def unpivot_values(df: DataFrame, cols, name_col: str = "column_name",
                   value_col: str = "value", keep=()) -> DataFrame:
    """Long form ``(keep..., name, value)`` of several columns, values as double."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
             for c in cols]
    return df.select(*keep, F.inline(F.array(*pairs)))


def column_lower_medians(df: DataFrame, cols, range_rows: int = RANGE_ROWS) -> dict[str, float | None]:
    """Lower median of each column (one small result row per column, collected)."""
    long = unpivot_values(df, cols)
    med = lower_quantiles(long, "value", [0.5], ["column_name"], ["median"], range_rows)
    found = {r["column_name"]: r["median"] for r in med.collect()}
    return {c: found.get(c) for c in cols}


def approx_quantiles(df: DataFrame, cols, p: float = 0.5, rel_error: float = 0.25) -> DataFrame:
    """Approximate quantile per column with a rank tolerance of ``rel_error``·n.

    ``percentile_approx`` keeps a mergeable sketch per column, so memory does not
    grow with the data; its rank error is at most n / accuracy.
    """
    accuracy = max(1, int(math.ceil(1.0 / rel_error))) * 4
    long = unpivot_values(df, cols)
    valid = F.col("value").isNotNull() & ~F.isnan("value")
    # One row without a value per column, so each has a result even if the table is empty.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return (long.unionByName(names, allowMissingColumns=True).groupBy("column_name")
            .agg(F.count_if(valid).alias("n"),
                 F.percentile_approx(F.when(valid, F.col("value")), float(p), accuracy).alias("value"))
            .select("column_name", F.lit(float(p)).alias("p"), "n", "value"))


def quantiles(df: DataFrame, cols, probs, rel_error: float = 0.0) -> DataFrame:
    """``(column_name, p, value)``: exact lower quantiles, or with ``rel_error`` > 0 an observed
    value within that share of the ranks (a mergeable sketch)."""
    cols, probs = list(cols), [float(p) for p in probs]
    if rel_error > 0:
        parts = [approx_quantiles(df, cols, p, rel_error).select("column_name", "p", "value") for p in probs]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
    names = [f"__q{i}" for i in range(len(probs))]
    q = lower_quantiles(unpivot_values(df, cols), "value", probs, ["column_name"], names)
    every = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return every.join(q, "column_name", "left").select("column_name", F.inline(F.array(*[
        F.struct(F.lit(p).alias("p"), F.col(n).alias("value")) for p, n in zip(probs, names)])))
