"""The numbers behind distribution charts, computed on Spark.

Charts need bounded tables: bin counts, grid densities, box-plot statistics.
Each operator reads the data in one or two passes and returns a table whose
size depends on the bins, grid points or groups, never on the rows.

Kernel densities cost rows x grid points.  Repeated values are collapsed first,
then every partition evaluates its values against its groups' grids with NumPy
(``mapInPandas``) and emits one partial sum per group; Spark adds the partial
sums per group as vectors (a partially aggregated ``Summarizer.sum``), so no
task holds a whole group and only one vector per group is shuffled.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine.operators.clean import q
from tablemine.operators.quantile import interpolated_quantiles
from tablemine.session import spread

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _valid(c) -> F.Column:
    return c.isNotNull() & ~F.isnan(c)


def _values(df: DataFrame, col: str) -> DataFrame:
    v = q(col).cast("double")
    return df.select(v.alias("__v")).where(_valid(F.col("__v")))


def _range(lo, hi, widen: float = 0.5):
    if lo is None:
        return None, None
    if lo == hi:
        return lo - widen, hi + widen
    return lo, hi


def bin_index(v: F.Column, lo: float, width: float, bins: int) -> F.Column:
    """1-based equal-width bin; the maximum falls in the last bin.

    The division can round a value across an edge, so the bin is checked against its edges as reported.
    """
    b = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
    b = b - (v < F.lit(lo) + (b - 1) * F.lit(width)).cast("int") + (v >= F.lit(lo) + b * F.lit(width)).cast("int")
    return F.greatest(F.lit(1), F.least(b, F.lit(bins)))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; every bin present, the last closed.

    A constant column is widened by 0.5 on each side.
    """
    vals = _values(df, col)
    st = vals.agg(F.min("__v").alias("lo"), F.max("__v").alias("hi")).first()
    spark = df.sparkSession
    lo, hi = _range(st["lo"], st["hi"])
    every = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        nothing = F.lit(None).cast("double")
        return every.select("bin", nothing.alias("lower"), nothing.alias("upper"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    counts = vals.groupBy(bin_index(F.col("__v"), lo, width, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    return every.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


# ---------------------------------------------------------------- kernel densities

def _kde_partials(group_cols):
    """Per-partition sums of Gaussian kernels of each group's values on its grid.

    All rows of a group share its grid and bandwidth, so each group is one
    vectorised matrix product; a partition emits one partial vector per group.
    The returned function is self-contained (it imports what it uses), so
    executors need nothing from this package.
    """
    def run(batches):
        import numpy as np
        import pandas as pd

        def kernel_sum(v, c, g0, step, h, p, chunk=4096):
            grid = g0 + step * np.arange(p)
            total = np.zeros(p)
            for start in range(0, len(v), chunk):
                u = (grid[None, :] - v[start:start + chunk, None]) / h
                total += c[start:start + chunk] @ np.exp(-0.5 * u * u)
            return total

        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            parts = pdf.groupby(group_cols, sort=False, dropna=False) if group_cols else [((), pdf)]
            for key, part in parts:
                key = key if isinstance(key, tuple) else (key,)
                first = part.iloc[0]
                contrib = kernel_sum(part["__v"].to_numpy(float), part["__c"].to_numpy(float),
                                     float(first["__g0"]), float(first["__step"]), float(first["__h"]),
                                     int(first["__p"]))
                acc[key] = acc[key] + contrib if key in acc else contrib
        if acc:
            rows = [list(k) + [arr.tolist()] for k, arr in acc.items()]
            yield pd.DataFrame(rows, columns=[*group_cols, "__dens"])
    return run


def kde_on_grid(points_df: DataFrame, group_cols, schema_fields) -> DataFrame:
    """Sum kernels per group.  ``points_df`` holds per distinct value: groups, ``__v``,
    ``__c`` (multiplicity), ``__g0``/``__step``/``__p`` (grid) and ``__h`` (bandwidth)."""
    out_schema = T.StructType([*schema_fields, T.StructField("__dens", T.ArrayType(T.DoubleType()))])
    partial = spread(points_df).mapInPandas(_kde_partials(list(group_cols)), out_schema)
    summed = partial.groupBy(*group_cols).agg(
        Summarizer.sum(array_to_vector(F.col("__dens"))).alias("__sum"))
    return summed.select(*group_cols, vector_to_array("__sum").alias("__dens"))


def _group_stats(df: DataFrame, value: str, group_cols) -> DataFrame:
    v = q(value).cast("double")
    base = df.select(*[q(g) for g in group_cols], v.alias("__v")).where(_valid(F.col("__v")))
    return base, base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__v").alias("__s"),
        F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))


def grouped_density(df: DataFrame, value: str, group_cols, points: int, reach_bandwidths: float,
                    x_name: str = "x_at") -> DataFrame:
    """Per group, a unit-area Gaussian KDE on ``points`` equal steps reaching
    ``reach_bandwidths`` bandwidths past the data (Scott's h = s n^(-1/5)).

    Groups with fewer than two values or no spread give one row, point 0, NULLs.
    """
    group_cols = list(group_cols)
    base, stats = _group_stats(df, value, group_cols)
    h = F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("__h", h).withColumn("__ok", (F.col("__n") >= 2) & (F.col("__s") > 0))
    stats = (stats.withColumn("__g0", F.col("__lo") - F.lit(reach_bandwidths) * F.col("__h"))
             .withColumn("__step", (F.col("__hi") - F.col("__lo") + F.lit(2 * reach_bandwidths) * F.col("__h"))
                         / F.lit(float(points - 1)))
             .withColumn("__p", F.lit(points)))
    good = stats.where("__ok")
    vc = base.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c"))
    pts = vc.join(good.select(*group_cols, "__g0", "__step", "__h", "__p"), group_cols, "inner")
    fields = [f for f in df.select(*[q(g) for g in group_cols]).schema.fields]
    dens = kde_on_grid(pts, group_cols, fields)
    dens = dens.join(good.select(*group_cols, "__n", "__h", "__g0", "__step"), group_cols, "inner")
    curve = dens.select(*group_cols, F.posexplode("__dens").alias("point", "__d"), "__n", "__h", "__g0", "__step")
    curve = curve.select(*group_cols, F.col("point").cast("int").alias("point"),
                         (F.col("__g0") + F.col("point") * F.col("__step")).alias(x_name),
                         (F.col("__d") / (F.col("__n") * F.col("__h") * F.lit(SQRT_2PI))).alias("density"))
    flat = stats.where(~F.col("__ok")).select(
        *group_cols, F.lit(0).alias("point"), F.lit(None).cast("double").alias(x_name),
        F.lit(None).cast("double").alias("density"))
    return curve.unionByName(flat)


def density(df: DataFrame, col: str, points: int = 1000, reach_range: float = 0.5) -> DataFrame:
    """Gaussian KDE on ``points`` grid points reaching ``reach_range`` of the range past each end."""
    base, stats = _group_stats(df, col, [])
    st = stats.first()
    n, s, lo, hi = st["__n"], st["__s"], st["__lo"], st["__hi"]
    spark = df.sparkSession
    if not n:
        return spark.range(points).select(F.col("id").cast("int").alias("point"),
                                          F.lit(None).cast("double").alias("x"),
                                          F.lit(None).cast("double").alias("density"))
    r = hi - lo
    g0, step = lo - reach_range * r, (r * (1 + 2 * reach_range)) / (points - 1)
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"),
                                      (F.lit(g0) + F.col("id") * F.lit(step)).alias("x"))
    if n < 2 or not s or s <= 0:
        return grid.withColumn("density", F.lit(None).cast("double"))
    h = s * n ** -0.2
    vc = base.groupBy("__v").agg(F.count(F.lit(1)).alias("__c")).select(
        "__v", "__c", F.lit(g0).alias("__g0"), F.lit(step).alias("__step"), F.lit(h).alias("__h"),
        F.lit(points).alias("__p"))
    dens = kde_on_grid(vc, [], [])
    return dens.select(F.posexplode("__dens").alias("point", "__d")).select(
        F.col("point").cast("int").alias("point"), (F.lit(g0) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("__d") / F.lit(n * h * SQRT_2PI)).alias("density"))


def histogram_density(df: DataFrame, col: str, widen: float = 0.0) -> DataFrame:
    """Histogram with the smaller of the Sturges and Freedman-Diaconis widths, plus the
    KDE scaled to counts (n x width x density) at each bin centre.

    The one bin of a constant column reaches ``widen`` to each side."""
    base, stats = _group_stats(df, col, [])
    st = stats.first()
    n, s, lo, hi = st["__n"], st["__s"], st["__lo"], st["__hi"]
    spark = df.sparkSession
    if not n:
        return spark.range(0).select(F.lit(1).alias("bin"), F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper"),
                                     F.lit(0).cast("long").alias("count"), F.lit(0.0).alias("kde"))
    qs = interpolated_quantiles(base, "__v", [0.25, 0.75], names=["q1", "q3"]).first()
    iqr = qs["q3"] - qs["q1"]
    sturges = (hi - lo) / (math.log2(n) + 1)
    fd = 2 * iqr * n ** (-1.0 / 3.0)
    width = sturges if iqr == 0 else min(sturges, fd)
    k = max(1, math.ceil((hi - lo) / width)) if width > 0 else 1
    if widen:
        lo, hi = _range(lo, hi, widen)
    w = (hi - lo) / k
    place = bin_index(F.col("__v"), lo, w, k) if w > 0 else F.lit(1)
    counts = base.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    hist = bins.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    if n < 2 or not s or s <= 0:
        return hist.withColumn("kde", F.lit(None).cast("double"))
    h = s * n ** -0.2
    vc = base.groupBy("__v").agg(F.count(F.lit(1)).alias("__c")).select(
        "__v", "__c", F.lit(lo + w / 2).alias("__g0"), F.lit(w).alias("__step"), F.lit(h).alias("__h"),
        F.lit(k).alias("__p"))
    dens = kde_on_grid(vc, [], []).select(F.posexplode("__dens").alias("pos", "__d"))
    dens = dens.select((F.col("pos") + 1).cast("int").alias("bin"),
                       (F.lit(n * w) * F.col("__d") / F.lit(n * h * SQRT_2PI)).alias("kde"))
    return hist.join(dens, "bin", "left")


# ---------------------------------------------------------------- box plots

BOX_FIELDS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def box_stats(df: DataFrame, value: str, group_cols=()) -> DataFrame:
    """Interpolated quartiles, whiskers at the furthest values within 1.5 IQR, outlier count.

    Quartiles come from the distributed order statistics; the fences are joined
    back on the group and the whiskers and outliers are conditional aggregates.
    """
    group_cols = list(group_cols)
    base = df.select(*[q(g) for g in group_cols], q(value).cast("double").alias("__v")).where(_valid(F.col("__v")))
    qs = interpolated_quantiles(base, "__v", [0.25, 0.5, 0.75], group_cols, ["q1", "median", "q3"])
    qs = qs.withColumn("__iqr", F.col("q3") - F.col("q1")).withColumns({
        "__flo": F.col("q1") - F.lit(1.5) * F.col("__iqr"), "__fhi": F.col("q3") + F.lit(1.5) * F.col("__iqr")})
    if group_cols:
        x = base.join(qs.select(*group_cols, "__flo", "__fhi"), group_cols, "inner")
    else:
        f = qs.first()
        if f is None:
            nothing = F.lit(None).cast("double")
            return df.sparkSession.range(1).select(F.lit(0).cast("long").alias("n"), *[nothing.alias(c) for c in BOX_FIELDS[1:6]],
                                                   F.lit(0).cast("long").alias("n_outliers"))
        x = base.select("__v", F.lit(f["__flo"]).alias("__flo"), F.lit(f["__fhi"]).alias("__fhi"))
    inside = (F.col("__v") >= F.col("__flo")) & (F.col("__v") <= F.col("__fhi"))
    w = x.groupBy(*group_cols).agg(F.min(F.when(inside, F.col("__v"))).alias("whisker_low"),
                                   F.max(F.when(inside, F.col("__v"))).alias("whisker_high"),
                                   F.count_if(~inside).alias("n_outliers"))
    if group_cols:
        return qs.join(w, group_cols, "inner").select(*group_cols, *BOX_FIELDS)
    f = qs.first()
    return w.select(F.lit(f["n"]).cast("long").alias("n"), F.lit(f["q1"]).alias("q1"),
                    F.lit(f["median"]).alias("median"), F.lit(f["q3"]).alias("q3"),
                    "whisker_low", "whisker_high", F.col("n_outliers").cast("long"))


# ---------------------------------------------------------------- joint distributions

def scatter_grid(df: DataFrame, x: str, ys, bins: int = 50) -> DataFrame:
    """Binned joint distribution of ``x`` against each of ``ys``: one row per occupied cell
    with count and centroid; each pair's axes span its complete rows."""
    aggs = []
    for i, y in enumerate(ys):
        both = _valid(q(x).cast("double")) & _valid(q(y).cast("double"))
        aggs += [F.min(F.when(both, q(x))).alias(f"xl{i}"), F.max(F.when(both, q(x))).alias(f"xh{i}"),
                 F.min(F.when(both, q(y))).alias(f"yl{i}"), F.max(F.when(both, q(y))).alias(f"yh{i}")]
    st = df.agg(*aggs).first()
    structs = []
    for i, y in enumerate(ys):
        xl, xh = _range(st[f"xl{i}"], st[f"xh{i}"])
        yl, yh = _range(st[f"yl{i}"], st[f"yh{i}"])
        if xl is None:
            continue
        xv, yv = q(x).cast("double"), q(y).cast("double")
        structs.append(F.when(_valid(xv) & _valid(yv), F.struct(
            F.lit(y).alias("y_column"), bin_index(xv, xl, (xh - xl) / bins, bins).alias("bin_x"),
            bin_index(yv, yl, (yh - yl) / bins, bins).alias("bin_y"), xv.alias("__x"), yv.alias("__y"))))
    if not structs:
        return df.sparkSession.createDataFrame([], "y_column string, bin_x int, bin_y int, count bigint, "
                                                   "mean_x double, mean_y double")
    long = df.select(F.explode(F.array_compact(F.array(*structs))).alias("s")).select("s.*")
    return long.groupBy("y_column", "bin_x", "bin_y").agg(
        F.count(F.lit(1)).alias("count"), F.avg("__x").alias("mean_x"), F.avg("__y").alias("mean_y"))


def pair_grid(df: DataFrame, cols, bins: int = 20) -> DataFrame:
    """Binned counts for every ordered pair of columns (rows where both exist) and
    per-column histograms on the diagonal; each column binned over its own range."""
    st = df.agg(*[F.min(F.when(_valid(q(c).cast("double")), q(c).cast("double"))).alias(f"l{i}")
                  for i, c in enumerate(cols)],
                *[F.max(F.when(_valid(q(c).cast("double")), q(c).cast("double"))).alias(f"h{i}")
                  for i, c in enumerate(cols)]).first()
    idx = {}
    for i, c in enumerate(cols):
        lo, hi = _range(st[f"l{i}"], st[f"h{i}"])
        if lo is not None:
            v = q(c).cast("double")
            idx[c] = F.when(_valid(v), bin_index(v, lo, (hi - lo) / bins, bins))
    structs = []
    for a in idx:
        for b in idx:
            structs.append(F.when(idx[a].isNotNull() & idx[b].isNotNull(), F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), idx[a].alias("bin_a"), idx[b].alias("bin_b"))))
    if not structs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, bin_a int, bin_b int, count bigint")
    long = df.select(F.explode(F.array_compact(F.array(*structs))).alias("s")).select("s.*")
    return long.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


def violin_stats(df: DataFrame, col: str, by: str, points: int = 100) -> DataFrame:
    """Per distinct value of ``by``: a density of ``col`` on ``points`` reaching two bandwidths
    past the data, with the group's interpolated quartiles."""
    rows = df.where(_valid(q(by).cast("double")) if dict(df.dtypes)[by] in ("double", "float") else q(by).isNotNull())
    curves = grouped_density(rows, col, [by], points, 2.0, "y_at")
    qs = interpolated_quantiles(rows, col, [0.25, 0.5, 0.75], [by], ["q1", "median", "q3"]).drop("n")
    return curves.join(qs, by, "left").select(by, "point", "y_at", "density", "q1", "median", "q3")


def facet_density(df: DataFrame, col: str, by: str, points: int = 200) -> DataFrame:
    """Ridgeline: a unit-area density of ``col`` per distinct value of ``by``, reaching three
    bandwidths past the data."""
    rows = df.where(_valid(q(by).cast("double")) if dict(df.dtypes)[by] in ("double", "float") else q(by).isNotNull())
    return grouped_density(rows, col, [by], points, 3.0, "x_at")


def binned_density(df: DataFrame, col: str, by: str, points: int, reach_bandwidths: float, bins: int = 10,
                   x_name: str = "x_at") -> DataFrame:
    """A density of ``col`` for each of ``bins`` equal ranges of ``by``, for grouping columns with many values.

    Returns ``bin, point, lower, upper, n, <x_name>, density`` over rows with both values; a bin holds the values
    of ``[lower, upper)``, the last one its upper end too.  A bin with fewer than two values or without spread
    has only point 0, with a NULL density.  A constant ``by`` is widened by 0.5 on each side; without any rows
    the edges are NULL as well.
    """
    rows, edges = binned_rows(df, col, by, bins)
    curves = grouped_density(rows, col, ["bin"], points, reach_bandwidths, x_name)
    sizes = rows.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return edges.join(sizes, "bin", "left").join(curves, "bin", "left").select(
        "bin", F.coalesce("point", F.lit(0)).alias("point"), "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        x_name, "density")


def binned_rows(df: DataFrame, col: str, by: str, bins: int) -> tuple[DataFrame, DataFrame]:
    """``(bin, col)`` for rows with both values, and the table ``(bin, lower, upper)`` of all bins."""
    rows = df.select(q(col).cast("double").alias(col), q(by).cast("double").alias("__by")).where(_valid(F.col(col)) & _valid(F.col("__by")))
    ends = rows.agg(F.min("__by"), F.max("__by")).first()
    lo, hi = _range(*ends)
    every = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        nothing = F.lit(None).cast("double")
        return rows.select(F.lit(1).alias("bin"), col), every.select("bin", nothing.alias("lower"), nothing.alias("upper"))
    width = (hi - lo) / bins
    return (rows.select(bin_index(F.col("__by"), lo, width, bins).alias("bin"), col),
            every.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                         (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper")))


def binned_violins(df: DataFrame, col: str, by: str, bins: int = 10, points: int = 100) -> DataFrame:
    """``binned_density`` reaching two bandwidths past the data, with each bin's interpolated quartiles."""
    rows, _ = binned_rows(df, col, by, bins)
    quartiles = interpolated_quantiles(rows, col, [0.25, 0.5, 0.75], ["bin"], ["q1", "median", "q3"]).drop("n")
    return binned_density(df, col, by, points, 2.0, bins, "y_at").join(quartiles, "bin", "left")
