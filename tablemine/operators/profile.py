"""Table profiles: shapes, types, statistics, missing cells and duplicates.

Every profile is one aggregate over the table (partial aggregation on each
task, one small row at the end) that is then reshaped into one row per column
with ``inline``; no statistic costs its own scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine.functions.parse import is_missing
from tablemine.functions.rowwise import round_half_up
from tablemine.operators.clean import numeric_columns, q
from tablemine.operators.series import with_positions
from tablemine.session import cut_lineage, spread

_FLOATS = (T.FloatType, T.DoubleType)


def _rows(df: DataFrame, structs) -> DataFrame:
    """One-row aggregate result reshaped to one row per struct."""
    return df.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, n_rows, n_columns)``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Name, 1-based position, SQL type name and non-NULL count per column."""
    agg = df.agg(*[F.count(q(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    return _rows(agg, [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col(f"__n{i}").alias("non_null"))
                       for i, f in enumerate(df.schema.fields)])


def _clean_num(c: str, dtype) -> F.Column:
    col = q(c).cast("double")
    return F.when(~F.isnan(col), col) if isinstance(dtype, _FLOATS) else col


def describe(df: DataFrame, cols=None) -> DataFrame:
    """Count, mean, sample deviation, min, max per column; text min/max for strings."""
    return column_stats(df, cols).select(F.col("column_name"), F.col("non_null").alias("n"), "mean", "stddev",
                                         "min", "max", "min_text", "max_text")


def describe_rounded(df: DataFrame, digits: int = 2, cols=None) -> DataFrame:
    """``describe`` of the numeric columns with the statistics (not the labels) rounded."""
    cols = cols or numeric_columns(df)
    d = describe(df, cols)
    return d.select("column_name", "n", *[round_half_up(c, digits).alias(c)
                                          for c in ("mean", "stddev", "min", "max")])


def group_count(df: DataFrame, keys) -> DataFrame:
    """Rows per key combination; NULL is its own value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def group_mean(df: DataFrame, keys, cols, digits: int | None = None, prefix: str = "avg_") -> DataFrame:
    """Row count and mean of each column per group; optionally rounded."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        m = F.avg(q(c).cast("double"))
        aggs.append((round_half_up(m, digits) if digits is not None else m).alias(prefix + c))
    return df.groupBy(*keys).agg(*aggs)


def null_counts(df: DataFrame) -> DataFrame:
    """NULL cells per column (NaN and text tokens are not NULL)."""
    agg = df.agg(*[F.count_if(q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    return _rows(agg, [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_null"))
                       for i, c in enumerate(df.columns)])


def missing_counts(df: DataFrame, tokens=("..",)) -> DataFrame:
    """NULL-or-NaN cells per column, and the same plus cells equal to one of ``tokens``."""
    types = dict(df.dtypes)
    aggs, structs = [], []
    for i, c in enumerate(df.columns):
        miss = is_missing(q(c), types[c])
        aggs.append(F.count_if(miss).alias(f"__m{i}"))
        if types[c] == "string" and tokens:
            aggs.append(F.count_if(miss | q(c).isin(list(tokens))).alias(f"__t{i}"))
            tok = F.col(f"__t{i}")
        else:
            tok = F.col(f"__m{i}")
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("n_missing"),
                                tok.alias("n_missing_tokens")))
    return _rows(df.agg(*aggs), structs)


def missing_total(df: DataFrame, name: str) -> DataFrame:
    """Missing (NULL or NaN) cells over the whole table, and the number of cells."""
    types = dict(df.dtypes)
    per_row = reduce(lambda a, b: a + b,
                     [is_missing(q(c), types[c]).cast("long") for c in df.columns])
    return df.agg(F.sum(per_row).alias("m"), F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("table_name"), F.coalesce("m", F.lit(0)).cast("long").alias("n_missing"),
        (F.col("n") * F.lit(len(df.columns))).cast("long").alias("n_cells"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) collapsed to one."""
    return df.dropDuplicates()


def duplicate_count(df: DataFrame, name: str, extremes=()) -> DataFrame:
    """Rows, distinct rows and their difference; one grouped pass with map-side combining.

    Each aggregate of ``extremes`` (a minimum or maximum, which repeats do not change) adds a column of its own.
    """
    per = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__c"))
    every = per.agg(F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct"), *extremes)
    n_rows = F.coalesce("__rows", F.lit(0))
    return every.select(
        F.lit(name).alias("table_name"), n_rows.cast("long").alias("n_rows"), F.col("__distinct").cast("long").alias("n_distinct"),
        (n_rows - F.col("__distinct")).cast("long").alias("n_duplicates"), *every.columns[2:])


# Levels ranked by one window task at most; more levels are ranked by range partitioning.
WINDOW_LEVELS = 1_000_000


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value with its 1-based position (count desc, value asc).

    The counts are materialised once; up to ``WINDOW_LEVELS`` levels are ranked
    by a single window over the aggregated levels, more are ranked with
    range-partitioned positions so no task holds them all.
    """
    vc = cut_lineage(df.where(q(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name)))
    order = [F.col(name).desc(), F.col(col).asc()]
    if vc.count() <= WINDOW_LEVELS:
        return vc.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return with_positions(vc, order, "__pos").withColumn("position", (F.col("__pos") + 1).cast("int")).drop("__pos")


def column_variance(df: DataFrame, cols) -> DataFrame:
    """Sample variance per column and whether its minimum and maximum differ."""
    types = dict(df.dtypes)
    aggs, structs = [], []
    for i, c in enumerate(cols):
        v = q(c).cast("double")
        if types[c] in ("double", "float"):
            v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"__n{i}"), F.var_samp(v).alias(f"__v{i}"),
                 F.min(v).alias(f"__lo{i}"), F.max(v).alias(f"__hi{i}")]
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n"),
                                F.col(f"__v{i}").alias("variance"),
                                (F.col(f"__lo{i}") != F.col(f"__hi{i}")).alias("varies")))
    return _rows(df.agg(*aggs), structs)


def round_columns(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every floating-point column half away from zero; others unchanged."""
    return df.withColumns({f.name: round_half_up(q(f.name), digits)
                           for f in df.schema.fields if isinstance(f.dataType, _FLOATS)})


def preview(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n sort, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def column_stats(df: DataFrame, cols=None, texts: bool = True) -> DataFrame:
    """Per column: ``column_name, data_type, n_rows, non_null, missing, mean, stddev, min, max,
    min_text, max_text`` (numbers ignore NaN; text min/max in code point order).

    Every row emits one small row per column into a narrow grouped aggregate,
    so the generated code stays small however wide the table is (a single
    aggregate with a buffer per column and statistic stops being compiled
    beyond about a hundred fields).  Spark sorts all these rows to find the smallest
    and largest text; without ``texts`` both are left out and nothing is sorted.
    """
    types = dict(df.dtypes)
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    cells = []
    for i, f in enumerate(fields):
        c = q(f.name)
        num = _clean_num(f.name, f.dataType) if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
        text = c if isinstance(f.dataType, T.StringType) else F.lit(None).cast("string")
        cells.append(F.struct(F.lit(i).alias("i"), c.isNotNull().alias("nn"), is_missing(c, types[f.name]).alias("miss"),
                              num.alias("v"), *([text.alias("t")] if texts else [])))
    # One row without values per column, so each has a result even if the table is empty.
    every = df.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("i"))
    long = spread(df).select(F.inline(F.array(*cells))).unionByName(every, allowMissingColumns=True)
    per = long.groupBy("i").agg(
        F.count("nn").alias("n_rows"), F.count_if("nn").alias("non_null"), F.count_if("miss").alias("missing"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
        F.max("v").alias("max"), *([F.min("t").alias("min_text"), F.max("t").alias("max_text")] if texts else []))
    names = F.array(*[F.lit(f.name) for f in fields])
    kinds = F.array(*[F.lit(f.dataType.simpleString()) for f in fields])
    return per.select(F.element_at(names, F.col("i") + 1).alias("column_name"),
                      F.element_at(kinds, F.col("i") + 1).alias("data_type"), "n_rows", "non_null", "missing",
                      "mean", "stddev", "min", "max", *(["min_text", "max_text"] if texts else []))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Shape, type, non-NULL, missing and duplicate counts and statistics per column (see
    ``column_stats``), plus the table's row, column and surplus-duplicate counts."""
    stats = column_stats(df, texts=False).select(F.lit(name).alias("table_name"), "*", F.lit(len(df.columns)).alias("n_columns"))
    # The distinct rows that count the duplicates also have the smallest and largest texts.
    texts = {f.name: i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)}
    distinct = duplicate_count(df, name, [pick(q(c)).alias(f"__{k}{i}") for c, i in texts.items() for k, pick in (("min", F.min), ("max", F.max))])
    rest = distinct.select("table_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_duplicates").alias("dup_rows"),
                 *[(F.col(f"__{k}{texts[c]}") if c in texts else F.lit(None).cast("string")).alias(f"{k}_text") for k in ("min", "max")])
        for c in df.columns])))
    # Both have one row per column, and each value stands in only one of them.
    cols = ["data_type", "n_rows", "n_columns", "dup_rows", "non_null", "missing", "mean", "stddev", "min", "max", "min_text", "max_text"]
    return stats.unionByName(rest, allowMissingColumns=True).groupBy("table_name", "column_name").agg(*[F.max(c).alias(c) for c in cols])
