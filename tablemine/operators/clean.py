"""Projection and cleaning operators.

All are single projections or filters, so Catalyst collapses them into the
scan's generated code and prunes the columns the caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine.functions.parse import is_missing, parse_decimal, parse_grouped
from tablemine.functions.rowwise import log1p_safe, product, skip_mean, strict_mean
from tablemine.operators.quantile import approx_quantiles, column_lower_medians, interpolated_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def q(name: str):
    """A column reference that tolerates dots, spaces and brackets in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, keeping order; a mapped name absent from ``df`` is an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are absent: {missing}")
    return df.select(*[q(c).alias(mapping.get(c, c)) for c in df.columns])


def select_columns(df: DataFrame, cols) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns to select are absent: {missing}")
    return df.select(*[q(c) for c in cols])


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Remove the listed columns."""
    return df.drop(*cols)


def numeric_columns(df: DataFrame, types=_NUMERIC) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def select_numeric(df: DataFrame, types=_NUMERIC) -> DataFrame:
    """Keep the columns whose stored type is numeric, in their order."""
    return df.select(*[q(c) for c in numeric_columns(df, types)])


def cast_numeric(df: DataFrame, cols, to: str = "double", thousands: str | None = None) -> DataFrame:
    """Parse text columns as numbers; unparsable text becomes NULL, never an error.

    With ``thousands=','`` digits grouped by commas are parsed as well.
    """
    parse = parse_grouped if thousands == "," else parse_decimal
    return df.withColumns({c: parse(q(c)).cast(to) for c in cols})


def replace_sentinel(df: DataFrame, token: str = "..", cols=None) -> DataFrame:
    """Turn string cells exactly equal to ``token`` into NULL; other types untouched."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cols = strings if cols is None else [c for c in cols if c in strings]
    return df.withColumns({c: F.when(q(c) != F.lit(token), q(c)) for c in cols})


def flag_missing(df: DataFrame, cols, keep=(), prefix: str = "miss_",
                 any_name: str = "any_missing") -> DataFrame:
    """One boolean per column (NULL, or NaN for float columns) plus their disjunction."""
    types = dict(df.dtypes)
    flags = [is_missing(q(c), types[c]).alias(prefix + c) for c in cols]
    out = df.select(*[q(k) for k in keep], *flags)
    any_flag = F.lit(False)
    for c in cols:
        any_flag = any_flag | F.col(prefix + c)
    return out.withColumn(any_name, any_flag)


def drop_missing(df: DataFrame, subset, how: str = "all") -> DataFrame:
    """Drop rows whose listed columns are all (``how='all'``) or any missing (NULL or NaN)."""
    types = dict(df.dtypes)
    flags = [is_missing(q(c), types[c]) for c in subset]
    if how == "all":
        cond = flags[0]
        for f in flags[1:]:
            cond = cond & f
    else:
        cond = flags[0]
        for f in flags[1:]:
            cond = cond | f
    return df.where(~cond)


def fill_constant(df: DataFrame, values) -> DataFrame:
    """Fill NULLs from a per-column map, or one scalar for every column of a matching kind
    (numbers fill numeric columns, text fills text columns); integer columns are widened
    for fractional fills."""
    types = dict(df.dtypes)
    if not isinstance(values, dict):
        numeric = set(numeric_columns(df))
        if isinstance(values, str):
            values = {c: values for c, t in types.items() if t == "string"}
        else:
            values = {c: values for c in types if c in numeric}
    out = {}
    for c, v in values.items():
        col = q(c)
        if isinstance(v, float) and types[c] in ("int", "bigint", "smallint", "tinyint"):
            col = col.cast("double")
        out[c] = F.coalesce(col, F.lit(v))
    return df.withColumns(out)


def impute_median(df: DataFrame, cols, medians: dict | None = None, rel_error: float = 0.0) -> DataFrame:
    """Fill NULL and NaN cells of each column with that column's lower median.

    The medians are computed in one distributed pass (one small row per column
    reaches the driver).  An all-NULL column stays NULL.  Pass ``medians`` to
    apply medians fitted elsewhere, e.g. on training rows only.  ``rel_error``
    above 0 accepts any observed value within that share of the ranks of the
    median (a mergeable sketch, for very large data).
    """
    cols = list(cols)
    if medians is None and rel_error > 0:
        medians = {r["column_name"]: r["value"] for r in approx_quantiles(df, cols, 0.5, rel_error).collect()}
    elif medians is None:
        medians = column_lower_medians(df, cols)
    types = dict(df.dtypes)
    filled = {}
    for c in cols:
        m = medians.get(c)
        col = q(c)
        if m is None:
            filled[c] = col
        elif types[c] in ("double", "float"):
            # Naming the column once keeps Spark from computing it again for each mention.
            filled[c] = F.coalesce(F.nanvl(col, F.lit(None).cast(types[c])), F.lit(m))
        else:
            filled[c] = F.coalesce(col, F.lit(m))
    return df.withColumns(filled)


def filter_at_median(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value equals the column's interpolated median (may be empty)."""
    med = interpolated_quantiles(df, col, [0.5], names=["m"]).collect()
    m = med[0]["m"] if med else None
    if m is None:
        return df.limit(0)
    return df.where(q(col) == F.lit(m))


def parse_thousands_union(parts) -> DataFrame:
    """Union of ``(source, area, raw)`` frames with the grouped-digit parse of ``raw``."""
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out.withColumn("parsed", parse_grouped("raw"))


def row_product(df: DataFrame, cols, out: str) -> DataFrame:
    """Add the product of the columns (NULL if any is NULL)."""
    return df.withColumn(out, product(cols))


def row_mean(df: DataFrame, cols, out: str, skip_nulls: bool = False) -> DataFrame:
    """Add the mean of the columns: sum / count (NULL if any is NULL), or the mean of the present ones."""
    return df.withColumn(out, skip_mean(cols) if skip_nulls else strict_mean(cols))


def log_transform(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ln(x + 1); NULL for NULL or x <= -1."""
    return df.withColumn(out, log1p_safe(col))
