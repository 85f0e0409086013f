"""Jobs over ordered and versioned series: positions for line charts and the
current version of each income series.

The current-version job keeps the distinct versions seen so far in a keyed table
under the shared folder; the current row per key is the latest publication among
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine import session
from tablemine.functions.rowwise import present_count
from tablemine.operators.series import indexed_series, latest_version
from tablemine.plans import sqltext as sq
from tablemine.plans.cleaning import POVERTY_COLS
from tablemine.sources import tables as tb
from tablemine.sources.keyed_store import next_batch, read_store, upsert

SERIES = ["mpi_hdro", "intensity_of_deprivation", "education_deprivation"]


def poverty_indexed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three poverty measures against a 0-based position ordered by area, survey, then the row."""
    return indexed_series(tb.load(spark, data_dir, tb.POVERTY), POVERTY_COLS, SERIES)


INDEXED_SERIES_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (ORDER BY " +
    ", ".join(f"{c} ASC NULLS FIRST" for c in POVERTY_COLS) + ") - 1 AS pos FROM poverty_index) " +
    " UNION ALL ".join(f"SELECT pos, '{s}' AS series, {s} AS value FROM r" for s in SERIES))


def revision_order(df: DataFrame):
    """Latest publication first, then more non-NULL years, then the greater last year (NULL lowest)."""
    return [F.col("published_at"), present_count(tb.INCOME_YEARS), F.col("income_ineq_2021")]


def current_income_series(income: DataFrame) -> DataFrame:
    """One row per area code: its latest publication, with the number of distinct versions."""
    return latest_version(income, "area_code", revision_order(income))


def latest_income_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the income table into its keyed table of versions and return the current row of each code.

    A rerun over the same input finds all of its versions there and writes nothing.
    """
    income, store = tb.load(spark, data_dir, tb.INCOME), session.job_path(spark, "latest_series_version", data_dir)
    upsert(store, income, "area_code", next_batch(spark, store), lambda rows: rows.dropDuplicates())
    return current_income_series(read_store(spark, store, income.schema))


LATEST_SERIES_VERSION_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM income_inequality), r AS (SELECT *, "
    "count(*) OVER (PARTITION BY area_code) AS n_versions, row_number() OVER (PARTITION BY area_code ORDER BY "
    "published_at DESC, (" + " + ".join(f"({c} IS NOT NULL)::INT" for c in sq.INCOME_YEARS) +
    ") DESC, income_ineq_2021 DESC NULLS LAST) AS rn FROM d) "
    "SELECT * EXCLUDE (rn) FROM r WHERE rn = 1")


# ---------------------------------------------------------------- history and panel

def _known(c: str):
    """The value of a yearly column, NaN counting as missing."""
    return F.when(~F.isnan(c), F.col(c))


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of the income series with its period of validity and what it restated."""
    values = F.array(*[_known(c) for c in tb.INCOME_YEARS])
    versions = (tb.load(spark, data_dir, tb.INCOME).select("area_code", "published_at", values.alias("now"))
                .groupBy("area_code", "published_at").agg(F.max("now").alias("now")))
    order = Window.partitionBy("area_code").orderBy("published_at")
    versions = versions.select(
        "area_code", F.row_number().over(order).alias("version"), F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(order).alias("valid_to"), F.lead(F.lit(False), 1, True).over(order).alias("is_current"),
        "now", F.lag("now").over(order).alias("before"))
    years = F.arrays_zip("before", "now")
    restated = F.size(F.filter(years, lambda y: ~y["before"].eqNullSafe(y["now"])))
    return versions.select(
        "area_code", "version", "valid_from", "valid_to", "is_current",
        F.when(F.col("version") > 1, restated).alias("n_restated"),
        F.array_max(F.transform(years, lambda y: F.abs(y["now"] - y["before"]))).alias("largest_change"))


def _history_sql() -> str:
    known = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in sq.INCOME_YEARS)
    lags = ", ".join(f"lag({c}) OVER w AS b_{c}" for c in sq.INCOME_YEARS)
    restated = " + ".join(f"({c} IS DISTINCT FROM b_{c})::INT" for c in sq.INCOME_YEARS)
    return f"""
WITH v AS (SELECT DISTINCT area_code, published_at, {known} FROM income_inequality),
h AS (SELECT *, row_number() OVER w AS version, lead(published_at) OVER w AS valid_to, {lags} FROM v
      WINDOW w AS (PARTITION BY area_code ORDER BY published_at))
SELECT area_code, CAST(version AS INTEGER) AS version, published_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       CASE WHEN version > 1 THEN CAST({restated} AS INTEGER) END AS n_restated,
       greatest({", ".join(f"abs({c} - b_{c})" for c in sq.INCOME_YEARS)}) AS largest_change
FROM h
"""


SERIES_HISTORY_SQL = _history_sql()


def fill_gaps(df: DataFrame, series) -> DataFrame:
    """Add ``<name>_filled`` for each array column: gaps between known values lie on the straight line between them."""
    # The known points are columns of their own, so they are found once per row and not once per element.
    known = {f"__{c}": F.filter(F.transform(c, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda p: p["v"].isNotNull())
             for c in series}

    def filled(c: str):
        def fill(v, i):
            earlier, later = F.filter(f"__{c}", lambda p: p["i"] < i), F.filter(f"__{c}", lambda p: p["i"] > i)
            a, b = F.get(earlier, F.size(earlier) - 1), F.get(later, F.lit(0))
            return F.when(v.isNotNull(), v).otherwise(a["v"] + (b["v"] - a["v"]) * (i - a["i"]) / (b["i"] - a["i"]))

        return F.transform(c, fill)

    return df.withColumns(known).withColumns({f"{c}_filled": filled(c) for c in series}).drop(*known)


def inequality_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current income and education inequality by area code and year, inner gaps filled, with yearly changes."""
    series = {"income": (tb.INCOME, tb.INCOME_YEARS), "education": (tb.EDUCATION, tb.EDUCATION_YEARS)}
    parts = []
    for name, (table, years) in series.items():
        latest = F.struct("published_at", present_count(years).alias("present"), F.array(*[_known(c) for c in years]).alias("values"))
        parts.append(tb.load(spark, data_dir, table).select("area_code", latest.alias(name)))
    current = parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("area_code").agg(*[F.max(name).alias(name) for name in series])
    unknown = F.array_repeat(F.lit(None).cast("double"), len(tb.YEARS))
    current = current.select("area_code", *[F.coalesce(f"{name}.values", unknown).alias(name) for name in series])
    current = fill_gaps(current, series)
    cells = F.transform(F.sequence(F.lit(0), F.lit(len(tb.YEARS) - 1)), lambda i: F.struct(
        (i + tb.YEARS[0]).alias("year"), *[F.get(c, i).alias(c) for c in ("income", "education", "income_filled", "education_filled")],
        *[(F.get(f"{name}_filled", i) - F.get(f"{name}_filled", i - 1)).alias(f"{name}_change") for name in series]))
    return current.select("area_code", F.inline(cells))


def _panel_sql() -> str:
    def side(name: str, table: str, prefix: str) -> str:
        years = [f"{prefix}_{y}" for y in sq.YEARS]
        present = " + ".join(f"({c} IS NOT NULL)::INT" for c in years)
        rows = " UNION ALL ".join(f"SELECT area_code, {y} AS year, CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM {name}_now"
                                  for y, c in zip(sq.YEARS, years))
        return f"""{name}_now AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY published_at DESC,
  {present} DESC) AS rn FROM {table}) WHERE rn = 1),
{name}_rows AS (SELECT *, CASE WHEN v IS NOT NULL THEN year END AS y FROM ({rows})),
{name}_near AS (SELECT *, last_value(v IGNORE NULLS) OVER b AS v0, last_value(y IGNORE NULLS) OVER b AS y0,
  first_value(v IGNORE NULLS) OVER f AS v1, first_value(y IGNORE NULLS) OVER f AS y1 FROM {name}_rows
  WINDOW b AS (PARTITION BY area_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         f AS (PARTITION BY area_code ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
{name}_all AS (SELECT area_code, year, v, coalesce(v, v0 + (v1 - v0) * (year - y0) / (y1 - y0)) AS filled FROM {name}_near)"""

    return f"""
WITH {side('income', 'income_inequality', 'income_ineq')}, {side('education', 'education_inequality', 'edu_ineq')}
SELECT area_code, CAST(year AS INTEGER) AS year, i.v AS income, e.v AS education, i.filled AS income_filled, e.filled AS education_filled,
       i.filled - lag(i.filled) OVER w AS income_change, e.filled - lag(e.filled) OVER w AS education_change
FROM income_all i FULL OUTER JOIN education_all e USING (area_code, year)
WINDOW w AS (PARTITION BY area_code ORDER BY year)
"""


INEQUALITY_PANEL_SQL = _panel_sql()
