"""Distribution jobs: the tables behind histograms, densities, box,
violin, ridgeline, scatter and pair plots.

Each job is a function of ``(spark, data_dir)``; the ``*_SQL`` constants state
the same result in plain SQL over the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.operators import distribution as dist
from tablemine.operators.clean import cast_numeric
from tablemine.operators.profile import value_counts
from tablemine.operators.quantile import interpolated_quantiles
from tablemine.plans import sqltext as sq
from tablemine.plans.preparation import prepared_dataset
from tablemine.session import cut_lineage
from tablemine.sources import tables as tb


def _valid_sql(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


def poverty_index_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the poverty index with counts."""
    return dist.histogram(tb.load(spark, data_dir, tb.POVERTY), "mpi_hdro", 10)


def histogram_sql(values_sql: str, bins: int) -> str:
    """Equal-width histogram of the column ``x`` of ``values_sql``."""
    return f"""
WITH v AS ({values_sql}),
s0 AS (SELECT min(x) AS a, max(x) AS b FROM v),
s AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM s0),
w AS (SELECT lo, (hi - lo) / {bins} AS width FROM s),
c AS (SELECT least(CAST(floor((x - lo) / width) AS INTEGER) + 1, {bins}) AS bin, count(*) AS n FROM v, w GROUP BY 1),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range({bins}))
SELECT b.bin, lo + (b.bin - 1) * width AS lower, lo + b.bin * width AS upper, coalesce(c.n, 0) AS count
FROM b CROSS JOIN w LEFT JOIN c ON b.bin = c.bin
"""


HISTOGRAM_SQL = histogram_sql(f"SELECT mpi_hdro AS x FROM poverty_index WHERE {_valid_sql('mpi_hdro')}", 10)


def poverty_index_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian KDE of the poverty index on 1000 points reaching half the range past each end."""
    return dist.density(tb.load(spark, data_dir, tb.POVERTY), "mpi_hdro", 1000, 0.5)


DENSITY_SQL = f"""
WITH v AS (SELECT mpi_hdro AS x FROM poverty_index WHERE {_valid_sql('mpi_hdro')}),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point, (lo - 0.5 * (hi - lo)) + range * (((hi - lo) * 2.0) / 999) AS gx
      FROM range(1000), s)
SELECT point, gx AS x,
       CASE WHEN n >= 2 AND sd > 0 THEN sum(exp(-0.5 * pow((gx - v.x) / (sd * pow(n, -0.2)), 2)))
            / (n * sd * pow(n, -0.2) * sqrt(2 * pi())) END AS density
FROM g, v, s GROUP BY point, gx, n, sd
"""


def deprivation_histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of education deprivation with automatic width and a count-scaled KDE."""
    return dist.histogram_density(tb.load(spark, data_dir, tb.POVERTY), "education_deprivation")


def deprivation_violins_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violins of education deprivation over ten ranges of the poverty index."""
    return dist.binned_violins(tb.load(spark, data_dir, tb.POVERTY), "education_deprivation", "mpi_hdro")


def poverty_ridgeline_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridgeline of the poverty index over ten ranges of education deprivation."""
    return dist.binned_density(tb.load(spark, data_dir, tb.POVERTY), "mpi_hdro", "education_deprivation", 200, 3.0)


HISTOGRAM_DENSITY_SQL = f"""
WITH v AS (SELECT education_deprivation AS x FROM poverty_index WHERE {_valid_sql('education_deprivation')}),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
w0 AS (SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * iqr * pow(n, -1.0 / 3.0) AS fd FROM s),
w1 AS (SELECT *, CASE WHEN iqr = 0 THEN sturges ELSE least(sturges, fd) END AS wd FROM w0),
k AS (SELECT *, CAST(greatest(1, ceil((hi - lo) / wd)) AS INTEGER) AS k FROM w1),
w AS (SELECT *, (hi - lo) / k AS width FROM k),
c AS (SELECT least(CAST(floor((x - lo) / width) AS INTEGER) + 1, k) AS bin, count(*) AS cnt FROM v, w GROUP BY 1),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin, lo + range * width AS lower, lo + (range + 1) * width AS upper,
             lo + width / 2 + range * width AS centre, n, sd, width FROM w, range(k))
SELECT b.bin, lower, upper, coalesce(c.cnt, 0) AS count,
       CASE WHEN n >= 2 AND sd > 0 THEN (n * width) * (SELECT sum(exp(-0.5 * pow((centre - v.x) / (sd * pow(n, -0.2)), 2))) FROM v)
            / (n * sd * pow(n, -0.2) * sqrt(2 * pi())) END AS kde
FROM b LEFT JOIN c ON b.bin = c.bin
"""


def poverty_index_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the poverty index."""
    return dist.box_stats(tb.load(spark, data_dir, tb.POVERTY), "mpi_hdro")


def box_sql(values_sql: str, group: str | None = None) -> str:
    """Box statistics of ``x`` (per ``g`` when grouped) of ``values_sql``."""
    gsel = "g, " if group else ""
    gby = "GROUP BY g" if group else ""
    join = "JOIN f USING (g)" if group else ", f"
    return f"""
WITH v AS ({values_sql}),
q AS (SELECT {gsel}count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3 FROM v {gby}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT {gsel}n, q1, med AS median, q3,
       min(x) FILTER (WHERE x >= flo AND x <= fhi) AS whisker_low,
       max(x) FILTER (WHERE x >= flo AND x <= fhi) AS whisker_high,
       count(*) FILTER (WHERE x < flo OR x > fhi) AS n_outliers
FROM v {join} GROUP BY {gsel}n, q1, med, q3
"""


BOX_STATS_SQL = box_sql(f"SELECT mpi_hdro AS x FROM poverty_index WHERE {_valid_sql('mpi_hdro')}")


def deprivation_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violin shapes of education deprivation per distinct poverty-index value."""
    pov = tb.load(spark, data_dir, tb.POVERTY).where(dist._valid(F.col("mpi_hdro")))
    curves = dist.grouped_density(pov, "education_deprivation", ["mpi_hdro"], 100, 2.0, "y_at")
    qs = interpolated_quantiles(pov, "education_deprivation", [0.25, 0.5, 0.75], ["mpi_hdro"],
                                ["q1", "median", "q3"]).drop("n")
    return curves.join(qs, "mpi_hdro", "left").select(
        "mpi_hdro", "point", "y_at", "density", "q1", "median", "q3")


def grouped_density_sql(values_sql: str, points: int, reach: float, with_quartiles: bool,
                        gname: str, xname: str) -> str:
    qsel = (", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3"
            if with_quartiles else "")
    qout = ", s.q1, s.med AS median, s.q3" if with_quartiles else ""
    qnull = ", q1, med, q3" if with_quartiles else ""
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT g, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi{qsel} FROM v GROUP BY g),
ok AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
grid AS (SELECT g, CAST(range AS INTEGER) AS point,
                (lo - {reach} * h) + range * ((hi - lo + {2 * reach} * h) / {points - 1}) AS gx, n, h
         FROM ok, range({points})),
d AS (SELECT grid.g, point, gx, sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
      FROM grid JOIN v ON grid.g = v.g GROUP BY grid.g, point, gx, n, h)
SELECT d.g AS {gname}, point, gx AS {xname}, density{qout} FROM d JOIN s ON d.g = s.g
UNION ALL
SELECT g, 0, NULL, NULL{qnull} FROM s WHERE NOT (n >= 2 AND sd > 0)
"""


VIOLIN_STATS_SQL = grouped_density_sql(
    f"SELECT mpi_hdro AS g, education_deprivation AS x FROM poverty_index WHERE {_valid_sql('mpi_hdro')} "
    f"AND {_valid_sql('education_deprivation')}", 100, 2.0, True, "mpi_hdro", "y_at")


def poverty_index_ridgeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit-area density of the poverty index per distinct education-deprivation value."""
    pov = tb.load(spark, data_dir, tb.POVERTY).where(dist._valid(F.col("education_deprivation")))
    return dist.grouped_density(pov, "mpi_hdro", ["education_deprivation"], 200, 3.0, "x_at")


FACET_DENSITY_SQL = grouped_density_sql(
    f"SELECT education_deprivation AS g, mpi_hdro AS x FROM poverty_index WHERE "
    f"{_valid_sql('education_deprivation')} AND {_valid_sql('mpi_hdro')}", 200, 3.0, False,
    "education_deprivation", "x_at")

SCATTER_YS = ["education_deprivation", "health_deprivation", "living_standards"]


def poverty_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty index against each deprivation share, binned 50 by 50."""
    return dist.scatter_grid(tb.load(spark, data_dir, tb.POVERTY), "mpi_hdro", SCATTER_YS, 50)


def _binned(col: str, lo: str, hi: str, bins: int) -> str:
    return (f"least(CAST(floor(({col} - (CASE WHEN {lo} = {hi} THEN {lo} - 0.5 ELSE {lo} END)) / "
            f"(((CASE WHEN {lo} = {hi} THEN {hi} + 0.5 ELSE {hi} END) - (CASE WHEN {lo} = {hi} THEN {lo} - 0.5 "
            f"ELSE {lo} END)) / {bins})) AS INTEGER) + 1, {bins})")


def _scatter_sql() -> str:
    parts = []
    for y in SCATTER_YS:
        parts.append(f"""
SELECT '{y}' AS y_column, {_binned('x', 'xl', 'xh', 50)} AS bin_x, {_binned('y', 'yl', 'yh', 50)} AS bin_y,
       count(*) AS count, avg(x) AS mean_x, avg(y) AS mean_y
FROM (SELECT mpi_hdro AS x, {y} AS y FROM poverty_index WHERE {_valid_sql('mpi_hdro')} AND {_valid_sql(y)}) v,
     (SELECT min(mpi_hdro) AS xl, max(mpi_hdro) AS xh, min({y}) AS yl, max({y}) AS yh FROM poverty_index
      WHERE {_valid_sql('mpi_hdro')} AND {_valid_sql(y)}) s
GROUP BY 1, 2, 3""")
    return " UNION ALL ".join(parts)


SCATTER_GRID_SQL = _scatter_sql()

PAIR_COLS = ["below_national_line", "living_standards", "health_deprivation", "average_income_inequality", "gii"]


def prepared_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-plot counts for five modelling columns of the prepared rows."""
    # Two passes (column ranges, then the grid): materialise the merged rows once.
    prepared = cut_lineage(cast_numeric(prepared_dataset(spark, data_dir), ["gii"]).select(*PAIR_COLS))
    return dist.pair_grid(prepared, PAIR_COLS, 20)


def pair_grid_sql(prepared_sql: str) -> str:
    src = ("SELECT below_national_line AS c0, living_standards AS c1, health_deprivation AS c2, "
           f"average_income_inequality AS c3, {sq.parse_decimal('gii')} AS c4 FROM ({prepared_sql})")
    stats = ", ".join(f"min(c{i}) AS l{i}, max(c{i}) AS h{i}" for i in range(5))
    parts = []
    for i, a in enumerate(PAIR_COLS):
        for j, b in enumerate(PAIR_COLS):
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_binned(f'c{i}', f'l{i}', f'h{i}', 20)} AS bin_a, "
                         f"{_binned(f'c{j}', f'l{j}', f'h{j}', 20)} AS bin_b, count(*) AS count FROM src, st "
                         f"WHERE c{i} IS NOT NULL AND c{j} IS NOT NULL GROUP BY 3, 4")
    return f"WITH src AS ({src}), st AS (SELECT {stats} FROM src) " + " UNION ALL ".join(parts)


# ---------------------------------------------------------------- the exploration job

CHART_COLUMNS = "chart string, table_name string, series string, key_a double, key_b double, pos int, x double, value double"


def _chart(df: DataFrame, chart: str, table: str, series: str, key_a=None, key_b=None, pos=None,
           x=None, value=None) -> DataFrame:
    def col(c, t):
        if c is None:
            return F.lit(None).cast(t)
        return (F.col(c) if isinstance(c, str) else c).cast(t)
    return df.select(F.lit(chart).alias("chart"), F.lit(table).alias("table_name"),
                     (F.col(series) if series in df.columns else F.lit(series)).alias("series"),
                     col(key_a, "double").alias("key_a"), col(key_b, "double").alias("key_b"),
                     col(pos, "int").alias("pos"), col(x, "double").alias("x"), col(value, "double").alias("value"))


def explore_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job: frequency bars, histograms, densities, box plots, scatter,
    violin and ridgeline tables for the poverty, gender, income and education indicators,
    in one long table ``(chart, table_name, series, key_a, key_b, pos, x, value)``."""
    pov = tb.load(spark, data_dir, tb.POVERTY)
    gen = cast_numeric(tb.load(spark, data_dir, tb.GENDER), tb.GENDER_TEXT)
    inc = tb.load(spark, data_dir, tb.INCOME)
    edu = tb.load(spark, data_dir, tb.EDUCATION)
    parts = []
    for table, df, grp in [(tb.INCOME, inc, "hdi_group"), (tb.EDUCATION, edu, "hdi_group")]:
        vc = value_counts(df, grp)
        parts.append(_chart(vc.withColumn("series", F.col(grp)), "bar", table, "series", pos="position", value="n"))
    for table, df, col in [(tb.POVERTY, pov, "mpi_hdro"), (tb.GENDER, gen, "gii"),
                           (tb.INCOME, inc, "income_ineq_2021"), (tb.EDUCATION, edu, "edu_ineq_2021")]:
        h = dist.histogram(df, col, 10)
        parts.append(_chart(h, "histogram", table, col, key_a="lower", key_b="upper", pos="bin", value="count"))
        d = dist.density(df, col, 200, 0.5)
        parts.append(_chart(d, "density", table, col, pos="point", x="x", value="density"))
        b = dist.box_stats(df, col)
        long = b.select(F.inline(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("stat"),
                                                    F.col(c).cast("double").alias("v"))
                                           for i, c in enumerate(dist.BOX_FIELDS)])))
        parts.append(_chart(long.withColumn("series", F.concat_ws(":", F.lit(col), F.col("stat"))),
                            "box", table, "series", pos="pos", value="v"))
    sc = dist.scatter_grid(pov, "mpi_hdro", SCATTER_YS, 50)
    parts.append(_chart(sc.withColumn("series", F.col("y_column")), "scatter", tb.POVERTY, "series",
                        key_a="bin_x", key_b="bin_y", x="mean_x", value="count"))
    # One curve for each range of the grouping column, so the table stays bounded however many values that has.
    vi = dist.binned_density(pov, "education_deprivation", "mpi_hdro", 100, 2.0, x_name="y_at")
    parts.append(_chart(vi, "violin", tb.POVERTY, "education_deprivation", key_a="lower", key_b="upper", pos="point",
                        x="y_at", value="density"))
    rl = dist.binned_density(pov, "mpi_hdro", "education_deprivation", 200, 3.0)
    parts.append(_chart(rl, "ridgeline", tb.POVERTY, "mpi_hdro", key_a="lower", key_b="upper", pos="point",
                        x="x_at", value="density"))
    return reduce(lambda a, b: a.unionByName(b), parts)
