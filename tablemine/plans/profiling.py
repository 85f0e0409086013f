"""Profiling jobs over the stored indicator tables.

Each job is a function of ``(spark, data_dir)``; the ``*_SQL`` constants state
the same result in plain SQL over the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.operators import profile as pr
from tablemine.operators.correlation import corr_pairs, corr_square
from tablemine.operators.quantile import approx_quantiles, lower_quantiles, quantiles
from tablemine.plans import sqltext as sq
from tablemine.plans.cleaning import POVERTY_DOUBLES
from tablemine.plans.preparation import prepared_dataset
from tablemine.sources import tables as tb

HD_NUMERIC = ["hdi_rank", "hdi", "life_expectancy", "expected_years_education",
              "mean_years_education", "gni_rank_minus_hdi_rank"]
HD_INDICATORS = ["hdi", "life_expectancy", "expected_years_education", "mean_years_education"]


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def indicator_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the five indicator tables and the country codes."""
    names = [*tb.INDICATOR_TABLES, tb.COUNTRY_CODES]
    return _union([pr.table_shape(tb.load(spark, data_dir, n), n) for n in names])


def _shape_sql() -> str:
    cols = {"income_inequality": 21, "education_inequality": 21, "gender_inequality": 10,
            "poverty_index": 13, "human_development": 8, "country_codes": 5}
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({n} AS INTEGER) AS "
                              f"n_columns FROM {t}" for t, n in cols.items())


TABLE_SHAPE_SQL = _shape_sql()


def gender_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-NULL count of every gender column."""
    return pr.column_info(tb.load(spark, data_dir, tb.GENDER))


COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, "
    f"count({c}) AS non_null FROM gender_inequality"
    for i, (c, t) in enumerate([("gii_rank", "int"), ("area", "string")] +
                               [(c, "string") for c in sq.GENDER_TEXT]))


def poverty_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every poverty column."""
    return pr.describe(tb.load(spark, data_dir, tb.POVERTY))


def _describe_sql() -> str:
    from tablemine.plans.cleaning import POVERTY_COLS
    parts = []
    for c in POVERTY_COLS:
        if c in POVERTY_DOUBLES:
            v = f"CASE WHEN NOT isnan({c}) THEN {c} END"
            parts.append(f"SELECT '{c}' AS column_name, count({c}) AS n, avg({v}) AS mean, stddev_samp({v}) "
                         f"AS stddev, min({v}) AS min, max({v}) AS max, NULL::VARCHAR AS min_text, "
                         f"NULL::VARCHAR AS max_text FROM poverty_index")
        else:
            parts.append(f"SELECT '{c}' AS column_name, count({c}) AS n, NULL::DOUBLE AS mean, NULL::DOUBLE "
                         f"AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS max, min({c}) AS min_text, "
                         f"max({c}) AS max_text FROM poverty_index")
    return " UNION ALL ".join(parts)


DESCRIBE_SQL = _describe_sql()


def development_described_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the human development numbers, rounded to two places."""
    return pr.describe_rounded(tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT), 2)


DESCRIBE_ROUNDED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, round(avg({c}), 2) AS mean, "
    f"round(stddev_samp({c}), 2) AS stddev, round(min({c})::DOUBLE, 2) AS min, "
    f"round(max({c})::DOUBLE, 2) AS max FROM human_development" for c in HD_NUMERIC)


def income_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per continent and development group of the income table."""
    return pr.group_count(tb.load(spark, data_dir, tb.INCOME), ["continent", "hdi_group"])


GROUP_COUNT_SQL = ("SELECT continent, hdi_group, count(*) AS n_rows FROM income_inequality "
                   "GROUP BY continent, hdi_group")

GROUP_MEAN_COLS = ["below_national_line", "below_1_25_per_day", "poverty_severity",
                   "average_income_inequality", "health_deprivation"]


def prepared_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean poverty measures per development group of the prepared rows."""
    return pr.group_mean(prepared_dataset(spark, data_dir), ["hdi_group"], GROUP_MEAN_COLS)


def group_mean_sql(prepared_sql: str) -> str:
    return (f"SELECT hdi_group, count(*) AS n_rows, " +
            ", ".join(f"avg({c}) AS avg_{c}" for c in GROUP_MEAN_COLS) +
            f" FROM ({prepared_sql}) GROUP BY hdi_group")


def education_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per column of the education table."""
    return pr.null_counts(tb.load(spark, data_dir, tb.EDUCATION))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null FROM education_inequality"
    for c in ["area_code", "area", "iso3", "continent", "hemisphere", "hdi_group", "dev_region", "hdi_rank",
              *[f"edu_ineq_{y}" for y in sq.YEARS], "published_at"])


def gender_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per gender column, with and without the '..' token."""
    return pr.missing_counts(tb.load(spark, data_dir, tb.GENDER), tokens=("..",))


MISSING_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'gii_rank' AS column_name, count(*) - count(gii_rank) AS n_missing, "
     f"count(*) - count(gii_rank) AS n_missing_tokens FROM gender_inequality"] +
    [f"SELECT '{c}', count(*) - count({c}), count(*) FILTER (WHERE {c} IS NULL OR {c} = '..') "
     f"FROM gender_inequality" for c in ["area", *sq.GENDER_TEXT]])


def indicator_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) cells and all cells of each indicator table."""
    return _union([pr.missing_total(tb.load(spark, data_dir, n), n) for n in tb.INDICATOR_TABLES])


def _missing_total_sql() -> str:
    parts = []
    for t, cols in sq.TABLE_COLUMNS.items():
        total = " + ".join(f"CAST({sq.missing(c, ty)} AS BIGINT)" for c, ty in cols)
        parts.append(f"SELECT '{t}' AS table_name, CAST(coalesce(sum({total}), 0) AS BIGINT) AS n_missing, "
                     f"CAST(count(*) * {len(cols)} AS BIGINT) AS n_cells FROM {t}")
    return " UNION ALL ".join(parts)


MISSING_TOTAL_SQL = _missing_total_sql()


def indicator_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus repeats of each indicator table."""
    return _union([pr.duplicate_count(tb.load(spark, data_dir, n), n) for n in tb.INDICATOR_TABLES])


DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t in ["income_inequality", "education_inequality", "gender_inequality", "poverty_index",
              "human_development"])


def poverty_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poverty table with exact repeated rows collapsed."""
    return pr.distinct_rows(tb.load(spark, data_dir, tb.POVERTY))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM poverty_index"


def development_group_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per development group of the income table, largest first."""
    return pr.value_counts(tb.load(spark, data_dir, tb.INCOME), "hdi_group", "n")


VALUE_COUNTS_SQL = ("SELECT hdi_group, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, "
                    "hdi_group ASC) AS INTEGER) AS position FROM income_inequality WHERE hdi_group IS NOT NULL "
                    "GROUP BY hdi_group")


def poverty_column_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each double poverty column and whether it varies."""
    return pr.column_variance(tb.load(spark, data_dir, tb.POVERTY), POVERTY_DOUBLES)


COLUMN_VARIANCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, var_samp(v) AS variance, "
    f"CASE WHEN count(v) > 0 THEN min(v) <> max(v) END AS varies "
    f"FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM poverty_index)" for c in POVERTY_DOUBLES)


def development_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact observed-value quartiles and median of the human development indicators."""
    return quantiles(tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT), HD_INDICATORS, [0.25, 0.5, 0.75])


QUANTILES_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS p, quantile_disc({c}, {p}) AS value FROM human_development"
    for c in HD_INDICATORS for p in (0.25, 0.5, 0.75))


def income_year_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the income years within a rank tolerance of a quarter of the values."""
    return approx_quantiles(tb.load(spark, data_dir, tb.INCOME), list(tb.INCOME_YEARS), 0.5, 0.25)


def country_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: areas, rows, and mean and lower median of the latest income year."""
    inc = tb.load(spark, data_dir, tb.INCOME)
    codes = tb.load(spark, data_dir, tb.COUNTRY_CODES).select("iso3", "country")
    counts = inc.groupBy("iso3").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("area_code").alias("n_areas"),
        F.count("income_ineq_2021").alias("n_2021"), F.avg("income_ineq_2021").alias("mean_2021"))
    med = lower_quantiles(inc, "income_ineq_2021", [0.5], ["iso3"], ["median_2021"]).drop("n")
    out = counts.join(med, "iso3", "left").join(codes, "iso3", "left")
    return out.select("iso3", "country", "n_rows", "n_areas", "n_2021", "mean_2021", "median_2021")


COUNTRY_GROUP_MEANS_SQL = """
SELECT i.iso3, c.country, count(*) AS n_rows, count(DISTINCT area_code) AS n_areas,
       count(income_ineq_2021) AS n_2021, avg(income_ineq_2021) AS mean_2021,
       quantile_disc(income_ineq_2021, 0.5) AS median_2021
FROM income_inequality i LEFT JOIN country_codes c ON i.iso3 = c.iso3
GROUP BY i.iso3, c.country
"""


def income_group_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each income year per development group, rounded to two places."""
    out = pr.group_mean(tb.load(spark, data_dir, tb.INCOME), ["hdi_group"], list(tb.INCOME_YEARS), digits=2)
    return out.select("hdi_group", "n_rows", *[F.col(f"avg_income_ineq_{y}").alias(f"avg_{y}") for y in tb.YEARS])


GROUP_INDICATOR_MEANS_SQL = ("SELECT hdi_group, count(*) AS n_rows, " +
                             ", ".join(f"round(avg(income_ineq_{y}), 2) AS avg_{y}" for y in sq.YEARS) +
                             " FROM income_inequality GROUP BY hdi_group")


def indicator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: type, shape, non-NULL, missing and duplicate counts and statistics."""
    return _union([pr.profile_table(tb.load(spark, data_dir, n), n) for n in tb.INDICATOR_TABLES])


def _pairs_sql(table: str, cols, zero_fill: bool, with_n: bool, extra: str = "") -> str:
    """Ordered-pair correlations in plain SQL (constant sides give NULL)."""
    if zero_fill:
        src = "SELECT " + ", ".join(f"coalesce({e}, 0) AS c{i}" for i, e in enumerate(cols.values())) + f" FROM {table}"
    else:
        src = "SELECT " + ", ".join(f"{e} AS c{i}" for i, e in enumerate(cols.values())) + f" FROM {table}"
    names = list(cols)
    parts = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            n = f"count(c{i} + c{j}) AS n, " if with_n else ""
            r = (f"CASE WHEN regr_sxx(c{i}, c{j}) > 0 AND regr_syy(c{i}, c{j}) > 0 THEN "
                 f"regr_sxy(c{i}, c{j}) / sqrt(regr_sxx(c{i}, c{j}) * regr_syy(c{i}, c{j})) END AS r")
            parts.append(f"SELECT {extra}'{a}' AS col_a, '{b}' AS col_b, {n}{r} FROM src")
    return f"WITH src AS ({src}) " + " UNION ALL ".join(parts)



def income_year_correlations_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of income years with NULL counted as zero."""
    return corr_pairs(tb.load(spark, data_dir, tb.INCOME), list(tb.INCOME_YEARS), zero_fill=True).drop("n")


CORR_ZERO_FILLED_SQL = _pairs_sql("income_inequality", {c: c for c in sq.INCOME_YEARS}, True, False)


def development_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of development indicators over complete pairs."""
    return corr_pairs(tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT), HD_NUMERIC)


CORR_PAIRWISE_SQL = _pairs_sql("human_development", {c: f"{c}::DOUBLE" for c in HD_NUMERIC}, False, True)

AUDIT_POVERTY = {**{c: c for c in POVERTY_DOUBLES},
                 "below_national_line": sq.parse_decimal("below_national_line"),
                 "below_1_25_per_day": sq.parse_decimal("below_1_25_per_day")}
AUDIT_INCOME = {"hdi_rank": "hdi_rank::DOUBLE", **{c: c for c in sq.INCOME_YEARS}}
AUDIT_GENDER = {"gii_rank": "gii_rank::DOUBLE", **{c: sq.parse_decimal(c) for c in sq.GENDER_TEXT}}


def indicator_correlation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three zero-filled correlation matrices (poverty, income, gender)."""
    from tablemine.operators.clean import cast_numeric
    pov = cast_numeric(tb.load(spark, data_dir, tb.POVERTY), tb.POVERTY_MEASURES)
    gen = cast_numeric(tb.load(spark, data_dir, tb.GENDER), tb.GENDER_TEXT)
    inc = tb.load(spark, data_dir, tb.INCOME)
    parts = [(tb.POVERTY, pov, list(AUDIT_POVERTY)), (tb.INCOME, inc, list(AUDIT_INCOME)),
             (tb.GENDER, gen, list(AUDIT_GENDER))]
    return _union([corr_pairs(df, cols, zero_fill=True).select(
        F.lit(name).alias("table_name"), "col_a", "col_b", "r") for name, df, cols in parts])


CORRELATION_AUDIT_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _pairs_sql(t, cols, True, False, extra=f"'{t}' AS table_name, ") + ")"
    for t, cols in [("poverty_index", AUDIT_POVERTY), ("income_inequality", AUDIT_INCOME),
                    ("gender_inequality", AUDIT_GENDER)])

HEATMAP_COLS = ["below_national_line", "below_1_25_per_day", "education_deprivation", "health_deprivation",
                "living_standards", "poverty_severity", "average_income_inequality", "hdi_rank", "gii_rank"]


def prepared_correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square labelled correlation matrix of the prepared rows' numeric columns."""
    return corr_square(prepared_dataset(spark, data_dir), HEATMAP_COLS)


def heatmap_sql(prepared_sql: str) -> str:
    src = "SELECT " + ", ".join(f"{c}::DOUBLE AS c{i}" for i, c in enumerate(HEATMAP_COLS)) + \
          f" FROM ({prepared_sql})"
    rows = []
    for i, a in enumerate(HEATMAP_COLS):
        cells = ", ".join(
            f"CASE WHEN regr_sxx(c{i}, c{j}) > 0 AND regr_syy(c{i}, c{j}) > 0 THEN regr_sxy(c{i}, c{j}) / "
            f"sqrt(regr_sxx(c{i}, c{j}) * regr_syy(c{i}, c{j})) END AS {b}" for j, b in enumerate(HEATMAP_COLS))
        rows.append(f"SELECT '{a}' AS row_name, {cells} FROM src")
    return f"WITH src AS ({src}) " + " UNION ALL ".join(rows)



def _profile_sql() -> str:
    parts = []
    for t, cols in sq.TABLE_COLUMNS.items():
        dup = f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
        for c, ty in cols:
            v = f"CASE WHEN NOT isnan({c}) THEN {c} END" if ty == "double" else f"{c}::DOUBLE"
            if ty in ("double", "int"):
                stats = f"avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max"
            else:
                stats = "NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS max"
            text = (f"min({c}) AS min_text, max({c}) AS max_text" if ty == "string"
                    else "NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text")
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS n_rows, "
                f"CAST({len(cols)} AS INTEGER) AS n_columns, {dup} AS dup_rows, count({c}) AS non_null, "
                f"count(*) FILTER (WHERE {sq.missing(c, ty)}) AS missing, {stats}, {text} FROM {t}")
    return " UNION ALL ".join(parts)


PROFILE_SQL = _profile_sql()
