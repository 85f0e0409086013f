"""Cleaning jobs over the stored indicator tables.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; the
``*_SQL`` constants state the same result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.functions.rowwise import log1p_safe, present_count, product, skip_mean, strict_mean
from tablemine.operators import clean
from tablemine.operators.profile import preview, round_columns
from tablemine.plans import sqltext as sq
from tablemine.sources import tables as tb

POVERTY_COLS = ["area", "year_and_survey", "mpi_hdro", "mpi_hdro_percent", "mpi_2010",
                "mpi_2010_percent", "population_in_poverty", "intensity_of_deprivation",
                "education_deprivation", "health_deprivation", "living_standards",
                "below_national_line", "below_1_25_per_day"]
POVERTY_DOUBLES = ["mpi_hdro", "mpi_hdro_percent", "mpi_2010", "mpi_2010_percent",
                   "intensity_of_deprivation", "education_deprivation", "health_deprivation",
                   "living_standards"]

# Safe identifiers for the poverty table's columns.
POVERTY_SAFE_NAMES = {
    "area": "Country",
    "year_and_survey": "Year_and_Survey",
    "mpi_hdro": "MPI_HDRO",
    "mpi_hdro_percent": "MPI_HDRO_Percent",
    "mpi_2010": "MPI_2010",
    "mpi_2010_percent": "MPI_2010_Percent",
    "population_in_poverty": "Population_in_Multidimensional_Poverty",
    "intensity_of_deprivation": "Intensity_of_Deprivation",
    "education_deprivation": "Education_Deprivation",
    "health_deprivation": "Health_Deprivation",
    "living_standards": "Living_Standards",
    "below_national_line": "Population_Below_National_Poverty_Line",
    "below_1_25_per_day": "Population_Below_1_25_per_Day",
}


def _poverty_with_measures_sql() -> str:
    rest = ", ".join(POVERTY_COLS[:11])
    return (f"SELECT {rest}, {sq.parse_decimal('below_national_line')} AS below_national_line, "
            f"{sq.parse_decimal('below_1_25_per_day')} AS below_1_25_per_day FROM poverty_index")


def human_development_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the numeric columns of the human development table."""
    return clean.select_numeric(tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT))


SELECT_NUMERIC_SQL = ("SELECT hdi_rank, hdi, life_expectancy, expected_years_education, "
                      "mean_years_education, gni_rank_minus_hdi_rank FROM human_development")


def gender_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender table's text indicators as doubles; unparsable text becomes NULL."""
    g = tb.load(spark, data_dir, tb.GENDER)
    return clean.cast_numeric(g, tb.GENDER_TEXT).select("gii_rank", "area", *tb.GENDER_TEXT)


CAST_NUMERIC_SQL = ("SELECT gii_rank, area, " +
                    ", ".join(f"{sq.parse_decimal(c)} AS {c}" for c in sq.GENDER_TEXT) +
                    " FROM gender_inequality")


def grouped_counts_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts written with thousands separators (income per head, people in poverty) as numbers."""
    hd = tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT).select(
        F.lit("gni_per_capita").alias("source"), "area", F.col("gni_per_capita").alias("raw"))
    pov = tb.load(spark, data_dir, tb.POVERTY).select(
        F.lit("population_in_poverty").alias("source"), "area", F.col("population_in_poverty").alias("raw"))
    return clean.parse_thousands_union([hd, pov])


PARSE_THOUSANDS_SQL = (
    f"SELECT 'gni_per_capita' AS source, area, gni_per_capita AS raw, {sq.parse_grouped('gni_per_capita')} "
    f"AS parsed FROM human_development UNION ALL SELECT 'population_in_poverty', area, population_in_poverty, "
    f"{sq.parse_grouped('population_in_poverty')} FROM poverty_index")


def gender_sentinels_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every '..' cell of the gender table's text columns as NULL."""
    return clean.replace_sentinel(tb.load(spark, data_dir, tb.GENDER), "..")


REPLACE_SENTINEL_SQL = ("SELECT gii_rank, nullif(area, '..') AS area, " +
                        ", ".join(f"nullif({c}, '..') AS {c}" for c in sq.GENDER_TEXT) +
                        " FROM gender_inequality")


def poverty_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poverty row, which of four columns are missing, and whether any is."""
    return clean.flag_missing(tb.load(spark, data_dir, tb.POVERTY),
                              ["mpi_2010", "mpi_2010_percent", "below_national_line", "below_1_25_per_day"],
                              keep=["area", "year_and_survey"])


FLAG_MISSING_SQL = """
SELECT area, year_and_survey,
       (mpi_2010 IS NULL OR isnan(mpi_2010)) AS miss_mpi_2010,
       (mpi_2010_percent IS NULL OR isnan(mpi_2010_percent)) AS miss_mpi_2010_percent,
       below_national_line IS NULL AS miss_below_national_line,
       below_1_25_per_day IS NULL AS miss_below_1_25_per_day,
       (mpi_2010 IS NULL OR isnan(mpi_2010) OR mpi_2010_percent IS NULL OR isnan(mpi_2010_percent)
        OR below_national_line IS NULL OR below_1_25_per_day IS NULL) AS any_missing
FROM poverty_index
"""


def _poverty_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cast_numeric(tb.load(spark, data_dir, tb.POVERTY), tb.POVERTY_MEASURES)


def poverty_rows_with_a_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty rows in which at least one of the two parsed measures is present."""
    return clean.drop_missing(_poverty_parsed(spark, data_dir), tb.POVERTY_MEASURES, how="all")


DROP_MISSING_SQL = (f"SELECT * FROM ({_poverty_with_measures_sql()}) WHERE NOT "
                    "((below_national_line IS NULL OR isnan(below_national_line)) AND "
                    "(below_1_25_per_day IS NULL OR isnan(below_1_25_per_day)))")


def income_group_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing development group set to the default 'Medium'."""
    inc = tb.load(spark, data_dir, tb.INCOME).select(
        "area_code", "area", "iso3", "hdi_group", "hdi_rank", "published_at")
    return clean.fill_constant(inc, {"hdi_group": "Medium"})


FILL_CONSTANT_SQL = ("SELECT area_code, area, iso3, coalesce(hdi_group, 'Medium') AS hdi_group, "
                     "hdi_rank, published_at FROM income_inequality")


def poverty_medians_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric poverty column's gaps filled with its own lower median."""
    pov = _poverty_parsed(spark, data_dir)
    return clean.impute_median(pov, POVERTY_DOUBLES + list(tb.POVERTY_MEASURES))


def _impute_sql() -> str:
    cols = POVERTY_DOUBLES + ["below_national_line", "below_1_25_per_day"]
    meds = ", ".join(f"quantile_disc(CASE WHEN NOT isnan({c}) THEN {c} END, 0.5) AS m_{c}" for c in cols)
    sel = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}" if c in cols else c
        for c in POVERTY_COLS)
    return f"WITH p AS ({_poverty_with_measures_sql()}), m AS (SELECT {meds} FROM p) SELECT {sel} FROM p, m"


IMPUTE_MEDIAN_SQL = _impute_sql()


def development_rows_at_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human development rows whose index equals the interpolated median index."""
    return clean.filter_at_median(tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT), "hdi")


FILTER_AT_MEDIAN_SQL = ("SELECT * FROM human_development WHERE hdi = "
                        "(SELECT quantile_cont(hdi, 0.5) FROM human_development)")


def poverty_safe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poverty table under safe identifiers."""
    return clean.rename_columns(tb.load(spark, data_dir, tb.POVERTY), POVERTY_SAFE_NAMES)


RENAME_COLUMNS_SQL = ("SELECT " + ", ".join(f"{k} AS {v}" for k, v in POVERTY_SAFE_NAMES.items()) +
                      " FROM poverty_index")


def development_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every double column of the human development table rounded to two decimals."""
    return round_columns(tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT), 2)


# The text of a double is its shortest decimal.
ROUND_COLUMNS_SQL = """
SELECT hdi_rank, area, round(hdi::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS hdi,
       round(life_expectancy::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS life_expectancy,
       round(expected_years_education::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS expected_years_education,
       round(mean_years_education::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS mean_years_education,
       gni_per_capita, gni_rank_minus_hdi_rank
FROM human_development
"""


def poverty_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the three deprivation shares per poverty row."""
    return tb.load(spark, data_dir, tb.POVERTY).select(
        "area", "year_and_survey", product(tb.DEPRIVATIONS).alias("poverty_severity"))


ROW_PRODUCT_SQL = ("SELECT area, year_and_survey, education_deprivation * health_deprivation * "
                   "living_standards AS poverty_severity FROM poverty_index")


def income_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average income inequality per row over the twelve years, strict and skipping gaps."""
    return tb.load(spark, data_dir, tb.INCOME).select(
        "area_code", "published_at", present_count(tb.INCOME_YEARS).alias("n_years"),
        strict_mean(tb.INCOME_YEARS).alias("avg_strict"), skip_mean(tb.INCOME_YEARS).alias("avg_skip"))


ROW_MEAN_SQL = (
    "SELECT area_code, published_at, CAST(" + " + ".join(f"({c} IS NOT NULL)::INT" for c in sq.INCOME_YEARS) +
    " AS INTEGER) AS n_years, (" + " + ".join(sq.INCOME_YEARS) + ") / 12.0 AS avg_strict, "
    "(SELECT avg(x) FROM unnest([" + ", ".join(sq.INCOME_YEARS) + "]) t(x)) AS avg_skip FROM income_inequality")


def poverty_target_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + target) beside the parsed poverty target."""
    pov = _poverty_parsed(spark, data_dir)
    return pov.select("area", "year_and_survey", F.col(tb.TARGET).alias("target"),
                      log1p_safe(tb.TARGET).alias("log_target"))


LOG_TRANSFORM_SQL = (f"SELECT area, year_and_survey, t AS target, CASE WHEN t > -1 THEN ln(t + 1) END AS "
                     f"log_target FROM (SELECT area, year_and_survey, {sq.parse_decimal('below_national_line')} "
                     f"AS t FROM poverty_index)")


def gender_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty gender rows by area, then rank (NULLs first), then the other columns."""
    g = tb.load(spark, data_dir, tb.GENDER)
    order = [F.col("area").asc_nulls_first(), F.col("gii_rank").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in tb.GENDER_TEXT]]
    return preview(g, order, 20)


PREVIEW_SQL = ("SELECT * FROM gender_inequality ORDER BY area ASC NULLS FIRST, gii_rank ASC NULLS FIRST, " +
               ", ".join(f"{c} ASC NULLS FIRST" for c in sq.GENDER_TEXT) + " LIMIT 20")
