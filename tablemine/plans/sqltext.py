"""Fragments for the reference SQL that states what several jobs return.

The reference SQL is plain SQL over the stored tables (registered as views
under their names); the tests run it on an in-process SQL engine and compare
with the Spark jobs.
"""

from __future__ import annotations


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def parse_decimal(col: str) -> str:
    """A plain decimal as double, else NULL."""
    t = strip(col)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) END)"


def parse_grouped(col: str) -> str:
    """Digits grouped by ',' in threes (or plain digits) as double, else NULL."""
    t = strip(col)
    return (f"(CASE WHEN regexp_matches({t}, '^([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)$') "
            f"THEN CAST(replace({t}, ',', '') AS DOUBLE) END)")


YEARS = list(range(2010, 2022))
INCOME_YEARS = [f"income_ineq_{y}" for y in YEARS]
GENDER_TEXT = ["gii", "maternal_mortality", "adolescent_birth_rate", "parliament_share",
               "sec_edu_female", "sec_edu_male", "labour_female", "labour_male"]


def hash_unit(key: str, prefix: str) -> str:
    """First 8 hex digits of md5(prefix || key) as an unsigned integer over 2^32."""
    return f"(('0x' || substr(md5('{prefix}' || {key}), 1, 8))::BIGINT / 4294967296.0)"


# Stored column names and types of the indicator tables, in table order.
TABLE_COLUMNS = {
    "income_inequality": [("area_code", "string"), ("area", "string"), ("iso3", "string"), ("continent", "string"),
                          ("hemisphere", "string"), ("hdi_group", "string"), ("dev_region", "string"),
                          ("hdi_rank", "int"), *[(f"income_ineq_{y}", "double") for y in YEARS],
                          ("published_at", "timestamp")],
    "education_inequality": [("area_code", "string"), ("area", "string"), ("iso3", "string"),
                             ("continent", "string"), ("hemisphere", "string"), ("hdi_group", "string"),
                             ("dev_region", "string"), ("hdi_rank", "int"),
                             *[(f"edu_ineq_{y}", "double") for y in YEARS], ("published_at", "timestamp")],
    "gender_inequality": [("gii_rank", "int"), ("area", "string"), *[(c, "string") for c in GENDER_TEXT]],
    "poverty_index": [("area", "string"), ("year_and_survey", "string"), ("mpi_hdro", "double"),
                      ("mpi_hdro_percent", "double"), ("mpi_2010", "double"), ("mpi_2010_percent", "double"),
                      ("population_in_poverty", "string"), ("intensity_of_deprivation", "double"),
                      ("education_deprivation", "double"), ("health_deprivation", "double"),
                      ("living_standards", "double"), ("below_national_line", "string"),
                      ("below_1_25_per_day", "string")],
    "human_development": [("hdi_rank", "int"), ("area", "string"), ("hdi", "double"), ("life_expectancy", "double"),
                          ("expected_years_education", "double"), ("mean_years_education", "double"),
                          ("gni_per_capita", "string"), ("gni_rank_minus_hdi_rank", "int")],
}


def missing(col: str, dtype: str) -> str:
    """NULL, or NaN for floating-point columns."""
    return f"({col} IS NULL OR isnan({col}))" if dtype == "double" else f"({col} IS NULL)"
