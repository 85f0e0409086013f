"""The indicator tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTRY_CODES = "country_codes"
INCOME = "income_inequality"
EDUCATION = "education_inequality"
GENDER = "gender_inequality"
POVERTY = "poverty_index"
HUMAN_DEVELOPMENT = "human_development"

INDICATOR_TABLES = (INCOME, EDUCATION, GENDER, POVERTY, HUMAN_DEVELOPMENT)

# The yearly columns of the two inequality series, 2010 to 2021.
YEARS = tuple(range(2010, 2022))
INCOME_YEARS = tuple(f"income_ineq_{y}" for y in YEARS)
EDUCATION_YEARS = tuple(f"edu_ineq_{y}" for y in YEARS)

# Text indicators of the gender table, stored as text with '..' for missing.
GENDER_TEXT = ("gii", "maternal_mortality", "adolescent_birth_rate", "parliament_share",
               "sec_edu_female", "sec_edu_male", "labour_female", "labour_male")

# The two poverty measures, stored as text with '..' for missing; the first is the target.
TARGET = "below_national_line"
POVERTY_MEASURES = ("below_national_line", "below_1_25_per_day")
DEPRIVATIONS = ("education_deprivation", "health_deprivation", "living_standards")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, names=INDICATOR_TABLES) -> dict[str, DataFrame]:
    return {n: load(spark, data_dir, n) for n in names}
