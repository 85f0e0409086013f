"""The raw indicator files as published: CSV with long, punctuated headers.

Headers hold spaces, brackets, commas, '$' and dots, so columns are declared by
their header text and renamed to safe identifiers while reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablemine.sources.checked import load_checked_csv
from tablemine.sources.files import read_csv
from tablemine.sources.tables import GENDER_TEXT

# The raw poverty file's header, its safe column name and its declared type.
RAW_POVERTY_COLUMNS = [
    ("Country", "area", T.StringType()),
    ("Year and Survey", "year_and_survey", T.StringType()),
    ("Multidimensional Poverty Index (MPI, HDRO)", "mpi_hdro", T.DoubleType()),
    ("MPI HDRO Percent", "mpi_hdro_percent", T.DoubleType()),
    ("Multidimensional Poverty Index (MPI, 2010)", "mpi_2010", T.DoubleType()),
    ("MPI 2010 Percent", "mpi_2010_percent", T.DoubleType()),
    ("Population in Multidimensional Poverty", "population_in_poverty", T.StringType()),
    ("Intensity of Deprivation", "intensity_of_deprivation", T.DoubleType()),
    ("Education Deprivation", "education_deprivation", T.DoubleType()),
    ("Health Deprivation", "health_deprivation", T.DoubleType()),
    ("Living Standards", "living_standards", T.DoubleType()),
    ("Population Below National Poverty Line", "below_national_line", T.DoubleType()),
    ("Population Below $1.25 per Day", "below_1_25_per_day", T.DoubleType()),
]


def raw_poverty_schema() -> T.StructType:
    return T.StructType([T.StructField(h, t) for h, _, t in RAW_POVERTY_COLUMNS])


def read_raw_poverty(spark: SparkSession, path: str) -> DataFrame:
    """Typed poverty rows from the raw CSV; '..' reads as NULL in the numeric columns."""
    return read_csv(spark, path, schema=raw_poverty_schema(), null_token="..",
                    header_names={h: n for h, n, _ in RAW_POVERTY_COLUMNS})


# The raw gender file's columns, in file order.
RAW_GENDER_COLUMNS = [("gii_rank", T.IntegerType()), ("area", T.StringType()), *((name, T.DoubleType()) for name in GENDER_TEXT)]


def load_raw_gender(spark: SparkSession, path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed gender rows from the raw CSV, and its faulty lines with file and reason."""
    return load_checked_csv(spark, path, RAW_GENDER_COLUMNS, out_dir)
