"""Encoding every text category of the prepared table for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemine import session
from tablemine.operators.categories import encode_categories, number_levels
from tablemine.plans.preparation import PREPARED_DATASET_SQL, prepared_dataset
from tablemine.sources.files import stage_table

CATEGORIES = ["area_code", "iso3", "continent", "hemisphere", "hdi_group", "dev_region"]


def encoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared rows' categories as indicator numbers; the list of indicators is written beside them."""
    folder = session.job_path(spark, "encode_categories", data_dir)
    rows = stage_table(prepared_dataset(spark, data_dir).select("area", *CATEGORIES), f"{folder}/rows", mode="overwrite")
    levels = stage_table(number_levels(rows, CATEGORIES), f"{folder}/indicators", mode="overwrite")
    return encode_categories(rows, CATEGORIES, levels).select("area", "size", "indices")


_LEVELS = " UNION ALL ".join(f"SELECT DISTINCT {k} AS place, {c} AS value FROM p WHERE {c} IS NOT NULL" for k, c in enumerate(CATEGORIES))
_JOINS = " ".join(f"LEFT JOIN n n{k} ON n{k}.place = {k} AND n{k}.value = p.{c}" for k, c in enumerate(CATEGORIES))
_NUMBERS = ", ".join(f"n{k}.number" for k in range(len(CATEGORIES)))

ENCODED_CATEGORIES_SQL = f"""
WITH p AS ({PREPARED_DATASET_SQL}), levels AS ({_LEVELS}),
n AS (SELECT place, value, row_number() OVER (ORDER BY place, value) - 1 AS number FROM levels)
SELECT p.area, (SELECT count(*) FROM n) AS size, list_filter([{_NUMBERS}], lambda x: x IS NOT NULL) AS indices FROM p {_JOINS}
"""
