"""Preparation of the merged poverty dataset (the flagship job).

Two versions are kept:

* ``prepare_merged``: parse and median-impute the two poverty measures, merge
  gender, income and poverty rows by area, keep rows with a poverty measure,
  derive ``poverty_severity`` and ``average_income_inequality`` and drop the
  yearly columns.
* ``prepare_merged_v1``: parse and impute every numeric poverty and gender
  column, merge with all poverty columns, derive the same features and fill a
  missing development group with 'Medium'.

Imputation happens before the merge, so the filter removes exactly the rows
that had no poverty record.  When an output folder is given every stage is
written and the next stage reads the written table, so no stage recomputes the
joins and a rerun replaces each output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine import session
from tablemine.functions.rowwise import product, strict_mean
from tablemine.operators.clean import cast_numeric, drop_missing, fill_constant, impute_median, select_columns
from tablemine.operators.merge import outer_merge
from tablemine.plans import sqltext as sq
from tablemine.sources import tables as tb
from tablemine.sources.files import read_csv, stage_table, write_csv

POVERTY_EXTRACT = ("area", *tb.DEPRIVATIONS, *tb.POVERTY_MEASURES)


def parsed_poverty_measures(poverty: DataFrame) -> DataFrame:
    """The poverty table with its two text measures parsed as numbers."""
    return cast_numeric(poverty, tb.POVERTY_MEASURES)


def derive_features(df: DataFrame) -> DataFrame:
    """Add severity (product of the deprivations) and the strict yearly income mean; drop the years."""
    return (df.withColumns({
        "poverty_severity": product(tb.DEPRIVATIONS),
        "average_income_inequality": strict_mean(tb.INCOME_YEARS)})
        .drop(*tb.INCOME_YEARS))


def _stage(df: DataFrame, out_dir: str | None, name: str, mode: str) -> DataFrame:
    return df if out_dir is None else stage_table(df, f"{out_dir}/{name}", mode=mode)


def prepare_merged(gender: DataFrame, income: DataFrame, poverty: DataFrame,
                   out_dir: str | None = None, mode: str = "overwrite", keep=()) -> DataFrame:
    """Flagship preparation; with ``out_dir`` every stage is written and re-read.

    ``keep`` names further columns of ``poverty`` to carry along.
    """
    pov = parsed_poverty_measures(poverty).select(*POVERTY_EXTRACT, *keep)
    pov = impute_median(pov, tb.POVERTY_MEASURES)
    pov = _stage(pov, out_dir, "poverty_extract", mode)
    merged = _stage(outer_merge([gender, income, pov], "area"), out_dir, "merged", mode)
    kept = _stage(drop_missing(merged, tb.POVERTY_MEASURES, how="all"), out_dir, "filtered", mode)
    return _stage(derive_features(kept), out_dir, "prepared", mode)


V1_POVERTY_TEXT = ("area", "year_and_survey", "population_in_poverty")


def prepare_merged_v1(gender: DataFrame, income: DataFrame, poverty: DataFrame,
                      out_dir: str | None = None, mode: str = "error") -> DataFrame:
    """Earlier preparation: every numeric poverty and gender column parsed and imputed."""
    pov_num = [c for c in poverty.columns if c not in V1_POVERTY_TEXT]
    pov = cast_numeric(poverty, [c for c, t in poverty.dtypes if c in pov_num and t == "string"])
    pov = pov.withColumns({c: F.col(c).cast("double") for c in pov_num})
    gen_num = [c for c in gender.columns if c != "area"]
    gen = cast_numeric(gender, [c for c, t in gender.dtypes if c in gen_num and t == "string"])
    gen = gen.withColumns({c: F.col(c).cast("double") for c in gen_num})
    pov = impute_median(pov, pov_num)
    gen = impute_median(gen, gen_num)
    merged = _stage(outer_merge([gen, income, pov], "area"), out_dir, "merged", mode)
    kept = _stage(drop_missing(merged, tb.POVERTY_MEASURES, how="all"), out_dir, "filtered", mode)
    final = fill_constant(derive_features(kept), {"hdi_group": "Medium"})
    return _stage(final, out_dir, "prepared", mode)


def prepared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship preparation over the stored tables, lazily (nothing written)."""
    return prepare_merged(tb.load(spark, data_dir, tb.GENDER), tb.load(spark, data_dir, tb.INCOME),
                          tb.load(spark, data_dir, tb.POVERTY))


def prepare_merged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: writes the poverty extract, the merge, the filtered and the prepared
    tables under the shared folder (replacing earlier output) and returns the prepared table."""
    out = session.job_path(spark, "prepare_merged_dataset", data_dir)
    return prepare_merged(tb.load(spark, data_dir, tb.GENDER), tb.load(spark, data_dir, tb.INCOME),
                          tb.load(spark, data_dir, tb.POVERTY), out_dir=out, mode="overwrite")


def prepare_merged_dataset_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier preparation; writes merged, filtered and final tables into a new folder and
    refuses to replace an existing one."""
    out = session.fresh_path(spark, "prepare_merged_dataset_v1")
    return prepare_merged_v1(tb.load(spark, data_dir, tb.GENDER), tb.load(spark, data_dir, tb.INCOME),
                             tb.load(spark, data_dir, tb.POVERTY), out_dir=out, mode="error")


def stage_prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the prepared dataset as a columnar stage and reload it with its schema."""
    path = session.job_path(spark, "stage_prepared_table", data_dir)
    return stage_table(prepared_dataset(spark, data_dir), path, mode="overwrite")


def _poverty_parsed_sql() -> str:
    return (f"SELECT area, education_deprivation, health_deprivation, living_standards, "
            f"{sq.parse_decimal('below_national_line')} AS bnl, "
            f"{sq.parse_decimal('below_1_25_per_day')} AS b125 FROM poverty_index")


# The flagship's result: imputed measures, merged, filtered and derived.
PREPARED_DATASET_SQL = f"""
WITH p AS ({_poverty_parsed_sql()}),
m AS (SELECT quantile_disc(bnl, 0.5) AS m1, quantile_disc(b125, 0.5) AS m2 FROM p),
pov AS (SELECT p.area, education_deprivation, health_deprivation, living_standards,
               coalesce(bnl, m.m1) AS below_national_line, coalesce(b125, m.m2) AS below_1_25_per_day
        FROM p, m),
gi AS (SELECT coalesce(g.area, i.area) AS area, g.* EXCLUDE (area), i.* EXCLUDE (area)
       FROM gender_inequality g FULL OUTER JOIN income_inequality i ON g.area = i.area),
mg AS (SELECT coalesce(gi.area, pov.area) AS area, gi.* EXCLUDE (area), pov.* EXCLUDE (area)
       FROM gi FULL OUTER JOIN pov ON gi.area = pov.area)
SELECT area, gii_rank, gii, maternal_mortality, adolescent_birth_rate, parliament_share,
       sec_edu_female, sec_edu_male, labour_female, labour_male, area_code, iso3, continent,
       hemisphere, hdi_group, dev_region, hdi_rank, published_at, education_deprivation,
       health_deprivation, living_standards, below_national_line, below_1_25_per_day,
       education_deprivation * health_deprivation * living_standards AS poverty_severity,
       ({' + '.join(sq.INCOME_YEARS)}) / 12.0 AS average_income_inequality
FROM mg WHERE below_national_line IS NOT NULL OR below_1_25_per_day IS NOT NULL
"""


def merged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of the gender, income and poverty tables on the exact area text."""
    return outer_merge([tb.load(spark, data_dir, tb.GENDER), tb.load(spark, data_dir, tb.INCOME),
                        tb.load(spark, data_dir, tb.POVERTY)], "area")


OUTER_MERGE_SQL = """
WITH gi AS (SELECT coalesce(g.area, i.area) AS area, g.* EXCLUDE (area), i.* EXCLUDE (area)
            FROM gender_inequality g FULL OUTER JOIN income_inequality i ON g.area = i.area)
SELECT coalesce(gi.area, p.area) AS area, gi.* EXCLUDE (area), p.* EXCLUDE (area)
FROM gi FULL OUTER JOIN poverty_index p ON gi.area = p.area
"""

# The three column extracts of the poverty, income and gender tables.
EXTRACTS = {
    "poverty": (tb.POVERTY, ["area", *tb.DEPRIVATIONS, *tb.POVERTY_MEASURES]),
    "income": (tb.INCOME, ["area", "hdi_group", *tb.INCOME_YEARS]),
    "gender": (tb.GENDER, ["area", "gii_rank", "gii", "sec_edu_female", "sec_edu_male"]),
}


def write_extracts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each extract as a CSV folder with headers (replacing earlier output) and report
    ``(extract, n_rows, n_columns)`` as read back from the written folders."""
    parts = []
    for name, (table, cols) in EXTRACTS.items():
        path = f"{out_dir}/{name}"
        write_csv(select_columns(tb.load(spark, data_dir, table), cols), path, mode="overwrite")
        back = read_csv(spark, path, schema=T.StructType([T.StructField(c, T.StringType()) for c in cols]))
        parts.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("extract"), "n_rows", F.lit(len(back.columns)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poverty, income and gender column extracts, written under the shared folder."""
    return write_extracts(spark, data_dir, session.job_path(spark, "write_indicator_extracts", data_dir))


WRITE_INDICATOR_EXTRACTS_SQL = """
SELECT 'poverty' AS extract, count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns FROM poverty_index
UNION ALL SELECT 'income', count(*), CAST(14 AS INTEGER) FROM income_inequality
UNION ALL SELECT 'gender', count(*), CAST(5 AS INTEGER) FROM gender_inequality
"""


def _v1_sql() -> str:
    pov_cols = [c for c, _ in sq.TABLE_COLUMNS["poverty_index"]]
    pov_num = [c for c in pov_cols if c not in V1_POVERTY_TEXT]
    pov_types = dict(sq.TABLE_COLUMNS["poverty_index"])
    gen_cols = [c for c, _ in sq.TABLE_COLUMNS["gender_inequality"]]
    gen_num = [c for c in gen_cols if c != "area"]
    gen_types = dict(sq.TABLE_COLUMNS["gender_inequality"])

    def as_num(c, ty):
        return sq.parse_decimal(c) if ty == "string" else f"{c}::DOUBLE"

    pov_p = ", ".join(c if c in V1_POVERTY_TEXT else f"{as_num(c, pov_types[c])} AS {c}" for c in pov_cols)
    gen_p = ", ".join(c if c == "area" else f"{as_num(c, gen_types[c])} AS {c}" for c in gen_cols)
    pm = ", ".join(f"quantile_disc(CASE WHEN NOT isnan({c}) THEN {c} END, 0.5) AS m_{c}" for c in pov_num)
    gm = ", ".join(f"quantile_disc(CASE WHEN NOT isnan({c}) THEN {c} END, 0.5) AS m_{c}" for c in gen_num)
    pf = ", ".join(c if c in V1_POVERTY_TEXT else f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}"
                   for c in pov_cols)
    gf = ", ".join(c if c == "area" else f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}"
                   for c in gen_cols)
    return f"""
WITH pp AS (SELECT {pov_p} FROM poverty_index), pmed AS (SELECT {pm} FROM pp),
pov AS (SELECT {pf} FROM pp, pmed),
gp AS (SELECT {gen_p} FROM gender_inequality), gmed AS (SELECT {gm} FROM gp),
gen AS (SELECT {gf} FROM gp, gmed),
gi AS (SELECT coalesce(g.area, i.area) AS area, g.* EXCLUDE (area), i.* EXCLUDE (area)
       FROM gen g FULL OUTER JOIN income_inequality i ON g.area = i.area),
mg AS (SELECT coalesce(gi.area, pov.area) AS area, gi.* EXCLUDE (area), pov.* EXCLUDE (area)
       FROM gi FULL OUTER JOIN pov ON gi.area = pov.area)
SELECT area, {", ".join(gen_num)}, area_code, iso3, continent, hemisphere, coalesce(hdi_group, 'Medium') AS hdi_group,
       dev_region, hdi_rank, published_at, {", ".join(c for c in pov_cols if c != "area")},
       education_deprivation * health_deprivation * living_standards AS poverty_severity,
       ({' + '.join(sq.INCOME_YEARS)}) / 12.0 AS average_income_inequality
FROM mg WHERE below_national_line IS NOT NULL OR below_1_25_per_day IS NOT NULL
"""


PREPARED_DATASET_V1_SQL = _v1_sql()
