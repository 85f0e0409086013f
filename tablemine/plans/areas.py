"""Jobs over areas: one master list of their names, one merged row per area, and reports on top.

The five indicator tables spell the same area differently.  ``area_key`` removes differences in case, spacing and
accent encoding, so all tables can be brought together by area.

Each job is a function of ``(spark, data_dir)``; its reference SQL stands beside it.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine import session
from tablemine.functions.parse import DECIMAL_PATTERN, GROUPED_PATTERN, parse_decimal, parse_grouped, strip_space
from tablemine.operators.merge import repeat_rows
from tablemine.operators.quantile import cumulative_counts, unpivot_values
from tablemine.plans import sqltext as sq
from tablemine.sources import tables as tb
from tablemine.sources.files import stage_table

# The tables in the order in which they decide the spelling of an area, with the short name of each.
SPELLING_ORDER = {tb.INCOME: "income", tb.EDUCATION: "education", tb.HUMAN_DEVELOPMENT: "development",
                  tb.GENDER: "gender", tb.POVERTY: "poverty"}


def area_key(area: str | Column) -> Column:
    """An area name in composed Unicode form and lower case, with single spaces."""
    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(composed(area)), r"(?U)\s+", " "))


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# ---------------------------------------------------------------- master list

def area_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area over all five tables: its name, spellings, codes and rows in each table.

    Also writes the table ``spellings`` that maps every exact spelling to its ``area_key``.
    """
    coded = (tb.INCOME, tb.EDUCATION)
    names = _union([
        tb.load(spark, data_dir, name).select(
            F.lit(place).alias("place"), "area", (F.col("area_code") if name in coded else F.lit(None).cast("string")).alias("area_code"))
        for place, name in enumerate(SPELLING_ORDER)])
    held = [f"n_{short}" for short in SPELLING_ORDER.values()]
    names = session.cut_lineage(names.groupBy("area", "area_code").agg(
        *[F.count_if(F.col("place") == place).alias(n) for place, n in enumerate(held)]))
    spellings = names.groupBy("area").agg(*[F.sum(n).alias(n) for n in held])
    spellings = session.cut_lineage(spellings.withColumn("area_key", area_key("area")))
    stage_table(spellings.select("area", "area_key"), session.job_path(spark, "area_master", data_dir) + "/spellings", mode="overwrite")
    # Spellings and codes are each made distinct on their own; counting both in one grouping would copy every name for each count.
    codes = names.where(F.col("area_code").isNotNull()).select(area_key("area").alias("area_key"), "area_code").distinct()
    place = F.coalesce(*[F.when(F.col(n) > 0, F.lit(place)) for place, n in enumerate(held)])
    return _union([spellings.withColumn("place", place), codes]).groupBy("area_key").agg(
        F.min(F.when(F.col("place").isNotNull(), F.struct("place", "area")))["area"].alias("area"), F.count("area").alias("n_spellings"),
        F.min("area_code").alias("area_code"), F.count("area_code").alias("n_codes"),
        *[F.sum(f"n_{short}").alias(f"n_{short}") for short in ("income", "education", "gender", "poverty", "development")])


def _key_sql(area: str = "area") -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({area})), '\\s+', ' ', 'g'))"


AREA_MASTER_SQL = f"""
WITH n AS (
  SELECT 0 AS place, area, area_code FROM income_inequality UNION ALL SELECT 1, area, area_code FROM education_inequality
  UNION ALL SELECT 2, area, NULL FROM human_development UNION ALL SELECT 3, area, NULL FROM gender_inequality
  UNION ALL SELECT 4, area, NULL FROM poverty_index),
k AS (SELECT *, {_key_sql()} AS area_key, min(place) OVER (PARTITION BY {_key_sql()}) AS first_place FROM n)
SELECT area_key, min(area) FILTER (WHERE place = first_place) AS area, count(DISTINCT area) AS n_spellings,
       min(area_code) AS area_code, count(DISTINCT area_code) AS n_codes,
       count(*) FILTER (WHERE place = 0) AS n_income, count(*) FILTER (WHERE place = 1) AS n_education,
       count(*) FILTER (WHERE place = 3) AS n_gender, count(*) FILTER (WHERE place = 4) AS n_poverty,
       count(*) FILTER (WHERE place = 2) AS n_development
FROM k GROUP BY area_key
"""


# ---------------------------------------------------------------- one row per area

def merged_areas(income: DataFrame, education: DataFrame, gender: DataFrame, poverty: DataFrame,
                 development: DataFrame) -> DataFrame:
    """One row per area found in any table, with the current values of each.

    Every table offers its rows as structs that begin with what decides between them, and one grouped minimum or
    maximum picks all five at once: a single shuffle, and no spelling multiplies a row.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.withColumn("area_key", area_key("area"))

    def series(df: DataFrame, name: str, year: str) -> DataFrame:
        # Negated, the latest publication is the smallest value; a row without one comes last.
        age = F.coalesce(-F.unix_micros("published_at"), F.lit((1 << 63) - 1))
        return rows(df).select("area_key", F.struct(age.alias("age"), F.col("area_code").isNull().alias("uncoded"), "area_code",
                                                    "iso3", "hdi_group", year).alias(name))

    start = F.substring("year_and_survey", 1, 4)
    surveys = rows(poverty).withColumn("survey_year", F.when(start.rlike("^[0-9]+$"), start.cast("int")))
    numbers = F.struct("area", "mpi_hdro", "mpi_hdro_percent", "intensity_of_deprivation",
                       parse_grouped("population_in_poverty").alias("population_in_poverty"),
                       parse_decimal("below_national_line").alias("below_national_line"))
    surveys = surveys.groupBy("area_key", "survey_year", "year_and_survey").agg(F.min(numbers).alias("row"))
    picked = _union([
        series(income, "income", "income_ineq_2021"), series(education, "education", "edu_ineq_2021"),
        rows(gender).select("area_key", F.struct("area", parse_decimal("gii").alias("gii"), parse_decimal("maternal_mortality")
                                                 .alias("maternal_mortality")).alias("gender")),
        surveys.select("area_key", F.struct("survey_year", "year_and_survey", "row").alias("poverty")),
        rows(development).select("area_key", F.struct("area", "hdi", "life_expectancy", parse_grouped("gni_per_capita")
                                                      .alias("gni_per_capita")).alias("development")),
    ]).groupBy("area_key").agg(F.min("income").alias("income"), F.min("education").alias("education"), F.min("gender").alias("gender"),
                               F.max("poverty").alias("poverty"), F.min("development").alias("development"))
    held = [F.col(name).isNotNull() for name in ("income", "education", "gender", "poverty", "development")]
    place = [F.when(held[0], F.col(f"income.{c}")).otherwise(F.col(f"education.{c}")).alias(c) for c in ("area_code", "iso3", "hdi_group")]
    return picked.select(
        "area_key", reduce(lambda a, b: a + b, [h.cast("int") for h in held]).alias("n_tables"), *place,
        "income.income_ineq_2021", "education.edu_ineq_2021", "gender.gii", "gender.maternal_mortality", "poverty.survey_year",
        *[F.col(f"poverty.row.{c}").alias(c) for c in ("mpi_hdro", "mpi_hdro_percent", "intensity_of_deprivation",
                                                      "population_in_poverty", "below_national_line")],
        "development.hdi", "development.life_expectancy", "development.gni_per_capita")


def merged_areas_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged row per area over the stored tables (nothing written)."""
    return merged_areas(*[tb.load(spark, data_dir, t) for t in (tb.INCOME, tb.EDUCATION, tb.GENDER, tb.POVERTY, tb.HUMAN_DEVELOPMENT)])


def merge_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the five tables into one row per area; the written table replaces that of an earlier run."""
    return stage_table(merged_areas_of(spark, data_dir), session.job_path(spark, "merge_all_indicators", data_dir), mode="overwrite")


def _merged_sql() -> str:
    def first(table: str, order: str) -> str:
        return (f"(SELECT * FROM (SELECT *, {_key_sql()} AS k, row_number() OVER (PARTITION BY {_key_sql()} ORDER BY {order}) AS rn "
                f"FROM {table}) WHERE rn = 1)")

    year = ("CASE WHEN regexp_matches(substr(year_and_survey, 1, 4), '^[0-9]+$') THEN "
            "CAST(substr(year_and_survey, 1, 4) AS INTEGER) END")
    published = "published_at DESC NULLS LAST, area_code ASC NULLS LAST"
    place = ", ".join(f"CASE WHEN i.k IS NOT NULL THEN i.{c} ELSE e.{c} END AS {c}" for c in ("area_code", "iso3", "hdi_group"))
    return f"""
WITH i AS {first('income_inequality', published)}, e AS {first('education_inequality', published)},
g AS {first('gender_inequality', 'area')}, h AS {first('human_development', 'area')},
p AS {first('poverty_index', f'{year} DESC NULLS LAST, year_and_survey DESC NULLS LAST, area')},
a AS (SELECT k FROM i UNION SELECT k FROM e UNION SELECT k FROM g UNION SELECT k FROM h UNION SELECT k FROM p)
SELECT a.k AS area_key, CAST((i.k IS NOT NULL)::INT + (e.k IS NOT NULL)::INT + (g.k IS NOT NULL)::INT + (p.k IS NOT NULL)::INT
       + (h.k IS NOT NULL)::INT AS INTEGER) AS n_tables, {place}, income_ineq_2021, edu_ineq_2021,
       {sq.parse_decimal('gii')} AS gii, {sq.parse_decimal('maternal_mortality')} AS maternal_mortality, {year} AS survey_year,
       mpi_hdro, mpi_hdro_percent, intensity_of_deprivation, {sq.parse_grouped('population_in_poverty')} AS population_in_poverty,
       {sq.parse_decimal('below_national_line')} AS below_national_line, hdi, life_expectancy,
       {sq.parse_grouped('gni_per_capita')} AS gni_per_capita
FROM a LEFT JOIN i ON a.k = i.k LEFT JOIN e ON a.k = e.k LEFT JOIN g ON a.k = g.k LEFT JOIN p ON a.k = p.k LEFT JOIN h ON a.k = h.k
"""


MERGED_AREAS_SQL = _merged_sql()


# ---------------------------------------------------------------- people in poverty

def poverty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in poverty, their share and the intensity of their poverty: world, continents and countries."""
    people, percent = F.col("population_in_poverty"), F.col("mpi_hdro_percent")
    areas = merged_areas_of(spark, data_dir).where((people > 0) & (percent > 0) & ~F.isnan(percent))
    areas = areas.join(tb.load(spark, data_dir, tb.COUNTRY_CODES).select("iso3", "continent"), "iso3", "left")
    nobody = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (
        ("world", nobody), ("continent", F.col("continent")), ("country", F.col("iso3")))])
    intensity = F.col("intensity_of_deprivation")
    sums = areas.select("*", F.inline(levels)).groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("n_areas"), F.sum(people).alias("people_in_poverty"), F.sum(people * 100 / percent).alias("population"),
        F.try_divide(F.sum(intensity * people), F.sum(F.when(intensity.isNotNull(), people))).alias("mean_intensity"))
    return sums.select("level", "name", "n_areas", "people_in_poverty", "population",
                       (100 * F.col("people_in_poverty") / F.col("population")).alias("percent_in_poverty"), "mean_intensity")


POVERTY_ROLLUP_SQL = f"""
WITH r AS (SELECT m.*, c.continent FROM ({MERGED_AREAS_SQL}) m LEFT JOIN country_codes c ON m.iso3 = c.iso3
           WHERE population_in_poverty > 0 AND mpi_hdro_percent > 0 AND NOT isnan(mpi_hdro_percent)),
l AS (SELECT 'world' AS level, NULL AS name, * FROM r UNION ALL SELECT 'continent', continent, * FROM r
      UNION ALL SELECT 'country', iso3, * FROM r)
SELECT level, name, count(*) AS n_areas, sum(population_in_poverty) AS people_in_poverty,
       sum(population_in_poverty * 100 / mpi_hdro_percent) AS population,
       100 * sum(population_in_poverty) / sum(population_in_poverty * 100 / mpi_hdro_percent) AS percent_in_poverty,
       sum(intensity_of_deprivation * population_in_poverty)
         / sum(population_in_poverty) FILTER (WHERE intensity_of_deprivation IS NOT NULL) AS mean_intensity
FROM l GROUP BY level, name
"""


# ---------------------------------------------------------------- checks before the merge

# Columns of free text, counts with thousands separators, and percentages.
FREE_TEXT = ("area", "year_and_survey")
GROUPED = ("population_in_poverty",)
PERCENTAGES = ("mpi_hdro_percent", "mpi_2010_percent", "intensity_of_deprivation", *tb.DEPRIVATIONS, *tb.POVERTY_MEASURES,
               "parliament_share", "sec_edu_female", "sec_edu_male", "labour_female", "labour_male")
ROW_RULES = ("not_a_number", "not_a_percentage", "unknown_area")
REPEAT = "repeat"


def check_rows(df: DataFrame, areas: DataFrame) -> DataFrame:
    """The different rows of ``df`` with their number of ``copies`` and the rules they break as ``reasons``.

    ``areas`` has the known names in its one column ``area``.  A NULL cell breaks no rule.
    """
    def any_of(tests) -> Column:
        return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests], F.lit(False))

    types, texts, shares = dict(df.dtypes), [], []
    for c in df.columns:
        if types[c] == "string" and c not in FREE_TEXT:
            text = strip_space(c)
            number = text.rlike(DECIMAL_PATTERN) | (text.rlike(GROUPED_PATTERN) if c in GROUPED else F.lit(False))
            texts.append((text != "..") & ~number)
        if c in PERCENTAGES:
            # NaN is greater than any number.
            value = parse_decimal(c) if types[c] == "string" else F.col(c)
            shares.append((value < 0) | (value > 100))
    known = areas.distinct().withColumnRenamed("area", "__known")
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).join(known, F.col("area") == F.col("__known"), "left")
    broken = [any_of(texts), any_of(shares), F.col("area").isNotNull() & F.col("__known").isNull()]
    reasons = F.array_compact(F.array(*[F.when(b, F.lit(rule)) for rule, b in zip(ROW_RULES, broken)]))
    return rows.withColumn("reasons", reasons).drop("__known")


def split_rows(df: DataFrame, areas: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean rows of ``df`` and, with their reasons, all others; every row lands in one of the two.

    One copy of a repeated row is judged on its content alone; the others are quarantined as repeats.
    """
    checked = session.cut_lineage(check_rows(df, areas))
    clean = stage_table(checked.where(F.size("reasons") == 0).select(*df.columns), f"{out_dir}/clean", mode="overwrite")
    first = checked.where(F.size("reasons") > 0).select(*df.columns, "reasons")
    others = repeat_rows(checked.where("copies > 1"), F.col("copies") - 1).select(
        *df.columns, F.concat("reasons", F.array(F.lit(REPEAT))).alias("reasons"))
    return clean, stage_table(first.unionByName(others), f"{out_dir}/quarantine", mode="overwrite")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the poverty and gender rows, write clean and quarantined ones apart, and count both by rule."""
    areas, out = tb.load(spark, data_dir, tb.INCOME).select("area"), session.job_path(spark, "quarantine_bad_rows", data_dir)
    reports = []
    for name in (tb.POVERTY, tb.GENDER):
        clean, bad = split_rows(tb.load(spark, data_dir, name), areas, f"{out}/{name}")
        outcome = clean.select(F.array().cast("array<string>").alias("reasons")).unionByName(bad.select("reasons"))
        counts = outcome.agg(F.count_if(F.size("reasons") == 0).alias("n_clean"),
                             *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in (*ROW_RULES, REPEAT)])
        reports.append(counts.select(F.lit(name).alias("table_name"), "n_clean", F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_failed")) for r in (*ROW_RULES, REPEAT)])))
            .select("table_name", "rule", "n_failed", "n_clean"))
    return _union(reports)


def _quarantine_sql() -> str:
    parts = []
    for table in (tb.POVERTY, tb.GENDER):
        texts, shares = [], []
        for c, kind in sq.TABLE_COLUMNS[table]:
            if kind == "string" and c not in FREE_TEXT:
                number = f"{sq.parse_decimal(c)} IS NOT NULL" + (f" OR {sq.parse_grouped(c)} IS NOT NULL" if c in GROUPED else "")
                texts.append(f"({c} IS NOT NULL AND {sq.strip(c)} <> '..' AND NOT ({number}))")
            if c in PERCENTAGES:
                v = sq.parse_decimal(c) if kind == "string" else c
                shares.append(f"coalesce({v} < 0 OR {v} > 100 OR isnan({v}), false)")
        columns = ", ".join(c for c, _ in sq.TABLE_COLUMNS[table])
        rows = (f"SELECT ({' OR '.join(texts)}) AS a, ({' OR '.join(shares)}) AS b, "
                f"(area IS NOT NULL AND area NOT IN (SELECT area FROM income_inequality WHERE area IS NOT NULL)) AS c, "
                f"row_number() OVER (PARTITION BY {columns}) > 1 AS d FROM {table}")
        for rule, flag in zip((*ROW_RULES, REPEAT), "abcd"):
            parts.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {flag}) AS n_failed, "
                         f"count(*) FILTER (WHERE NOT (a OR b OR c OR d)) AS n_clean FROM ({rows})")
    return " UNION ALL ".join(parts)


QUARANTINE_SQL = _quarantine_sql()


# ---------------------------------------------------------------- league tables

def rank_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of all areas by human development and by income per head, and their difference.

    Positions are read off running counts of the different values, so no task sorts the whole table.
    """
    rows = tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT).select("area", "hdi", parse_grouped("gni_per_capita").alias("gni"))
    ranked = session.cut_lineage(rows.groupBy("area").agg(F.max(F.struct("hdi", "gni")).alias("row")).select("area", "row.*"))
    counts = session.cut_lineage(cumulative_counts(unpivot_values(ranked, ["hdi", "gni"], "measure"), "value", ["measure"]))
    for measure in ("hdi", "gni"):
        places = counts.where(F.col("measure") == measure).select(
            F.col("__v").alias(f"__{measure}"), (F.col("__n") - F.col("__cum") + 1).alias(f"{measure}_position"))
        ranked = ranked.join(places, F.col(measure) == F.col(f"__{measure}"), "left")
    return ranked.select("area", "hdi", "gni", "hdi_position", "gni_position",
                         (F.col("gni_position") - F.col("hdi_position")).alias("gni_minus_hdi"))


RANK_DEVELOPMENT_SQL = f"""
WITH a AS (SELECT DISTINCT area, hdi, {sq.parse_grouped('gni_per_capita')} AS gni FROM human_development),
h AS (SELECT area, rank() OVER (ORDER BY hdi DESC) AS hdi_position FROM a WHERE hdi IS NOT NULL AND NOT isnan(hdi)),
g AS (SELECT area, rank() OVER (ORDER BY gni DESC) AS gni_position FROM a WHERE gni IS NOT NULL)
SELECT a.area, hdi, gni, hdi_position, gni_position, gni_position - hdi_position AS gni_minus_hdi
FROM a LEFT JOIN h ON a.area = h.area LEFT JOIN g ON a.area = g.area
"""


# ---------------------------------------------------------------- long official names

NAME_WORD = r"[\p{L}\p{M}\p{Nd}]+"
OFFICIAL_SUFFIX = " (Region of)"


def name_words(key: str | Column) -> Column:
    """The different words of an area key: its runs of letters, marks and digits."""
    return F.array_distinct(F.regexp_extract_all(key, F.lit(NAME_WORD), F.lit(0)))


# A word that more than this share of all words in the names is can meet its areas in several tasks.
COMMON_SHARE = 0.001
COMMON_PARTS = 64


def match_contained_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``(name, n_fitting, area_key)``: for each long name, the known areas whose words it holds, and the fullest of them.

    ``names`` has different texts in ``name``, ``known`` different keys in ``area_key``.  Known areas with the same words
    wait together under the one that the fewest names hold, so a name is compared with the few areas that it meets there.
    Words that very many names hold are left out where nothing waits and else dealt out in parts.
    """
    # Python composes the accents, so the names are stored before they are used twice.
    long = session.cut_lineage(names.select("name", name_words(area_key("name")).alias("words")))
    held = session.cut_lineage(long.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = held.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / COMMON_SHARE words.
    common = [r["word"] for r in held.where(F.col("n") > max(COMMON_SHARE * total, 1000)).collect()]

    alike = known.select("area_key", F.sort_array(name_words("area_key")).alias("needed")).where(F.size("needed") > 0).groupBy("needed").agg(
        F.count(F.lit(1)).alias("n_alike"), F.min("area_key").alias("area_key"))
    each = alike.select("needed", "n_alike", "area_key", F.explode("needed").alias("word"))
    is_common = F.col("word").isin(common) if common else F.lit(False)
    # Common words are looked up apart from the others, so that none gathers its areas in one task.
    counts = F.broadcast(held.where(is_common))
    counted = each.where(is_common).join(counts, "word").unionByName(each.where(~is_common).join(held.where(~is_common), "word"))
    fewest = counted.groupBy("needed").agg(F.min(F.struct("n", "word"))["word"].alias("word"), F.first("n_alike").alias("n_alike"),
                                           F.first("area_key").alias("area_key"), F.count(F.lit(1)).alias("n_met"))
    # An area with a word that no name holds fits none.
    waiting = session.cut_lineage(fewest.where(F.col("n_met") == F.size("needed")).drop("n_met"))
    met = [r["word"] for r in waiting.where(is_common).select("word").distinct().collect()]
    idle = [word for word in common if word not in set(met)]

    parts = F.when(F.col("word").isin(met), COMMON_PARTS).otherwise(1) if met else F.lit(1)
    asked = F.array_except("words", F.array(*map(F.lit, idle)).cast("array<string>")) if idle else F.col("words")
    asking = long.select("name", "words", F.explode(asked).alias("word")).withColumn("part", F.pmod(F.xxhash64("name"), parts).cast("int"))
    offered = waiting.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    fitting = asking.join(offered, ["word", "part"]).where(F.size(F.array_except("needed", "words")) == 0)
    best = fitting.groupBy("name").agg(F.sum("n_alike").alias("n"), F.min(F.struct(-F.size("needed"), "area_key"))["area_key"].alias("area_key"))
    return long.select("name").join(best, "name", "left").select("name", F.coalesce("n", F.lit(0).cast("long")).alias("n_fitting"), "area_key")


def match_official_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the surveyed areas, under names lengthened like official ones, to the areas of the income table."""
    surveyed = tb.load(spark, data_dir, tb.POVERTY).where(F.col("area").isNotNull()).select("area").distinct()
    known = tb.load(spark, data_dir, tb.INCOME).where(F.col("area").isNotNull()).select("area").distinct()
    return match_contained_names(surveyed.select(F.concat("area", F.lit(OFFICIAL_SUFFIX)).alias("name")),
                                 known.select(area_key("area").alias("area_key")).distinct())


def _words_sql(key: str) -> str:
    return f"list_distinct(regexp_extract_all({key}, '{NAME_WORD}'))"


OFFICIAL_NAMES_SQL = f"""
WITH n AS (SELECT DISTINCT area || '{OFFICIAL_SUFFIX}' AS name FROM poverty_index WHERE area IS NOT NULL),
k AS (SELECT DISTINCT {_key_sql()} AS area_key FROM income_inequality WHERE area IS NOT NULL),
nw AS (SELECT name, unnest({_words_sql(_key_sql('name'))}) AS word FROM n),
kw AS (SELECT area_key, len({_words_sql('area_key')}) AS size, unnest({_words_sql('area_key')}) AS word FROM k),
f AS (SELECT name, area_key, size FROM nw JOIN kw USING (word) GROUP BY ALL HAVING count(*) = size),
b AS (SELECT *, count(*) OVER (PARTITION BY name) AS n_fitting,
             row_number() OVER (PARTITION BY name ORDER BY size DESC, area_key) AS place FROM f)
SELECT n.name, coalesce(n_fitting, 0) AS n_fitting, area_key FROM n LEFT JOIN b ON n.name = b.name AND place = 1
"""


# ---------------------------------------------------------------- inequality at the time of a survey

def survey_year(survey: str = "year_and_survey") -> Column:
    """The year that a survey's label begins with, else NULL."""
    start = F.substring(survey, 1, 4)
    return F.when(start.rlike("^[0-9]+$"), start.cast("int"))


def nearest_known_year(values: Column, year: Column) -> Column:
    """``(gap, year, value)`` of the year nearest to ``year`` among the yearly ``values`` that are known, the earlier one on a tie."""
    points = F.transform(values, lambda v, i: F.struct(F.abs(i + tb.YEARS[0] - year).alias("gap"), (i + tb.YEARS[0]).alias("year"), v.alias("value")))
    return F.array_min(F.filter(points, lambda p: p["gap"].isNotNull() & p["value"].isNotNull() & ~F.isnan(p["value"])))


def inequality_at_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poverty survey with the income and education inequality of the nearest year that has a value."""
    sides = {"income": (tb.INCOME, tb.INCOME_YEARS), "education": (tb.EDUCATION, tb.EDUCATION_YEARS)}
    # Negated, the latest publication is the smallest value.
    age = F.coalesce(-F.unix_micros("published_at"), F.lit((1 << 63) - 1)).alias("age")
    series = _union([tb.load(spark, data_dir, table).select(
        area_key("area").alias("area_key"), F.struct(age, F.col("area_code").isNull().alias("uncoded"), "area_code", F.array(*years).alias("values")).alias(side))
        for side, (table, years) in sides.items()]).groupBy("area_key").agg(*[F.min(side).alias(side) for side in sides])
    surveys = tb.load(spark, data_dir, tb.POVERTY).select("area", "year_and_survey").distinct().withColumns(
        {"survey_year": survey_year(), "area_key": area_key("area")})
    found = surveys.join(series, "area_key", "left").withColumns(
        {side: nearest_known_year(F.col(f"{side}.values"), F.col("survey_year")) for side in sides})
    return found.select("area", "year_and_survey", "survey_year", *[
        F.col(f"{side}.{part}").alias(name) for side in sides for part, name in (("value", side), ("year", f"{side}_year"))])


def _at_survey_sql() -> str:
    def side(name: str, table: str, columns) -> str:
        points = " UNION ALL ".join(f"SELECT k, {y} AS year, {c} AS value FROM {name}_now WHERE NOT isnan({c})" for y, c in zip(tb.YEARS, columns))
        return f"""{name}_now AS (SELECT * FROM (SELECT *, {_key_sql()} AS k, row_number() OVER (
  PARTITION BY {_key_sql()} ORDER BY published_at DESC NULLS LAST, area_code) AS place FROM {table}) WHERE place = 1),
{name}_near AS (SELECT area, year_and_survey, value, year, row_number() OVER (
  PARTITION BY area, year_and_survey ORDER BY abs(year - survey_year), year) AS place
  FROM s JOIN ({points}) USING (k) WHERE survey_year IS NOT NULL)"""

    joins = " ".join(f"LEFT JOIN {n}_near {n} ON {n}.area = s.area AND {n}.year_and_survey = s.year_and_survey AND {n}.place = 1"
                     for n in ("income", "education"))
    return f"""
WITH s AS (SELECT DISTINCT area, year_and_survey, {_key_sql()} AS k, CASE WHEN regexp_matches(substr(year_and_survey, 1, 4), '^[0-9]+$')
           THEN CAST(substr(year_and_survey, 1, 4) AS INTEGER) END AS survey_year FROM poverty_index),
{side('income', 'income_inequality', tb.INCOME_YEARS)}, {side('education', 'education_inequality', tb.EDUCATION_YEARS)}
SELECT s.area, s.year_and_survey, s.survey_year, income.value AS income, CAST(income.year AS INTEGER) AS income_year,
       education.value AS education, CAST(education.year AS INTEGER) AS education_year FROM s {joins}
"""


INEQUALITY_AT_SURVEY_SQL = _at_survey_sql()
