"""Feature construction and selection jobs.

Each job is a function of ``(spark, data_dir)``; the ``*_SQL`` constants state
the same result in plain SQL over the tables where that is practical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine import session
from tablemine.functions.rowwise import log1p_safe
from tablemine.operators.clean import cast_numeric
from tablemine.operators.features import f_scores, indicator_columns, polynomial_terms, select_k_best
from tablemine.plans import sqltext as sq
from tablemine.plans.cleaning import POVERTY_COLS, POVERTY_DOUBLES
from tablemine.plans.preparation import prepared_dataset
from tablemine.session import cut_lineage
from tablemine.sources import tables as tb
from tablemine.sources.files import stage_table

POLY_INPUTS = ["hdi", "life_expectancy", "mean_years_education"]


def development_polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monomials up to degree two of three development indicators, constant first."""
    hd = tb.load(spark, data_dir, tb.HUMAN_DEVELOPMENT)
    ok = hd.where(F.col("hdi").isNotNull() & F.col("life_expectancy").isNotNull()
                  & F.col("mean_years_education").isNotNull())
    vals = F.array(*[F.col(c).cast("double") for c in POLY_INPUTS])
    return ok.select("area", polynomial_terms(vals, 3, 2, include_constant=True).alias("poly"))


POLYNOMIAL_FEATURES_SQL = (
    "SELECT area, [1.0, a, b, c, a * a, a * b, a * c, b * b, b * c, c * c] AS poly FROM "
    "(SELECT area, hdi AS a, life_expectancy AS b, mean_years_education AS c FROM human_development "
    "WHERE hdi IS NOT NULL AND life_expectancy IS NOT NULL AND mean_years_education IS NOT NULL)")

F_CANDIDATES = POVERTY_DOUBLES + ["below_1_25_per_day"]


def poverty_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate F statistic of each numeric poverty column against the parsed target."""
    pov = cast_numeric(tb.load(spark, data_dir, tb.POVERTY), tb.POVERTY_MEASURES)
    return f_scores(pov, F_CANDIDATES, tb.TARGET)


def f_scores_sql(source_sql: str, candidates: dict[str, str], label: str) -> str:
    parts = []
    for name, expr in candidates.items():
        x = f"({expr})::DOUBLE"
        parts.append(
            f"SELECT '{name}' AS feature, regr_count({label}, {x}) AS n, "
            f"CASE WHEN regr_sxx({label}, {x}) > 0 AND regr_syy({label}, {x}) > 0 THEN regr_sxy({label}, {x}) / "
            f"sqrt(regr_sxx({label}, {x}) * regr_syy({label}, {x})) END AS r, "
            f"regr_sxx({label}, {x}) AS sxx FROM src")
    body = " UNION ALL ".join(parts)
    return f"""
WITH src AS ({source_sql}), s AS ({body})
SELECT feature, n, r,
       CASE WHEN n < 3 THEN NULL WHEN sxx = 0 THEN 0.0 WHEN abs(r) >= 1 THEN NULL
            ELSE (n - 2) * r * r / (1 - r * r) END AS f_score,
       CAST(row_number() OVER (ORDER BY r IS NULL, r * r DESC, feature) AS INTEGER) AS rank
FROM s
"""


F_SCORES_SQL = f_scores_sql(
    f"SELECT *, {sq.parse_decimal('below_national_line')} AS target, "
    f"{sq.parse_decimal('below_1_25_per_day')} AS b125 FROM poverty_index",
    {**{c: c for c in POVERTY_DOUBLES}, "below_1_25_per_day": "b125"}, "target")


def poverty_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three poverty columns scoring best against the target, with their column positions."""
    best = select_k_best(poverty_f_scores(spark, data_dir), 3)
    positions = F.create_map(*[x for i, c in enumerate(POVERTY_COLS) for x in (F.lit(c), F.lit(i + 1))])
    return best.select("feature", "rank", F.element_at(positions, F.col("feature")).cast("int").alias("position"))


SELECT_K_BEST_SQL = (
    "SELECT feature, rank, CAST(CASE feature " +
    " ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(POVERTY_COLS)) +
    f" END AS INTEGER) AS position FROM ({F_SCORES_SQL}) WHERE rank <= 3")

# The prepared dataset's numeric candidates (the label excluded) and category columns.
PREPARED_NUMERIC = ["gii_rank", "hdi_rank", "education_deprivation", "health_deprivation", "living_standards",
                    "below_1_25_per_day", "poverty_severity", "average_income_inequality"]
CATEGORIES = ["hdi_group", "continent", "hemisphere", "dev_region"]
# Two group indicators left out after selection.
DROPPED_INDICATORS = ["hdi_group_High", "hdi_group_Low"]


def reduced_feature_scores(prepared: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Scores of every candidate and the encoded rows they were computed on."""
    enc = cut_lineage(cast_numeric(prepared, tb.GENDER_TEXT))
    enc, indicators = indicator_columns(enc, CATEGORIES)
    candidates = PREPARED_NUMERIC + list(tb.GENDER_TEXT) + indicators
    scores = f_scores(enc, candidates, tb.TARGET)
    scores = scores.withColumn("selected", (F.col("rank") <= k) & ~F.col("feature").isin(DROPPED_INDICATORS))
    return scores, enc


def reduce_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories, score candidates by univariate F, keep the ten best minus two group
    indicators; write the reduced table and the transformed table with ln(label + 1)."""
    scores, enc = reduced_feature_scores(prepared_dataset(spark, data_dir))
    scores = scores.select("feature", "n", "r", "f_score", "rank", "selected")
    chosen = [r["feature"] for r in scores.where("selected").orderBy("rank").collect()]
    reduced = enc.select(*[F.col(c) for c in chosen], tb.TARGET, "hdi_group")
    out = session.job_path(spark, "reduce_features", data_dir)
    stage_table(reduced, f"{out}/reduced", mode="overwrite")
    stage_table(reduced.withColumn("log_" + tb.TARGET, log1p_safe(tb.TARGET)), f"{out}/transformed", mode="overwrite")
    return scores


def reduced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reduced modelling table: selected features, the target and the raw group, written and re-read."""
    scores, enc = reduced_feature_scores(prepared_dataset(spark, data_dir))
    chosen = [r["feature"] for r in scores.where("selected").orderBy("rank").collect()]
    reduced = enc.select("area", *[F.col(c) for c in chosen], tb.TARGET, "hdi_group")
    return stage_table(reduced, session.job_path(spark, "reduce_table", data_dir), mode="overwrite")
