"""CSV lines judged one by one, and categories as sparse indicators."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from compare import assert_same
from tablemine.operators.categories import encode_categories, number_levels
from tablemine.plans import encoding
from tablemine.sources.checked import load_checked_csv

COLUMNS = [("n", T.IntegerType()), ("name", T.StringType()), ("x", T.DoubleType())]

# Made-up lines; the second part is what they must become.
LINES = [
    ("1,plain,2.5", (1, "plain", 2.5)), (',"a, ""b""",..', (None, 'a, "b"', None)), (" 7 ,, -12 ", (7, None, -12.0)),
    ('3,"",0', (3, "", 0.0)), ('"4",é 🙂,"5"\r', (4, "é 🙂", 5.0)),
    ('5,"open,1', ("broken_quote", None)), ('5,in"side,1,9', ("broken_quote", None)), ("6,short", ("too_few_fields", None)), ("", ("too_few_fields", None)),
    ("6,long,n/a,", ("too_many_fields", None)), ("1.5,a,1", ("not_a_number", ["n"])), ("99999999999,a,1e5", ("not_a_number", ["n", "x"])),
]


def test_every_line_is_loaded_or_set_aside(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes("\n".join(["n,name,x", *(line for line, _ in LINES), *(["8,many,1"] * 500)]).encode())
    sound, faulty = load_checked_csv(spark, str(tmp_path / "raw.csv"), COLUMNS, str(tmp_path / "out"))
    loaded = [tuple(r) for r in sound.collect()]
    assert loaded.count((8, "many", 1.0)) == 500 and sound.schema.fields[0].dataType == T.IntegerType()
    assert {r for r in loaded if r[0] != 8} == {want for _, want in LINES if len(want) == 3}
    got = {r["record"]: (r["reason"], r["bad_columns"]) for r in faulty.collect()}
    assert got == {line: want for line, want in LINES if len(want) == 2}
    assert all(r["file"].endswith("raw.csv") for r in faulty.collect())


@pytest.mark.parametrize("header", [True, False])
def test_file_without_lines(spark, tmp_path, header):
    (tmp_path / "raw.csv").write_text("n,name,x\n" * header)
    sound, faulty = load_checked_csv(spark, str(tmp_path / "raw.csv"), COLUMNS, str(tmp_path / "out"))
    assert sound.count() == 0 == faulty.count() and sound.columns == ["n", "name", "x"]


def test_many_levels(spark):
    rows = spark.range(100_000).selectExpr("id", "string(id) AS code", "if(id % 3 = 0, NULL, string(id % 3)) AS rest")
    levels = number_levels(rows, ["rest", "code"])
    assert levels.orderBy("number").head(3) == [(0, "rest", "1"), (1, "rest", "2"), (2, "code", "0")]
    encoded = encode_categories(rows, ["rest", "code"], levels)
    assert encoded.selectExpr("count(*)", "min(size)", "count(DISTINCT indices)", "sum(size(indices))").first() == (100_000, 100_002, 100_000, 166_666)
    assert encoded.where("id = 0").first()["indices"] == [2]


def test_encoded_categories_match_sql(spark, sf_dir, duck):
    assert_same(encoding.encoded_categories(spark, sf_dir), duck, encoding.ENCODED_CATEGORIES_SQL)
