"""Rows that the tests of the corpus operators share."""

import pytest

from pyspark.sql import types as T


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, source) rows, with a column whose name an operator uses inside."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("source", T.StringType()), T.StructField("id", T.StringType())])
    return lambda rows: spark.createDataFrame([(*row, "other") for row in rows], schema)


@pytest.fixture
def words():
    """Builds a text of seeded made-up words."""
    import random

    def build(seed: int, n: int) -> str:
        source = random.Random(seed)
        return " ".join("".join(source.choices("abcdefghijklmnop", k=source.randint(2, 9))) for _ in range(n))

    return build
