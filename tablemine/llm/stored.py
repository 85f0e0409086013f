"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablemine.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to a new folder, compressed, and read it back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
