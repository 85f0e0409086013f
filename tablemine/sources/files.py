"""CSV folders, columnar stages and text reports.

Writes go through Spark's committers (one part file per task, no ``coalesce(1)``)
so they scale with the data and a failed task is retried without leaving
partial output.  Stages are read back with the schema they were written with,
which also cuts the lineage of the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stage_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error") -> DataFrame:
    """Write ``df`` as a stage and read it back with the same schema, without an index column.

    By default an existing stage is never replaced; ``mode='overwrite'`` replaces it.
    """
    schema = df.schema
    df.write.mode(mode).format(fmt).save(path)
    return df.sparkSession.read.schema(schema).format(fmt).load(path)


def write_csv(df: DataFrame, path: str, mode: str = "error", line_sep: str = "\n") -> None:
    """A CSV folder with a header row per part file.

    NULL is written as an empty field and the empty string as ``""``; fields
    holding the delimiter or a quote are quoted, quotes doubled; white space is
    kept as it is.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"').option("lineSep", line_sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_token: str | None = None, header_names: dict[str, str] | None = None,
             infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header row.

    ``schema`` declares the columns by their header names; ``header_names``
    maps header names to the names the caller wants (e.g. safe identifiers).
    A declared column absent from the header is an error.  ``null_token``
    (e.g. '..') reads as NULL in columns declared non-text, so such columns can
    be declared numeric; text columns keep their values as written.  Large files
    are read by several tasks unless ``multi_line`` is set, which quoted fields with
    line breaks need.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line).option("encoding", "UTF-8")
              .option("escape", '"'))
    if schema is not None:
        header = spark.read.option("header", True).option("multiLine", multi_line).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"declared columns are absent from the header: {missing}")
        # Read every header field as text in file order, then convert by name, so a
        # declared schema never depends on the column order of the file.
        # An unquoted empty field is NULL and a quoted one ("") the empty string.
        text = (reader.option("nullValue", "\u0000")
                .schema(T.StructType([T.StructField(h, T.StringType()) for h in header])).csv(path))
        cols = []
        for f in schema.fields:
            c = F.col("`" + f.name + "`")
            if not isinstance(f.dataType, T.StringType):
                if null_token is not None:
                    c = F.when(c != F.lit(null_token), c)
                c = c.try_cast(f.dataType)
            cols.append(c.alias(header_names.get(f.name, f.name) if header_names else f.name))
        return text.select(*cols)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    out = reader.option("inferSchema", infer).csv(path)
    if header_names:
        out = out.select(*[F.col("`" + c + "`").alias(header_names.get(c, c)) for c in out.columns])
    return out


def write_text_report(df: DataFrame, path: str, title: str, label_col: str = "statistic",
                      value_col: str = "value", mode: str = "error", order=None) -> None:
    """A text report: a title line, a rule line, then one 'label: value' line per row.

    The report body comes from a small result (one row per statistic).
    """
    spark = df.sparkSession
    head = spark.createDataFrame([(0, title), (1, "=" * len(title))], "k int, value string")
    k = (F.lit(2) if not order else
         F.lit(1) + F.array_position(F.array(*[F.lit(x) for x in order]), F.col(label_col)).cast("int"))
    body = df.select(k.alias("k"), F.format_string(
        "%s: %s", F.col(label_col), F.coalesce(F.col(value_col).cast("string"), F.lit("NULL"))).alias("value"))
    lines = head.unionByName(body).orderBy("k").select("value")
    lines.coalesce(1).write.mode(mode).text(path)
