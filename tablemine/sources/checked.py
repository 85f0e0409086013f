"""Reading CSV lines with a check of every line.

Spark's reader turns what it can't parse into NULL.  Here each line is read once as text and judged by its quotes, its
number of fields and its numbers.  Sound lines become typed rows; faulty ones keep their text, file and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field after its comma: quoted with inner quotes doubled, or without any quote.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_NUMBER, NUMBER = r"^-?[0-9]+$", r"^-?[0-9]+(\.[0-9]+)?$"
MISSING = ("", "..")


def load_checked_csv(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]], out_dir: str,
                     missing: tuple[str, ...] = MISSING) -> tuple[DataFrame, DataFrame]:
    """Typed rows and faulty lines of a CSV file or folder, both written under ``out_dir`` in one scan.

    ``columns`` are the names and types in file order: text, whole numbers or decimals.  Lines that repeat the header are
    skipped.  Numbers may have spaces around them; ``missing`` values are NULL in number columns, an empty field is NULL in
    text columns.  A faulty line has the columns ``record``, ``file``, ``reason`` (the first of broken_quote, too_few_fields,
    too_many_fields and not_a_number that applies) and ``bad_columns``, the columns whose numbers don't parse.  Fields may not
    hold line breaks.
    """
    lines = spark.read.text(path).select(F.col("value").alias("record"), F.col("_metadata.file_path").alias("file"))
    lines = lines.where(F.col("record") != ",".join(name for name, _ in columns))
    after_comma = F.concat(F.lit(","), F.regexp_replace("record", "\r$", ""))
    lines = lines.withColumns({"whole": after_comma.rlike(f"^(?:{FIELD})*+$"), "fields": F.regexp_extract_all(after_comma, F.lit(FIELD), F.lit(1))})

    values, broken = {}, []
    for k, (name, kind) in enumerate(columns):
        raw = F.get("fields", F.lit(k))
        text = F.when(raw.startswith('"'), F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
        if isinstance(kind, T.StringType):
            values[name] = F.when(raw != "", text)
            continue
        number = F.trim(text)
        given = ~number.isin(*missing)
        value = F.when(given & number.rlike(WHOLE_NUMBER if isinstance(kind, T.IntegralType) else NUMBER), number.try_cast(kind))
        values[name] = value
        broken.append(F.when(given & value.isNull(), F.lit(name)))
    bad: Column = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    reason = (F.when(~F.col("whole"), "broken_quote").when(F.size("fields") < len(columns), "too_few_fields")
              .when(F.size("fields") > len(columns), "too_many_fields").when(F.size("bad") > 0, "not_a_number"))
    judged = lines.withColumn("bad", bad).withColumn("reason", reason)
    sound = F.col("reason").isNull()
    (judged.select(sound.alias("sound"), F.when(~sound, F.struct("record", "file", "reason", F.when(F.col("reason") == "not_a_number", F.col("bad")).alias(
        "bad_columns"))).alias("fault"), F.when(sound, F.struct(*[v.alias(n) for n, v in values.items()])).alias("row"))
     .write.mode("overwrite").partitionBy("sound").parquet(out_dir))
    types = f"fault struct<record string, file string, reason string, bad_columns array<string>>, row struct<{
        ', '.join(f'`{n}`: {t.simpleString()}' for n, t in columns)}>, sound boolean"
    written = spark.read.schema(types).parquet(out_dir)
    return written.where("sound").select("row.*"), written.where("not sound").select("fault.*")
