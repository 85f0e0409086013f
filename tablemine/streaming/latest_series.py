"""The income series read as a stream of publications, kept current per area code.

A file-source stream feeds ``foreachBatch``; each micro-batch is merged into
the keyed current table under its batch id, so a batch replayed after a failure
rewrites its own output instead of adding to it.  The
stream's checkpoint holds the source offsets, so a restart after a stop neither
loses nor repeats a publication.

The current row per key is the maximum of an ordering tuple (publication time,
non-NULL years, last year, then the row itself), and a maximum can be updated
incrementally: the new current table is the latest of (previous current rows,
batch rows).  The store therefore holds one row per key, however many versions
arrive, and rows arriving after later-published ones simply lose the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemine.operators.series import latest_version
from tablemine.plans.series_jobs import LATEST_SERIES_VERSION_SQL, revision_order
from tablemine.session import job_path
from tablemine.sources import tables as tb
from tablemine.sources.keyed_store import read_store, upsert

OUTPUT_COLS = ["area_code", "published_at", "area", "iso3", *tb.INCOME_YEARS]


def current_rows(rows: DataFrame) -> DataFrame:
    """The latest publication per area code, with the columns of ``rows``."""
    return latest_version(rows, "area_code", revision_order(rows), count_name=None).select(*rows.columns)


def run_latest_series_stream(spark: SparkSession, source_path: str, store: str, checkpoint: str,
                             files_per_batch: int | None = None) -> None:
    """Consume every publication available at ``source_path`` and stop (restartable).

    All files that wait form one batch, unless ``files_per_batch`` says otherwise.
    """
    schema = spark.read.parquet(source_path).schema
    # A stream source watches a folder; a single stored file is watched through a
    # glob that matches only that file.
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_glob = any(ch in source_path for ch in "*?[{")
    watched = source_path if is_glob or fs.getFileStatus(path).isDirectory() else source_path.rstrip("/") + "*"
    reader = spark.readStream.schema(schema)
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(watched)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(store, batch, "area_code", batch_id, current_rows)

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_from_store(spark: SparkSession, store: str, schema) -> DataFrame:
    return read_store(spark, store, schema).select(*OUTPUT_COLS)


def streamed_latest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the income table into the keyed current table and return its rows."""
    src = tb.table_path(data_dir, tb.INCOME)
    root = job_path(spark, "stream_latest_series", data_dir)
    run_latest_series_stream(spark, src, f"{root}/store", f"{root}/checkpoint")
    return current_from_store(spark, f"{root}/store", spark.read.parquet(src).schema)


# The stream's final table: the current version per area code.
STREAMED_SQL = f"SELECT {', '.join(OUTPUT_COLS)} FROM ({LATEST_SERIES_VERSION_SQL})"
