"""A keyed table that grows by batches and rewrites only what a batch touches.

Rows are dealt to buckets by a hash of their key.  Every batch writes a folder ``batch_<id>`` with the new content
of the buckets that hold its keys; the table is the newest version of each bucket.  A batch counts once Spark has
committed its folder, so readers never see half of one, and a batch that is replayed rewrites its own folder.

Bucket versions that newer ones have replaced stay readable until the folder is cleaned up from outside.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket_paths(spark: SparkSession, store: str, before: int | None) -> dict[int, str]:
    """The newest folder of each bucket among the committed batches, or those with an id below ``before``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(store)):
        return {}
    batches = {int(m[1]): s.getPath() for s in fs.listStatus(path(store)) if (m := re.fullmatch(r"batch_(\d+)", s.getPath().getName()))}
    newest = {}
    for number in sorted(batches):
        if (before is None or number < before) and fs.exists(path(batches[number], "_SUCCESS")):
            for s in fs.listStatus(batches[number]):
                if m := re.fullmatch(r"__bucket=(\d+)", s.getPath().getName()):
                    newest[int(m[1])] = s.getPath().toString()
    return newest


def next_batch(spark: SparkSession, store: str) -> int:
    """An id above those of all batches that the table consists of."""
    return max((int(p.rsplit("batch_", 1)[1].split("/")[0]) for p in _bucket_paths(spark, store, None).values()), default=-1) + 1


def read_store(spark: SparkSession, store: str, schema, before: int | None = None, buckets=None) -> DataFrame:
    """The rows of the table, or of some buckets, as they were before the batch ``before``."""
    paths = [p for b, p in _bucket_paths(spark, store, before).items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(store: str, batch: DataFrame, key: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the rows of ``batch`` into the table.

    ``merge`` turns the old and new rows of whole keys, in one DataFrame, into those to keep.  It must not matter
    in which order rows arrive.  Rows that the table holds already change nothing and are not written again.
    """
    spark, bucket = batch.sparkSession, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    new = batch.subtract(read_store(spark, store, batch.schema, batch_id))
    # At most one row per bucket.
    touched = {r[0] for r in new.select(bucket).distinct().collect()}
    if touched:
        rows = read_store(spark, store, batch.schema, batch_id, touched).unionByName(batch.where(bucket.isin(touched)))
        merge(rows).withColumn("__bucket", bucket).repartition("__bucket").write.mode("overwrite").partitionBy("__bucket").parquet(
            f"{store}/batch_{batch_id}")
