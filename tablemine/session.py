"""Shared-folder helpers.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``.  The folder is read from the
session; only when none is set is a folder under the session's warehouse
directory (shared storage on a cluster) taken instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` when set; otherwise a folder under
    ``spark.sql.warehouse.dir``, registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tablemine_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    # Spark keeps an application's checkpoints in a subfolder with a random name; outputs and stream progress go
    # under the configured folder itself, where the next application finds them.
    return (configured or root).rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for outputs a rerun overwrites."""
    return "/".join([checkpoint_root(spark), "tablemine", *parts])


def job_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """The output folder of a job over one input folder; a rerun over the same input
    replaces it, and runs over other inputs never touch it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, job, tag)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def remove_fresh(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made at a ``fresh_path``, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work, but only when the
    input has fewer partitions than the cluster's default parallelism (for example
    one large Parquet row group).  Large inputs already have enough splits, so
    nothing is shuffled for them."""
    target = df.sparkSession.sparkContext.defaultParallelism
    # Counting the partitions of a plan with a shuffle would run it, and a shuffle spreads rows already.
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


PARTITION_BYTES = 128 * 1024 * 1024


def target_partitions(df: DataFrame, bytes_per_partition: int = PARTITION_BYTES) -> int:
    """Partitions for an explicit repartition: the session's shuffle partitions, or more when the
    optimizer's size estimate of ``df`` would make them larger than ``bytes_per_partition``
    (the session's value when no estimate exists)."""
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return base
    if size >= 1 << 62:
        # The optimizer could not estimate the size.
        return base
    return max(base, -(-size // bytes_per_partition))
