"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written as Parquet to the session's shared
folder and read back as the next stage's documents, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.llm import mixing, packing, quality_rules, simhash, suffix_dedup
from tablemine.session import fresh_path
from tablemine.sources.tables import load

# Documents that Spark hands to a Python worker at a time; the default of 10,000 whole texts takes much memory.
DOCUMENTS_PER_BATCH = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Passages of more than 50 words are longer than this in all languages of the corpus.
PASSAGE_BYTES = 200


def small_batches(stage):
    """Run a stage with few documents in memory at a time.  The setting must last until the stage's result is written."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, DOCUMENTS_PER_BATCH)
        return stage(spark, docs, data_dir)

    return run_stage


@small_batches
def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject short, repetitive and depleted documents; drop boilerplate lines from the others."""
    return _measured(quality_rules.keep_good_documents(docs))


@small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


@small_batches
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of the documents that occur elsewhere too; documents without any text left go."""
    # Without the old text length, which nobody reads, all joins read the same columns and the texts are shuffled once.
    kept = suffix_dedup.drop_repeats(docs.drop("n_chars"), length=PASSAGE_BYTES)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else kept


@small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the sources until they have their target weights."""
    return _measured(mixing.take_mix(docs))


@small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs, folder = load(spark, data_dir, "documents"), fresh_path(spark, "corpus_pipeline")
    batch = spark.conf.get(BATCH_SETTING)
    try:
        for k, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{k}"
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
            if k:
                remove_stage(spark, f"{folder}/{k - 1}")
    finally:
        spark.conf.set(BATCH_SETTING, batch)
    return docs


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage's documents, written in this run, once the next stage is written."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
