"""Mixing sources to target weights by capped water-filling.

A mix has a fixed total size.  Each source gets a share by weight, but no source is repeated more than
``max_epochs`` times: sources above that are clamped, and the excess goes to the others by weight until no
source is above.  A source's share is then taken as whole passes over its documents plus one partial pass,
which takes the documents in a seeded order up to the word that meets the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine.llm.row_keys import ROW_KEY, keyed
from tablemine.session import cut_lineage
from tablemine.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 42
# The seeded order is cut into this many slices per source; only the slice in which the partial pass ends
# is sorted document by document.
SLICES = 4096


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Give the sources of ``(source, source_size)`` the weights in turn, by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))


def fill_targets(sources: DataFrame, total: float | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: the size that the mix takes of each source.

    ``total`` defaults to the sum of all sizes.  If ``max_epochs`` passes over everything are not enough for
    it, every source is at its cap.  Only sums over all sources reach the driver.
    """
    cap = F.col("source_size") * float(max_epochs)
    if total is None:
        total = float(sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    level, clamped = 0.0, None
    while True:
        above = F.col("weight") * level > cap
        held, open_weight, now = sources.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, True))).first()
        if now == clamped or not open_weight:
            break
        level, clamped = (total - held) / open_weight, now
    return sources.withColumn("target", F.least(F.col("weight") * level, cap) if open_weight else cap)


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights=WEIGHTS, total: float | None = None, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
                others: Sequence[str] = ()) -> DataFrame:
    """``(id_col, *others, size, source_size, target, taken)`` per row of ``docs``.

    ``size`` is the length of a row in words (or any whole unit); ``taken`` is how much of it the mix takes,
    repeats counted: ``taken // size`` whole copies and the first ``taken % size`` words once more.  The
    ``taken`` of a source add up to its target, rounded.  A null source is a source of its own; rows of size 0
    are taken 0 times; rows that repeat an id are mixed like others.  The order of the partial pass depends on
    id, source and seed only, so reruns agree.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), *others, size.cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col)).alias("place"))
    rows = cut_lineage(rows.withColumn("slice", F.pmod("place", F.lit(SLICES))))
    slices = cut_lineage(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    sources = fill_targets(cut_lineage(cyclic_weights(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights)),
                           total, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes).withColumn(
        "extra", (F.round("target") - F.col("passes") * F.col("source_size")).cast("long"))
    # Where each slice begins in its source's partial pass.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    slices = slices.withColumn("before", before).withColumnsRenamed({"source": "s", "slice": "k"})
    ends = (sources.join(slices, F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("before") < F.col("extra")) & (F.col("before") + F.col("words") >= F.col("extra")))
            .select(F.col("s"), F.col("k").alias("last"), "before"))
    # Stored, the plan is dealt anew for the join with the documents, and Spark can split the rows of a large source.
    plan = cut_lineage(sources.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "source_size", "target", "passes", "extra", F.coalesce("last", F.lit(-1)).alias("last"), "before"))
    mixed = rows.join(plan, F.col("source").eqNullSafe(F.col("s")))
    inner = mixed.where("slice != last").withColumn("more", F.when(F.col("slice") < F.col("last"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("place", "id", "size", *others).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    edge = mixed.where("slice = last").withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("extra") - begin)))
    return inner.unionByName(edge).select(
        F.col("id").alias(id_col), *others, "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``: one row for each copy that the mix takes.

    A copy of which only a part is taken is cut after its last word.  Ids may repeat or be null.
    """
    words = F.regexp_extract_all(F.col(text_col), F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    rows = keyed(docs)
    # Equal rows share a key: one of them stands for all, with the list of what is taken of each.
    taken = (mix_sources(rows, word_count(text_col), id_col, others=ROW_KEY, **options).where("taken > 0")
             .groupBy(*ROW_KEY).agg(F.first("size").alias("__size"), F.collect_list("taken").alias("__each")))
    one = rows.join(taken, ROW_KEY).dropDuplicates(ROW_KEY).withColumn("__taken", F.explode("__each"))
    copies = one.withColumn("__start", F.explode(F.sequence(F.lit(0), F.col("__taken") - 1, F.col("__size"))))
    left = F.col("__taken") - F.col("__start")
    text = F.when(left >= F.col("__size"), F.col(text_col)).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), ""))
    return copies.withColumn(text_col, text).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the document sources takes."""
    return mix_sources(load(spark, data_dir, "documents"), word_count("text"))
