"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted by length into buckets, and queries into blocks; one task compares a block with a bucket.
Inside a task the bucket is read in slices of similar length, longest first, while every query keeps its best k
scores.  The k-th best score, divided by the lengths of the query and of the slice's longest vector, is the
cosine that a vector of the slice must reach.  This local threshold picks the pruning for each query:

* above 1: the slice holds nothing for the query;
* high: coordinate pruning, which drops vectors whose value in one of the query's largest coordinates cannot
  belong to a vector that close;
* low: length pruning, which drops vectors too short for the score at any angle.

The products of all vectors that remain are computed in full, so results are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine.session import cut_lineage
from tablemine.sources.tables import load

BUCKET_ROWS = 16384
BLOCK_QUERIES = 4096
SLICE_ROWS = 1024
# Local cosine threshold from which coordinate pruning leaves few enough vectors to be worth its tests.
COORDINATE_COSINE = 0.8
FOCUS_COORDINATES = 3
QUERY_STEP = 50
SCALE = 256


def scaled_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``(id, vector, norm)`` with every component as ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.  Rows that repeat an id count
    once, with the greatest of their vectors.
    """
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).alias("id"), wide.alias("vector")).where(sound).groupBy("id").agg(F.max("vector").alias("vector"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return rows.withColumn("norm", norm)


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with the other rows.

    ``vectors`` has whole-numbered ``vector`` arrays with unique, non-null ``id`` and their ``norm``; ``is_query``
    marks the queries.  Equal scores rank by the smaller id.  A query with fewer than ``k`` other rows gets all of
    them.  Shorter arrays count as filled up with zeros.  An empty table gives an empty result.
    """
    vectors = cut_lineage(vectors.where(F.col("id").isNotNull()))
    rows, queries = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, True))).first()
    buckets, blocks = max(1, -(-rows // BUCKET_ROWS)), max(1, -(-queries // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # Equal lengths are told apart by id, so a bucket does not grow with the copies of a vector.
    held = cut_lineage(vectors.repartitionByRange(buckets, F.desc("norm"), "id").withColumn("bucket", F.spark_partition_id()))
    last = held.agg(F.coalesce(F.max("bucket"), F.lit(0))).first()[0]
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (vectors.where(is_query).withColumn("block", block)
             .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(last)))))

    def compare(asked, held):
        import pyarrow as pa

        query, row, score = best_products(*_arrays(asked), *_arrays(held), k)
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    best = asked.groupBy("block", "bucket").cogroup(held.groupBy("block", "bucket")).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _arrays(table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a matrix of the vectors of an Arrow table."""
    column = table["vector"].combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), matrix


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple:
    """Query ids, row ids and scores of the ``k`` best rows for each query."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    if largest < 2**53:  # doubles hold every sum exactly and multiply much faster
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    lengths, wanted = (np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)) for m in (rows, queries))
    order = np.argsort(-lengths, kind="stable")
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    # Found so far: query number, score, row id; and each query's k-th best score.
    best = (np.zeros(0, np.int64), np.zeros(0, rows.dtype), np.zeros(0, np.int64))
    least = np.full(len(queries), -np.inf)
    focus = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS_COORDINATES]
    for start in range(0, len(rows), SLICE_ROWS):
        part, own, size = rows[start:start + SLICE_ROWS], ids[start:start + SLICE_ROWS], lengths[start:start + SLICE_ROWS]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(least > -np.inf, least / (wanted * size[0]), -np.inf)
        cosine[np.isnan(cosine)] = -np.inf
        slack = 1e-9
        near = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + slack))
        far = np.flatnonzero(cosine < COORDINATE_COSINE)
        found = [best]
        if far.size:
            # Vectors are sorted by length, so those long enough for any of these queries come first.
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.nanmin(np.where(wanted[far] > 0, least[far] / wanted[far], -np.inf))
            reach = int(np.searchsorted(-size, -(shortest * (1 - slack)) if shortest > 0 else np.inf, side="right"))
            scores = queries[far] @ part[:reach].T
            q, r = np.nonzero(scores >= _kth(scores, least[far], k)[:, None])
            found.append((far[q], scores[q, r], own[r]))
        for q in near.tolist():
            r = np.flatnonzero(coordinate_match(queries[q] / wanted[q], part, size, focus[q], min(1.0, cosine[q] - slack)))
            scores = part[r] @ queries[q]
            r, scores = r[scores >= least[q]], scores[scores >= least[q]]
            found.append((np.full(len(r), q), scores, own[r]))
        q, score, row = (np.concatenate(x) for x in zip(*found))
        other = row != query_ids[q]
        q, score, row = q[other], score[other], row[other]
        order = np.lexsort((row, -score, q))
        q, score, row = q[order], score[order], row[order]
        number = np.arange(len(q)) - np.searchsorted(q, q)
        last = number == k - 1
        least[q[last]] = score[last]
        best = tuple(x[number < k] for x in (q, score, row))
    q, score, row = best
    return query_ids[q], row, score.astype(np.int64)


def _kth(scores: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's k best rows reach, the query's own row apart."""
    if scores.shape[1] <= k + 1:
        return least
    return np.maximum(least, np.partition(scores, scores.shape[1] - k - 1, axis=1)[:, scores.shape[1] - k - 1])


def coordinate_match(query: np.ndarray, rows: np.ndarray, lengths: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
    """Rows that can reach ``cosine`` with the unit vector ``query``, judged by single coordinates.

    If two unit vectors have cosine c, a coordinate of one differs from c times the other's by at most
    sqrt((1 - c^2) (1 - q^2)), q being the other's; over all cosines from ``cosine`` to 1 that is an interval.
    """
    match = np.ones(len(rows), bool)
    for f in focus.tolist():
        q = min(1.0, max(-1.0, float(query[f])))
        angle, spread = np.arccos(q), np.arccos(cosine)
        low, high = np.cos(min(np.pi, angle + spread)), np.cos(max(0.0, angle - spread))
        value = rows[:, f]
        match &= (value >= low * lengths - 1e-6 * lengths) & (value <= high * lengths + 1e-6 * lengths)
    return match


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others."""
    vectors = scaled_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_products(vectors, F.col("id") % QUERY_STEP == 0, 5)
