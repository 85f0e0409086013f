"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then filed under one of its leaves.  A search walks the tree
best bin first: a priority queue holds the branches seen so far, and the one whose centre is nearest to the query is
opened next, whatever its level.  How many leaves a search visits is not guessed.  The true neighbours of a sample of
the queries are found by comparing them with all rows, and visits are widened until the wanted share of those
neighbours lies in visited leaves.  On vectors without any clusters that may mean most leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemine.llm.cells import compare_in_cells, matrix, padded, usable_vectors
from tablemine.llm.stored import stored
from tablemine.sources.tables import load

# Vectors that the tree is fitted on, at most; its leaves number at most an eighth of them.
SAMPLE_ROWS = 32768
LEAF_ROWS = 2048
BRANCHES = 8
# Queries compared with all rows to learn how many leaves to visit, and the share of their neighbours to be found.
TRIAL_QUERIES = 256
RECALL = 0.95
NEIGHBOURS = 5
QUERY_STEP = 50
# Cosines within this distance are computed again, in a fixed order of terms, before they are ranked.
ROUNDING = 1e-9
FOUND = "query_id long, vec_id long, leaf int, score double"


class Tree:
    """Nodes in one table: ``centres`` (unit vectors), and for each node its children or its leaf number."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.centres, self.children, self.leaf, self.leaves = [np.zeros(sample.shape[1])], [[]], [-1], 0
        self._grow(0, sample, leaf_rows, np.random.default_rng(7))
        self.centres = np.array(self.centres)

    def _grow(self, node: int, rows: np.ndarray, leaf_rows: int, draw) -> None:
        own = spherical_means(rows, BRANCHES, draw) if len(rows) > leaf_rows else np.zeros((0, 0))
        nearest = (rows @ own.T).argmax(axis=1) if len(own) else np.zeros(len(rows), int)
        groups = [g for g in range(len(own)) if (nearest == g).any()]
        if len(groups) < 2:  # few rows, or rows that are all alike
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return
        for g in groups:
            self.children[node].append(len(self.centres))
            self.centres.append(own[g])
            self.children.append([])
            self.leaf.append(-1)
        for g, child in zip(groups, list(self.children[node])):
            self._grow(child, rows[nearest == g], leaf_rows, draw)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row: from the root on, always the nearest branch."""
        found, open_ = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while open_:
            node, own = open_.pop()
            if self.leaf[node] >= 0:
                found[own] = self.leaf[node]
                continue
            branches = np.array(self.children[node])
            nearest = (rows[own] @ self.centres[branches].T).argmax(axis=1)
            open_ += [(b, own[nearest == k]) for k, b in enumerate(branches.tolist()) if (nearest == k).any()]
        return found

    def visit(self, queries: np.ndarray, leaves: int, sizes: np.ndarray, rows: int) -> list[list[int]]:
        """Leaves in the order of a best-bin-first walk for each query: ``leaves`` of them, and more until they hold ``rows`` rows."""
        found = []
        for start in range(0, len(queries), 1024):
            for near in (queries[start:start + 1024] @ self.centres.T).tolist():
                queue, own, held = [(0.0, 0)], [], 0
                while queue and (len(own) < leaves or held < rows):
                    node = heapq.heappop(queue)[1]
                    if self.leaf[node] >= 0:
                        own.append(self.leaf[node])
                        held += sizes[self.leaf[node]]
                    for child in self.children[node]:
                        heapq.heappush(queue, (-near[child], child))
                found.append(own)
        return found


def spherical_means(rows: np.ndarray, k: int, draw, rounds: int = 12) -> np.ndarray:
    """``k`` unit centres, started from different rows; fewer if there are fewer different rows."""
    different = np.unique(rows[draw.permutation(len(rows))[:64 * k]], axis=0)
    centres = different[draw.permutation(len(different))[:k]]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def units(vectors: np.ndarray) -> np.ndarray:
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def nearest_in(asked, held, k: int):
    """``(query_id, vec_id, leaf, score)``: the ``k`` nearest rows of an Arrow table for each query of another."""
    import pyarrow as pa

    query_ids, ids, leaf = asked["id"].to_numpy(), held["id"].to_numpy(), held["leaf"].to_numpy()
    found = []
    if len(ids) and len(query_ids):
        queries, rows = units(matrix(asked["vector"])), matrix(held["vector"])
        # Of equal vectors only those with the smallest ids can be among the nearest.
        ids, rows, leaf = (x[np.argsort(ids)] for x in (ids, rows, leaf))
        same = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)[1]
        order = np.argsort(same, kind="stable")
        few = np.sort(order[np.arange(len(order)) - np.searchsorted(same[order], same[order]) <= k])
        ids, rows, leaf = ids[few], units(rows[few]), leaf[few]
        for start in range(0, len(queries), 512):
            scores = queries[start:start + 512] @ rows.T
            scores[query_ids[start:start + 512, None] == ids] = -2
            kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -1.5)
            q, r = np.nonzero(scores >= np.maximum(kth, -1.5)[:, None] - ROUNDING)
            keep = scores[q, r] > -1.5
            q, r = q[keep], r[keep]
            exact = np.concatenate([(queries[start + q[i:i + 65536]] * rows[r[i:i + 65536]]).sum(axis=1) for i in range(0, max(1, len(q)), 65536)])
            order = np.lexsort((ids[r], -exact, q))
            q, r, exact = q[order], r[order], exact[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append((query_ids[start + q[first]], ids[r[first]], leaf[r[first]], exact[first]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.int32, float)]
    return pa.table(dict(zip(("query_id", "vec_id", "leaf", "score"), columns)))


def ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL,
                       sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each query, by cosine.

    ``vectors`` has unique whole-numbered ``id`` and finite ``vector`` arrays of doubles (see ``usable_vectors``);
    ``is_query`` marks the queries.  Vectors of zeros take no part, shorter ones count as filled up with zeros.  Equal
    scores rank by the smaller id.  A query with at most ``k`` other rows gets all of them.  The tree is fitted on
    ``sample_rows`` vectors at most, the number of visited leaves on ``TRIAL_QUERIES`` queries, so that ``recall`` of
    their neighbours are found.  An empty table gives an empty result.
    """
    vectors = stored(vectors.where(F.exists("vector", lambda x: x != 0)), "vectors")
    spark, by_chance = vectors.sparkSession, F.xxhash64(F.lit(1), "id")
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    vectors = padded(vectors, width or 0)
    sample = vectors.select("id", "vector").orderBy(by_chance).limit(sample_rows).toArrow()
    trial = vectors.where(is_query).orderBy(by_chance).limit(TRIAL_QUERIES).toArrow()
    if not len(trial):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # A leaf's share of the sample is its share of all rows, but at least 8 vectors.
    tree = spark.sparkContext.broadcast(Tree(units(matrix(sample["vector"])), max(8, leaf_rows * len(sample) // total)))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=tree.value.file(units(np.stack(frame["vector"]))))

    held = stored(vectors.mapInPandas(file, "id long, vector array<double>, leaf int"), "vectors_by_leaf")
    # One number for each leaf.
    sizes = np.zeros(tree.value.leaves, np.int64)
    for leaf, rows in held.groupBy("leaf").count().collect():
        sizes[leaf] = rows
    visits = leaves_to_visit(tree.value, held, trial, sizes, k, recall)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=tree.value.visit(units(np.stack(frame["vector"])), visits, sizes, k + 1))

    asked = vectors.where(is_query).mapInPandas(visit, "id long, vector array<double>, leaf array<int>").withColumn("leaf", F.explode("leaf"))
    found = compare_in_cells(asked, held, lambda asked, held: nearest_in(asked, held, k), FOUND)
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def leaves_to_visit(tree: Tree, held: DataFrame, trial, sizes: np.ndarray, k: int, recall: float) -> int:
    """Compare the trial queries with all rows, and widen the visits until ``recall`` of their neighbours are found."""
    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield from nearest_in(trial, pa.Table.from_batches([batch]), k).to_batches()

    truth = ranked(held.mapInArrow(compare, FOUND), k).select("query_id", "leaf").collect()
    walks = tree.visit(units(matrix(trial["vector"])), tree.leaves, sizes, 0)
    places = {query: {leaf: n for n, leaf in enumerate(walk, 1)} for query, walk in zip(trial["id"].to_pylist(), walks)}
    needed = sorted(places[query][leaf] for query, leaf in truth)
    return needed[max(0, math.ceil(recall * len(needed)) - 1)] if needed else 1


def neighbours_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours by cosine of every 50th vector among all others."""
    vectors = usable_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("id") % QUERY_STEP == 0)
