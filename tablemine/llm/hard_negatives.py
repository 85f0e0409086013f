"""Mining hard negatives with an R-tree packed by sort-tile-recursive (STR).

For each anchor, rows of another label are wanted whose inner product lies in a window below that of a positive.
Sorting by one coordinate after the other cuts the rows into tiles, and each tile's rows into nodes, with minimum
bounding boxes on every level.  A box gives each coordinate an interval, so the products of an anchor with anything
inside lie in an interval too.  Boxes wait in a queue, the greatest possible product first; boxes outside the windows,
or strictly below the k-th best product found so far, are never opened.

The tiles are the upper level, shared by the whole cluster: an anchor first visits the tile with the greatest possible
product, and then those that its best finds there do not rule out.  Each visit walks the tree below that tile.
Results are exact; on vectors without any structure hardly a box can be ruled out.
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

# Vectors that the cuts between tiles are fitted on, at most, and rows and number of tiles.
SAMPLE_ROWS = 32768
TILE_ROWS = 8192
MOST_TILES = 2048
NODE_ROWS = 256
FAN_OUT = 8
SCALE = 256
FOUND = "query_id long, mark long, vec_id long, score long"
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def pack(rows: np.ndarray, pages: int, coordinate: int = 0) -> list[np.ndarray]:
    """Row numbers in ``pages`` runs of neighbouring vectors: slabs by one coordinate, each packed by the next ones."""
    def cut(own: np.ndarray, pages: int, coordinate: int) -> list[np.ndarray]:
        if pages <= 1 or coordinate == rows.shape[1]:
            return [own]
        slabs = math.ceil(round(pages ** (1 / (rows.shape[1] - coordinate)), 9))
        own = own[np.argsort(rows[own, coordinate], kind="stable")]
        return [run for slab in np.array_split(own, slabs) for run in cut(slab, -(-pages // slabs), coordinate + 1)]

    return cut(np.arange(len(rows)), pages, coordinate)


class Tiles:
    """The cuts of an STR packing of a sample; any vector belongs to one tile."""

    def __init__(self, sample: np.ndarray, pages: int):
        self.count, self.width = 0, sample.shape[1]
        self.root = self._fit(sample, pages, 0)

    def _fit(self, rows: np.ndarray, pages: int, coordinate: int):
        if pages <= 1 or coordinate == self.width or not len(rows):
            self.count += 1
            return self.count - 1
        slabs = math.ceil(round(pages ** (1 / (self.width - coordinate)), 9))
        values = np.sort(rows[:, coordinate])
        cuts = np.unique(values[np.arange(1, slabs) * len(values) // slabs])
        slab = np.searchsorted(cuts, rows[:, coordinate], side="right")
        return coordinate, cuts, [self._fit(rows[slab == k], -(-pages // slabs), coordinate + 1) for k in range(len(cuts) + 1)]

    def file(self, rows: np.ndarray) -> np.ndarray:
        found, open_ = np.zeros(len(rows), np.int32), [(self.root, np.arange(len(rows)))]
        while open_:
            node, own = open_.pop()
            if isinstance(node, int):
                found[own] = node
                continue
            coordinate, cuts, slabs = node
            slab = np.searchsorted(cuts, rows[own, coordinate], side="right")
            open_ += [(s, own[slab == k]) for k, s in enumerate(slabs)]
        return found


def products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest possible product of each query with a vector in each box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


class PackedTree:
    """An R-tree over the vectors of one tile; node 0 is the root and ``rows`` has the row numbers of the lowest nodes."""

    def __init__(self, vectors: np.ndarray):
        level = pack(vectors, -(-len(vectors) // NODE_ROWS))
        low, high = [np.array([f(vectors[own], axis=0) for own in level]) for f in (np.min, np.max)]
        levels = [(low, high, level)]
        while len(levels[-1][2]) > 1:
            low, high, below = levels[-1]
            starts = np.arange(0, len(below), FAN_OUT)
            levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), [range(s, min(s + FAN_OUT, len(below))) for s in starts]))
        levels.reverse()
        firsts = np.cumsum([0, *(len(own) for _, _, own in levels)]).tolist()
        self.low, self.high = (np.concatenate([level[i] for level in levels]) for i in (0, 1))
        self.children = [range(first + own.start, first + own.stop) for (_, _, level), first in zip(levels[:-1], firsts[1:]) for own in level]
        self.rows = dict(enumerate(levels[-1][2], firsts[-2]))


def search_tile(asked, held, k: int, alike: bool):
    """The ``k`` best rows of an Arrow table in each window of each query; ``alike``: of the query's label, else of others."""
    import pyarrow as pa

    found, ids, labels = [], held["id"].to_numpy(), held["label"].to_numpy()
    if len(asked) and len(ids):
        queries, vectors = matrix(asked["vector"]), matrix(held["vector"])
        if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53:
            # Doubles hold every product exactly and multiply much faster.
            queries, vectors = queries.astype(float), vectors.astype(float)
        tree = PackedTree(vectors)
        parts = {node: (ids[own], labels[own], vectors[own]) for node, own in tree.rows.items()}
        least, most = products(queries, tree.low, tree.high)
        for n, (query_id, label, windows) in enumerate(zip(*(asked[c].to_pylist() for c in ("id", "label", "windows")))):
            low, high = (np.array([w[c] for w in windows], vectors.dtype) for c in ("low", "high"))
            best, (down, up) = [[] for _ in windows], (least[n].tolist(), most[n].tolist())
            queue, floor, ceiling = [(-up[0], 0)], low.min(), high.max()
            while queue and -queue[0][0] >= floor:
                node = heapq.heappop(queue)[1]
                if node < len(tree.children):
                    for child in tree.children[node]:
                        if down[child] <= ceiling and up[child] >= floor:
                            heapq.heappush(queue, (-up[child], child))
                    continue
                own, own_labels, rows = parts[node]
                scores = rows @ queries[n]
                other = (own_labels == label) == alike
                hits = (scores >= low[:, None]) & (scores <= high[:, None]) & other & (own != query_id)
                for w in np.flatnonzero(hits.any(axis=1)).tolist():
                    here = hits[w]
                    best[w] = sorted([*best[w], *zip((-scores[here]).tolist(), own[here].tolist())])[:k]
                    if len(best[w]) == k:
                        low[w] = -best[w][-1][0]
                floor = low.min()
            found += [(query_id, w["mark"], row, -int(score)) for w, own in zip(windows, best) for score, row in own]
    columns = zip(*found) if found else [[]] * 4
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "mark", "vec_id", "score"), columns)})


def ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


class TiledRows:
    """Rows ``(id, label, vector)`` filed by tile, with the tiles' bounding boxes."""

    def __init__(self, vectors: DataFrame):
        spark, self.vectors = vectors.sparkSession, vectors
        total = vectors.count()
        sample = matrix(vectors.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow()["vector"])
        tiles = spark.sparkContext.broadcast(Tiles(sample, min(MOST_TILES, -(-total // TILE_ROWS))))

        def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield frame.assign(leaf=tiles.value.file(np.stack(frame["vector"])))

        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
        self.held = stored(vectors.mapInPandas(file, types + ", leaf int"), "vectors_by_tile")
        # One box for each tile, of as many numbers as a vector has.
        boxes = (self.held.mapInPandas(partial_boxes, "leaf int, low array<long>, high array<long>")
                 .select("leaf", F.posexplode(F.arrays_zip("low", "high")).alias("at", "range"))
                 .groupBy("leaf", "at").agg(F.min("range.low"), F.max("range.high")).orderBy("leaf", "at").toPandas().to_numpy(np.int64))
        boxes = boxes.reshape(-1, sample.shape[1] or 1, 4)
        self.boxes = spark.sparkContext.broadcast((boxes[:, 0, 0], boxes[:, :, 2].astype(float), boxes[:, :, 3].astype(float)))

    def best(self, queries: DataFrame, windows: DataFrame, k: int, alike: bool) -> DataFrame:
        """``(query_id, mark, vec_id, score, rank)``: the ``k`` best rows for every window ``(id, mark, low, high)`` of the queries."""
        compare = lambda asked, held: search_tile(asked, held, k, alike)
        first = stored(compare_in_cells(self._visits(queries, windows, True), self.held, compare, FOUND), "first_tile")
        kth = ranked(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), "mark", F.col("score").alias("kth"))
        narrower = windows.join(kth, ["id", "mark"], "left").withColumn("low", F.greatest("low", "kth")).drop("kth")
        return ranked(first.union(compare_in_cells(self._visits(queries, narrower, False), self.held, compare, FOUND)), k)

    def _visits(self, queries: DataFrame, windows: DataFrame, first: bool) -> DataFrame:
        """Queries with the tiles they visit: the most promising one, or all others that can hold something for a window."""
        boxes = self.boxes

        def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            leaves, low, high = boxes.value
            for frame in frames:
                if not len(frame):
                    continue
                down, up = products(np.stack(frame["vector"]).astype(float), low, high)
                slack = 1e-9 * np.abs(up).max(initial=1)  # the sums are exact unless components are very large
                best = up.argmax(axis=1)[:, None] == np.arange(len(leaves))
                floor, ceiling = (np.array([f(w[c] for w in own) for own in frame["windows"]])[:, None] for f, c in ((min, "low"), (max, "high")))
                open_ = (best == first) & (up + slack >= floor) & (down - slack <= ceiling)
                yield frame.assign(leaf=[leaves[o].tolist() for o in open_])

        asked = queries.join(windows.groupBy("id").agg(F.collect_list(F.struct("mark", "low", "high")).alias("windows")), "id")
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema)
        return asked.mapInPandas(visit, types + ", leaf array<int>").withColumn("leaf", F.explode("leaf"))


def partial_boxes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        own = frame.groupby("leaf")["vector"]
        yield pd.DataFrame([(leaf, np.min(np.stack(v), axis=0), np.max(np.stack(v), axis=0)) for leaf, v in own], columns=["leaf", "low", "high"])


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``: hard negatives of each anchor.

    ``vectors`` has a unique ``id``, a ``label`` and a whole-numbered ``vector`` (see ``labelled_vectors``); ``is_anchor``
    marks the anchors.  An anchor's positives are the ``positives`` other rows of its label with the highest inner
    products.  For each of them come the ``negatives`` best rows of other labels whose product is at least
    ``low_percent`` and at most ``high_percent`` of the positive's.  Ties go to the smaller id; where there are fewer
    rows, all are returned.  Shorter vectors count as filled up with zeros.  An empty table gives an empty result.
    """
    vectors = stored(vectors, "labelled_vectors")
    vectors = padded(vectors, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    tiled, anchors = TiledRows(vectors), vectors.where(is_anchor)
    everything = anchors.select("id", F.lit(0).cast("long").alias("mark"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = stored(tiled.best(anchors, everything, positives, True), "positives").select(
        F.col("query_id").alias("id"), F.col("vec_id").alias("mark"), F.col("score").alias("positive_score"))
    floor = lambda c: F.expr(f"(({c}) - pmod({c}, 100L)) div 100")
    windows = near.select("id", "mark", (-floor(f"{-low_percent}L * positive_score")).alias("low"), floor(f"{high_percent}L * positive_score").alias("high"))
    hard = tiled.best(anchors, windows.where("low <= high"), negatives, False).withColumnRenamed("query_id", "id").join(near, ["id", "mark"])
    return hard.select(F.col("id").alias("anchor_id"), F.col("mark").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                       "positive_score", F.col("score").alias("negative_score"))


def labelled_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = SCALE) -> DataFrame:
    """``(id, vector, label)`` with every component as ``floor(scale * x)``; rows with a null or non-finite value are left out."""
    rows = usable_vectors(table.withColumn("label", F.col(label_col).cast("long")), id_col, vector_col, "label")
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
