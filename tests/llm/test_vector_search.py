"""Neighbours and hard negatives against comparisons with all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemine.llm import cells, hard_negatives, vector_tree

SCHEMA = "vec_id long, embedding array<float>, label int, id string, leaf int"


def table(spark, seed, n, width=8, clusters=0):
    """Seeded made-up vectors with copies, and rows that can't take part."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(n, width))
    if clusters:
        rows = draw.normal(size=(clusters, width))[draw.integers(0, clusters, n)] + 0.2 * rows
    rows[n // 2:n // 2 + 40] = rows[3]
    rows = [(i, v.astype(np.float32).tolist(), int(draw.integers(0, 4)), "x", 9) for i, v in enumerate(rows)]
    odd = [(n, None, 1, "x", 9), (n + 1, [None] * width, 1, "x", 9), (n + 2, [float("nan")] * width, 1, "x", 9),
           (n + 3, [0.0] * width, 2, "x", 9), (None, rows[0][1], 1, "x", 9), (n + 4, rows[0][1], None, "x", 9), rows[5]]
    return spark.createDataFrame(rows + odd, SCHEMA), rows + [odd[3], odd[5]]


@pytest.mark.parametrize("clusters", [0, 12])
def test_neighbours_reach_the_wanted_recall(spark, clusters, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 100)
    df, rows = table(spark, 1, 3000, 16, clusters)
    vectors = cells.usable_vectors(df, "vec_id", "embedding")
    got = vector_tree.nearest_neighbours(vectors, F.col("id") % 10 == 0, 5, leaf_rows=100).collect()
    rows = [r for r in rows if any(r[1])]
    ids, matrix = np.array([r[0] for r in rows]), vector_tree.units(np.array([r[1] for r in rows], float))
    found, asked = 0, [i for i in ids.tolist() if i % 10 == 0]
    for query in asked:
        scores = (matrix * matrix[ids == query]).sum(axis=1)
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != query)
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert own == [(k, i, s) for k, (s, i) in enumerate(sorted(((s, i) for _, i, s in own), key=lambda x: (-x[0], x[1])), 1)]
        exact = {i: -s for s, i in best}
        assert all(abs(exact[i] - s) < 1e-12 for _, i, s in own)
        found += len({i for _, i, _ in own} & {i for _, i in best[:5]})
    assert found >= 0.92 * 5 * len(asked)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, "", 0), (1, [1.0], 1, "", 0), (2, [3.0, 3.0], 2, "", 0)], SCHEMA)
    vectors = cells.usable_vectors(df, "vec_id", "embedding")
    assert [tuple(r)[:3] for r in vector_tree.nearest_neighbours(vectors, F.col("id") == 0).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    for none in (vectors.where("id = 0"), vectors.where("id > 5")):
        assert vector_tree.nearest_neighbours(none, F.col("id") == 0).count() == 0
    labelled = hard_negatives.labelled_vectors(df, "vec_id", "embedding", "label")
    assert [tuple(r) for r in hard_negatives.mine_negatives(labelled, F.col("id") == 0, low_percent=0, high_percent=400).collect()] == [
        (0, 1, 1, 2, 65536, 196608)]
    assert hard_negatives.mine_negatives(labelled.where("id > 5"), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("clusters", [0, 12])
def test_negatives_match_all_products(spark, clusters, monkeypatch):
    for module, name, value in ((cells, "CELL_ROWS", 150), (hard_negatives, "NODE_ROWS", 16), (hard_negatives, "TILE_ROWS", 200)):
        monkeypatch.setattr(module, name, value)
    df, rows = table(spark, 2, 1500, 8, clusters)
    vectors = hard_negatives.labelled_vectors(df, "vec_id", "embedding", "label")
    got = sorted(tuple(r) for r in hard_negatives.mine_negatives(vectors, F.col("id") % 20 == 0).collect())
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, *_ in rows if label is not None]
    want = []
    for anchor, vector, label in rows:
        if anchor % 20 == 0:
            scores = sorted((-int(v @ vector), i, own) for i, v, own in rows if i != anchor)
            for score, positive, _ in [s for s in scores if s[2] == label][:5]:
                inside = [(-s, i) for s, i, own in scores if own != label and 80 * -score <= 100 * -s <= 100 * -score]
                want += [(anchor, positive, k, i, -score, s) for k, (s, i) in enumerate(inside[:5], 1)]
    assert got == sorted(want)
