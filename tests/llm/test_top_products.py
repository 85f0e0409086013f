"""Top products against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemine.llm import top_products


@pytest.mark.parametrize("cosine, rows", [(top_products.COORDINATE_COSINE, 1024), (0.2, 16)])
def test_matches_all_products(spark, cosine, rows, monkeypatch):
    for name, value in (("COORDINATE_COSINE", cosine), ("SLICE_ROWS", rows), ("BUCKET_ROWS", 150), ("BLOCK_QUERIES", 7)):
        monkeypatch.setattr(top_products, name, value)
    source = np.random.default_rng(0)
    vectors = source.normal(size=(600, 8)) * source.exponential(size=(600, 1))
    vectors[100:200] = vectors[100]  # copies of one vector tie
    vectors[5] = 0
    table = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(700, None, 1), (701, [1.0, None], 1), (702, [float("nan")] * 8, 1), (703, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), table[10]]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, norm int")
    got = top_products.top_products(top_products.scaled_vectors(frame, "vec_id", "embedding"), F.col("id") % 5 == 0, 5).collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    want = []
    for q in range(0, 600, 5):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_few_rows(spark):
    frame = lambda rows: top_products.scaled_vectors(spark.createDataFrame(rows, "v long, e array<float>"), "v", "e")
    assert top_products.top_products(frame([]), F.lit(True), 5).count() == 0
    got = top_products.top_products(frame([(0, [1.0]), (1, [0.5, 2.0])]), F.lit(True), 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 32768), (1, 1, 0, 32768)]
