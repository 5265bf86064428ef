"""Nearest neighbours against all distances."""

import numpy as np
from pyspark.sql import functions as F

from logweave.llm.neighbours import chi_square_limit, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, part int"


def test_recall_order_and_odd_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((1500, 12)).astype(np.float32)
    vectors[700:1000] = vectors[700]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5100, [0.0] * 12, 1), (5200, [float("nan")] * 12, 1), (5300, [None] * 12, 1), (5400, [1.0], 1)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0, 10, block_rows=200).toPandas()
    exact = vectors.astype(float)
    hits = 0
    assert set(found.query_id) == set(range(0, 1500, 100))
    for query, own in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, far[own.vec_id], atol=1e-12)
        hits += len(set(nearest) & set(own.vec_id))
    assert hits >= 0.95 * 150
    assert found[found.query_id == 700].sort_values("rank").vec_id.tolist() == list(range(701, 711))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1)], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(table, F.lit(True)).orderBy("query_id").collect()] == \
        [(0, 1, 1, 2 ** 0.5), (1, 1, 0, 2 ** 0.5)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_chi_square_limit():
    assert abs(chi_square_limit(0.95, 8) - 15.507) < 1e-3
