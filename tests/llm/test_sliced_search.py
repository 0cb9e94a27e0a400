"""Bit-sliced search against plain inner products."""

import numpy as np
from pyspark.sql import functions as F

from stridegrid.llm.sliced_search import SlicedIndex, nearest_vectors, top_k


def plain(rows, asks, k, scale=256):
    ok = {i: np.floor(np.array(v, float) * scale) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in filter(asks, ok):
        best = sorted((-int(ok[q] @ v), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))[:k]
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


def test_index_orders_rows_with_ties():
    rng = np.random.default_rng(1)
    for _ in range(100):
        rows = rng.integers(-3, 4, (rng.integers(1, 150), 4))
        query = rng.integers(-5, 6, 4)
        want = sorted(range(len(rows)), key=lambda i: (-(rows[i] @ query), i))[:5]
        assert set(SlicedIndex(rows).best(query, 5)) == set(want)


def test_corpus_matches_plain_products(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(spark, f"{data_dir}/sf0.001").collect()}
    assert got == plain(rows, lambda i: i % 50 == 0, 5)


def test_odd_vectors(spark):
    rows = [(0, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, []), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [-1.0, 0.0]), (7, [0.5, 0.5]), (8, [0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, (None, [9.0, 9.0])]], "vec_id long, embedding array<float>, score int")
    got = {tuple(r) for r in top_k(table, F.lit(True), 2).collect()}
    assert got == plain(rows, lambda i: True, 2)
    assert top_k(table.limit(0), F.lit(True)).count() == 0
