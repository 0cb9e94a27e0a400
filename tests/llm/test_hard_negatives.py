"""Mined negatives against plain inner products of all rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from stridegrid.llm.hard_negatives import hard_negatives, hilbert_keys


def plain(rows, asks, k=5, scale=256):
    ok = {i: (np.floor(np.array(v, float) * scale).astype(int), label) for i, v, label in rows if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in filter(asks, ok):
        q, label = ok[a]
        scores = sorted((-int(q @ v), i, other == label) for i, (v, other) in ok.items() if i != a and len(v) == len(q))
        for p, positive, _ in [x for x in scores if x[2]][:k]:
            hits = [(s, i) for s, i, same in scores if not same and 80 * -p <= 100 * -s <= 100 * -p][:k]
            out |= {(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(hits, 1)}
    return out


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (5, 1)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        keys = hilbert_keys(points, bits)
        assert len(set(keys)) == len(points)
        path = points[sorted(range(len(keys)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_many_blocks_match_plain_products(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.1, 8)).tolist(), int(rng.choice([i % 6, i % 5]))) for i in range(600)]
    rows += [(i, centres[0].tolist(), i % 2) for i in range(600, 900)]  # a third are the same vector
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {tuple(r) for r in hard_negatives(table, F.col("id") % 50 == 0, per_block=60).collect()}
    assert got == plain(rows, lambda i: i % 50 == 0)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.9, 0.0], 2), (4, [0.9, 0.0], 2), (5, None, 1), (6, [], 1), (7, [None, 1.0], 1), (8, [float("inf"), 1.0], 2)]
    rows += [(9, [1.0, 0.0], None), (10, [1.0], 1), (11, [1.0], 2), (12, [1.0], 1), (13, [-1.0, 0.0], 3), (14, [0.0, 0.0], 3), (None, [1.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, block int, anchor string")
    got = {tuple(r) for r in hard_negatives(table, F.lit(True)).collect()}
    assert got == plain(rows, lambda i: True)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
