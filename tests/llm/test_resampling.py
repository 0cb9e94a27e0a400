"""The weighted draw against a plain version with one word at a time."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from stridegrid.llm.resampling import benchmark_like, cutoff, feature_buckets, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target, share):
    found = {i: buckets(text) for i, text in docs}
    s = Counter(b for _, hits in found.values() for b in hits)
    t = Counter(b for text in target for b in buckets(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for i, (words, hits) in found.items():
        weight = sum(map(gain, hits)) // len(hits) if hits else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(hits), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words)
    order = sorted((i for i in out if out[i][3] >= 20), key=lambda i: (-out[i][2], i))
    ranks = {i: n for n, i in enumerate(order[: share * len(order) // 100], 1)}
    return {(i, *x[:3], ranks.get(i)) for i, x in out.items()}


def test_corpus_matches_the_plain_draw(spark, data_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").select(*columns).collect()]
    want = plain(read("documents", "doc_id", "text"), [x for x, in read("benchmark", "text")], 25)
    assert {tuple(r) for r in benchmark_like(spark, f"{data_dir}/sf0.01").collect()} == want


def test_odd_texts(spark):
    long = "Wort" * 50_000
    texts = [None, "", "...", "ein Wort", "É é É", f"{long} {long} x", "a b " * 15, "A_B\x7fb " * 15, "字" * 40, "a b " * 15, "q " * 200_000]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(*r, "mine", 1) for r in rows], "doc_id long, text string, weight string, rank int")
    target = spark.createDataFrame([("a b a",), (None,)], "text string")
    for share in (0, 50):
        assert {tuple(r) for r in resample(table, target, share).collect()} == plain(rows, ["a b a", None], share)
    assert resample(table.limit(0), target).count() == 0


def test_rows_without_an_id_or_with_the_same_id(spark):
    text = "a b " * 15
    table = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in resample(table, table, 50).collect()), key=str)
    assert [(r[0], r[4]) for r in got] == [(1, 1), (1, 2), (2, None), (None, None)]
    assert got[-1][3] is None


def test_features_run_on_over_slices(monkeypatch):
    texts = ["one two three", None, "four", "five six seven eight"]
    monkeypatch.setattr("stridegrid.llm.resampling.CHUNK", 2)
    got = Counter(int(b) for _, single, pair in feature_buckets(pa.array(texts)) for b in [*single, *pair[pair >= 0]])
    assert got == Counter(b for text in texts for b in buckets(text)[1])


def test_cutoff_is_the_exact_key(spark):
    rng = np.random.default_rng(3)
    keys = [(int(s), int(i)) for s, i in zip(rng.integers(-5, 5, 100), rng.integers(0, 40, 100), strict=True)]
    table = spark.createDataFrame(keys, "score long, id long").repartition(7)
    order = sorted(keys, key=lambda x: (-x[0], x[1]))
    for drawn in (1, 77, 100):
        assert cutoff(table, drawn) == order[drawn - 1]
    assert cutoff(table, 180) == order[-1]
    assert cutoff(table, 0) is None
