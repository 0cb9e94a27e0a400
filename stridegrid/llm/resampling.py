"""Draws documents so that their words are spread as in a target corpus.

Words and pairs of words are counted in hashed buckets, in the corpus and in the target. A document's
weight is the mean logarithm of how much more often the target holds its buckets. Random noise on the
weights turns the highest scores into a weighted sample without replacement.

The lowest score that is drawn is found without a sort of all scores: in each step, every partition names
its median score and how many scores it still has, and the weighted median of these splits the rest.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm.arrowtext import CHUNK, pieces, text_bytes, word_bounds
from stridegrid.llm.storage import stored
from stridegrid.operators.ranking import global_rank
from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

BUCKETS = 10_000
SHARE = 25
"""Percentage of the documents to draw."""

WORDS = 20
"""Fewer words than these and a document is not drawn."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False

_LONG = 48
"""Bytes of a word up to which all words are hashed together, byte by byte."""


def _crc_table() -> np.ndarray:
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ 0xEDB88320, step >> 1).astype(np.uint32)
    return step


_CRC = _crc_table()


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, carried on from ``before``, the CRC-32 of what stands before it."""
    out = ~before
    sizes = np.minimum(ends - starts, _LONG + 1).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    places, state = starts[order], out[order]
    over = np.searchsorted(sizes[order], np.arange(_LONG + 1), side="right")  # where words of more bytes begin
    short = over[_LONG]
    for at in range(_LONG):
        part = state[over[at] : short]
        if not len(part):
            break
        state[over[at] : short] = _CRC[(part ^ data[places[over[at] : short] + at]) & 0xFF] ^ part >> 8
    for i, word in enumerate(order[short:].tolist(), short):
        state[i] = zlib.crc32(data[starts[word] : ends[word]].tobytes(), int(before[word])) ^ 0xFFFFFFFF
    out[order] = ~state
    return out


def feature_buckets(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of the words and word pairs of a column's texts.

    In turn for each stretch of words: the text of each word, its bucket, and the bucket of the pair that it
    ends (-1 for a text's first word). A-Z count as a-z; null texts have no words.
    """
    data, bounds = text_bytes(column)
    data = _LOWER[data]
    starts, ends, first = word_bounds(data, bounds, _SEPARATOR)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    last, none = np.zeros(1, np.uint32), np.uint32(0)
    for at in range(0, len(starts), CHUNK):
        s, e, row = starts[at : at + CHUNK], ends[at : at + CHUNK], text[at : at + CHUNK]
        single = _crc32(data, s, e, np.full(len(s), none))
        ahead = ~np.concatenate([last, single[:-1]])
        spaced = ~(_CRC[(ahead ^ np.uint32(0x20)) & 0xFF] ^ ahead >> 8)
        pair = (_crc32(data, s, e, spaced) % buckets).astype(np.int64)
        pair[first[row] == np.arange(at, at + len(s))] = -1
        last = single[-1:]
        yield row, (single % buckets).astype(np.int64), pair


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches, 0):
            for _, single, pair in feature_buckets(batch.column(0), buckets):
                total += np.bincount(single, minlength=buckets) + np.bincount(pair[pair >= 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select(F.col(text_column).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of its share in the target over that in the corpus, rounded down."""
    n = len(corpus)
    everything, wanted = float(corpus.sum() + n), float(target.sum() + n)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1.0) * everything / ((s + 1.0) * wanted))) for s, t in pairs], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features) of each row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            words, features, total = np.zeros((3, batch.num_rows), np.int64)
            for row, single, pair in feature_buckets(batch.column(1), len(gains)):
                np.add.at(words, row, 1)
                np.add.at(features, row, 1 + (pair >= 0))
                np.add.at(total, row, gains[single] + np.where(pair >= 0, gains[pair], 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, total // np.maximum(features, 1)))], names)

    names = ["id", "n_words", "n_features", "weight"]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string"))
    return rows.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def _middle(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The weighted median of rows ``(score, id)``, high scores first, then small ids."""
    order = np.lexsort((keys[:, 1], -keys[:, 0]))
    half = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
    return keys[order[half]]


def _before(keys: np.ndarray, key: np.ndarray) -> np.ndarray:
    return (keys[:, 0] > key[0]) | (keys[:, 0] == key[0]) & (keys[:, 1] < key[1])


_MEDIANS = "side int, score long, id long, n long"


def _medians(above: tuple | None, pivot: tuple | None, below: tuple | None):
    """Per partition, the median key and the number of keys on each side of ``pivot`` between the bounds.

    Side 0 is before the pivot, 1 after it, 2 the pivot itself.

    Medians are taken per batch, then over the batches, so memory stays small. Half of the batches hold half
    of their keys on either side, so each step drops a fixed share of the keys at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
            if above is not None:
                keys = keys[~_before(keys, above) & (keys != above).any(axis=1)]
            if below is not None:
                keys = keys[_before(keys, below)]
            side = np.zeros(len(keys), int)
            if pivot is not None:
                side = np.where(_before(keys, pivot), 0, np.where((keys == pivot).all(axis=1), 2, 1))
            for at in range(3):
                part = keys[side == at]
                if len(part):
                    found[at].append((*_middle(part, np.ones(len(part), np.int64)), len(part)))
        rows = []
        for side, parts in enumerate(found):
            if parts:
                table = np.array(parts, np.int64)
                rows.append((side, *_middle(table[:, :2], table[:, 2]), table[:, 2].sum()))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["side", "score", "id", "n"])

    return run


def cutoff(scores: DataFrame, drawn: int) -> tuple[int, int] | None:
    """The last of the ``drawn`` first keys ``(score, id)``: highest scores first, then smaller ids.

    ``scores`` has two columns, ``score`` and ``id``, without nulls. None if there is nothing to draw; the
    last key if there are fewer.
    """
    above = pivot = below = None
    wanted = drawn
    while wanted > 0:
        found = scores.mapInArrow(_medians(above, pivot, below), _MEDIANS).toArrow()
        table = np.stack([found.column(i).to_numpy() for i in range(4)], axis=1).astype(np.int64)
        ahead, behind, same = (table[table[:, 0] == side] for side in range(3))
        before = int(ahead[:, 3].sum())
        if pivot is None:
            if not before:
                return None
            wanted, part = min(wanted, before), ahead
        elif wanted <= before:
            below, part = pivot, ahead
        else:
            wanted -= before + int(same[:, 3].sum())
            if wanted <= 0:
                return int(pivot[0]), int(pivot[1])
            above, part = pivot, behind
        pivot = _middle(part[:, 1:3], part[:, 3])
    return None


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``share`` percent of the documents with at least 20 words, favouring those like ``target``.

    Returns ``id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, null if not drawn) of every
    row. Equal scores go to the smaller id. Rows without an id have no score and are not drawn. Rows that
    repeat an id have one noise value and are told apart by their texts' weights; those that repeat both are
    drawn together and may exceed the share. Null texts are empty; other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target))
    weights = document_weights(docs, gains, id_column, text_column)
    digits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((digits.cast("double") + 0.5) / F.lit(4294967296.0))))
    rows = stored(weights.withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = (F.col("n_words") >= WORDS) & F.col("id").isNotNull()
    candidates = rows.where(able).select("score", "id")
    last = cutoff(candidates, candidates.count() * share // 100)
    drawn = F.lit(False)
    if last is not None:
        drawn = able & ((F.col("score") > last[0]) | (F.col("score") == last[0]) & (F.col("id") <= last[1]))
    winners = global_rank(rows.where(drawn).withColumn("_down", -F.col("score")), ["_down", "id"])
    columns = ["id", "n_features", "weight", "score"]
    others = rows.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.select(*columns, (F.col("rank0") + 1).alias("rank")).unionByName(others)


def benchmark_like(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).withColumnRenamed("id", "doc_id")
