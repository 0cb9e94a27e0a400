"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm import arrowtext
from stridegrid.llm.arrowtext import text_bytes, word_hashes
from stridegrid.llm.storage import stored
from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

INSULTS = (
    "idiot idiots idiotic moron morons moronic stupid dumb dumbass fool imbecile loser losers scum trash garbage filth vermin "
    "pathetic worthless useless disgusting clown freak creep pig swine coward liar ugly hate kill die shut damn crap shit "
    "bullshit fuck fucking bitch bastard asshole jerk retard retarded slut whore"
).split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú tu ti usted ustedes vosotros".split()

SAMPLE = 20_000
"""Labelled documents that the model is fitted on, about; a hash of the id picks them."""

LEARNED = 500
"""Word beginnings that labels may add to the lexicon: those typical of toxic documents."""

STEMS = range(4, 9)
"""Lengths of word beginnings in bytes; they stand for all forms of a word."""

NEAR = 5
"""Words between a lexicon word and a second person that still count as near."""

FEATURES = ["insults", "learned", "near_second_person", "capitals", "shouting", "punctuation", "obfuscated", "n_insults", "n_learned", "length"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[np.frombuffer(b"0123456789@$*!#", np.uint8)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _hashes(words: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(words))
    return np.sort(word_hashes(data, bounds[:-1], bounds[1:]))


def _within(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(words), bool)
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts; runs of letters: hashes in lower case, their starts and ends."""
    data, bounds = text_bytes(column)
    kind = _LETTER[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    cut = np.flatnonzero(edge)
    own = kind[cut[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = cut[:-1][own[: len(cut) - 1]], cut[1:][own[: len(cut) - 1]]
    return data, bounds, word_hashes(_LOWER[data], starts, ends), starts, ends


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, which words are that long, and the hashes of their beginnings."""
    lower = _LOWER[data]
    for size in STEMS:
        long = np.flatnonzero(ends - starts >= size)
        yield long, word_hashes(lower, starts[long], starts[long] + size)


def dense_features(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; rates per word or byte, zeros for null and empty texts."""
    data, bounds, words, starts, ends = _words(column)
    text = np.searchsorted(bounds, starts, "right") - 1
    first = np.searchsorted(starts, bounds)
    sums = lambda flags, at: np.diff(np.append(0, np.cumsum(flags))[at])
    insult, typical = _within(words, _hashes(INSULTS)), np.zeros(len(words), bool)
    for long, stems in _stems(data, starts, ends):
        typical[long] |= _within(stems, learned)
    person = np.append(0, np.cumsum(_within(words, _hashes(SECOND_PERSON))))
    at = np.arange(len(words))
    low, high = np.maximum(at - NEAR, first[text]), np.minimum(at + NEAR + 1, first[text + 1])
    near = (insult | typical) & (person[high] > person[low])
    capital = (data >= 65) & (data <= 90)
    capitals = np.append(0, np.cumsum(capital))
    shouted = (ends - starts > 2) & (capitals[ends] - capitals[starts] == ends - starts)
    sign = _SIGN[data]
    hidden = np.zeros(len(data), bool)  # signs between letters, as in "id1ot"
    hidden[1:-1] = sign[1:-1] & _LETTER[data[:-2]] & _LETTER[data[2:]]
    marks = (data == 33) | (data == 63)
    n, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(bounds), 1)
    insults, learnt = sums(insult, first), sums(typical, first)
    return np.stack(
        [
            insults / n, learnt / n, sums(near, first) / n, sums(capital, bounds) / size, sums(shouted, first) / n,
            sums(marks, bounds) / size, sums(hidden, bounds) / n, insults, learnt, np.log1p(size),
        ],
        axis=1,
    ).astype(float)


def _typical_stems(labelled: DataFrame) -> np.ndarray:
    """Hashes of word beginnings that stand in 0.5 % of toxic documents or more, and over 30 times as
    often as in others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1):
            data, bounds, _, starts, ends = _words(batch.column(1))
            row = np.searchsorted(bounds, starts, "right") - 1
            for long, stems in _stems(data, starts, ends):
                order = np.lexsort((row[long], stems))
                stem, text = stems[order], row[long][order]
                new = np.append(True, (stem[1:] != stem[:-1]) | (text[1:] != text[:-1]))[: len(stem)]
                label = batch.column(0).to_numpy()[text[new]]
                yield pa.RecordBatch.from_arrays([stem[new].view(np.int64), label.astype(np.int64)], ["stem", "label"])

    toxic, n = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic = toxic or 0
    counts = labelled.select("label", "text").mapInArrow(run, "stem long, label long").groupBy("stem").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    often = counts.where((F.col("bad") >= max(4, 0.005 * toxic)) & (F.col("bad") / max(toxic, 1) > 30 * (F.col("n") - F.col("bad") + 1) / max(n - toxic, 1)))
    return np.sort(np.array([r.stem for r in often.orderBy(F.desc("bad"), "stem").limit(LEARNED).collect()], np.int64).view(np.uint64))


def toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1, null: no label) of documents for which
    ``usable``, an expression over ``doc_id``, holds. Four fifths fit the trees, the rest calibrate
    them. If a part has only one label, all scores are the share of toxic labels (0 without any).
    """
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("long").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = stored(slim.join(known, "doc_id").select("doc_id", "label", "text"), "labelled-texts")
    learned = spark.sparkContext.broadcast(_typical_stems(labelled))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1):
            rows = dense_features(batch.column(1), learned.value)
            cells = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), cells], ["doc_id", "cells"])

    dense = lambda df: df.select("doc_id", "text").mapInArrow(features, "doc_id long, cells array<double>").withColumn("features", array_to_vector("cells"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5))
    train = stored(dense(labelled).join(labelled.select("doc_id", "label"), "doc_id").select("doc_id", "cells", "label", (part == 0).alias("check")), "features")
    train = train.withColumn("features", array_to_vector("cells"))
    kinds = {(r.check, r.label) for r in train.select("check", "label").distinct().collect()}
    if len(kinds) < 4:
        base = labelled.agg(F.avg("label")).first()[0] or 0.0
        return slim.select("doc_id", F.lit(float(base)).alias("score"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(train.where("not check"))
    scored = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored(train.where("check")).select("raw", F.col("label").cast("double").alias("label")))
    out = steps.transform(scored(dense(slim)).select("doc_id", "raw"))
    return out.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out() -> Column:
    """The quarter of the documents that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.3."""
    scores = toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
