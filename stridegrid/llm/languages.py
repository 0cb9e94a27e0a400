"""Language identification that allows for texts in several languages.

Each language has a distribution over hashed three-byte grams, learned from labelled documents. For
each text, expectation-maximisation estimates which share of its grams each language explains; the
set of languages is the one with the best likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stridegrid.llm import arrowtext
from stridegrid.llm.arrowtext import text_bytes
from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

GRAMS = 1 << 13
SAMPLE = 20_000
"""Labelled documents that the model is fitted on, about; a hash of the id picks them."""

PENALTY = 0.01
"""Log-likelihood per gram that a further language must gain."""

UNKNOWN = "und"

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    log_share: np.ndarray
    """For each language, the logarithm of each gram's share."""


def gram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, gram and count of the grams of a column's texts, by row. Capitals, digits and signs don't matter."""
    data, bounds = text_bytes(column)
    if len(data) < 3:
        return (np.empty(0, np.int64),) * 3
    plain = _PLAIN[data]
    gram = ((plain[:-2] * np.uint32(0x9E3779B1) ^ plain[1:-1] * np.uint32(0x85EBCA6B) ^ plain[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)) >> np.uint32(19)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))[: len(gram)]
    whole = np.ones(len(gram), bool)
    for back in (1, 2):  # grams that reach into the next text
        at = bounds[1:-1] - back
        whole[at[(at >= 0) & (at < len(gram))]] = False
    whole &= (plain[1:-1] != 32) | (plain[:-2] != 32)
    keys = np.sort(row[whole] * GRAMS + gram[whole])
    if not len(keys):
        return (np.empty(0, np.int64),) * 3
    head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[head] // GRAMS, keys[head] % GRAMS, np.diff(np.append(head, len(keys)))


def fit(docs: DataFrame, usable: Column, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the documents for which ``usable`` holds."""
    ship_package(docs.sparkSession)
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, sample / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1, 1 << 20):
            names = batch.column(0).dictionary_encode()
            own = names.indices.to_numpy()
            row, gram, n = gram_counts(batch.column(1))
            totals = np.bincount(own[row] * GRAMS + gram, n, len(names.dictionary) * GRAMS)
            at = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(at // GRAMS)), pa.array(at % GRAMS), pa.array(totals[at].astype(np.int64))],
                ["lang", "gram", "n"],
            )

    table = (
        picked.select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(languages), GRAMS), 0.1)
    at = np.array([languages.index(x) for x in table.column("lang").to_pylist()], np.int64)
    counts[at, table.column("gram").to_numpy()] += table.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)))


def _mixture(row, likelihood, n, shares, steps):
    """EM for the shares of languages in each row; also each row's log-likelihood per gram."""
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    total = np.add.reduceat(n, heads).astype(float)
    size = np.diff(np.append(heads, len(row)))
    for _ in range(steps):
        part = likelihood * np.repeat(shares, size, 0)
        part *= (n / part.sum(1))[:, None]
        shares = np.add.reduceat(part, heads) / total[:, None]
    fit = np.log((likelihood * np.repeat(shares, size, 0)).sum(1)) * n
    return shares, np.add.reduceat(fit, heads) / total


def mixtures(column: pa.Array, model: LanguageModel, most: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each text that has grams, and the rows of these texts."""
    row, gram, n = gram_counts(column)
    if not len(row) or not model.languages:
        return np.empty((0, len(model.languages))), np.empty(0, np.int64)
    rows = row[np.append(True, row[1:] != row[:-1])]
    likelihood = np.exp(model.log_share[:, gram].T)
    count = len(model.languages)
    full, _ = _mixture(row, likelihood, n, np.full((len(rows), count), 1 / count), 8)
    order = np.argsort(-full, 1)
    best, best_fit = None, None
    for size in range(1, min(most, count) + 1):
        shares = np.full(full.shape, 1e-12)
        np.put_along_axis(shares, order[:, :size], 1 / size, 1)
        shares, fit = _mixture(row, likelihood, n, shares, 0 if size == 1 else 6)
        fit = fit - PENALTY * (size - 1)
        if best is None:
            best, best_fit = shares, fit
        else:
            gain = fit > best_fit
            best[gain], best_fit[gain] = shares[gain], fit[gain]
    return best, rows


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` (the language with the largest share) and ``score`` (that share).

    ``und`` with score 0 where the text is null or has no letter, or nothing was learned. A text of
    letters but under three bytes gets the first language with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in arrowtext.pieces(batches, text_at, 1 << 20):
            shares, rows = mixtures(batch.column(text_at), known)
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            if len(rows):
                best[rows], score[rows] = shares.argmax(1), np.minimum(shares.max(1), 1)
            names = pa.array(known.languages or [UNKNOWN], pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    text_at = docs.columns.index("text")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns(
        {"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(letters, F.col("score")).otherwise(0.0)}
    )


def held_out() -> Column:
    """The third of the documents that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, ~held_out())
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
