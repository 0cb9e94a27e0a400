"""Intermediate tables in the shared work folder, and hash filters of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.session import scratch_path

FILTER_WORDS_LOG2 = 20
"""A filter has 2**20 words of 64 bits: 8 MB, whatever the number of keys."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps don't compute it again,
    and it outlives any executor. The shuffled rows that it was made from are deleted at once."""
    path = scratch_path(df.sparkSession, name)
    with _setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: bool | int) -> Iterator[None]:
    """Give a setting another value for the jobs that run inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_batches(spark: SparkSession, rows: int = 1000) -> AbstractContextManager[None]:
    """Hand tasks fewer rows at a time in the jobs that run inside, so that long texts take less memory."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def hash_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap that holds every 64-bit hash of ``column``.

    It may also say yes to others, more often the fuller it is, so callers use it only to leave out
    rows early and decide exactly afterwards.
    """
    key = F.col(column)
    words = (
        keys.select(
            F.shiftrightunsigned(key, 64 - FILTER_WORDS_LOG2).alias("at"),
            F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"),
        )
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << FILTER_WORDS_LOG2, np.uint64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def maybe_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (uint64) the filter may hold."""
    word = bits[(hashes >> np.uint64(64 - FILTER_WORDS_LOG2)).astype(np.int64)]
    return (word >> (hashes & np.uint64(63))) & np.uint64(1) == 1
