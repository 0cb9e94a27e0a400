"""Histories that are longer than one task should handle, cut into stretches.

A running value per player needs the player's rows in order. Dealing rows by player would give a very
active one to a single task. Here rows are dealt by ranges of (player, order): most players still lie in one
partition, and a very active one fills several. What a partition's first player brings along from earlier
partitions is then worked out from one small summary per partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridegrid.session import stored, work_dir

PART = "_part"


def in_stretches(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``df`` in order of ``key`` and ``order``, with the number of its partition in ``_part``.

    Rows are written twice: before the deal, which reads them first to find its ranges, and after it, so that
    later steps find the same partitions in the same order.
    """
    work_dir(df.sparkSession)
    dealt = stored(df, name).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    return dealt.withColumn(PART, F.spark_partition_id()).checkpoint()


class Continued(NamedTuple):
    """A partition whose first key was the last one of the partition before."""

    part: int
    before: int
    key: str
    whole: bool
    """Whether the partition before holds this key only and continues it itself."""


def continued(rows: DataFrame, key: str) -> list[Continued]:
    """All such partitions, in order; at most one entry for each partition."""
    ends = rows.groupBy(PART).agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy(PART).collect()
    found: list[Continued] = []
    for a, b in zip(ends[:-1], ends[1:]):
        if a["last"] == b["first"]:
            whole = a["first"] == a["last"] and bool(found) and found[-1].part == a[PART]
            found.append(Continued(b[PART], a[PART], b["first"], whole))
    return found


def with_previous(df: DataFrame, key: str, order: list[str], columns: list[str], name: str) -> DataFrame:
    """Add ``prev``: a struct of ``columns`` from the row before within ``key``, null for its first row."""
    rows = in_stretches(df, key, order, name)
    values: Column = F.struct(*columns)
    window = Window.partitionBy(PART, key).orderBy(*order)
    local = rows.withColumn("prev", F.lag(values).over(window)).withColumn("_first", F.row_number().over(window) == 1)
    # One row per partition and end: a bounded side.
    last = rows.groupBy(PART).agg(F.max_by(F.struct(key, values.alias("prev")), F.struct(key, *order)).alias("last"))
    follows = F.lead(PART).over(Window.orderBy(PART)).alias("_at")
    carried = last.select(follows, F.col(f"last.{key}").alias("_key"), F.col("last.prev").alias("_carried"))
    joined = local.join(F.broadcast(carried), (F.col(PART) == F.col("_at")) & (F.col(key) == F.col("_key")) & F.col("_first"), "left")
    return joined.select(*df.columns, F.coalesce("prev", "_carried").alias("prev"))
