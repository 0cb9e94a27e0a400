"""Ranks over the whole input or within a key, without one task for all rows or for a hot key.

Rows are range-partitioned on the order, numbered inside each partition and written once; each
number is then shifted by the row counts of the partitions before its own. Counts and numbers come
from the same written copy, since a second range shuffle may sample other bounds. Only one count per
partition reaches the offset scan, so no task ever holds the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridegrid.session import scratch_path


def global_rank(df: DataFrame, order: list[str], out: str = "rank0", partitions: int | None = None) -> DataFrame:
    """Add a 0-based rank in ``order`` (ascending; ties must already be broken by the order)."""
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    path = scratch_path(spark, "ranked")
    ranged.withColumn("_mid", mid).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_mid", 33))
    counts = rows.groupBy("_part").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per partition: a bounded side.
    return rows.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_off") + local).drop("_mid", "_part", "_off")


def rank_within(df: DataFrame, key: str, order: list[Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a rank from 1 within ``key`` in ``order`` (which must break all ties).

    A key with many rows lies in several ranges. Each range starts in the middle of one key at most, so the
    ranks given away before it are one row per range.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    path = scratch_path(spark, "ranked")
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    ranged.withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_mid", 33))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_part", key).agg(F.count("*").alias("_n")).withColumn("_before", F.sum("_n").over(earlier))
    begun = counts.where("_before > 0").select("_part", key, "_before")
    place = F.row_number().over(Window.partitionBy("_part", key).orderBy("_mid"))
    ranked = rows.withColumn("_place", place).join(F.broadcast(begun), ["_part", key], "left")
    return ranked.select(*df.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int").alias(out))
