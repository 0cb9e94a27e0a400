"""As-of lookups of point timelines, expressed as bucketed equi-joins.

Spark has no as-of join. A timeline of points ``(series, t, value)`` is cut into fixed time
buckets; every bucket in a series' range gets a start row carrying the value in force at
its start, so each bucket holds disjoint ``[valid_from, valid_to)`` intervals. A probe row
joins on its bucket id and a range predicate and meets exactly one interval: no Cartesian
product and no per-probe fan-out. Timelines grow with the covered time span, not with the
probes; they are materialised once, measured, and broadcast only when under the size limit
(otherwise the join is a plain shuffle join on the bucket id).

Carrying the latest value forward is a scan in time order. It runs in two levels so no
single task sees a whole series: a window inside coarse blocks of buckets, then a scan over
one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
BLOCK_BUCKETS = 720
BROADCAST_ROWS = 2_000_000


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def carry_forward(rows: DataFrame, keys: list[str], t: str, tie: str, value: str, block: str) -> DataFrame:
    """Add ``{value}_ff``: the last non-null ``value`` at or before each row in ``(t, tie)``
    order within ``keys``; computed per block and completed by a scan over block summaries."""
    w_local = Window.partitionBy(*keys, block).orderBy(t, tie).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.last(value, ignorenulls=True).over(w_local))
    summary = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys, block)
        .agg(F.max_by(F.col(value), F.struct(t, tie)).alias("_block_last"))
    )
    blocks = rows.select(*keys, block).distinct().join(summary, [*keys, block], "left")
    w_blocks = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, block, F.last("_block_last", ignorenulls=True).over(w_blocks).alias("_carry"))
    return (
        local.join(carry, [*keys, block], "left")
        .withColumn(f"{value}_ff", F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry")
    )


def build_timelines(points: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Intervals ``(series, _tl_b, _tl_from, _tl_to, value)`` of point timelines.

    ``points`` has ``series`` (string), ``t`` (timestamp, unique within a series: callers
    collapse ties first) and ``value`` (struct).
    """
    pts = points.select("series", _micros(F.col("t")).alias("_t"), F.lit(1).alias("_is_point"), F.col("value"))
    bounds = pts.groupBy("series").agg(
        F.floor(F.min("_t") / bucket_us).cast("bigint").alias("lo"),
        F.floor(F.max("_t") / bucket_us).cast("bigint").alias("hi"),
    )
    starts = bounds.select("series", F.explode(F.sequence("lo", "hi")).alias("_bk")).select(
        "series",
        (F.col("_bk") * F.lit(bucket_us)).alias("_t"),
        F.lit(0).alias("_is_point"),
        F.lit(None).cast(pts.schema["value"].dataType).alias("value"),
    )
    rows = pts.unionByName(starts).withColumn("_b", F.floor(F.col("_t") / bucket_us).cast("bigint"))
    rows = rows.withColumn("_blk", F.floor(F.col("_b") / BLOCK_BUCKETS).cast("bigint"))
    rows = carry_forward(rows, ["series"], "_t", "_is_point", "value", "_blk")
    w_bucket = Window.partitionBy("series", "_b").orderBy("_t", "_is_point")
    return rows.select(
        "series",
        F.col("_b").alias("_tl_b"),
        F.col("_t").alias("_tl_from"),
        F.lead("_t").over(w_bucket).alias("_tl_to"),
        F.col("value_ff").alias("value"),
    )


class Timelines:
    """Materialised timelines with their bucket ranges, ready for as-of joins."""

    def __init__(self, points: DataFrame, bucket_us: int = HOUR_US):
        from stridegrid.session import work_dir

        work_dir(points.sparkSession)
        self.bucket_us = bucket_us
        self.table = build_timelines(points, bucket_us).checkpoint()
        stats = self.table.groupBy("series").agg(
            F.min("_tl_b").alias("lo"), F.max("_tl_b").alias("hi"), F.count("*").alias("n")
        ).collect()
        self.ranges = {r["series"]: (r["lo"], r["hi"], r["n"]) for r in stats}

    def join(self, probes: DataFrame, key: str, series: str, out: str) -> DataFrame:
        """Add ``out``: the value of the latest point of ``series`` with ``t <= probes[key]``
        (null when none). One output row per probe row."""
        if series not in self.ranges:
            return probes.withColumn(out, F.lit(None).cast(self.table.schema["value"].dataType))
        lo, hi, n = self.ranges[series]
        tl = self.table.where(F.col("series") == series).select(
            "_tl_b", "_tl_from", "_tl_to", F.col("value").alias(out)
        )
        if n <= BROADCAST_ROWS:
            tl = F.broadcast(tl)
        k = _micros(F.col(key))
        probe = probes.withColumn("_k", k).withColumn(
            "_pb", F.least(F.greatest(F.floor(F.col("_k") / self.bucket_us).cast("bigint"), F.lit(lo)), F.lit(hi))
        )
        cond = (
            (F.col("_pb") == F.col("_tl_b"))
            & (F.col("_tl_from") <= F.col("_k"))
            & (F.col("_tl_to").isNull() | (F.col("_k") < F.col("_tl_to")))
        )
        return probe.join(tl, cond, "left").select(*probes.columns, out)
