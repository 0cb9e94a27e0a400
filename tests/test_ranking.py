"""Global ranks stay complete on many rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stridegrid.operators.ranking import global_rank, rank_within


def test_every_rank_once_in_order(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), "id", F.lit("x" * 20).alias("note"))
    ranked = global_rank(rows, ["key", "id"]).cache()
    assert ranked.select("rank0").distinct().count() == 200_000
    assert ranked.agg(F.min("rank0"), F.max("rank0")).first() == (0, 199_999)
    top = [r.key for r in ranked.orderBy("rank0").limit(500).collect()]
    assert top == [r.key for r in rows.orderBy("key", "id").limit(500).collect()]


def test_ranks_within_a_key_that_fills_several_ranges(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 700)).alias("owner"), F.xxhash64("id").alias("score"))
    got = rank_within(rows, "owner", [F.desc("score")], partitions=7)
    expected = rows.withColumn("rank", F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("score"))))
    assert got.count() == 20_000
    assert got.exceptAll(expected).isEmpty()
