import datetime as dt
import random

from pyspark.sql import functions as F

from stridegrid.operators.asof import Timelines


def test_asof_join_matches_scan(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    pts = sorted({rnd.randint(0, 400_000) for _ in range(300)})
    points = [("s", t0 + dt.timedelta(seconds=s), float(i)) for i, s in enumerate(pts)]
    probes = [(i, t0 + dt.timedelta(seconds=rnd.randint(-5000, 450_000))) for i in range(500)]
    pdf = spark.createDataFrame(points, "series string, t timestamp, v double").select(
        "series", "t", F.struct("v").alias("value"))
    tl = Timelines(pdf, bucket_us=3_600_000_000)
    got = {r["id"]: (r["out"]["v"] if r["out"] else None)
           for r in tl.join(spark.createDataFrame(probes, "id long, k timestamp"), "k", "s", "out").collect()}
    for pid, k in probes:
        before = [v for _, t, v in points if t <= k]
        assert got[pid] == (before[-1] if before else None)
