"""The latest visible reading against a scan of all readings."""

import random

import pytest
from pyspark.sql import functions as F

from stridegrid.operators.visibility import latest_visible, slice_starts

MINUTE = 60_000_000


def readings_of(kind, rng):
    """Made-up readings every few minutes over five days, in time but for those that ``kind`` holds back."""
    out, time = [], 0
    while time < 5 * 1440:
        time += rng.choice([1, 7, 7, 40]) + (2500 if kind == "gap" and 2000 < time < 2100 else 0)
        delay = rng.choice([0, 0, 1])
        if kind == "late" and rng.random() < 0.2:
            delay = rng.choice([30, 600, 4000])
        if kind == "outage" and 1000 < time < 4000:
            delay = 4100 - time + time // 100
        if kind == "wrong clock" and rng.random() < 0.1:
            delay = -rng.choice([30, 3000])
        out.append((rng.choice(["air", "air", "rain"]), rng.randrange(10**6), time * MINUTE, (time + delay) * MINUTE, rng.random()))
    return out


@pytest.mark.parametrize("kind", ["in time", "late", "outage", "wrong clock", "gap"])
def test_every_event_finds_its_reading(spark, kind):
    rng = random.Random(kind)
    readings = readings_of(kind, rng)
    events = [(i, rng.randrange(-60, 5 * 1440 + 60) * MINUTE + rng.choice([-1, 0, 1])) for i in range(3000)]
    events = [(i, t, t + rng.choice([0, 1, 2, 60, 3000, -500]) * MINUTE) for i, t in events]
    stamps = {c: F.timestamp_micros(c) for c in ("ts", "publish_ts")}
    table = spark.createDataFrame(readings, "type string, seq long, ts long, publish_ts long, multiplier double").withColumns(stamps)
    asked = spark.createDataFrame(events, "i int, ts long, publish_ts long").withColumns(stamps)
    got = {r.i: (r.a, r.b, r.c) for r in latest_visible(asked, table, {"air": "a", "rain": "b", "snow": "c"}).collect()}
    assert len(got) == len(events)
    for i, t, p in events:
        seen = [[(r[2], r[1], r[4]) for r in readings if r[0] == name and r[2] <= t and r[3] <= p] for name in ("air", "rain")]
        assert got[i] == (*(max(x)[2] if x else None for x in seen), None)
    in_small_slices = latest_visible(asked, table, {"air": "a", "rain": "b", "snow": "c"}, size=20).collect()
    assert {r.i: (r.a, r.b, r.c) for r in in_small_slices} == got


def test_dense_readings_lie_in_many_slices(spark):
    # 50,000 readings within a minute: each event meets those of one slice, not those of the whole hour.
    readings = spark.range(50_000).select(((F.col("id") * 7919) % 50_000 * 1000).alias("time"))
    starts = slice_starts(readings).tolist()
    assert len(starts) == 25 and max(b - a for a, b in zip(starts, [*starts[1:], 50_000_000])) < 3_000_000


def test_no_readings(spark):
    stamp = F.timestamp_micros(F.lit(5)).alias("ts")
    table = spark.range(2).select("id", stamp, stamp.alias("publish_ts"))
    none = spark.createDataFrame([], "type string, seq long, ts timestamp, publish_ts timestamp, multiplier double")
    assert [r.a for r in latest_visible(table, none, {"air": "a"}).collect()] == [None, None]
