"""One very active player in many partitions is scored as in one."""

import random

from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG
from stridegrid.operators import scoring
from stridegrid.operators.stretches import PART, in_stretches, with_previous

HOUR = 3_600_000_000


def walk(seed, players, pause, steps):
    """Made-up walk with jumps, missing fixes, late times, pauses, and every fifth message twice."""
    rng, rows, clock = random.Random(seed), [], 0
    lat = 39.0
    for seq in range(3000):
        clock += rng.choice([1, 5, 30, pause]) * 60_000_000
        lat += rng.uniform(-2e-4, 2e-4) if rng.random() < 0.97 else rng.uniform(-0.5, 0.5)
        fix = (None, None) if rng.random() < 0.002 else (lat, -0.4)
        player = "bot" if rng.random() < 0.9 else f"{rng.choice('ax')}{rng.randrange(players)}"
        row = (player, clock, seq, clock - rng.choice([0, 0, 0, 2 * HOUR]), *fix, rng.randrange(steps), rng.choice([None, 0.6, 1.5, -0.5]))
        rows += [row] * (2 if seq % 5 == 0 else 1)
    return rows


def plain(rows):
    out, states = {}, {}
    for player, _, seq, ts, lat, lon, steps, mult in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        state = states.setdefault(player, scoring.PlayerState())
        out[seq] = scoring.score_event(state, ts, lat, lon, steps, 1.0 if mult is None else mult, DEFAULT_CONFIG)
    return out


def events(spark, rows):
    table = spark.createDataFrame(rows, "player_id string, p long, seq long, t long, latitude double, longitude double, steps_delta long, env_multiplier double")
    return table.withColumns({"publish_ts": F.timestamp_micros("p"), "ts": F.timestamp_micros("t")})


def test_hot_player_is_scored_alike_in_many_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for seed, pause, steps in ((1, 60, 50), (2, 1500, 4000), (3, 60, 2)):
            rows = walk(seed, 5, pause, steps)
            table = events(spark, rows)
            dealt = in_stretches(table, "player_id", ["publish_ts", "seq"], "test")
            assert dealt.where("player_id = 'bot'").select(PART).distinct().count() > 4
            got = {r.seq: (r.accepted, r.distance_m, r.speed_kmh, r.steps_delta if r.accepted else None, r.armies_earned, r.armies_today_after, r.capped) for r in scoring.fold_by_player(table).collect()}
            assert got == plain(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_previous_row_over_partition_bounds(spark):
    rows = walk(4, 5, 60, 50)
    table = events(spark, sorted(set(rows), key=lambda r: r[2]))
    got = {r.seq: r.prev and r.prev.seq for r in with_previous(table, "player_id", ["ts", "seq"], ["seq"], "test").collect()}
    want, last = {}, {}
    for r in sorted(set(rows), key=lambda r: (r[3], r[2])):
        want[r[2]] = last.get(r[0])
        last[r[0]] = r[2]
    assert got == want
