"""The daily tracker ingest takes every user and date once, and tracker steps share the caps of all others."""

import datetime as dt
import json

from helpers import T0, envs, iso, moves
from stridegrid.config import DEFAULT_CONFIG
from stridegrid.operators import parse
from stridegrid.operators import tracker as TK
from stridegrid.operators.players import encode_location_events
from stridegrid.operators.sources import all_events, score_all_sources
from stridegrid.schemas import STEP_SYNCS, TRACKER_FEEDS, TRACKER_NAMES


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def element(seconds, steps=None, speed=None, user=None):
    return (None if seconds is None else iso(seconds), 39.0, -0.4, speed, steps, user, None)


def feeds(spark, *rows):
    return spark.createDataFrame([(i, user, day, at(fetched), "repo", 0.0, elements) for i, user, day, fetched, elements in rows], TRACKER_FEEDS)


def test_all_sources_share_caps_in_order_of_arrival(spark):
    # Made-up day: 29,000 steps by app, then a sync and a tracker element that arrive at once, then the app again.
    app = moves(spark, [
        {"player_id": "a", "timestamp": iso(0), "steps": 29_000, "source": "phone", "publish_s": 1},
        {"player_id": "a", "timestamp": iso(50), "steps": 100, "source": 7, "publish_s": 60},
        {"player_id": "", "steps": 5},
    ])
    syncs = spark.createDataFrame([("s2", "a", 600, 0, at(10)), ("s1", "a", 300, 0, at(10)), ("s3", "a", -5, 0, at(10))], STEP_SYNCS)
    table = feeds(spark, (1, "ana", "2026-04-01", 10, [element(5, 600), element(6, -3)]))
    names = spark.createDataFrame([("ana", "a")], TRACKER_NAMES)
    usable = parse.movements(parse.parse_movements(app))
    events = all_events(usable, syncs, TK.tracker_events(table, names, TK.skip_ingested(table)), table)
    assert [r.steps_delta for r in events.orderBy("seq").collect()] == [29_000, 300, 600, 600, 100]
    readings = parse.readings(parse.parse_environment(envs(spark, [{"type": "weather", "indice_multiplicador_tiempo": 0.5, "ts": iso(0), "publish_s": 5}])))
    got = {r.source: tuple(r)[2:] for r in score_all_sources(events, readings, DEFAULT_CONFIG).collect()}
    assert got == {"phone": (1, 0, 29_000, 50, 1), "backend_sync": (2, 0, 900, 0, 0), "real": (1, 0, 100, 0, 1), None: (1, 0, 0, 0, 1)}


def test_location_messages_keep_nulls(spark):
    rows = [(1, "a", 39.5, -0.4, T0, "zona-ñ", None), (2, "b", 0.0, 0.0, T0, None, None)]
    table = spark.createDataFrame(rows, "seq long, player_id string, latitude double, longitude double, ts timestamp, zone_id string, zone_name string")
    got = {r.seq: json.loads(r.value) for r in encode_location_events(table).collect()}
    assert got[1] == {"user_id": "a", "lat": 39.5, "lng": -0.4, "zone_id": "zona-ñ", "zone_name": None, "timestamp": "2026-04-01T08:00:00+00:00"}
    assert got[2]["zone_id"] is None
