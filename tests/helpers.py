"""Builders of small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt
import json

from stridegrid.schemas import ENV_MESSAGES, MOVE_MESSAGES

T0 = dt.datetime(2026, 4, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def moves(spark, events):
    """events: list of dicts (payload fields) with optional 'publish_s' offset from T0."""
    rows = []
    for i, e in enumerate(events, start=1):
        e = dict(e)
        pub = T0 + dt.timedelta(seconds=e.pop("publish_s", i))
        payload = e.pop("raw") if "raw" in e else json.dumps(e)
        rows.append((i, pub, payload))
    return spark.createDataFrame(rows, MOVE_MESSAGES)


def envs(spark, readings):
    rows = []
    for i, r in enumerate(readings, start=1):
        r = dict(r)
        pub = T0 + dt.timedelta(seconds=r.pop("publish_s", 0))
        payload = r.pop("raw") if "raw" in r else json.dumps(r)
        rows.append((1000 + i, r.get("type", "weather"), pub, payload))
    return spark.createDataFrame(rows, ENV_MESSAGES)


def iso(seconds: float) -> str:
    return (T0 + dt.timedelta(seconds=seconds)).isoformat()
