from pyspark.sql import functions as F

from helpers import envs, iso, moves
from stridegrid.operators import parse


def _reasons(df):
    return {r["seq"]: r for r in df.collect()}


def test_movement_reject_reasons(spark):
    # Made-up messages covering every reject rule.
    m = moves(spark, [
        {"raw": "{bad"},
        {"steps": 5},
        {"player_id": ""},
        {"player_id": 0, "steps": 3},
        {"raw": "[]"},
        {"player_id": "p1", "steps_delta": None},
        {"player_id": "p1", "steps_delta": -4},
        {"player_id": "p1", "steps_delta": "12x"},
        {"player_id": "p1", "steps_delta": 7, "steps": 9, "timestamp": iso(5), "latitude": 40.1, "longitude": -3.9},
        {"player_id": 12, "steps": 9, "ts": "2026-04-01T10:00:00+02:00", "lat": 40.0, "lng": -3.0},
        {"player_id": "p2", "timestamp": "", "ts": "ayer por la tarde"},
    ])
    out = _reasons(parse.parse_movements(m))
    assert out[1]["reason"] == "json_decode"
    assert out[2]["reason"] == "missing_player_id"
    assert out[3]["reason"] == "missing_player_id"
    assert out[4]["reason"] == "missing_player_id"
    assert out[5]["reason"] == "invalid_field"
    assert [out[i]["reason"] for i in (6, 7, 8)] == ["invalid_field"] * 3
    assert out[9]["reason"] is None and out[9]["steps_delta"] == 7 and out[9]["latitude"] == 40.1
    assert out[10]["player_id"] == "12" and out[10]["latitude"] is None and out[10]["steps_delta"] == 9
    assert out[10]["ts"].hour == 8  # +02:00 converted to UTC
    assert out[11]["reason"] is None and out[11]["steps_delta"] == 0
    assert out[11]["ts"] == out[11]["publish_ts"]  # unparsable text falls back to arrival time


def test_environment_reject_reasons(spark):
    # Made-up readings: old demo shape, missing multiplier, pollen, a good one.
    e = envs(spark, [
        {"source": "weather", "multiplier": 1.2},
        {"type": "weather"},
        {"type": "pollen", "x": 1},
        {"type": "air_quality", "indice_multiplicador_aire": 0.825, "ts": iso(0)},
        {"raw": '{"type": "weath'},
    ])
    out = {r["seq"]: r for r in parse.parse_environment(e).collect()}
    assert out[1001]["reason"] == "unsupported_type"
    assert out[1002]["reason"] == "missing_multiplier"
    assert out[1003]["reason"] == "unsupported_type"
    assert out[1004]["reason"] is None and out[1004]["multiplier"] == 0.825
    assert out[1005]["reason"] == "json_decode"


def test_copies_collapse(spark):
    m = moves(spark, [{"player_id": "p", "steps": 1}])
    doubled = m.unionByName(m)
    assert parse.parse_movements(doubled).count() == 1
    assert parse.parse_movements(doubled).where(F.col("reason").isNull()).count() == 1


def test_repeated_members_count_once(spark):
    m = moves(spark, [{"raw": '{"player_id": "a", "steps": 3, "player_id": "b", "steps": 5}'}])
    row = parse.parse_movements(m).first()
    assert (row.player_id, row.steps_delta, row.reason) == ("b", 5, None)
    e = envs(spark, [{"raw": '{"type": "pollen", "type": "weather", "indice_multiplicador_tiempo": 1.2}'}])
    row = parse.parse_environment(e).first()
    assert (row.type, row.multiplier, row.reason) == ("weather", 1.2, None)
