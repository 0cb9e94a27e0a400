import os

import pytest
from pyspark.sql import functions as F

import brute
from helpers import envs, iso, moves
from stridegrid.operators import parse, scoring
from stridegrid.plans import movement


def _score(spark, m, e=None):
    usable = parse.movements(parse.parse_movements(m, distinct=False))
    rdg = parse.readings(parse.parse_environment(e)) if e is not None else None
    if rdg is None:
        enriched = usable.withColumn("env_multiplier", F.lit(None).cast("double"))
    else:
        enriched = scoring.attach_multiplier_visible(usable, rdg)
    folded = scoring.fold_by_player(enriched)
    return {r["seq"]: r for r in folded.collect()}


def test_gate_measures_from_last_accepted(spark):
    # Made-up walk: a GPS jump, then a fix back near the anchor.
    m = moves(spark, [
        {"player_id": "p", "timestamp": iso(0), "latitude": 39.470, "longitude": -0.38, "steps": 10},
        {"player_id": "p", "timestamp": iso(60), "latitude": 39.480, "longitude": -0.38, "steps": 10},
        {"player_id": "p", "timestamp": iso(120), "latitude": 39.471, "longitude": -0.38, "steps": 10},
    ])
    out = _score(spark, m)
    assert out[2]["accepted"] is False and round(out[2]["speed_kmh"], 2) == 66.72
    assert out[3]["accepted"] is True and round(out[3]["speed_kmh"], 3) == 3.336


def test_gate_without_gps_and_same_time(spark):
    m = moves(spark, [
        {"player_id": "a", "timestamp": iso(0), "latitude": 39.47, "longitude": -0.38},
        {"player_id": "a", "timestamp": iso(10)},
        {"player_id": "a", "timestamp": iso(20), "latitude": 45.0, "longitude": 2.0},
        {"player_id": "b", "timestamp": iso(0), "latitude": 39.47, "longitude": -0.38},
        {"player_id": "b", "timestamp": iso(0), "latitude": 39.47, "longitude": -0.38},
        {"player_id": "b", "timestamp": iso(0), "latitude": 39.4701, "longitude": -0.38},
    ])
    out = _score(spark, m)
    assert all(out[i]["accepted"] and out[i]["speed_kmh"] == 0.0 for i in (1, 2, 3))
    assert out[5]["accepted"] is True and out[6]["accepted"] is False


def test_caps_and_reset(spark):
    m = moves(spark, [
        {"player_id": "c", "timestamp": iso(0), "steps": 499},
        {"player_id": "c", "timestamp": iso(10), "steps": 499},
        {"player_id": "d", "timestamp": iso(0), "steps": 25000},
        {"player_id": "d", "timestamp": iso(10), "steps": 500},
        {"player_id": "e", "timestamp": iso(0), "steps": 35000},
        {"player_id": "e", "timestamp": iso(23 * 3600), "steps": 1000},
        {"player_id": "e", "timestamp": iso(47 * 3600), "steps": 1000},
    ])
    out = _score(spark, m)
    assert out[1]["armies_earned"] == 0 and out[2]["armies_earned"] == 0
    assert (out[3]["armies_earned"], out[3]["capped"]) == (50, False)
    assert (out[4]["armies_earned"], out[4]["capped"]) == (0, True)
    assert (out[5]["steps_delta"], out[5]["armies_earned"], out[5]["capped"]) == (30000, 50, True)
    assert (out[6]["steps_delta"], out[6]["capped"]) == (0, True)  # 23 h later: same period
    assert (out[7]["steps_delta"], out[7]["armies_earned"]) == (1000, 2)  # 24 h gap: new period


def test_multiplier_visible_at_arrival(spark):
    # Made-up readings: 1.5 x 1.2 known; a later weather reading is published after the event.
    e = envs(spark, [
        {"type": "air_quality", "indice_multiplicador_aire": 1.5, "ts": iso(0), "publish_s": 1},
        {"type": "weather", "indice_multiplicador_tiempo": 1.2, "ts": iso(0), "publish_s": 1},
        {"type": "weather", "indice_multiplicador_tiempo": 0.6, "ts": iso(50), "publish_s": 500},
    ])
    m = moves(spark, [{"player_id": "m", "timestamp": iso(100), "steps": 1000, "publish_s": 101}])
    out = _score(spark, m, e)
    assert out[1]["armies_earned"] == 3 and abs(out[1]["env_multiplier"] - 1.8) < 1e-12


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_score_movements_matches_row_by_row_rules(spark, data_dir, sf):
    base = os.path.join(data_dir, sf)
    hist = {r["seq"]: r for r in movement.score_movements(spark, base).collect()}
    _, _, gate, expected = brute.score(base)
    assert set(hist) == set(expected)
    for seq, b in expected.items():
        h = hist[seq]
        assert (h["steps_delta"], h["armies_earned"], h["armies_today_after"], h["capped"]) == (
            b["steps_delta"], b["armies_earned"], b["armies_today_after"], b["capped"])
        assert h["env_multiplier"] == round(b["env_multiplier"], 3)
        assert abs(h["distance_m"] - b["distance_m"]) < 0.006


def test_speed_gate_matches_row_by_row_rules(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {r["seq"]: r for r in movement.speed_gate(spark, base).collect()}
    _, _, gate, _ = brute.score(base)
    assert set(got) == set(gate)
    assert all(got[s]["accepted"] == g[3] for s, g in gate.items())
