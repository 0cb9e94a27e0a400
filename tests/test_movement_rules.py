"""Single rules of parsing, battles, balances and GPS steps on made-up rows."""

import datetime as dt

from helpers import T0, iso, moves

from stridegrid.functions.geo import haversine_py
from stridegrid.operators import parse, scoring, settlement


def fix(seconds, latitude, **more):
    return {"player_id": "p", "timestamp": iso(seconds), "latitude": latitude, "longitude": 2.0, **more}


def test_times_without_seconds_and_fractional_step_counts(spark):
    raw = moves(spark, [
        {"player_id": "p", "timestamp": "2026-03-31T10:00", "steps_delta": 5},
        {"raw": '{"player_id": "p", "timestamp": "2026-03-31T10:00:00Z", "steps_delta": 5.0}'},
    ])
    whole, fractional = parse.parse_movements(raw).orderBy("seq").collect()
    assert whole.reason is None and whole.ts == dt.datetime(2026, 3, 31, 10)
    assert fractional.reason is not None


def test_gps_steps_need_more_than_two_metres(spark):
    metre = 1 / 111_194.93
    events = [fix(0, 41.0), fix(50, 41.0 + 1.9 * metre), fix(70, 41.0 + 11.9 * metre), fix(119, 41.0 + 21.9 * metre), fix(120, 41.0 + 31.9 * metre)]
    got = scoring.gps_steps(parse.movements(parse.parse_movements(moves(spark, events)))).collect()
    start = T0.replace(tzinfo=None)
    assert {(r.window_start - start).total_seconds(): r.steps for r in got} == {60: 26, 120: 13}


def test_one_battle_without_a_zone_is_judged(spark):
    row = ("resolved", [6], [1], 0, 0, T0, None, "a", "d", "ongoing")
    columns = "id string, attacker_rolls array<int>, defender_rolls array<int>, attacker_power long, defender_power long, ends_at timestamp, zone_id string, attacker_clan_id string, defender_clan_id string, result string"
    zones = spark.createDataFrame([("z", None, 3)], "id string, owner_clan_id string, defense_level long")
    battles = spark.createDataFrame([row, ("later", *row[1:])], columns)
    got = {r.battle_id: (r.status, r.result) for r in settlement.settle_expired_battles(battles, zones, T0).collect()}
    assert got == {"later": ("resolved", "attacker_wins"), "resolved": ("conflict", None)}


def test_opposite_points_have_a_distance():
    assert all(abs(haversine_py(x / 7, 13.0, -x / 7, -167.0) - 20_015_086.8) < 1 for x in range(-600, 600))
