"""Saved games, made up for the test: a note among the owners, a zone given away twice, a text cut short."""

import datetime as dt
import json

from stridegrid.operators import saves
from stridegrid.schemas import BATTLES, GAME_SNAPSHOTS, PLAYERS, ZONES

T0 = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def test_saves_become_tables_and_the_newest_is_restored(spark):
    player = {"id": "p", "name": "Ana", "clan_color": "#1", "total_steps": 9, "armies": 4, "gold": 3, "power_points": 2, "level": 1}
    fight = {"ts": "2026-05-01T10:20:30Z", "zone_id": "a", "attacker": "p", "defender": "q", "attacker_armies": 5, "defender_armies": 3,
             "outcome": "attacker_wins", "attacker_losses": 1, "defender_losses": 3}
    owners = {"_comment": "turn 3", "z": {"color": "#2", "zones": ["a", "b", "nowhere"], "armies_per_zone": 7}, "p": {"color": "#1", "zones": ["a"], "armies_per_zone": 4}, "note": 1}
    whole = {"game_time": {"turn": 3}, "players": [player, player | {"gold": 8}], "zone_ownership": owners, "recent_battles": [fight, fight]}
    texts = [json.dumps(whole), json.dumps(whole)[:-9], "[]", json.dumps({"players": [player | {"id": "old"}]}), ""]
    rows = [(i, T0 - dt.timedelta(hours=i == 3), text) for i, text in enumerate(texts)]
    zones = spark.createDataFrame([("a", "A", "x", 1, 1, None), ("b", "B", None, None, 1, None), ("c", "C", "x", 9, 1, T0)], ZONES)
    players = spark.createDataFrame([("p", "Old name", "red", 1, 1, 1, 1, T0)], PLAYERS)

    read = saves.read_saves(spark.createDataFrame(rows, GAME_SNAPSHOTS))
    users, held, battles = saves.saved_users(read), saves.saved_zones(read, zones), saves.saved_battles(read)
    report = {r.snapshot_id: tuple(r)[2:] for r in saves.load_report(read, users, held, battles).collect()}
    assert report == {0: (True, 1, 2, 1, 2), 1: (False, 0, 0, 0, 0), 2: (False, 0, 0, 0, 0), 3: (True, 1, 0, 0, 0), 4: (False, 0, 0, 0, 0)}
    assert [(r.player_id, r.armies, r.gold) for r in saves.saved_balances(users).where("snapshot_id = 0").collect()] == [("p", 4, 8)]

    state = {"zones": zones, "players": players, "battles": spark.createDataFrame([], BATTLES)}
    after = saves.restored(state, saves.newest(read), users, held, battles)
    assert {r.id: (r.owner_clan_id, r.defense_level) for r in after["zones"].collect()} == {"a": ("p", 4), "b": ("z", 7), "c": (None, 0)}
    assert [(r.name, r.clan_id, r.gold) for r in after["players"].collect()] == [("Ana", "red", 8)]
    assert {r.id for r in after["battles"].collect()} == {"battle-20260501102030Z-0", "battle-20260501102030Z-1"}
    assert {name: set(table.columns) for name, table in after.items()} == {name: set(table.columns) for name, table in state.items()}
