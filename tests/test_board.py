"""A made-up round of orders on four zones, worked out by hand."""

import datetime as dt

import pytest

from stridegrid.plans.board import Board
from stridegrid.plans.game import resolve_battles, settle_orders
from stridegrid.schemas import BATTLES, CLANS, GAME_ORDERS, MISSION_CLAIMS, PLAYERS, STEP_SYNCS, ZONES

T0 = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture
def board(spark, tmp_path):
    zones = [("home", "Home", "red", 10, 1, None), ("free", "Free", None, None, 1, None), ("blue", "Blue", "b", 1, 1, None), ("far", "Far", "b", 3, 1, None)]
    players = [("r", "R", "red", 0, 8, None, 1, T0), ("b", "B", None, 0, None, 5, 1, T0)]
    battles = [
        ("old", "far", "red", "b", at(-90), at(-30), "ongoing", 55, 10, [6, 1], [1], None, None),
        ("late", "far", "red", "b", at(-90), at(-20), "ongoing", 55, 10, [6], [1], None, None),
        ("open", "home", "b", "red", at(-5), None, "ongoing", 10, 10, [1], [1], None, None),
    ]
    state = {"zones": (zones, ZONES), "players": (players, PLAYERS), "clans": ([], CLANS), "battles": (battles, BATTLES), "mission_claims": ([], MISSION_CLAIMS)}
    return Board(spark, str(tmp_path / "board"), {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in state.items()})


def order(number, kind, player, zone=None, source=None, amount=None, dice=None, rolls=None, defence=None, mission=None):
    return (number, kind, player, at(number), zone, source, amount, dice, rolls, defence, mission)


def test_kinds_are_settled_in_turn_and_written_once(spark, board):
    orders = spark.createDataFrame([
        order(1, "fortify", "r", "free", "home", 3),  # after the claim and the attack, though given first
        order(2, "claim", "b", "free"),
        order(3, "claim", "r", "free"),
        order(4, "place", "r", "home", amount=4),
        order(5, "place", "r", "home", amount=1),
        order(6, "place", "b", "far", amount=1),
        order(7, "attack", "r", "blue", "home", dice=3, rolls=[2, 6, 5], defence=[4]),
        order(8, "attack", "r", "far", "home", dice=3, rolls=[2, 6, 5], defence=[4]),
        order(9, "mission", "r", mission="battle_today"),
        order(10, "mission", "r", mission="battle_today"),
        order(11, "mission", "b", mission="conquer_3zones"),
        order(12, "trade", "r"),
    ], GAME_ORDERS)
    combined = spark.createDataFrame([(1.5,)], "combined double")
    edges = spark.createDataFrame([("home", "blue"), ("blue", "home")], "zone_id string, neighbor_id string")
    syncs = spark.createDataFrame([], STEP_SYNCS)
    settle = lambda: {r.order_id: (r.kind, r.status) for r in settle_orders(board, 1, orders, combined, edges, syncs).collect()}
    want = {
        1: ("fortify", "applied"), 2: ("claim", "claimed"), 3: ("claim", "conflict"), 4: ("place", "applied"), 5: ("place", "conflict"),
        6: ("place", "insufficient_power"), 7: ("attack", "fought"), 8: ("attack", "not_adjacent"), 9: ("mission", "granted"),
        10: ("mission", "conflict"), 11: ("mission", "not_done"), 12: ("trade", "unknown_kind"),
    }
    assert settle() == want
    for _ in range(2):  # settled again under the same number, nothing changes
        state = board.state()
        zones = {r.id: (r.owner_clan_id, r.defense_level) for r in state["zones"].collect()}
        # home: 10 + 6 placed, 3 moved to the conquered zone, 3 to the free one, which takes their owner
        assert zones == {"home": ("red", 10), "free": ("red", 3), "blue": ("r", 3), "far": ("b", 3)}
        assert {r.id: (r.power_points, r.gold) for r in state["players"].collect()} == {"r": (8 - 4 + 20, 50), "b": (None, 5)}
        fight = state["battles"].where("id = 'order-7'").first()
        assert (fight.attacker_clan_id, fight.defender_clan_id, fight.result, fight.attacker_rolls, fight.defender_rolls) == ("red", "b", "attacker_wins", [6, 5, 2], [4])
        assert [(r.user_id, r.mission_id, r.date) for r in state["mission_claims"].collect()] == [("r", "battle_today", T0.date())]
        assert settle() == want


def test_battles_are_resolved_once(board):
    sweep = lambda version: {r.battle_id: (r.status, r.result) for r in resolve_battles(board, version, T0).collect()}
    assert sweep(1) == {"old": ("resolved", "attacker_wins"), "late": ("conflict", None)}
    assert {r.id: (r.owner_clan_id, r.defense_level) for r in board.state()["zones"].collect()}["far"] == ("red", 0)
    assert sweep(1) == {"old": ("resolved", "attacker_wins"), "late": ("conflict", None)}
    assert sweep(2) == {"late": ("resolved", "attacker_wins")}
    assert sweep(3) == {}
