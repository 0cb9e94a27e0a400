"""Declared schemas of the stored tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampType()
_s = T.StringType()
_l = T.LongType()
_i = T.IntegerType()
_d = T.DoubleType()


def _st(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVE_MESSAGES = _st(("seq", _l), ("publish_ts", _ts), ("payload", _s))
ENV_MESSAGES = _st(("seq", _l), ("topic", _s), ("publish_ts", _ts), ("payload", _s))

TRACKER_MOVEMENT = _st(
    ("timestamp", _s), ("latitude", _d), ("longitude", _d), ("speed_mps", _d),
    ("step_count", _l), ("user", _s), ("username", _s),
)
TRACKER_FEEDS = _st(
    ("feed_id", _l), ("user", _s), ("date", _s), ("fetched_at", _ts), ("source_repo", _s),
    ("total_distance_meters", _d), ("movements", T.ArrayType(TRACKER_MOVEMENT)),
)
TRACKER_NAMES = _st(("tracker_user", _s), ("player_id", _s))

PLAYERS = _st(
    ("id", _s), ("name", _s), ("clan_id", _s), ("steps_total", _l), ("power_points", _l),
    ("gold", _l), ("level", _i), ("created_at", _ts),
)
CLANS = _st(
    ("id", _s), ("name", _s), ("color", _s), ("total_power", _l), ("created_by", _s),
    ("created_at", _ts),
)
ZONES = _st(
    ("id", _s), ("name", _s), ("owner_clan_id", _s), ("defense_level", _l), ("value", _i),
    ("conquered_at", _ts),
)
DISTRICT_FEATURES = _st(
    ("feature_id", _l),
    ("properties", _st(("name", _s), ("district_code", _s))),
    ("geometry", _st(("type", _s), ("coordinates", _s))),
)
BATTLES = _st(
    ("id", _s), ("zone_id", _s), ("attacker_clan_id", _s), ("defender_clan_id", _s),
    ("started_at", _ts), ("ends_at", _ts), ("result", _s), ("attacker_power", _l),
    ("defender_power", _l), ("attacker_rolls", T.ArrayType(_i)), ("defender_rolls", T.ArrayType(_i)),
    ("attacker_losses", _l), ("defender_losses", _l),
)
STEP_SYNCS = _st(
    ("id", _s), ("user_id", _s), ("steps", _l), ("power_points_earned", _l), ("timestamp", _ts),
)
GAME_ORDERS = _st(
    ("order_id", _l), ("kind", _s), ("player_id", _s), ("ts", _ts), ("zone_id", _s),
    ("from_zone_id", _s), ("amount", _l), ("attacker_dice", _i),
    ("attacker_rolls", T.ArrayType(_i)), ("defender_rolls", T.ArrayType(_i)), ("mission_id", _s),
)
MISSION_CLAIMS = _st(("user_id", _s), ("mission_id", _s), ("date", T.DateType()), ("claimed_at", _ts))

GAME_SNAPSHOTS = _st(("snapshot_id", _l), ("saved_at", _ts), ("document", _s))

# Written by the daily tracker ingest; ``run`` is the version that added a row.
INGEST_MARKERS = _st(
    ("feed_id", _l), ("user", _s), ("date", _s), ("source_repo", _s), ("published_events", _l), ("fingerprint", _s), ("run", _l),
)
INGESTED_EVENTS = _st(
    ("feed_id", _l), ("pos", _i), ("player_id", _s), ("ts", _ts), ("latitude", _d), ("longitude", _d),
    ("speed_mps", _d), ("steps_delta", _l), ("source", _s), ("run", _l),
)

TABLES = {
    "move_messages": MOVE_MESSAGES,
    "env_messages": ENV_MESSAGES,
    "tracker_feeds": TRACKER_FEEDS,
    "tracker_names": TRACKER_NAMES,
    "players": PLAYERS,
    "clans": CLANS,
    "zones": ZONES,
    "district_features": DISTRICT_FEATURES,
    "battles": BATTLES,
    "step_syncs": STEP_SYNCS,
    "game_orders": GAME_ORDERS,
    "mission_claims": MISSION_CLAIMS,
    "game_snapshots": GAME_SNAPSHOTS,
}

# Vertex of a polygon ring, GeoJSON order.
VERTEX = _st(("lon", _d), ("lat", _d))
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))
