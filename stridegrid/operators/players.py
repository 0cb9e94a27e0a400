"""Player, clan, battle and mission views over the entity snapshots.

Entity snapshots (players, clans, zones, battles, syncs) are plain tables; every view is a
join or aggregate over them. Per-key "latest k" views use ``row_number() <= k`` so Spark
plans a per-partition group limit before the shuffle, which keeps a hot key cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG, MISSIONS, SHOE_TIERS, GameConfig
from stridegrid.functions.numeric import floor_div
from stridegrid.functions.text import blank_to_null, non_empty
from stridegrid.functions.timeparse import iso_utc_text
from stridegrid.operators.reports import ranked_top

UNKNOWN_ZONE_NAME = "Zona desconocida"


def _lit_ts(value) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def owner_key(players: DataFrame) -> DataFrame:
    """``(player_id, owner_key, power)``: a player acts for the clan when it has one."""
    return players.select(
        F.col("id").alias("player_id"),
        F.when(non_empty(F.col("clan_id")), F.col("clan_id")).otherwise(F.col("id")).alias("owner_key"),
        F.coalesce(F.col("power_points"), F.lit(0)).alias("power"),
    )


def player_state(players: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    armies = F.coalesce(F.col("power_points"), F.lit(0)).cast("bigint")
    return players.select(
        F.col("id").alias("player_id"),
        armies.alias("armies"),
        F.coalesce(F.col("steps_total"), F.lit(0)).cast("bigint").alias("total_steps"),
        F.least(armies, F.lit(cfg.max_defense).cast("bigint")).alias("earned_today"),
        armies.alias("total_earned"),
    )


def leaderboard(players: DataFrame, limit: int = 10) -> DataFrame:
    rows = players.where(F.col("power_points").isNotNull())
    top = ranked_top(rows, [F.desc("power_points"), F.asc("id")], limit)
    return top.select("rank", "id", "name", "clan_id", "steps_total", "power_points", "gold", "level")


def latest_per_key(df: DataFrame, key: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def step_history(syncs: DataFrame, k: int = 20) -> DataFrame:
    ranked = latest_per_key(syncs, "user_id", [F.desc("timestamp"), F.asc("id")], k)
    return ranked.select("user_id", "rank", "id", "steps", "power_points_earned", "timestamp")


def clan_summary(clans: DataFrame, players: DataFrame) -> DataFrame:
    counts = players.where(F.col("clan_id").isNotNull()).groupBy("clan_id").agg(F.count("*").alias("member_count"))
    return clans.join(counts, clans["id"] == counts["clan_id"], "left").select(
        clans["id"], clans["name"], clans["color"], clans["total_power"], clans["created_by"], clans["created_at"],
        F.coalesce(F.col("member_count"), F.lit(0)).cast("bigint").alias("member_count"),
    )


def step_rewards(syncs: DataFrame, players: DataFrame, clans: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-player credits of manual syncs (steps > 0, known users), with the clan to credit."""
    valid = syncs.where(F.col("steps") > 0).join(
        players.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    per_user = valid.groupBy("user_id").agg(
        F.count("*").alias("syncs"),
        F.sum("steps").alias("steps"),
        F.sum(floor_div(F.col("steps"), cfg.sync_steps_per_power)).alias("power_points"),
        F.sum(floor_div(F.col("steps"), cfg.sync_steps_per_gold)).alias("gold"),
    )
    clan_of = players.select(F.col("id").alias("user_id"), F.col("clan_id").alias("_clan")).join(
        clans.select(F.col("id").alias("_clan")), "_clan", "left_semi"
    )
    return per_user.join(clan_of, "user_id", "left").select(
        "user_id", F.col("_clan").alias("clan_id"), "syncs", "steps", "power_points", "gold"
    )


def apply_step_rewards(players: DataFrame, clans: DataFrame, rewards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next players and clans snapshots with the sync credits added (nulls count as 0)."""
    r = rewards.alias("r")
    p = players.alias("p").join(r, F.col("p.id") == F.col("r.user_id"), "left")

    def add(col: str, delta: str) -> Column:
        return F.when(F.col("r.user_id").isNotNull(), F.coalesce(F.col(f"p.{col}"), F.lit(0)) + F.col(f"r.{delta}")).otherwise(F.col(f"p.{col}"))

    new_players = p.select(
        "p.id", "p.name", "p.clan_id", add("steps_total", "steps").alias("steps_total"),
        add("power_points", "power_points").alias("power_points"), add("gold", "gold").alias("gold"),
        "p.level", "p.created_at",
    )
    clan_power = rewards.where(F.col("clan_id").isNotNull()).groupBy("clan_id").agg(F.sum("power_points").alias("_add"))
    c = clans.join(clan_power, clans["id"] == clan_power["clan_id"], "left")
    new_clans = c.select(
        clans["id"], clans["name"], clans["color"],
        F.when(F.col("_add").isNotNull(), F.coalesce(clans["total_power"], F.lit(0)) + F.col("_add"))
        .otherwise(clans["total_power"]).alias("total_power"),
        clans["created_by"], clans["created_at"],
    )
    return new_players, new_clans


def zones_by_owner(zones: DataFrame) -> DataFrame:
    return zones.where(non_empty(F.col("owner_clan_id"))).groupBy(F.col("owner_clan_id").alias("owner")).agg(
        F.count("*").alias("zones")
    )


def turn_bonus(players: DataFrame, zones: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = zones_by_owner(zones)
    j = players.join(counts, players["id"] == counts["owner"], "left")
    owned = F.coalesce(F.col("zones"), F.lit(0)).cast("bigint")
    bonus = F.greatest(F.lit(cfg.min_turn_bonus).cast("bigint"), floor_div(owned, cfg.zones_per_bonus_army))
    before = F.coalesce(players["power_points"], F.lit(0)).cast("bigint")
    return j.select(
        players["id"].alias("player_id"), owned.alias("zones_owned"), bonus.alias("bonus"),
        before.alias("power_before"), (before + bonus).alias("power_after"),
    )


def starting_armies(players: DataFrame, zones: DataFrame, syncs: DataFrame, today: dt.date,
                    cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = zones_by_owner(zones)
    steps_today = (
        syncs.where((F.to_date("timestamp") == F.lit(today)) & (F.col("steps") > 0))
        .groupBy("user_id").agg(F.sum("steps").alias("steps_today"))
    )
    j = players.join(counts, players["id"] == counts["owner"], "left").join(
        steps_today, players["id"] == steps_today["user_id"], "left"
    )
    n = F.coalesce(F.col("zones"), F.lit(0)).cast("bigint")
    today_steps = F.coalesce(F.col("steps_today"), F.lit(0))
    used = F.when(today_steps == 0, F.coalesce(players["steps_total"], F.lit(0))).otherwise(today_steps)
    from_zones = n * cfg.initial_armies_per_zone
    from_steps = floor_div(used, cfg.steps_per_army)
    return j.select(
        players["id"].alias("player_id"), from_zones.alias("from_zones"),
        F.lit(cfg.starting_pool).cast("bigint").alias("from_pool"), from_steps.alias("from_steps"),
        (from_zones + cfg.starting_pool + from_steps).alias("total"),
    )


def player_profile(players: DataFrame, as_of) -> DataFrame:
    s = F.coalesce(F.col("steps_total"), F.lit(0))
    lv = F.coalesce(F.col("level"), F.lit(1))
    p = F.coalesce(F.col("power_points"), F.lit(0))
    tier = F.lit(1)
    for number, min_level, min_steps in sorted(SHOE_TIERS):
        tier = F.when((lv >= min_level) & (s >= min_steps), F.lit(number)).otherwise(tier)
    wear = F.least(F.lit(100), F.floor(s / F.lit(50000.0) * F.lit(100.0))).cast("int")
    days = F.floor((F.unix_micros(_lit_ts(as_of)) - F.unix_micros(F.col("created_at"))) / F.lit(86_400_000_000.0))
    return players.select(
        F.col("id").alias("player_id"),
        tier.cast("int").alias("tier"),
        (s * F.lit(0.76) / F.lit(1000.0)).alias("km"),
        wear.alias("wear_pct"),
        F.when(wear < 30, 0).when(wear < 65, 1).otherwise(2).cast("int").alias("wear_band"),
        F.least(F.lit(100.0), p / F.lit(10.0)).alias("xp_pct"),
        F.when(F.col("created_at").isNotNull(), F.greatest(F.lit(1), days)).cast("bigint").alias("days_playing"),
    )


def mission_catalogue(spark) -> DataFrame:
    return spark.createDataFrame(MISSIONS, "mission_id string, kind string, target bigint, reward_power bigint, reward_gold bigint")


def battle_participants(battles: DataFrame) -> DataFrame:
    """One row per (owner, battle): attacker or defender, each battle once per owner."""
    parts = F.array_distinct(F.array("attacker_clan_id", "defender_clan_id"))
    return battles.select("*", F.explode(parts).alias("owner")).where(non_empty(F.col("owner")))


def mission_raw_progress(players: DataFrame, syncs: DataFrame, zones: DataFrame, battles: DataFrame,
                         pairs: DataFrame) -> DataFrame:
    """Raw progress per (player, day, kind) for the ``(user_id, day)`` pairs asked for:
    steps over the player's 50 latest syncs dated that day, zones held by the player's clan
    and battles of the clan's 20 latest started that day."""
    latest_syncs = latest_per_key(syncs, "user_id", [F.desc("timestamp"), F.asc("id")], 50, "_r")
    steps = latest_syncs.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.sum(F.coalesce(F.col("steps"), F.lit(0))).alias("raw")
    )
    latest_battles = latest_per_key(battle_participants(battles), "owner", [F.desc("started_at"), F.asc("id")], 20, "_r")
    battles_day = latest_battles.groupBy("owner", F.to_date("started_at").alias("day")).agg(F.count("*").alias("raw"))
    clan_zones = zones_by_owner(zones)
    pl = players.select(F.col("id").alias("user_id"), F.when(non_empty(F.col("clan_id")), F.col("clan_id")).alias("clan"))
    pd = pairs.select("user_id", "day").join(pl, "user_id", "left")
    s = pd.join(steps, ["user_id", "day"], "left").select("user_id", "day", F.lit("steps").alias("kind"), F.coalesce("raw", F.lit(0)).alias("raw"))
    z = pd.join(clan_zones, pd["clan"] == clan_zones["owner"], "left").select(
        "user_id", "day", F.lit("zones").alias("kind"), F.coalesce("zones", F.lit(0)).alias("raw"))
    b = pd.join(battles_day, (pd["clan"] == battles_day["owner"]) & (pd["day"] == battles_day["day"]), "left").select(
        "user_id", pd["day"], F.lit("battles").alias("kind"), F.coalesce("raw", F.lit(0)).alias("raw"))
    return s.unionByName(z).unionByName(b)


def mission_progress(players: DataFrame, syncs: DataFrame, zones: DataFrame, battles: DataFrame,
                     claims: DataFrame, today: dt.date) -> DataFrame:
    spark = players.sparkSession
    days = spark.createDataFrame([(today,)], "day date")
    pairs = players.select(F.col("id").alias("user_id")).crossJoin(F.broadcast(days))  # one day
    raw = mission_raw_progress(players, syncs, zones, battles, pairs)
    cat = F.broadcast(mission_catalogue(spark))
    rows = raw.join(cat, "kind")
    claimed = claims.where(F.col("date") == F.lit(today)).select(
        "user_id", "mission_id", F.lit(True).alias("_claimed")
    ).distinct()
    j = rows.join(claimed, ["user_id", "mission_id"], "left")
    done = F.col("raw") >= F.col("target")
    is_claimed = F.coalesce(F.col("_claimed"), F.lit(False))
    return j.select(
        "user_id", "mission_id", F.least("raw", "target").cast("bigint").alias("progress"),
        done.alias("done"), is_claimed.alias("claimed"), (done & ~is_claimed).alias("claimable"),
    )


def location_state(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("id").alias("location_id"), "name",
        F.coalesce(F.col("defense_level"), F.lit(0)).cast("bigint").alias("armies"),
        blank_to_null(F.col("owner_clan_id")).alias("owner"),
        F.col("value").alias("value_score"),
    )


def open_battles(battles: DataFrame, as_of) -> DataFrame:
    rows = battles.where(F.col("result") == "ongoing")
    return rows.select(
        "id", "zone_id", "attacker_clan_id", "defender_clan_id", "ends_at",
        F.coalesce(F.col("ends_at") <= _lit_ts(as_of), F.lit(False)).alias("expired"),
    )


def battle_history(battles: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    ranked = latest_per_key(battle_participants(battles), "owner", [F.desc("started_at"), F.asc("id")], k)
    names = zones.select(F.col("id").alias("zone_id"), F.col("name").alias("_zname"))
    return ranked.join(names, "zone_id", "left").select(
        "owner", "rank", F.col("id").alias("battle_id"), "zone_id", "result", "started_at",
        F.coalesce(F.col("_zname"), F.lit(UNKNOWN_ZONE_NAME)).alias("zone_name"),
    )


def battle_outlook(battles: DataFrame, zones: DataFrame) -> DataFrame:
    rows = battles.where(F.col("result") == "ongoing")
    d = zones.select(F.col("id").alias("zone_id"), F.col("defense_level").alias("_d"))
    j = rows.join(d, "zone_id", "left")
    a = F.coalesce(F.col("attacker_power"), F.lit(0))
    b = F.coalesce(F.col("defender_power"), F.lit(0))
    dd = F.coalesce(F.col("_d"), F.lit(0))
    outlook = (
        F.when(a > b * 1.5, "attacker_favoured")
        .when(b > a * 1.5, "defender_favoured")
        .when(dd >= 7, "fortified")
        .otherwise("tip")
    )
    return j.select(
        F.col("id").alias("battle_id"), outlook.alias("outlook"),
        F.when(outlook == "tip", F.pmod(a + b + dd, F.lit(5))).cast("int").alias("tip_index"),
    )


def encode_step_events(syncs: DataFrame) -> DataFrame:
    rows = syncs.where(F.col("steps") > 0)
    body = F.struct(
        F.col("user_id").alias("player_id"), F.col("steps").alias("steps_delta"),
        F.col("power_points_earned").alias("power_earned"), F.lit("backend_sync").alias("source"),
        iso_utc_text(F.col("timestamp")).alias("timestamp"),
    )
    return rows.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def encode_location_events(located: DataFrame) -> DataFrame:
    """Location-topic messages of GPS fixes with the district each lies in, if any."""
    body = F.struct(
        F.col("player_id").alias("user_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
        "zone_id", "zone_name", iso_utc_text(F.col("ts")).alias("timestamp"),
    )
    return located.select("seq", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def encode_battle_events(battles: DataFrame) -> DataFrame:
    created = F.col("result") == "ongoing"
    body = F.struct(
        F.when(created, "created").otherwise("resolved").alias("event_type"),
        F.col("id").alias("battle_id"), "zone_id", "attacker_clan_id", "defender_clan_id",
        "attacker_power", "defender_power",
        iso_utc_text(F.when(created, F.col("started_at")).otherwise(F.col("ends_at"))).alias("timestamp"),
    )
    return battles.select(F.col("id").alias("battle_id"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the views above.

PLAYER_STATE_SQL = """
SELECT id AS player_id, coalesce(power_points, 0) AS armies, coalesce(steps_total, 0) AS total_steps,
       least(coalesce(power_points, 0), 40) AS earned_today, coalesce(power_points, 0) AS total_earned
FROM players
"""

LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY power_points DESC, id) AS INTEGER) AS rank,
       id, name, clan_id, steps_total, power_points, gold, level
FROM players WHERE power_points IS NOT NULL
ORDER BY power_points DESC, id LIMIT 10
"""

CLAN_SUMMARY_SQL = """
SELECT c.id, c.name, c.color, c.total_power, c.created_by, c.created_at,
       (SELECT count(*) FROM players p WHERE p.clan_id = c.id) AS member_count
FROM clans c
"""

TURN_BONUS_SQL = """
WITH owned AS (SELECT owner_clan_id AS owner, count(*) AS n FROM zones
               WHERE owner_clan_id IS NOT NULL AND owner_clan_id <> '' GROUP BY 1)
SELECT p.id AS player_id, coalesce(o.n, 0) AS zones_owned,
       greatest(6, coalesce(o.n, 0) // 2) AS bonus,
       coalesce(p.power_points, 0) AS power_before,
       coalesce(p.power_points, 0) + greatest(6, coalesce(o.n, 0) // 2) AS power_after
FROM players p LEFT JOIN owned o ON o.owner = p.id
"""

LOCATION_STATE_SQL = """
SELECT id AS location_id, name, coalesce(defense_level, 0) AS armies,
       nullif(owner_clan_id, '') AS owner, value AS value_score
FROM zones
"""

OPEN_BATTLES_SQL = """
SELECT id, zone_id, attacker_clan_id, defender_clan_id, ends_at,
       coalesce(ends_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00', false) AS expired
FROM battles WHERE result = 'ongoing'
"""

STEP_HISTORY_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, steps, power_points_earned, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, id) AS rank FROM step_syncs)
WHERE rank <= 20
"""
