"""Saved games: one JSON document per save, read into tables.

A document lists its players, the zones of each owner and the latest battles. Owners are keys of an object, so
their names are data: they are read as a map from owner to text, which keeps their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridegrid.functions.timeparse import iso_timestamp

_DOCUMENT = """
players array<struct<id string, name string, clan_color string, total_steps bigint, armies bigint, gold bigint, power_points bigint, level int>>,
zone_ownership map<string, string>,
recent_battles array<struct<ts string, zone_id string, attacker string, defender string, attacker_armies bigint, defender_armies bigint,
                            outcome string, attacker_losses bigint, defender_losses bigint>>
"""


def read_saves(saves: DataFrame) -> DataFrame:
    """``snapshot_id``, ``saved_at``, ``readable`` and the document's parts; texts cut short are not readable."""
    parsed = F.from_json("document", _DOCUMENT)
    whole = F.expr("try_parse_json(document) is not null") & F.col("document").rlike(r"^\s*\{")
    read = saves.select("snapshot_id", "saved_at", F.coalesce(whole, F.lit(False)).alias("readable"), parsed.alias("d"))
    parts = [F.when(F.col("readable"), F.col(f"d.{name}")).alias(name) for name in ("players", "zone_ownership", "recent_battles")]
    return read.select("snapshot_id", "saved_at", "readable", *parts)


def saved_users(read: DataFrame) -> DataFrame:
    """One row per save and player; of players listed twice in a save, the last one counts."""
    rows = read.select("snapshot_id", "saved_at", F.posexplode("players").alias("pos", "p")).where("p.id is not null")
    last = rows.groupBy("snapshot_id", "saved_at", F.col("p.id").alias("id")).agg(F.max_by("p", "pos").alias("p"))
    return last.select("snapshot_id", "saved_at", "id", *[f"p.{c}" for c in ("name", "clan_color", "total_steps", "power_points", "gold", "level", "armies")])


def saved_balances(users: DataFrame) -> DataFrame:
    """What each player owned when the game was saved."""
    return users.select("snapshot_id", F.col("id").alias("player_id"), F.coalesce("armies", F.lit(0)).alias("armies"),
                        F.coalesce("total_steps", F.lit(0)).alias("total_steps"), F.coalesce("gold", F.lit(0)).alias("gold"), F.col("saved_at").alias("updated_at"))


def saved_zones(read: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per save and owned zone: owner, colour and armies; ``known`` says whether ``zones`` has it.

    Keys that begin with an underscore and values that aren't objects are notes, not owners. A zone under two
    owners belongs to the one named last.
    """
    owners = read.select("snapshot_id", "saved_at", F.posexplode("zone_ownership").alias("pos", "owner", "text"))
    owners = owners.where(~F.startswith("owner", F.lit("_")) & F.col("text").rlike(r"^\s*\{"))
    held = owners.withColumn("h", F.from_json("text", "color string, zones array<string>, armies_per_zone bigint"))
    rows = held.select("snapshot_id", "saved_at", "pos", "owner", "h.color", F.coalesce("h.armies_per_zone", F.lit(0)).alias("armies"), F.explode("h.zones").alias("zone_id"))
    last = F.max_by(F.struct("owner", "color", "armies"), "pos").alias("last")
    found = rows.where("zone_id is not null").groupBy("snapshot_id", "saved_at", "zone_id").agg(last)
    known = zones.select(F.col("id").alias("zone_id"), F.lit(True).alias("known"))
    return found.join(known, "zone_id", "left").select("snapshot_id", "saved_at", "zone_id", "last.*", F.coalesce("known", F.lit(False)).alias("known"))


def saved_battles(read: DataFrame) -> DataFrame:
    """The battles of each save, named by their time and place in its list."""
    rows = read.select("snapshot_id", F.posexplode("recent_battles").alias("pos", "b"))
    digits = F.substring(F.regexp_replace("b.ts", "[:T-]", ""), 1, 15)
    name = F.concat_ws("-", F.lit("battle"), digits, F.col("pos").cast("string"))
    return rows.select("snapshot_id", name.alias("id"), iso_timestamp(F.col("b.ts")).alias("ts"), F.col("b").dropFields("ts").alias("b")).select("snapshot_id", "id", "ts", "b.*")


def load_report(read: DataFrame, users: DataFrame, zones: DataFrame, battles: DataFrame) -> DataFrame:
    """One row per save: whether it could be read, and how many rows it gave."""
    counts = {
        "users": users.groupBy("snapshot_id").agg(F.count("*").alias("users")),
        "zones": zones.groupBy("snapshot_id").agg(F.count_if("known").alias("zones"), F.count_if(~F.col("known")).alias("unknown_zones")),
        "battles": battles.groupBy("snapshot_id").agg(F.count("*").alias("battles")),
    }
    out = read.select("snapshot_id", "saved_at", "readable")
    for table in counts.values():
        out = out.join(table, "snapshot_id", "left")
    return out.fillna(0, ["users", "zones", "unknown_zones", "battles"])


def newest(read: DataFrame) -> DataFrame:
    """The last readable save; of saves of the same second, the one with the greatest number."""
    return read.where("readable").agg(F.max(F.struct("saved_at", "snapshot_id")).alias("last")).select("last.snapshot_id")


def restored(state: dict[str, DataFrame], save: DataFrame, users: DataFrame, held: DataFrame, battles: DataFrame) -> dict[str, DataFrame]:
    """The game's tables as the one ``save`` left them.

    Zones that nobody held are free, and players keep their clan and date of entry if they had one.
    """
    of_save = lambda table: table.join(F.broadcast(save), "snapshot_id", "left_semi")
    owners = of_save(held).where("known").select(F.col("zone_id").alias("id"), F.col("owner").alias("_owner"), F.col("armies").alias("_armies"), F.col("saved_at").alias("_at"))
    zones = state["zones"].join(owners, "id", "left").withColumns({
        "owner_clan_id": F.col("_owner"), "defense_level": F.coalesce("_armies", F.lit(0)), "conquered_at": F.col("_at"),
    })
    before = state["players"].select("id", "clan_id", "created_at")
    players = of_save(users).join(before, "id", "left").select(
        "id", "name", "clan_id", F.col("total_steps").alias("steps_total"), "power_points", "gold", "level", F.coalesce("created_at", "saved_at").alias("created_at")
    )
    fights = of_save(battles).select(
        "id", "zone_id", F.col("attacker").alias("attacker_clan_id"), F.col("defender").alias("defender_clan_id"), F.col("ts").alias("started_at"),
        F.col("ts").alias("ends_at"), F.col("outcome").alias("result"), F.col("attacker_armies").alias("attacker_power"), F.col("defender_armies").alias("defender_power"),
        F.lit(None).cast("array<int>").alias("attacker_rolls"), F.lit(None).cast("array<int>").alias("defender_rolls"), "attacker_losses", "defender_losses",
    )
    return {"zones": zones.select(state["zones"].columns), "players": players, "battles": fights}
