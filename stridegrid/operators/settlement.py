"""Bulk settlement of game orders against one snapshot.

A table of orders is judged against one snapshot of zones and players. Each order gets a
status from the checks in the game's order; a valid order is applied only when it is the
earliest valid one, by ``(ts, order_id)``, among those touching the same zone or balance;
the others get ``conflict`` and may be resubmitted. The earliest key per zone or player is
a hash aggregate (map-side partial minimum), so a zone that a tenth of all orders target
costs no more than any other; it is joined back to the orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG, MISSIONS, GameConfig
from stridegrid.functions.text import non_empty
from stridegrid.operators.players import mission_catalogue, mission_raw_progress, owner_key
from stridegrid.session import stored


def _order_key() -> Column:
    return F.struct("ts", "order_id")


def _zone_state(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(
        F.col("id").alias(f"{prefix}_id"),
        F.when(non_empty(F.col("owner_clan_id")), F.col("owner_clan_id")).alias(f"{prefix}_owner"),
        F.coalesce(F.col("defense_level"), F.lit(0)).cast("bigint").alias(f"{prefix}_d"),
    )


def earliest_per(orders: DataFrame, touch: Column, name: str) -> DataFrame:
    """Per touched key (zone or player), the smallest ``(ts, order_id)`` among valid orders.
    ``touch`` is an array of keys an order touches."""
    return (
        orders.where(F.col("status") == "valid")
        .select(F.explode(F.array_distinct(touch)).alias(name), _order_key().alias("_k"))
        .groupBy(name).agg(F.min("_k").alias(f"_first_{name}"))
    )


def _apply_first(orders: DataFrame, touches: dict[str, list[str]]) -> DataFrame:
    """Replace status ``valid`` by ``applied`` when the order is the earliest valid one for every key it
    touches, else by ``conflict``. ``touches`` lists, for each sort of key, the columns that hold one."""
    out = orders.withColumn("_k", _order_key())
    wins, extra = F.col("status") == "valid", ["_k"]
    for name, columns in touches.items():
        first = earliest_per(orders, F.array(*columns), name)
        for i, column in enumerate(columns):
            key, least = f"_{name}{i}", f"_first{i}_{name}"
            out = out.join(first.select(F.col(name).alias(key), F.col(f"_first_{name}").alias(least)), F.col(column) == F.col(key), "left")
            wins &= F.col(least) == F.col("_k")
            extra += [key, least]
    status = F.when(F.col("status") != "valid", F.col("status")).when(wins, "applied").otherwise("conflict")
    return out.withColumn("status", status).drop(*extra)


def settle_placements(orders: DataFrame, zones: DataFrame, players: DataFrame, combined: DataFrame,
                      cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Placement orders: status and, when applied, the zone's new garrison and owner and the
    player's power. ``combined`` is the one-row current multiplier."""
    o = orders.where(F.col("kind") == "place")
    j = o.join(owner_key(players), "player_id", "left").join(_zone_state(zones, "z"), F.col("zone_id") == F.col("z_id"), "left")
    power = F.coalesce(F.col("power"), F.lit(0))
    status = (
        F.when(F.col("z_id").isNull(), "unknown_zone")
        .when(F.col("amount") > power, "insufficient_power")
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), "invalid_amount")
        .otherwise("valid")
    )
    judged = j.withColumn("power", power).withColumn("owner_key", F.coalesce("owner_key", "player_id")).withColumn("status", status)
    settled = _apply_first(judged, {"zone": ["zone_id"], "player": ["player_id"]})
    s = settled.crossJoin(F.broadcast(combined.select("combined")))  # one row
    eff = F.greatest(F.lit(1), F.bround(F.col("amount") * F.col("combined"), 0).cast("bigint"))
    applied = F.col("status") == "applied"
    return s.select(
        "order_id", "status",
        F.when(applied, eff).alias("effective"),
        F.when(applied, F.least(F.col("z_d") + eff, F.lit(cfg.max_defense).cast("bigint"))).alias("new_defense"),
        F.when(applied, F.col("owner_key")).alias("new_owner"),
        F.when(applied, F.greatest(F.lit(0), F.col("power") - F.col("amount"))).cast("bigint").alias("power_after"),
        "zone_id", "player_id",
    )


def settle_fortifications(orders: DataFrame, zones: DataFrame, players: DataFrame,
                          cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    o = orders.where(F.col("kind") == "fortify")
    j = (
        o.join(owner_key(players).select("player_id", "owner_key"), "player_id", "left")
        .join(_zone_state(zones, "s"), F.col("from_zone_id") == F.col("s_id"), "left")
        .join(_zone_state(zones, "t"), F.col("zone_id") == F.col("t_id"), "left")
    )
    key = F.coalesce(F.col("owner_key"), F.col("player_id"))
    status = (
        F.when(F.col("amount").isNull(), "invalid_amount")
        .when(F.col("s_id").isNull() | F.col("t_id").isNull(), "unknown_zone")
        .when(~F.col("s_owner").eqNullSafe(key), "not_owner")
        .when(F.col("s_d") - F.col("amount") < cfg.min_garrison, "garrison")
        .when(F.col("amount") <= 0, "invalid_amount")
        .otherwise("valid")
    )
    judged = j.withColumn("owner_key", key).withColumn("status", status)
    settled = _apply_first(judged, {"zone": ["from_zone_id", "zone_id"]})
    applied = F.col("status") == "applied"
    return settled.select(
        "order_id", "status",
        F.when(applied, F.col("s_d") - F.col("amount")).alias("source_after"),
        F.when(applied, F.col("t_d") + F.col("amount")).alias("target_after"),
        F.when(applied, F.col("owner_key")).alias("target_owner"),
        "from_zone_id", "zone_id",
    )


def settle_claims(orders: DataFrame, zones: DataFrame, players: DataFrame) -> DataFrame:
    o = orders.where(F.col("kind") == "claim")
    j = o.join(owner_key(players).select("player_id", "owner_key"), "player_id", "left").join(
        _zone_state(zones, "z"), F.col("zone_id") == F.col("z_id"), "left"
    )
    key = F.coalesce(F.col("owner_key"), F.col("player_id"))
    status = (
        F.when(F.col("z_id").isNull(), "unknown_zone")
        .when(F.col("z_owner") == key, "already_owned")
        .when(F.col("z_owner").isNotNull(), "owned_by_other")
        .otherwise("valid")
    )
    judged = j.withColumn("owner_key", key).withColumn("status", status)
    settled = _apply_first(judged, {"zone": ["zone_id"]})
    claimed = F.col("status") == "applied"
    return settled.select(
        "order_id", F.when(claimed, "claimed").otherwise(F.col("status")).alias("status"),
        F.when(claimed, F.col("owner_key")).alias("new_owner"),
        F.when(claimed, F.lit(0)).cast("bigint").alias("new_defense"),
        "zone_id",
    )


def validate_attacks(orders: DataFrame, zones: DataFrame, players: DataFrame, edges: DataFrame) -> DataFrame:
    o = orders.where(F.col("kind") == "attack")
    has_edges = edges.select(F.col("zone_id").alias("_src")).distinct().withColumn("_has_edges", F.lit(True))
    adj = edges.select(F.col("zone_id").alias("_e_src"), F.col("neighbor_id").alias("_e_dst")).withColumn("_adj", F.lit(True))
    j = (
        o.join(owner_key(players).select("player_id", "owner_key"), "player_id", "left")
        .join(_zone_state(zones, "s"), F.col("from_zone_id") == F.col("s_id"), "left")
        .join(_zone_state(zones, "t"), F.col("zone_id") == F.col("t_id"), "left")
        .join(has_edges, F.col("from_zone_id") == F.col("_src"), "left")
        .join(adj, (F.col("from_zone_id") == F.col("_e_src")) & (F.col("zone_id") == F.col("_e_dst")), "left")
    )
    key = F.coalesce(F.col("owner_key"), F.col("player_id"))
    dice = F.col("attacker_dice")
    status = (
        F.when(dice.isNull() | (dice < 1) | (dice > 3), "invalid_dice")
        .when(F.col("s_id").isNull() | F.col("t_id").isNull(), "unknown_zone")
        .when(~F.col("s_owner").eqNullSafe(key), "not_owner")
        .when(F.col("t_owner").eqNullSafe(key), "own_target")
        .when(F.col("_has_edges").isNotNull() & F.col("_adj").isNull(), "not_adjacent")
        .when(F.col("s_d") <= dice, "insufficient_armies")
        .otherwise("valid")
    )
    return j.withColumn("owner_key", key).withColumn("status", status)


def _losses(att: Column, dfn: Column) -> tuple[Column, Column]:
    """Attacker and defender losses of paired dice (both sorted descending, ties to the defender)."""
    pairs = F.arrays_zip(att.alias("a"), dfn.alias("b"))
    pairs = F.filter(pairs, lambda p: p.getField("a").isNotNull() & p.getField("b").isNotNull())
    def_loss = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda acc, p: acc + F.when(p.getField("a") > p.getField("b"), 1).otherwise(0))
    att_loss = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda acc, p: acc + F.when(p.getField("a") > p.getField("b"), 0).otherwise(1))
    return att_loss, def_loss


def settle_combat(validated: DataFrame) -> DataFrame:
    """Fights of valid attacks: the earliest valid attack per zone is fought; others conflict."""
    v = validated.where(F.col("status") == "valid")
    settled = _apply_first(v, {"zone": ["from_zone_id", "zone_id"]})
    s, t = F.col("s_d"), F.col("t_d")
    dice = F.col("attacker_dice")
    m = F.greatest(dice, F.lit(2)).cast("bigint")
    ddice = F.when(t >= 2, 2).otherwise(1)
    a = F.slice(F.sort_array(F.slice(F.coalesce("attacker_rolls", F.array()), 1, dice), asc=False), 1, dice)
    b = F.slice(F.sort_array(F.slice(F.coalesce("defender_rolls", F.array()), 1, ddice), asc=False), 1, ddice)
    att_loss, def_loss = _losses(a, b)
    fought = settled.withColumn("_al", att_loss).withColumn("_dl", def_loss)
    applied = F.col("status") == "applied"
    free = applied & (t == 0)
    conq = applied & (t > 0) & (t - F.col("_dl") <= 0)
    status = (
        F.when(~applied, F.col("status"))
        .when(free & (s > m), "conquered_free")
        .when(free, "too_weak")
        .otherwise("fought")
    )
    return fought.select(
        "order_id", status.alias("status"),
        F.when(free & (s > m), F.lit(0).cast("bigint")).when(applied & (t > 0), F.col("_al")).alias("attacker_losses"),
        F.when(free & (s > m), F.lit(0).cast("bigint")).when(applied & (t > 0), F.col("_dl")).alias("defender_losses"),
        F.when(free & (s > m), F.lit(True)).when(applied & (t > 0), conq).alias("conquered"),
        F.when(free & (s > m), s - m).when(conq, F.greatest(F.lit(0), s - F.col("_al") - m))
        .when(applied & (t > 0), s - F.col("_al")).alias("source_after"),
        F.when(free & (s > m), m).when(conq, m).when(applied & (t > 0), t - F.col("_dl")).alias("target_after"),
        F.when((free & (s > m)) | conq, F.col("player_id")).alias("new_owner"),
        "from_zone_id", "zone_id", "player_id", "ts", a.alias("attacker_rolls"), b.alias("defender_rolls"),
        F.col("owner_key").alias("attacker"), F.col("t_owner").alias("defender"), s.alias("source_before"), t.alias("target_before"),
    )


def settle_expired_battles(battles: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    due = battles.where((F.col("result") == "ongoing") & F.col("ends_at").isNotNull() & (F.col("ends_at") <= ts))
    first = due.groupBy("zone_id").agg(F.min(F.struct("ends_at", "id")).alias("_first"))
    z = zones.select(F.col("id").alias("_zid"), F.col("owner_clan_id").alias("_zowner"), F.col("defense_level").alias("_zd"))
    first = first.withColumnRenamed("zone_id", "_fid")
    j = due.join(first, F.col("zone_id").eqNullSafe(F.col("_fid")), "left").join(z, F.col("zone_id") == F.col("_zid"), "left")
    judged = F.struct("ends_at", "id") == F.col("_first")
    no_dice = (F.coalesce(F.size("attacker_rolls"), F.lit(0)) <= 0) | (F.coalesce(F.size("defender_rolls"), F.lit(0)) <= 0)
    d = F.coalesce(F.col("_zd"), F.lit(0))
    ar = F.element_at("attacker_rolls", 1) + F.floor(F.coalesce("attacker_power", F.lit(0)) / 10)
    dr = F.element_at("defender_rolls", 1) + F.floor(F.coalesce("defender_power", F.lit(0)) / 10) + 2 * d
    resolved = judged & ~no_dice
    win = ar > dr
    known = F.col("_zid").isNotNull()
    return j.select(
        F.col("id").alias("battle_id"),
        F.when(~judged, "conflict").when(no_dice, "no_dice").otherwise("resolved").alias("status"),
        F.when(resolved, F.when(win, "attacker_wins").otherwise("defender_wins")).alias("result"),
        F.when(resolved, ar).cast("bigint").alias("attacker_roll"),
        F.when(resolved, dr).cast("bigint").alias("defender_roll"),
        F.when(resolved & known, F.when(win, F.col("attacker_clan_id")).otherwise(F.col("_zowner"))).alias("owner_after"),
        F.when(resolved & known, F.when(win, F.lit(0)).otherwise(F.least(d + 1, F.lit(10)))).cast("bigint").alias("defense_after"),
        "zone_id",
    )


def settle_mission_claims(orders: DataFrame, players: DataFrame, syncs: DataFrame, zones: DataFrame,
                          battles: DataFrame, claims: DataFrame) -> DataFrame:
    spark = orders.sparkSession
    o = orders.where(F.col("kind") == "mission").drop("kind").withColumn("day", F.to_date("ts"))
    cat = F.broadcast(mission_catalogue(spark))  # five rows
    pairs = o.select(F.col("player_id").alias("user_id"), "day").distinct()
    raw = mission_raw_progress(players, syncs, zones, battles, pairs)
    done = claims.select(F.col("user_id").alias("player_id"), "mission_id", F.col("date").alias("day"), F.lit(True).alias("_claimed")).distinct()
    j = (
        o.join(cat, "mission_id", "left")
        .join(done, ["player_id", "mission_id", "day"], "left")
        .join(raw.withColumnRenamed("user_id", "player_id"), ["player_id", "day", "kind"], "left")
    )
    status = (
        F.when(F.col("target").isNull(), "unknown_mission")
        .when(F.col("_claimed").isNotNull(), "already_claimed")
        .when(F.coalesce(F.col("raw"), F.lit(0)) < F.col("target"), "not_done")
        .otherwise("valid")
    )
    judged = j.withColumn("status", status).withColumn("_claim_key", F.concat_ws("|", "player_id", "mission_id", F.col("day").cast("string")))
    settled = _apply_first(judged, {"claim": ["_claim_key"]})
    granted = F.col("status") == "applied"
    return settled.select(
        "order_id", F.when(granted, "granted").otherwise(F.col("status")).alias("status"),
        F.when(granted, F.col("reward_power")).otherwise(F.lit(0)).cast("bigint").alias("reward_power"),
        F.when(granted, F.col("reward_gold")).otherwise(F.lit(0)).cast("bigint").alias("reward_gold"),
        "player_id", "mission_id", "day", "ts",
    )


def apply_zone_changes(zones: DataFrame, changes: DataFrame) -> DataFrame:
    """Next zone snapshot: ``changes`` has ``(zone_id, new_owner, new_defense)`` with at most
    one row per zone (the settlement rules apply one order per zone); null owner keeps it."""
    c = changes.select(F.col("zone_id").alias("_cid"), F.col("new_owner").alias("_o"), F.col("new_defense").alias("_d"))
    j = zones.join(c, zones["id"] == F.col("_cid"), "left")
    changed = F.col("_cid").isNotNull()
    return j.select(
        zones["id"], zones["name"],
        F.when(changed & F.col("_o").isNotNull(), F.col("_o")).otherwise(zones["owner_clan_id"]).alias("owner_clan_id"),
        F.when(changed, F.col("_d")).otherwise(zones["defense_level"]).alias("defense_level"),
        zones["value"], zones["conquered_at"],
    )


def apply_fortifications(zones: DataFrame, settled: DataFrame) -> DataFrame:
    """Next zone snapshot after the applied moves; armies sent from a zone to itself change nothing."""
    moves = settled.where((F.col("status") == "applied") & (F.col("from_zone_id") != F.col("zone_id")))
    left = moves.select(F.col("from_zone_id").alias("zone_id"), F.lit(None).cast("string").alias("new_owner"),
                        F.col("source_after").alias("new_defense"))
    reached = moves.select("zone_id", F.col("target_owner").alias("new_owner"), F.col("target_after").alias("new_defense"))
    return apply_zone_changes(zones, left.unionByName(reached))


# What settled orders leave behind. Each function takes the tables that it changes and returns their next state.


def after_placements(zones: DataFrame, players: DataFrame, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Garrisons and owners of the zones placed on, and the power that players have left."""
    applied = settled.where(F.col("status") == "applied")
    power = applied.select(F.col("player_id").alias("id"), F.col("power_after").alias("_power"))
    spent = players.join(power, "id", "left").withColumn("power_points", F.coalesce("_power", "power_points"))
    return apply_zone_changes(zones, applied.select("zone_id", "new_owner", "new_defense")), spent.select(players.columns)


def after_claims(zones: DataFrame, settled: DataFrame) -> DataFrame:
    return apply_zone_changes(zones, settled.where(F.col("status") == "claimed").select("zone_id", "new_owner", "new_defense"))


def after_combat(zones: DataFrame, battles: DataFrame, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zones after all attacks, and a battle row for each one that was fought."""
    done = settled.where(F.col("status").isin("fought", "conquered_free"))
    source = done.select(F.col("from_zone_id").alias("zone_id"), F.lit(None).cast("string").alias("new_owner"), F.col("source_after").alias("new_defense"))
    changes = source.unionByName(done.select("zone_id", "new_owner", F.col("target_after").alias("new_defense")))
    fought = settled.where(F.col("status") == "fought").select(
        F.concat(F.lit("order-"), F.col("order_id").cast("string")).alias("id"), "zone_id",
        F.col("attacker").alias("attacker_clan_id"), F.col("defender").alias("defender_clan_id"),
        F.col("ts").alias("started_at"), F.col("ts").alias("ends_at"),
        F.when(F.col("conquered"), "attacker_wins").otherwise("defender_wins").alias("result"),
        F.col("source_before").alias("attacker_power"), F.col("target_before").alias("defender_power"),
        "attacker_rolls", "defender_rolls", "attacker_losses", "defender_losses",
    )
    return apply_zone_changes(zones, changes), battles.unionByName(fought)


def after_expired_battles(battles: DataFrame, zones: DataFrame, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results of the battles that were resolved, and their zones."""
    resolved = settled.where(F.col("status") == "resolved")
    results = resolved.select(F.col("battle_id").alias("id"), F.col("result").alias("_result"))
    ended = battles.join(results, "id", "left").withColumn("result", F.coalesce("_result", "result"))
    known = resolved.where(F.col("defense_after").isNotNull())
    changes = known.select("zone_id", F.col("owner_after").alias("new_owner"), F.col("defense_after").alias("new_defense"))
    return ended.select(battles.columns), apply_zone_changes(zones, changes)


def after_mission_claims(players: DataFrame, claims: DataFrame, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Players with their rewards, and a claim row for each mission that was granted."""
    granted = settled.where(F.col("status") == "granted")
    sums = granted.groupBy(F.col("player_id").alias("id")).agg(F.sum("reward_power").alias("_power"), F.sum("reward_gold").alias("_gold"))
    grown = lambda column, more: F.when(F.col(more).isNull(), F.col(column)).otherwise(F.coalesce(column, F.lit(0)) + F.col(more))
    paid = players.join(sums, "id", "left").withColumns({"power_points": grown("power_points", "_power"), "gold": grown("gold", "_gold")})
    rows = granted.select(F.col("player_id").alias("user_id"), "mission_id", F.col("day").alias("date"), F.col("ts").alias("claimed_at"))
    return paid.select(players.columns), claims.unionByName(rows)


def settle_order_book(orders: DataFrame, state: dict[str, DataFrame], combined: DataFrame, edges: DataFrame, syncs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One round of mixed orders: ``(order_id, kind, status)`` of each, and the tables after it.

    Placements, claims, attacks, fortifications and mission claims are settled in this order, each kind on the
    ``state`` (``zones``, ``players``, ``battles``, ``mission_claims``) that the kinds before it left. Orders of
    any other kind get ``unknown_kind`` and change nothing.
    """
    zones, players, battles, claims = (state[name] for name in ("zones", "players", "battles", "mission_claims"))
    statuses = []

    def judged(kind: str, settled: DataFrame) -> DataFrame:
        settled = stored(settled, f"settled-{kind}")
        statuses.append(settled.select("order_id", F.lit(kind).alias("kind"), "status"))
        return settled

    placed = judged("place", settle_placements(orders, zones, players, combined))
    zones, players = after_placements(zones, players, placed)
    zones = stored(zones, "zones")
    zones = stored(after_claims(zones, judged("claim", settle_claims(orders, zones, players))), "zones")
    attacks = stored(validate_attacks(orders, zones, players, edges), "attacks")
    refused = attacks.where(F.col("status") != "valid").select("order_id", F.lit("attack").alias("kind"), "status")
    zones, battles = after_combat(zones, battles, judged("attack", settle_combat(attacks)))
    zones = stored(zones, "zones")
    zones = stored(apply_fortifications(zones, judged("fortify", settle_fortifications(orders, zones, players))), "zones")
    missions = judged("mission", settle_mission_claims(orders, players, syncs, zones, battles, claims))
    players, claims = after_mission_claims(players, claims, missions)
    known = F.coalesce(F.col("kind").isin("place", "claim", "attack", "fortify", "mission"), F.lit(False))
    others = orders.where(~known).select("order_id", "kind", F.lit("unknown_kind").alias("status"))
    result = reduce(DataFrame.unionByName, [*statuses, refused, others])
    return result, {"zones": zones, "players": players, "battles": battles, "mission_claims": claims}
