"""Board analytics for every territory owner at once.

The zone adjacency edges are joined to the zone snapshot on both ends; every report is then
an aggregate or a ranking per owner. Owners are clans or players alike (opaque keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG, GameConfig
from stridegrid.functions.text import non_empty
from stridegrid.operators.ranking import global_rank, rank_within


def board(zones: DataFrame) -> DataFrame:
    """``(zone_id, owner, d)``: owner null when free, garrison null as 0."""
    return zones.select(
        F.col("id").alias("zone_id"),
        F.when(non_empty(F.col("owner_clan_id")), F.col("owner_clan_id")).alias("owner"),
        F.coalesce(F.col("defense_level"), F.lit(0)).cast("bigint").alias("d"),
    )


def edge_board(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with both ends' owner and garrison: ``zone_id, owner, d, neighbor_id, n_owner, n_d``."""
    b = board(zones)
    nb = b.select(F.col("zone_id").alias("neighbor_id"), F.col("owner").alias("n_owner"), F.col("d").alias("n_d"))
    return edges.select("zone_id", "neighbor_id").join(b, "zone_id").join(nb, "neighbor_id")


def owner_counts(zones: DataFrame) -> DataFrame:
    return board(zones).where(F.col("owner").isNotNull()).groupBy("owner").agg(
        F.count("*").alias("zones"), F.sum("d").alias("armies")
    )


def territory_standings(zones: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = owner_counts(zones)
    totals = board(zones).agg(
        F.count_if(F.col("owner").isNotNull()).alias("_owned"), F.count_if(F.col("owner").isNull()).alias("free_zones")
    )
    ranked = global_rank(counts.withColumn("_neg", -F.col("zones")), ["_neg", "owner"], "_r")
    j = ranked.crossJoin(F.broadcast(totals))  # one row
    rank = (F.col("_r") + 1).cast("int")
    return j.select(
        "owner", "zones", F.col("armies").cast("bigint").alias("armies"),
        (F.col("_owned") - F.col("zones")).alias("enemy_zones"), "free_zones",
        rank.alias("rank"), ((rank == 1) & (F.col("zones") >= cfg.win_zones)).alias("winner"),
    )


def border_pressure(zones: DataFrame, edges: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    eb = edge_board(zones, edges)
    enemy = F.when(F.col("n_owner").isNotNull() & (F.col("n_owner") != F.col("owner")), F.col("n_d")).otherwise(F.lit(0))
    sums = eb.where(F.col("owner").isNotNull()).groupBy("zone_id").agg(F.sum(enemy).alias("_enemy"))
    owned = board(zones).where(F.col("owner").isNotNull())
    j = owned.join(sums, "zone_id", "left")
    own = F.when(F.col("d") == 0, F.lit(1)).otherwise(F.col("d"))
    ea = F.coalesce(F.col("_enemy"), F.lit(0)).cast("bigint")
    ratio = ea / F.greatest(own, F.lit(1))
    return j.select("zone_id", "owner", ea.alias("enemy_armies"), ratio.alias("ratio"),
                    (ratio >= cfg.critical_pressure).alias("critical"))


def _expansions(zones: DataFrame, edges: DataFrame) -> DataFrame:
    eb = edge_board(zones, edges).where(F.col("owner").isNull())  # free zone at zone_id
    per_free = eb.groupBy("zone_id").agg(
        F.count("*").alias("degree"), F.count_if(F.col("n_owner").isNotNull()).alias("owned_nb")
    )
    per_owner = eb.where(F.col("n_owner").isNotNull()).groupBy("zone_id", F.col("n_owner").alias("owner")).agg(
        F.count("*").alias("mine")
    )
    j = per_owner.join(per_free, "zone_id")
    score = (3 * (F.col("owned_nb") - F.col("mine")) + F.col("degree")).cast("double")
    return j.select("owner", "zone_id", score.alias("score"))


def expansion_targets(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Free zones next to each owner's, the best scored first."""
    return rank_within(_expansions(zones, edges), "owner", [F.desc("score"), F.asc("zone_id")])


def _attacks(zones: DataFrame, edges: DataFrame, cfg: GameConfig) -> DataFrame:
    eb = edge_board(zones, edges)
    pairs = eb.where(
        F.col("owner").isNotNull() & (F.col("d") >= cfg.min_garrison) & F.col("n_owner").isNotNull()
        & (F.col("n_owner") != F.col("owner"))
    )
    counts = owner_counts(zones).select(F.col("owner").alias("n_owner"), F.col("zones").alias("t_zones"))
    # The two biggest owners: the leader among "other owners" is the first that is not me.
    top2 = counts.orderBy(F.desc("t_zones"), F.asc("n_owner")).limit(2).select(
        F.col("n_owner").alias("cand"), F.col("t_zones").alias("cand_zones"),
    ).withColumn("pos", F.row_number().over(Window.orderBy(F.desc("cand_zones"), F.asc("cand"))))
    top = top2.agg(
        F.max_by("cand", F.when(F.col("pos") == 1, 1)).alias("first"),
        F.max_by("cand", F.when(F.col("pos") == 2, 1)).alias("second"),
    )
    j = pairs.join(counts, "n_owner", "left").crossJoin(F.broadcast(top))  # one row
    leader = F.when(F.col("first") != F.col("owner"), F.col("first")).otherwise(F.col("second"))
    margin = F.col("d") - F.col("n_d")
    cls = (
        F.when((F.col("t_zones") <= cfg.dying_rival_zones) & (margin >= 0), 1)
        .when((F.col("n_owner") == leader) & (margin >= cfg.crushing_margin), 2)
        .when(margin >= cfg.crushing_margin, 3)
        .when(margin > 0, 4)
        .when(margin == 0, 5)
    )
    return j.select(
        "owner", F.col("zone_id").alias("source"), F.col("neighbor_id").alias("target"), margin.alias("margin"),
        cls.cast("int").alias("class"), F.least(F.lit(3), F.col("d") - 1).cast("int").alias("dice"),
        F.col("n_d").alias("_td"), F.col("d").alias("_sd"),
    ).where(F.col("class").isNotNull())


def attack_options(zones: DataFrame, edges: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attacks open to each owner, the most promising first."""
    order = [F.asc("class"), F.asc("_td"), F.desc("_sd"), F.asc("target"), F.asc("source")]
    return rank_within(_attacks(zones, edges, cfg), "owner", order).drop("_td", "_sd")


def frontier_strongholds(zones: DataFrame, edges: DataFrame) -> DataFrame:
    eb = edge_board(zones, edges).where(F.col("owner").isNotNull())
    front = eb.where(F.col("n_owner").isNotNull() & (F.col("n_owner") != F.col("owner"))).select("zone_id").distinct()
    owned = board(zones).where(F.col("owner").isNotNull()).join(
        front.withColumn("frontier", F.lit(True)), "zone_id", "left"
    ).withColumn("frontier", F.coalesce("frontier", F.lit(False)))
    pick = F.struct((~F.col("frontier")).alias("a"), (-F.col("d")).alias("b"), F.col("zone_id").alias("c"))
    best = owned.groupBy("owner").agg(F.min_by(F.struct("zone_id", "d", "frontier"), pick).alias("s"))
    return best.select("owner", "s.zone_id", F.col("s.d").alias("armies"), "s.frontier")


def recommend_actions(zones: DataFrame, edges: DataFrame, players: DataFrame, clans: DataFrame,
                      cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    owners = owner_counts(zones).select("owner")
    pp = players.select(F.col("id").alias("owner"), F.coalesce("power_points", F.lit(0)).alias("_pp"), F.lit(True).alias("_isp"))
    cp = clans.select(F.col("id").alias("owner"), F.coalesce("total_power", F.lit(0)).alias("_cp"), F.lit(True).alias("_isc"))
    pool = F.coalesce(F.when(F.col("_isp"), F.col("_pp")), F.when(F.col("_isc"), F.col("_cp")), F.lit(0)).cast("bigint")
    crit = border_pressure(zones, edges, cfg).where("critical").groupBy("owner").agg(
        F.min_by("zone_id", F.struct((-F.col("ratio")).alias("r"), F.col("zone_id").alias("z"))).alias("_crit")
    )
    strong = frontier_strongholds(zones, edges).select("owner", F.col("zone_id").alias("_strong"))
    best = F.struct((-F.col("score")).alias("s"), "zone_id")
    exp1 = _expansions(zones, edges).groupBy("owner").agg(F.min_by("zone_id", best).alias("_exp"))
    att_rows = _attacks(zones, edges, cfg)
    if cfg.equal_odds_draw >= cfg.equal_odds_threshold:
        att_rows = att_rows.where(F.col("class") != 5)
    order = F.struct("class", "_td", (-F.col("_sd")).alias("s"), "target", "source")
    att1 = att_rows.groupBy("owner").agg(F.min_by(F.struct("target", "source"), order).alias("a")).select(
        "owner", F.col("a.target").alias("_att_t"), F.col("a.source").alias("_att_s")
    )
    j = owners.join(pp, "owner", "left").join(cp, "owner", "left").join(crit, "owner", "left") \
        .join(strong, "owner", "left").join(exp1, "owner", "left").join(att1, "owner", "left")
    p = F.col("pool")
    j = j.withColumn("pool", pool)
    action = (
        F.when((p >= 1) & F.col("_crit").isNotNull(), "fortify")
        .when(p >= 3, "fortify")
        .when((p >= 2) & F.col("_exp").isNotNull(), "conquer")
        .when(F.col("_att_t").isNotNull(), "attack")
        .when(p >= 1, "fortify")
        .otherwise("idle")
    )
    target = (
        F.when((p >= 1) & F.col("_crit").isNotNull(), F.col("_crit"))
        .when(p >= 3, F.col("_strong"))
        .when((p >= 2) & F.col("_exp").isNotNull(), F.col("_exp"))
        .when(F.col("_att_t").isNotNull(), F.col("_att_t"))
        .when(p >= 1, F.col("_strong"))
    )
    is_attack = ~((p >= 1) & F.col("_crit").isNotNull()) & ~(p >= 3) & ~((p >= 2) & F.col("_exp").isNotNull()) & F.col("_att_t").isNotNull()
    return j.select("owner", "pool", action.alias("action"), target.alias("target"),
                    F.when(is_attack, F.col("_att_s")).alias("source"))


# Reference SQL (DuckDB dialect) for the standings.
TERRITORY_STANDINGS_SQL = """
WITH b AS (SELECT nullif(owner_clan_id, '') AS owner, coalesce(defense_level, 0) AS d FROM zones),
     c AS (SELECT owner, count(*) AS zones, sum(d) AS armies FROM b WHERE owner IS NOT NULL GROUP BY owner),
     t AS (SELECT count(owner) AS owned, count(*) - count(owner) AS free_zones FROM b)
SELECT c.owner, c.zones, c.armies, t.owned - c.zones AS enemy_zones, t.free_zones,
       CAST(row_number() OVER (ORDER BY c.zones DESC, c.owner) AS INTEGER) AS rank,
       (row_number() OVER (ORDER BY c.zones DESC, c.owner) = 1 AND c.zones >= 40) AS winner
FROM c, t
"""
