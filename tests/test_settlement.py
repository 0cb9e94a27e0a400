import itertools

from pyspark.sql import functions as F

from stridegrid.operators.settlement import _losses, apply_fortifications, settle_fortifications


def test_dice_pairs_ties_to_defender(spark):
    df = spark.createDataFrame([([6, 3, 1], [5, 3])], "a array<int>, b array<int>")
    al, dl = _losses(F.col("a"), F.col("b"))
    r = df.select(al.alias("al"), dl.alias("dl")).first()
    assert (r["al"], r["dl"]) == (1, 1)


def test_dice_distribution_three_against_two(spark):
    rolls = [(sorted(a, reverse=True), sorted(d, reverse=True))
             for a in itertools.product(range(1, 7), repeat=3) for d in itertools.product(range(1, 7), repeat=2)]
    df = spark.createDataFrame(rolls, "a array<int>, b array<int>")
    al, dl = _losses(F.col("a"), F.col("b"))
    counts = {(r["al"], r["dl"]): r["count"] for r in df.select(al.alias("al"), dl.alias("dl")).groupBy("al", "dl").count().collect()}
    assert counts == {(0, 2): 2890, (1, 1): 2611, (2, 0): 2275}


def test_fortifications_from_a_zone_to_itself_keep_the_zone(spark):
    zones = spark.createDataFrame(
        [("a", "A", "red", 9, 1, None), ("b", "B", "red", 5, 1, None), ("c", "C", None, None, 1, None)],
        "id string, name string, owner_clan_id string, defense_level long, value long, conquered_at timestamp",
    )
    players = spark.createDataFrame([("p", "red", 0)], "id string, clan_id string, power_points long")
    orders = spark.createDataFrame(
        [(1, "fortify", "p", "a", "a", 3, 1), (2, "fortify", "p", "b", "c", 2, 2), (3, "fortify", "p", "a", "b", 1, 3)],
        "order_id long, kind string, player_id string, from_zone_id string, zone_id string, amount long, at long",
    ).withColumn("ts", F.timestamp_seconds("at"))
    settled = settle_fortifications(orders, zones, players)
    assert {r.order_id: r.status for r in settled.collect()} == {1: "applied", 2: "applied", 3: "conflict"}
    after = [(r.id, r.owner_clan_id, r.defense_level) for r in apply_fortifications(zones, settled).collect()]
    assert sorted(after) == [("a", "red", 9), ("b", "red", 3), ("c", "red", 2)]
