"""Summary of finished matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_summary(matches: DataFrame) -> DataFrame:
    """Per seated player: matches, wins, win rate, and average zones, moves and duration.

    The owner with the most zones wins, seated or not; a shared lead gives nobody a win. Seated players
    missing from ``owners`` hold no zones. Null moves and durations don't count in the averages.
    """
    most = F.array_max(F.transform("owners", lambda o: F.coalesce(o["zones"], F.lit(0))))
    seats = matches.select(
        F.explode(F.array_distinct("players")).alias("player_id"), "owners", "moves", "duration_s", most.alias("most"),
    ).where("player_id is not null")
    own = F.aggregate(
        F.coalesce(F.filter("owners", lambda o: o["owner"] == F.col("player_id")), F.expr("slice(owners, 1, 0)")),
        F.lit(0).cast("bigint"), lambda total, o: total + F.coalesce(o["zones"], F.lit(0)),
    )
    leaders = F.size(F.filter("owners", lambda o: o["zones"] == F.col("most")))
    rows = seats.withColumn("zones", F.coalesce(own, F.lit(0))).withColumn(
        "won", F.coalesce((F.col("most") > 0) & (F.col("zones") == F.col("most")) & (leaders == 1), F.lit(False)).cast("int")
    )
    return rows.groupBy("player_id").agg(
        F.count("*").alias("matches"),
        F.sum("won").alias("wins"),
        F.avg("won").alias("win_rate"),
        F.avg("zones").alias("avg_zones"),
        F.avg("moves").alias("avg_moves"),
        F.avg("duration_s").alias("avg_duration_s"),
    )
