"""Scoring of steps from all sources together: app messages, manual syncs and tracker feeds.

They share a player's anchor, periods and caps, so they are scored as one history in order of arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG, GameConfig
from stridegrid.functions.text import non_empty
from stridegrid.operators.parse import with_source
from stridegrid.operators.ranking import global_rank
from stridegrid.operators.scoring import attach_multiplier_visible, fold_by_player

_ORDER = ["publish_ts", "kind", "number", "name", "pos"]


def all_events(moves: DataFrame, syncs: DataFrame, tracked: DataFrame, feeds: DataFrame) -> DataFrame:
    """Usable events of all sources, with ``seq`` numbered in order of arrival.

    ``moves``: usable movement rows, one per message. ``tracked``: movement events of ``feeds``. Of equal arrivals,
    messages come first, then syncs, then tracker events. Events without a player or with negative steps are left out.
    """
    where = ["latitude", "longitude"]
    nowhere = [F.lit(None).cast("double").alias(c) for c in where]
    none = F.lit(None)
    key = lambda kind, number=none, name=none, pos=none: [F.lit(kind).alias("kind"), number.cast("long").alias("number"), name.cast("string").alias("name"), pos.cast("int").alias("pos")]
    app = (moves if "source" in moves.columns else with_source(moves)).select("player_id", "publish_ts", "ts", *where, "steps_delta", "source", *key(0, F.col("seq")))
    manual = syncs.where("steps > 0").select(
        F.col("user_id").alias("player_id"), F.col("timestamp").alias("publish_ts"), F.col("timestamp").alias("ts"), *nowhere,
        F.col("steps").alias("steps_delta"), F.lit("backend_sync").alias("source"), *key(1, name=F.col("id")),
    )
    arrived = tracked.join(feeds.select("feed_id", F.col("fetched_at").alias("publish_ts")), "feed_id")
    tracker = arrived.select("player_id", "publish_ts", "ts", *where, "steps_delta", "source", *key(2, F.col("feed_id"), pos=F.col("pos")))
    events = reduce(DataFrame.unionByName, [app, manual, tracker]).where(non_empty(F.col("player_id")) & (F.col("steps_delta") >= 0))
    return global_rank(events, _ORDER, "seq").drop(*_ORDER[1:])


def score_all_sources(events: DataFrame, readings: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each source earned per player; a reading counts if it was published by the event's arrival."""
    scored = fold_by_player(attach_multiplier_visible(events, readings), cfg, ("source",))
    total = lambda column: F.coalesce(F.sum(F.when(F.col("accepted"), F.col(column))), F.lit(0)).cast("long").alias(column)
    return scored.groupBy("player_id", "source").agg(
        F.count("*").alias("events"), F.count_if(~F.col("accepted")).alias("rejected"),
        total("steps_delta"), total("armies_earned"), F.count_if(F.col("accepted") & F.col("capped")).alias("capped"),
    ).withColumnsRenamed({"steps_delta": "steps", "armies_earned": "armies"})
