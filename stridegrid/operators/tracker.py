"""Daily step-tracker feeds: flattening, name resolution, step estimates and ingest markers.

A feed row is one fetched document with its movements as an array in recorded order. The
previous element needed by the step estimate is read from the same array, so the
estimate needs no window and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridegrid.functions.text import non_empty
from stridegrid.functions.timeparse import iso_timestamp

WILDCARD = "*"
STRIDE_M = 0.7
DEFAULT_SPEED_MPS = 1.3
FIRST_GAP_S = 60.0


def _first_non_empty(*cols):
    return F.coalesce(*[F.when(non_empty(c), c) for c in cols])


def explode_movements(feeds: DataFrame) -> DataFrame:
    """One row per movement element with its 0-based ``pos`` and the previous element's
    timestamp text (``_prev_text``) from the same array."""
    return feeds.select(
        "feed_id", "user", "date", F.posexplode("movements").alias("pos", "m"),
        "movements",
    ).select(
        "feed_id", "user", "date", F.col("pos").cast("int").alias("pos"), "m",
        F.when(F.col("pos") > 0, F.element_at("movements", F.col("pos").cast("int")).getField("timestamp")).alias("_prev_text"),
    )


def flatten_tracker_feeds(feeds: DataFrame) -> DataFrame:
    ex = explode_movements(feeds)
    return ex.select(
        "feed_id", "pos", "date",
        _first_non_empty(F.col("m.user"), F.col("m.username"), F.col("user")).alias("tracker_user"),
        iso_timestamp(F.col("m.timestamp")).alias("ts"),
        F.col("m.latitude").alias("latitude"),
        F.col("m.longitude").alias("longitude"),
        F.coalesce(F.col("m.speed_mps"), F.lit(0.0)).alias("speed_mps"),
        F.col("m.step_count").alias("step_count"),
    )


def resolve_players(flat: DataFrame, names: DataFrame) -> DataFrame:
    """Exact-name lookup, then the wildcard entry. The wildcard side has at most one row
    (names are unique), so it is broadcast."""
    wildcard = names.where(F.col("tracker_user") == WILDCARD).select(F.col("player_id").alias("_wild"))
    exact = names.where(F.col("tracker_user") != WILDCARD).select(
        F.col("tracker_user").alias("_name"), F.col("player_id").alias("_pid")
    )
    j = flat.join(exact, flat["tracker_user"] == exact["_name"], "left").join(F.broadcast(wildcard), how="left")
    return j.select(*flat.columns, F.coalesce(F.col("_pid"), F.col("_wild")).alias("player_id"))


def estimate_steps(feeds: DataFrame) -> DataFrame:
    """``(feed_id, pos, steps_delta)``: the recorded count, else speed x gap / stride."""
    ex = explode_movements(feeds)
    ts = iso_timestamp(F.col("m.timestamp"))
    prev = iso_timestamp(F.col("_prev_text"))
    gap = F.when(F.col("pos") == 0, F.lit(FIRST_GAP_S)).otherwise(
        F.when(ts.isNull() | prev.isNull(), F.lit(0.0)).otherwise(
            F.greatest(F.lit(0.0), (F.unix_micros(ts) - F.unix_micros(prev)) / F.lit(1e6))
        )
    )
    speed = F.coalesce(F.col("m.speed_mps"), F.lit(DEFAULT_SPEED_MPS))
    est = F.greatest(F.lit(0), F.floor(speed * gap / F.lit(STRIDE_M))).cast("bigint")
    return ex.select(
        "feed_id", "pos",
        F.coalesce(F.col("m.step_count"), est).alias("steps_delta"),
    )


def skip_ingested(feeds: DataFrame, markers: DataFrame | None = None, force: bool = False) -> DataFrame:
    """Ingest markers of the feeds to ingest: per (user, date) the earliest fetch, unless the
    pair is already in ``markers`` (and ``force`` is off)."""
    from pyspark.sql import Window

    w = Window.partitionBy("user", "date").orderBy("fetched_at", "feed_id")
    first = feeds.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    if markers is not None and not force:
        done = markers.select("user", "date")
        first = first.join(done, first["user"].eqNullSafe(done["user"]) & first["date"].eqNullSafe(done["date"]), "left_anti")
    events = F.size(F.filter(F.coalesce("movements", F.array()), lambda m: iso_timestamp(m.getField("timestamp")).isNotNull()))
    return first.select(
        "feed_id", "user", "date", "source_repo",
        events.cast("bigint").alias("published_events"),
        F.concat(F.col("date"), F.lit("-"), F.substring(F.sha2(F.col("feed_id").cast("string"), 256), 1, 12)).alias("fingerprint"),
    )


def tracker_events(feeds: DataFrame, names: DataFrame, markers: DataFrame) -> DataFrame:
    """Movement events of the feeds named in ``markers``: resolved player, estimated steps,
    one per element with a timestamp."""
    chosen = feeds.join(markers.select("feed_id"), "feed_id", "left_semi")
    flat = resolve_players(flatten_tracker_feeds(chosen), names)
    steps = estimate_steps(chosen)
    return flat.where(F.col("ts").isNotNull()).join(steps, ["feed_id", "pos"]).select(
        "feed_id", "pos", "player_id", "ts", "latitude", "longitude", "speed_mps", "steps_delta",
        F.lit("real").alias("source"),
    )


def encode_movement_events(events: DataFrame) -> DataFrame:
    """Movement-topic messages of tracker events, keyed by ``(feed_id, pos)``."""
    from stridegrid.functions.timeparse import iso_utc_text

    body = F.struct(
        "player_id", iso_utc_text(F.col("ts")).alias("timestamp"), "latitude", "longitude",
        "steps_delta", "speed_mps", "source",
    )
    return events.select("feed_id", "pos", F.to_json(body).alias("value"))
