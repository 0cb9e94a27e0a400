"""Scoring of movements: anti-cheat speed gate, environment multiplier, step and army caps.

The gate is a true recurrence: an event is measured from the player's last *accepted*
event, so a rejected fix never moves the anchor. It cannot be written with ``lag``. The
plan therefore sorts events by player and arrival and runs a streaming fold over Arrow
batches whose state is a handful of scalars. Periods and caps are folded in the same pass.
The same kernel drives the streaming job, so batch and stream agree by construction.

A very active player fills several partitions. The state in which each of them begins is found
from summaries of stretches of events:

* The anchor after a stretch hardly ever depends on the one before it, since any two runs of the
  gate agree from the first event on that both accept. Each stretch is run with the anchor its
  predecessor left, and again only if that one has changed since.
* Steps and armies of a period grow up to a cap. A stretch turns an amount ``x`` into
  ``min(x + total, top)``, and two such steps in a row are again one of the same form, so a scan over the
  summaries gives the amount at the start of each stretch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridegrid.config import DEFAULT_CONFIG, GameConfig
from stridegrid.functions.geo import haversine_py
from stridegrid.functions.numeric import round_half_up
from stridegrid.operators.asof import Timelines
from stridegrid.operators.stretches import PART, Continued, continued, in_stretches, with_previous
from stridegrid.operators.visibility import latest_visible

US = 1_000_000


STATE = "struct<anchor_ts:bigint,anchor_lat:double,anchor_lon:double,steps_used:bigint,armies_used:bigint>"
"""A player's state as a column."""


@dataclass
class PlayerState:
    """Per-player scoring state: gate anchor, current period and what it granted."""

    anchor_ts: int | None = None
    anchor_lat: float | None = None
    anchor_lon: float | None = None
    last_accepted_ts: int | None = None
    steps_used: int = 0
    armies_used: int = 0
    last_seq: int | None = None

    @classmethod
    def of(cls, row: dict) -> PlayerState:
        """The state that a ``STATE`` column holds; the anchor is always the last accepted event."""
        return cls(row["anchor_ts"], row["anchor_lat"], row["anchor_lon"], row["anchor_ts"], row["steps_used"], row["armies_used"])


def score_event(state: PlayerState, ts: int, lat: float | None, lon: float | None, steps: int,
                mult: float, cfg: GameConfig) -> tuple:
    """Advance ``state`` by one event (times in microseconds).

    Returns ``(accepted, distance_m, speed_kmh, allowed, armies_earned, armies_after, capped)``;
    the last four are None for a rejected event.
    """
    if state.anchor_ts is None or lat is None or lon is None or state.anchor_lat is None or state.anchor_lon is None:
        distance = 0.0
        speed = 0.0
    else:
        distance = haversine_py(state.anchor_lat, state.anchor_lon, lat, lon, cfg.earth_radius_m)
        dt = max(1e-6, (ts - state.anchor_ts) / US)
        speed = distance / dt * 3.6
    if speed > cfg.speed_limit_kmh:
        return False, distance, speed, None, None, None, None
    state.anchor_ts, state.anchor_lat, state.anchor_lon = ts, lat, lon
    if state.last_accepted_ts is None or ts - state.last_accepted_ts >= cfg.reset_hours * 3600 * US:
        state.steps_used = 0
        state.armies_used = 0
    state.last_accepted_ts = ts
    allowed = min(steps, max(0, cfg.step_cap - state.steps_used))
    raw = math.trunc((allowed // cfg.steps_per_army) * mult)
    remaining = max(0, cfg.army_cap - state.armies_used)
    earned = min(raw, remaining)
    capped = allowed < steps or raw > remaining
    state.steps_used += allowed
    state.armies_used += earned
    return True, distance, speed, allowed, earned, state.armies_used, capped


FOLD_INPUT = ["player_id", "publish_ts", "seq", "ts", "latitude", "longitude", "steps_delta", "env_multiplier"]

FOLD_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("steps_in", T.LongType()),
    T.StructField("env_multiplier", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("steps_delta", T.LongType()),
    T.StructField("armies_earned", T.LongType()),
    T.StructField("armies_today_after", T.LongType()),
    T.StructField("capped", T.BooleanType()),
    T.StructField("steps_today_after", T.LongType()),
])


def _fold(cfg: GameConfig, extra: tuple[str, ...], out_schema: pa.Schema, starts: dict[int, PlayerState]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        state = PlayerState()
        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            pid = cols["player_id"].to_pylist()
            seq = cols["seq"].to_pylist()
            ts = cols["ts"].cast(pa.int64()).to_pylist()
            lat = cols["latitude"].to_pylist()
            lon = cols["longitude"].to_pylist()
            steps = cols["steps_delta"].to_pylist()
            mult = cols["env_multiplier"].to_pylist()
            known = cols["state"].to_pylist() if "state" in cols else None
            keep = []
            out = {k: [] for k in ("accepted", "distance_m", "speed_kmh", "steps_delta", "armies_earned",
                                   "armies_today_after", "capped", "env_multiplier", "steps_today_after")}
            for i in range(batch.num_rows):
                if pid[i] != current:
                    begun = starts.get(cols[PART][0].as_py()) if current is None else None
                    current = pid[i]
                    state = replace(begun) if begun else PlayerState()
                elif seq[i] == state.last_seq:
                    continue  # a redelivered copy of the previous message
                if known is not None and known[i] is not None:
                    state = PlayerState.of(known[i])
                    continue
                state.last_seq = seq[i]
                m = mult[i] if mult[i] is not None else cfg.neutral_multiplier
                res = score_event(state, ts[i], lat[i], lon[i], steps[i], m, cfg)
                keep.append(i)
                for key, val in zip(("accepted", "distance_m", "speed_kmh", "steps_delta", "armies_earned",
                                     "armies_today_after", "capped"), res):
                    out[key].append(val)
                out["env_multiplier"].append(m)
                out["steps_today_after"].append(state.steps_used if res[0] else None)
            idx = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    cols["seq"].take(idx), cols["player_id"].take(idx), cols["publish_ts"].take(idx),
                    cols["ts"].take(idx), cols["latitude"].take(idx), cols["longitude"].take(idx),
                    cols["steps_delta"].take(idx),
                    pa.array(out["env_multiplier"], pa.float64()),
                    pa.array(out["accepted"], pa.bool_()),
                    pa.array(out["distance_m"], pa.float64()),
                    pa.array(out["speed_kmh"], pa.float64()),
                    pa.array(out["steps_delta"], pa.int64()),
                    pa.array(out["armies_earned"], pa.int64()),
                    pa.array(out["armies_today_after"], pa.int64()),
                    pa.array(out["capped"], pa.bool_()),
                    pa.array(out["steps_today_after"], pa.int64()),
                ] + [cols[c].take(idx) for c in extra],
                schema=out_schema,
            )

    return run


_ARROW_TYPES = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.StringType(): pa.string(),
    T.DoubleType(): pa.float64(),
    T.BooleanType(): pa.bool_(),
    T.TimestampType(): pa.timestamp("us", tz="UTC"),
}


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType]) for f in schema.fields])


@dataclass
class Stretch:
    """What a run of events does to its player's state: the state after it, given the one before.

    ``begins`` says whether a new period starts in it. Since then, or since its start, amounts ``x`` of steps
    and armies became ``min(x + total, top)``.
    """

    state: PlayerState
    begins: bool = False
    steps: tuple[int, int] = (0, 2**62)
    armies: tuple[int, int] = (0, 2**62)

    def add(self, ts: int, lat: float | None, lon: float | None, steps: int, mult: float, cfg: GameConfig) -> None:
        last = self.state.last_accepted_ts
        accepted, _, _, allowed, *_ = score_event(self.state, ts, lat, lon, steps, mult, cfg)
        if not accepted:
            return
        if last is None or ts - last >= cfg.reset_hours * 3600 * US:
            self.begins, self.steps, self.armies = True, (0, 2**62), (0, 2**62)
        raw = math.trunc((allowed // cfg.steps_per_army) * mult)
        self.steps = self.steps[0] + steps, min(self.steps[1] + steps, cfg.step_cap)
        self.armies = self.armies[0] + raw, min(self.armies[1] + raw, cfg.army_cap)

    def restart(self, state: PlayerState) -> None:
        """Go on from a known state, whatever came before."""
        self.state, self.begins = state, True
        self.steps, self.armies = (state.steps_used, 2**62), (state.armies_used, 2**62)

    def after(self, before: PlayerState) -> PlayerState:
        """The state after the stretch if ``before`` differs from the one it ran with in its amounts only."""
        grown = lambda x, step: min((0 if self.begins else x) + step[0], step[1])
        return replace(self.state, steps_used=grown(before.steps_used, self.steps), armies_used=grown(before.armies_used, self.armies))


_STRETCH = (
    "part int, anchor_ts long, anchor_lat double, anchor_lon double, last_accepted_ts long, begins boolean,"
    " steps long, steps_top long, armies long, armies_top long"
)


def _summarise(cfg: GameConfig, starts: dict[int, PlayerState]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stretch, last_seq = None, None, None
        for batch in batches:
            ts = batch.column("ts").cast(pa.int64()).to_pylist()
            columns = [batch.column(c).to_pylist() for c in ("seq", "latitude", "longitude", "steps_delta", "env_multiplier")]
            known = batch.column("state").to_pylist() if "state" in batch.schema.names else [None] * batch.num_rows
            for at, seq, lat, lon, steps, mult, state in zip(ts, *columns, known, strict=True):
                if stretch is None:
                    part = batch.column(PART)[0].as_py()
                    stretch = Stretch(replace(starts.get(part, PlayerState())))
                if state is not None:
                    stretch.restart(PlayerState.of(state))
                elif seq != last_seq:
                    stretch.add(at, lat, lon, steps, mult if mult is not None else cfg.neutral_multiplier, cfg)
                last_seq = seq
        if stretch is not None:
            s = stretch.state
            row = (part, s.anchor_ts, s.anchor_lat, s.anchor_lon, s.last_accepted_ts, stretch.begins, *stretch.steps, *stretch.armies)
            kinds = [pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.bool_(), *[pa.int64()] * 4]
            names = [field.split()[0] for field in _STRETCH.split(",")]
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

    return run


def starting_states(rows: DataFrame, cfg: GameConfig) -> dict[int, PlayerState]:
    """The state in which each partition's first player begins there, where the player was seen before.

    ``rows`` lie in stretches. Only players that reach over the end of a partition are run here.
    """
    begun = continued(rows, "player_id")
    if not begun:
        return {}
    spark = rows.sparkSession

    def run(of: list[Continued], starts: dict[int, PlayerState]) -> dict[int, Stretch]:
        """The stretches that end just before the given partitions."""
        wanted = spark.createDataFrame([(c.before, c.key) for c in of], f"{PART} int, player_id string")
        tails = rows.join(F.broadcast(wanted), [PART, "player_id"], "left_semi")
        return {
            r.part: Stretch(PlayerState(r.anchor_ts, r.anchor_lat, r.anchor_lon, r.last_accepted_ts), r.begins, (r.steps, r.steps_top), (r.armies, r.armies_top))
            for r in tails.mapInArrow(_summarise(cfg, {c.before: starts[c.before] for c in of if c.whole and c.before in starts}), _STRETCH).collect()
        }

    ahead = lambda state: replace(state, armies_used=0)  # what the events of a stretch depend on
    stretches = run(begun, {})
    used = {c.before: PlayerState() for c in begun if c.whole}
    while True:
        states: dict[int, PlayerState] = {}
        for c in begun:
            states[c.part] = stretches[c.before].after(states[c.before] if c.whole else PlayerState())
        changed = [c for c in begun if c.whole and ahead(states[c.before]) != used[c.before]]
        if not changed:
            return states
        used |= {c.before: ahead(states[c.before]) for c in changed}
        stretches |= run(changed, states)


def states_after(folded: DataFrame) -> DataFrame:
    """How each player stands after the events of ``folded``: ``player_id`` and ``state``."""
    last = F.struct(F.unix_micros("ts").alias("anchor_ts"), F.col("latitude").alias("anchor_lat"), F.col("longitude").alias("anchor_lon"),
                    F.col("steps_today_after").alias("steps_used"), F.col("armies_today_after").alias("armies_used"))
    accepted = folded.where("accepted")
    return accepted.groupBy("player_id").agg(F.max_by(last, F.struct("publish_ts", "seq")).cast(STATE).alias("state"))


def fold_by_player(events: DataFrame, cfg: GameConfig = DEFAULT_CONFIG, extra: tuple[str, ...] = (), states: DataFrame | None = None) -> DataFrame:
    """Run the scoring fold over usable movement rows.

    ``events`` needs ``FOLD_INPUT`` columns (``env_multiplier`` may be null: neutral).
    Copies of one ``seq`` are dropped after the deal, where they meet anyway. One output
    row per distinct event, accepted or not. ``extra`` columns are passed through. ``states`` (``player_id``,
    ``state``) says how players stood after earlier events; each goes ahead of its player's events.
    """
    from stridegrid.session import ship_package

    ship_package(events.sparkSession)
    events = events.select(*FOLD_INPUT, *extra)
    if states is not None:
        first = states.select("player_id", F.lit("0001-01-01").cast("timestamp").alias("publish_ts"), F.lit(-1).cast("long").alias("seq"), "state")
        events = events.unionByName(first, allowMissingColumns=True)
    rows = in_stretches(events, "player_id", ["publish_ts", "seq"], "movements")
    schema = T.StructType(FOLD_OUTPUT.fields + [rows.schema[c] for c in extra])
    return rows.mapInArrow(_fold(cfg, tuple(extra), _arrow_schema(schema), starting_states(rows, cfg)), schema)


# ---------------------------------------------------------------------------------------
# Environment multiplier in force at an event.


def _value_struct(df: DataFrame) -> DataFrame:
    return df.select("type", "ts", "publish_ts", F.struct("ts", "seq", "multiplier").alias("r"))


TYPES = (("air_quality", "air"), ("weather", "weather"))


def attach_multiplier_event_time(events: DataFrame, rdg: DataFrame) -> DataFrame:
    """Add ``air``, ``weather`` and ``env_multiplier``: for each type the multiplier of the
    reading with the greatest ``(ts, seq)`` at or before the event's ``ts`` (1.0 if none)."""
    pts = (
        _value_struct(rdg)
        .groupBy("type", "ts")
        .agg(F.max("r").alias("value"))
        .select(F.col("type").alias("series"), F.col("ts").alias("t"), "value")
    )
    tls = Timelines(pts)
    out = events
    for rtype, name in TYPES:
        out = tls.join(out, "ts", rtype, f"_{name}")
        out = out.withColumn(name, F.coalesce(F.col(f"_{name}.multiplier"), F.lit(1.0))).drop(f"_{name}")
    return out.withColumn("env_multiplier", F.col("air") * F.col("weather"))


def attach_multiplier_visible(events: DataFrame, rdg: DataFrame) -> DataFrame:
    """Add ``env_multiplier`` = air x weather, each from the reading with the greatest
    ``(ts, seq)`` among those with ``ts <= event ts`` and ``publish_ts <= event publish_ts``
    (1.0 when none): what a live job could have known when the event arrived."""
    found = latest_visible(events, rdg, dict(TYPES))
    names = [name for _, name in TYPES]
    return found.withColumns({name: F.coalesce(name, F.lit(1.0)) for name in names}).withColumn("env_multiplier", F.col("air") * F.col("weather"))


# ---------------------------------------------------------------------------------------
# Batch operators.


def speed_gate(moves: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gate decision of every usable movement: ``seq, player_id, distance_m, speed_kmh, accepted``."""
    folded = fold_by_player(moves.withColumn("env_multiplier", F.lit(None).cast("double")), cfg)
    return folded.select("seq", "player_id", "distance_m", "speed_kmh", "accepted")


def score_movements(moves: DataFrame, rdg: DataFrame, cfg: GameConfig = DEFAULT_CONFIG,
                    processed_at=None) -> DataFrame:
    """Rows of the scoring history, one per accepted movement.

    ``moves``: usable movement rows (copies of a seq allowed). ``rdg``: accepted readings.
    """
    enriched = attach_multiplier_visible(moves, rdg)
    folded = fold_by_player(enriched, cfg)
    return to_history(folded.where("accepted"), processed_at)


def to_history(accepted: DataFrame, processed_at=None) -> DataFrame:
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return accepted.select(
        "seq", "player_id", "ts", "latitude", "longitude", "steps_delta",
        round_half_up(F.col("distance_m"), 2).alias("distance_m"),
        round_half_up(F.col("speed_kmh"), 3).alias("speed_kmh"),
        round_half_up(F.col("env_multiplier"), 3).alias("env_multiplier"),
        F.lit(False).alias("rappel_applied"),
        "armies_earned", "armies_today_after", "capped",
        stamp.alias("processed_at"),
    )


def trajectory_legs(moves: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance and speed from the same player's preceding event in ``(ts, seq)`` order."""
    from stridegrid.functions.geo import haversine_m, seconds_between, speed_kmh

    columns = ["seq", "player_id", "ts", "latitude", "longitude"]
    legs = with_previous(moves.select(columns), "player_id", ["ts", "seq"], columns[2:], "fixes")
    d = haversine_m("prev.latitude", "prev.longitude", "latitude", "longitude", cfg.earth_radius_m)
    return legs.select(
        "seq", "player_id", "ts",
        F.coalesce(d, F.lit(0.0)).alias("distance_m"),
        F.coalesce(speed_kmh(d, seconds_between(F.col("prev.ts"), F.col("ts"))), F.lit(0.0)).alias("speed_kmh"),
    )


def gps_steps(moves: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Steps walked from GPS fixes alone, per player and minute of the later fix.

    Each leg of over 2 m adds its distance in strides of 0.75 m, rounded half up; minutes without
    steps have no row. ``moves`` has one row per ``seq``.
    """
    from stridegrid.functions.geo import haversine_m

    fixes = moves.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    fixes = fixes.select("player_id", "ts", "seq", "latitude", "longitude")
    fixes = with_previous(fixes, "player_id", ["ts", "seq"], ["latitude", "longitude"], "fixes")
    metres = haversine_m("prev.latitude", "prev.longitude", "latitude", "longitude", cfg.earth_radius_m)
    steps = F.when(metres > 2, F.floor(metres / 0.75 + 0.5)).otherwise(0)
    return (
        fixes.groupBy("player_id", F.window("ts", "60 seconds")["start"].alias("window_start"))
        .agg(F.sum(steps).cast("bigint").alias("steps"))
        .where("steps > 0")
    )
