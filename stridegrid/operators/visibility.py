"""The latest reading that could be known: by its own time, and published before the event arrived.

An event has a time and an arrival; the answer is the newest reading (by ``ts``, then ``seq``) that is no
newer than the event and was published by its arrival.

Time is cut into slices with about equally many readings, so an event meets no more readings where they are
dense. It goes to the slice of its time, or to the newest slice that anything was published of by its arrival if
that one is earlier, since newer readings can't be its answer. By then, of all older readings that were published
before anything of this slice, only the newest still counts. A slice therefore needs its own readings, that one,
and those that came late for it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridegrid.session import ship_package, stored

SLICE_READINGS = 2_000
MOST_SLICES = 5_000
GROUPS = 128
"""Events are dealt to at least so many groups; where slices are fewer, several groups share the readings of one."""

NEVER = 2**63 - 1

_READING = ["time", "seq", "published", "multiplier"]


def _micros(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Times as microseconds; null counts as before all others."""
    return np.asarray(pc.fill_null(column.cast(pa.int64()), -NEVER))


def slice_starts(readings: DataFrame, size: int = SLICE_READINGS) -> np.ndarray:
    """The first times of slices that hold about ``size`` readings each, or more if there were too many slices."""
    count = min(-(-readings.count() // size), MOST_SLICES)
    if not count:
        return np.empty(0, np.int64)
    cuts = readings.agg(F.min("time"), F.percentile_approx("time", [i / count for i in range(count)], 10 * MOST_SLICES)).first()
    return np.unique([cuts[0], *cuts[1]])


def _newest(times: np.ndarray, arrivals: np.ndarray, held: pa.Table) -> pa.Array:
    """For each event the multiplier of the newest reading of ``held`` by its time that was published by its arrival.

    From a reading that was published too late, the next one to try is the last before it that was published
    earlier. Such steps are taken in powers of two.
    """
    held = held.sort_by([("time", "ascending"), ("seq", "ascending")])
    published = np.concatenate([[-NEVER - 1], _micros(held["published"])])  # place 0: no reading
    before, open_places = np.zeros(len(published), np.int64), [0]
    stamps = published.tolist()
    for place in range(1, len(stamps)):
        while stamps[open_places[-1]] >= stamps[place]:
            open_places.pop()
        before[place] = open_places[-1]
        open_places.append(place)
    steps = [before]
    while steps[-1].any():
        steps.append(steps[-1][steps[-1]])
    at = np.searchsorted(_micros(held["time"]), times, "right")
    for step in reversed(steps):
        at = np.where(published[step[at]] > arrivals, step[at], at)
    at = np.where(published[at] > arrivals, before[at], at)
    multipliers = pa.concat_arrays([pa.nulls(1, pa.float64()), held["multiplier"].combine_chunks()])
    return multipliers.take(pa.array(at))


def latest_visible(events: DataFrame, readings: DataFrame, series: dict[str, str], size: int = SLICE_READINGS) -> DataFrame:
    """Add a column for each of ``series`` (name: column) with the multiplier of the latest visible reading, or null.

    ``events`` have ``ts`` and ``publish_ts``; ``readings`` have ``type``, ``seq``, ``ts``, ``publish_ts`` and ``multiplier``.
    ``size``: readings in a slice.
    """
    ship_package(events.sparkSession)
    named = readings.where(F.col("type").isin(*series)).select(F.col("type").alias("series"), F.unix_micros("ts").alias("time"), "seq", F.unix_micros("publish_ts").alias("published"), "multiplier")
    rows = stored(named, "readings")
    starts = slice_starts(rows, size)
    if not len(starts):
        return events.withColumns({column: F.lit(None).cast("double") for column in series.values()})
    slice_of = F.arrow_udf(lambda times: pa.array(np.searchsorted(starts, _micros(times), "right") - 1), "long")
    # One row per slice goes to the driver, then one per slice and series.
    first = {r.slice: r.first for r in rows.groupBy(slice_of("time").alias("slice")).agg(F.min("published").alias("first")).collect()}
    known = np.minimum.accumulate([first.get(i, NEVER) for i in reversed(range(len(starts)))])[::-1]  # of the slice or any later one

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each reading's own slice, the later ones that it was late for, and the first one that it was in time for."""
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                own = np.searchsorted(starts, _micros(batch.column("time")), "right") - 1
                in_time = np.maximum(own + 1, np.searchsorted(known, _micros(batch.column("published"))))
                copies = np.minimum(in_time, len(starts) - 1) - own + 1
                row = np.repeat(np.arange(len(own)), copies)
                of = own[row] + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(of), pa.array(of == in_time[row])], [*batch.schema.names, "slice", "in_time"])

    needed = rows.mapInArrow(dealt, "series string, time long, seq long, published long, multiplier double, slice long, in_time boolean")
    best = defaultdict(dict)
    for r in needed.where("in_time").groupBy("series", "slice").agg(F.max(F.struct(*_READING)).alias("r")).collect():
        best[r.series][r.slice] = tuple(r.r)
    older: dict[str, list[tuple | None]] = {name: [] for name in series}
    for name, found in older.items():
        for i in range(len(starts)):
            found.append(max((x for x in (found[-1] if found else None, best[name].get(i)) if x), default=None))

    def answered(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = asked.drop_columns(["_slice", "_group"])
        times, arrivals = _micros(asked["ts"]), _micros(asked["publish_ts"])
        at = asked["_slice"][0].as_py() if len(asked) else -1
        kinds = pa.schema(list(zip(_READING, [pa.int64()] * 3 + [pa.float64()], strict=True)))
        for name, column in series.items():
            own = held.filter(pc.equal(held["series"], name)).select(_READING).cast(kinds)
            carried = [dict(zip(_READING, older[name][at], strict=True))] if at >= 0 and older[name][at] else []
            out = out.append_column(column, _newest(times, arrivals, pa.concat_tables([own, pa.Table.from_pylist(carried, kinds)])))
        return out

    place = F.arrow_udf(lambda times, arrivals: pa.array(np.minimum(np.searchsorted(starts, _micros(times), "right"), np.searchsorted(known, _micros(arrivals), "right")) - 1), "long")
    shares = -(-GROUPS // len(starts))
    # Events before all readings need none, so they are spread over as many groups as there are.
    spread = F.when(F.col("_slice") < 0, len(starts) * shares).otherwise(shares)
    asked = events.withColumn("_slice", place("ts", "publish_ts")).withColumn("_group", F.pmod(F.xxhash64("ts", "publish_ts"), spread))
    held = needed.where("not in_time").withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in events.schema), *(f"`{column}` double" for column in series.values())])
    return asked.groupBy("_slice", "_group").cogroup(held.groupBy("slice", "_group")).applyInArrow(answered, kinds)
