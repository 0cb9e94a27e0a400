"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Rows lie in Parquet blocks ordered by label and Hilbert curve, so a block holds vectors that are close to
each other. A zone map keeps the lowest and highest value of each dimension of a block. From these follow
bounds on the inner products of an anchor with the whole block, and only blocks whose bounds reach into an
anchor's score window are compared with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridegrid.llm.storage import stored
from stridegrid.session import scratch_path, ship_package

ROWS = 16_384
"""Rows of a block, about."""

ASKS = 65_536
"""Anchors that one task compares with a block or with a set of zones, about; more are split over copies of it."""

ZONES = 4_096
"""Zones that are looked at together."""

CURVE_BITS = 2
"""Binary digits of each dimension that count for the order of rows."""

ANY = 2**62


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each row of whole numbers below ``2**bits`` on the Hilbert curve, as bytes that sort alike.

    Turns the axes into the curve's digits in place, from the highest digit down.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            turned = (x[i] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    digits = np.stack([x >> level & 1 for level in range(bits - 1, -1, -1)]).reshape(bits * dims, -1).T
    return [row.tobytes() for row in np.packbits(digits.astype(np.uint8), axis=1)]


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and matrix of the lists of each length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        yield size, at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), size)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows: in floating point where that holds them, else in 64-bit whole numbers."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), np.int64)
    if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


_CURVE_RANGE = 64
"""Values from minus to plus this, a quarter of a unit vector's length at 256 steps, are told apart by the curve."""


def _with_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the Hilbert key of each vector of whole numbers."""
    for batch in batches:
        keys = np.empty(batch.num_rows, object)
        for _, at, matrix in _by_length(batch.column("v")):
            steps = (matrix + _CURVE_RANGE) * (1 << CURVE_BITS) // (2 * _CURVE_RANGE)
            keys[at] = np.array(hilbert_keys(np.clip(steps, 0, (1 << CURVE_BITS) - 1)), object)
        yield batch.append_column("curve", pa.array(keys, pa.binary()))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: float) -> DataFrame:
    """``id``, ``label`` and ``v`` (floor of ``scale`` times each component) of rows with a label and a finite vector."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
    return rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("long")))


def write_blocks(rows: DataFrame, per_block: int = ROWS) -> DataFrame:
    """Write ``rows`` in blocks of bounded size, ordered by label and curve; adds ``block``. Equal vectors may fill many blocks."""
    blocks = -(-rows.count() // per_block) or 1
    order = ["label", "curve", "id"]
    keyed = rows.mapInArrow(_with_curve, "id long, label string, v array<long>, curve binary")
    dealt = keyed.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
    path = scratch_path(rows.sparkSession, "vector-blocks")
    dealt.drop("curve").withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path)
    return rows.sparkSession.read.schema("id long, label string, v array<long>, block int").parquet(path)


_ZONES = "block int, low_label string, high_label string, low array<long>, high array<long>"


def zone_maps(blocks: DataFrame) -> DataFrame:
    """Lowest and highest label and value of each dimension, for each block and vector length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list] = {}
        for batch in batches:
            block, label = batch.column("block").to_numpy(), np.array(batch.column("label").to_pylist(), object)
            for size, at, matrix in _by_length(batch.column("v")):
                for name in np.unique(block[at]).tolist():
                    here = block[at] == name
                    part = [label[at][here].min(), label[at][here].max(), matrix[here].min(axis=0), matrix[here].max(axis=0)]
                    old = found.get((name, size), part)
                    found[name, size] = [min(old[0], part[0]), max(old[1], part[1]), np.minimum(old[2], part[2]), np.maximum(old[3], part[3])]
        columns = [[name for name, _ in found], *([x[i] for x in found.values()] for i in range(4))]
        kinds = [pa.int32(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "low_label", "high_label", "low", "high"])

    return blocks.mapInArrow(run, _ZONES)


def _meet(held: DataFrame, asks: DataFrame, place: str, asking: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare the rows of each ``place`` (of bounded number) with all asks for it, which stream past in batches.

    Columns of both sides must differ in name. ``asking`` is how many asks there are for a place at most; beyond
    ``ASKS`` they are dealt to several copies of the place, so that many tasks share them.
    """
    ship_package(held.sparkSession)
    copies = -(-asking // ASKS) or 1
    empty = lambda other: [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema if f.name != place]
    every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    one = F.pmod(F.xxhash64("anchor"), F.lit(copies)).cast("int")
    both = held.select(place, every.alias("_copy"), F.lit(0).alias("_asks"), *[c for c in held.columns if c != place], *empty(asks)).union(
        asks.select(place, one.alias("_copy"), F.lit(1).alias("_asks"), *empty(held), *[c for c in asks.columns if c != place])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, table = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1).astype(np.int64)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                at, part = tuple(keys[a, :2].tolist()), pa.Table.from_batches([batch.slice(a, b - a)])
                if at != now:
                    now, parts, table = at, [], None
                if keys[a, 2] == 0:
                    parts.append(part)
                elif parts:
                    table = table if table is not None else pa.concat_tables(parts).combine_chunks()
                    yield from compare(table, part).to_batches()

    order = [place, "_copy", "_asks"]
    return both.repartition(place, "_copy").sortWithinPartitions(*order).mapInArrow(run, schema)


def _reached(zones: pa.Table, asks: pa.Table) -> pa.Table:
    """Blocks whose bounds reach into one of an anchor's score windows, and that may hold rows it looks for."""
    anchors, blocks = [], []
    lows = {size: (at, low) for size, at, low in _by_length(zones.column("low"))}
    highs = {size: high for size, _, high in _by_length(zones.column("high"))}
    first, last = (np.array(zones.column(c).to_pylist(), object) for c in ("low_label", "high_label"))
    block, home = zones.column("zone_block").to_numpy(), asks.column("home").to_numpy()
    label, same = np.array(asks.column("anchor_label").to_pylist(), object), asks.column("same").to_numpy()
    names, windows = asks.column("anchor").to_numpy(), asks.column("windows").to_pylist()
    for size, mine, query in _by_length(asks.column("q")):
        if size not in lows:
            continue
        at, low = lows[size]
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        most = products(up, highs[size]) + products(down, low)
        least = products(up, low) + products(down, highs[size])
        for i, ask in enumerate(mine.tolist()):
            inside = np.zeros(len(at), bool)
            for window in windows[ask]:
                inside |= (most[i] >= window["low"]) & (least[i] <= window["high"])
            if same[ask]:  # the anchor's own block is known already
                inside &= (first[at] <= label[ask]) & (label[ask] <= last[at]) & (block[at] != home[ask])
            else:
                inside &= (first[at] != label[ask]) | (last[at] != label[ask])
            hits = np.unique(block[at[inside]])
            anchors.append(np.full(len(hits), names[ask]))
            blocks.append(hits)
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
    return pa.table({"anchor": join(anchors, pa.int64()), "block": join(blocks, pa.int32())})


_ASKS = ["anchor", "anchor_label", "home", "same", "q", "windows"]
_FOUND = "anchor long, positive long, id long, score long"


def _best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best rows of a block for each anchor and score window."""

    def compare(rows: pa.Table, asks: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        ids, label = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
        held = {size: (at, matrix) for size, at, matrix in _by_length(rows.column("v"))}
        names, wanted = asks.column("anchor").to_numpy(), np.array(asks.column("anchor_label").to_pylist(), object)
        same, windows = asks.column("same").to_numpy(), asks.column("windows").to_pylist()
        for size, mine, query in _by_length(asks.column("q")):
            if size not in held:
                continue
            at, matrix = held[size]
            for start in range(0, len(mine), 256):
                for ask, scores in zip(mine[start : start + 256].tolist(), products(query[start : start + 256], matrix), strict=True):
                    fits = (label[at] == wanted[ask]) == same[ask]
                    if same[ask]:
                        fits &= ids[at] != names[ask]
                    for window in windows[ask]:
                        hits = np.flatnonzero(fits & (scores >= window["low"]) & (scores <= window["high"]))
                        if len(hits) > k:  # all that tie with the last one stay until ids decide
                            hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
                        hits = hits[np.lexsort((ids[at[hits]], -scores[hits]))[:k]]
                        n = len(hits)
                        out.append(np.stack([np.full(n, names[ask]), np.full(n, window["positive"]), ids[at[hits]], scores[hits]]))
        table = np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.int64)
        return pa.table(dict(zip(("anchor", "positive", "id", "score"), map(pa.array, table), strict=True)))

    return compare


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _window(low: Column, high: Column, positive: Column) -> Column:
    return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"), positive.cast("long").alias("positive"))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", per_block: int = ROWS,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in reach of the positive's score.

    ``anchors`` is a condition on ``id``. Positives are the anchor's best other rows of its label. Negatives have
    another label and a score of ``least_percent`` to 100 percent of the positive's. Scores are inner products of
    floor(``scale`` * component), which must fit in 64 bits; ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows without an id or a label, and with a null or empty vector or a null or non-finite component, take no part.
    Vectors are compared with those of the same length only. Ids must be unique: of rows that repeat one, each is
    compared, and none is its own positive.
    """
    ship_package(vectors.sparkSession)
    blocks = write_blocks(usable_vectors(vectors, id_column, vector_column, label_column, scale), per_block)
    zones = stored(zone_maps(blocks), "zone-maps")
    groups = -(-zones.count() // ZONES) or 1
    zones = zones.select(F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("zones"), F.col("block").alias("zone_block"), "low_label", "high_label", "low", "high")
    everything = F.array(_window(F.lit(-ANY), F.lit(ANY), F.lit(0)))
    asks = blocks.where(anchors).select(F.col("id").alias("anchor"), F.col("label").alias("anchor_label"), F.col("block").alias("home"), F.lit(True).alias("same"), F.col("v").alias("q"), everything.alias("windows"))
    asks = stored(asks, "anchors")
    count = asks.count()

    def search(asks: DataFrame, k: int) -> DataFrame:
        """The best rows of all blocks that the windows of ``asks`` reach."""
        every = asks.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("zones"), *_ASKS)
        pairs = stored(_meet(zones, every, "zones", count, _reached, "anchor long, block int").distinct(), "blocks-to-read")
        read = blocks.join(pairs.select("block").distinct(), "block", "left_semi")
        return _meet(read, asks.join(pairs, "anchor").select("block", *_ASKS), "block", count, _best(k), _FOUND)

    # The anchor's own block comes first: its best rows show how high a score must be in any other one.
    own = stored(_ranked(_meet(blocks, asks.withColumn("block", F.col("home")), "block", count, _best(positives), _FOUND), positives), "own-blocks")
    least = own.where(F.col("rank") == positives).select("anchor", F.col("score").alias("least"))
    windows = F.array(_window(F.coalesce("least", F.lit(-ANY)), F.lit(ANY), F.lit(0)))
    further = stored(asks.join(least, "anchor", "left").withColumn("windows", windows).select(_ASKS), "anchors")
    found = _ranked(own.drop("rank").unionByName(search(further, positives)), positives)
    best = stored(found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")

    at_least = F.ceil(F.col("positive_score") * F.lit(least_percent) / F.lit(100))
    windows = F.collect_list(_window(at_least, F.col("positive_score"), F.col("positive"))).alias("windows")  # few for each anchor
    near = stored(asks.drop("windows").withColumn("same", F.lit(False)).join(best.groupBy("anchor").agg(windows), "anchor").select(_ASKS), "anchors")
    mined = _ranked(search(near, negatives), negatives).join(best, ["anchor", "positive"])
    return mined.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
