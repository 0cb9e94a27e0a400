"""Near-duplicate documents by weighted minwise hashing (BagMinHash), verified on word shingles.

A text is the bag of its five-word shingles, unchanged words, with counts. Texts are near copies if
the weighted Jaccard similarity of their bags is 0.8 or more; classes are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm import arrowtext
from stridegrid.llm.arrowtext import mix, powers, text_bytes, word_bounds, word_hashes
from stridegrid.llm.components import components
from stridegrid.llm.storage import hash_filter, maybe_in, small_batches, stored
from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
"""Texts of similarity 0.8 share none of 25 bands of 5 values with a chance of 5 in 100,000."""

VOLUME = 1 << 20
"""Shingles of a block, about: the texts of a band that one task compares at once."""


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a column's texts, and the row of each. Texts of one to four words have one
    shingle, all their words; texts without words have none."""
    data, bounds = text_bytes(column)
    starts, ends, firsts = word_bounds(data, bounds)
    words = word_hashes(data, starts, ends)
    up, down = powers()
    out, rows = [], []
    n = len(words)
    for base in range(0, max(n - WORDS + 1, 0), arrowtext.CHUNK):
        part = words[base : base + arrowtext.CHUNK + WORDS - 1]
        prefix = np.append(np.uint64(0), np.cumsum(part * up[: len(part)], dtype=np.uint64))
        hashes = mix((prefix[WORDS:] - prefix[:-WORDS]) * down[: len(part) - WORDS + 1])
        at = np.arange(base, base + len(hashes))
        row = np.searchsorted(firsts, at, "right") - 1
        inside = at + WORDS <= firsts[row + 1]
        out.append(hashes[inside])
        rows.append(row[inside])
    size = np.diff(firsts)
    for row in np.flatnonzero((size > 0) & (size < WORDS)):
        own = words[firsts[row] : firsts[row + 1]]
        out.append(mix(np.sum(own * up[1 : len(own) + 1], keepdims=True, dtype=np.uint64)))
        rows.append(np.array([row]))
    if not out:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(out), np.concatenate(rows)


def _counted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct hashes with their counts."""
    order = np.argsort(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    hashes, rows = hashes[order], rows[order]
    head = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    at = np.flatnonzero(head)
    return hashes[at], rows[at], np.diff(np.append(at, len(hashes)))


def signatures(hashes: np.ndarray, rows: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures; two texts agree in each value with their weighted Jaccard similarity.

    The weights 0 to count are cut into the ranges (0, 1], (1, 2], (2, 4], ... Each shingle and range
    has a Poisson process whose points carry a weight in the range and one of ``size`` places. Points
    up to the shingle's count are the text's own, and the earliest at a place gives its value. A process
    ends as soon as its next point comes later than all the text's earliest ones.
    """
    hashes, rows, counts = _counted(hashes, rows)
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = np.repeat(hashes, levels) + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    row, count = np.repeat(rows, levels), np.repeat(counts, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    time = np.zeros(len(seed))
    earliest = np.full(texts * size, np.inf)
    value = np.zeros(texts * size, np.uint64)
    while len(seed):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width
        draw = mix(seed ^ np.uint64(0xA0761D6478BD642F))
        weight = low + width * (draw >> np.uint64(32)).astype(float) * 2.0**-32
        own = weight < count
        place = row * size + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        place, when, name = place[own], time[own], seed[own]
        np.minimum.at(earliest, place, when)
        first = when == earliest[place]
        value[place[first]] = name[first]
        active = np.flatnonzero(np.bincount(row, minlength=texts))
        latest = np.full(texts, -np.inf)
        latest[active] = earliest.reshape(texts, size)[active].max(1)
        go = time < latest[row]
        seed, time, row, count, low, width = (x[go] for x in (seed, time, row, count, low, width))
    return value.reshape(texts, size)


def _digests(hashes: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """16 bytes that tell each row's bag from others; the id alone for rows without shingles."""
    sums = np.zeros((len(ids), 2), np.uint64)
    for place, salt in enumerate((0xA0761D6478BD642F, 0xD1342543DE82EF95)):
        np.add.at(sums[:, place], rows, mix(hashes ^ np.uint64(salt)))
    filled = np.bincount(rows, minlength=len(ids)) > 0
    return [own.tobytes() if some else name.tobytes() for own, some, name in zip(sums, filled, ids, strict=True)]


_SKETCHES = "id long, bag binary, size long, bands array<long>"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bag digest, number of shingles and bands (none without shingles)."""
    for batch in arrowtext.pieces(batches, 1, 1 << 20):
        hashes, rows = bags(batch.column(1))
        values = signatures(hashes, rows, len(batch))
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(batch), 1))
        for row in range(ROWS):
            keys = mix(keys ^ values[:, row::ROWS])
        size = np.bincount(rows, minlength=len(batch))
        ends = np.append(0, np.cumsum((size > 0) * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(_digests(hashes, rows, batch.column(0).to_numpy()), pa.binary()),
                pa.array(size),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[size > 0].ravel().view(np.int64))),
            ],
            ["id", "bag", "size", "bands"],
        )


def shingle_names(column: pa.Array) -> list[np.ndarray]:
    """The bag of each text as a set: the n-th copy of a shingle has a name of its own."""
    hashes, rows, counts = _counted(*bags(column))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    names = mix(np.repeat(hashes, counts) + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    rows = np.repeat(rows, counts)
    order = np.argsort(rows, kind="stable")
    return np.split(names[order], np.cumsum(np.bincount(rows, minlength=len(column)))[:-1])


def _names_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``names`` of the texts whose id is ``wanted``, and of few others, without shuffling texts."""
    keys = wanted.select(F.xxhash64("id").alias("key")).distinct()
    bits = texts.sparkSession.sparkContext.broadcast(hash_filter(keys, "key"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(bits.value, batch.column(2).to_numpy().view(np.uint64))))
            for part in arrowtext.pieces([batch], 1, 1 << 20):
                names = pa.array([x.tobytes() for x in shingle_names(part.column(1))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), names], ["id", "names"])

    return texts.select("id", "text", F.xxhash64("id").alias("key")).mapInArrow(named, "id long, names binary")


def near_links(names: list[np.ndarray], label: np.ndarray, seeks: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the classes of a block's texts.

    Each text that ``seeks`` is compared with all that are at ``home`` and not yet in its class. Two
    classes get one link, however many of their texts are near copies.
    """
    size = np.array([len(x) for x in names])
    owner = np.repeat(np.arange(len(names)), size)
    codes = np.unique(np.concatenate(names), return_inverse=True)[1]
    starts = np.cumsum(size) - size
    own = np.zeros(len(codes), bool)
    label = np.unique(label, return_inverse=True)[1]
    links, current = [], -1
    for at in np.flatnonzero(seeks):
        if label[at] != current:
            current = label[at]
            others = home & (label != current)
            open_codes, open_owner = (x[others[owner]] for x in (codes, owner))
        if not len(open_codes):
            continue
        mine = codes[starts[at] : starts[at] + size[at]]
        own[mine] = True
        shared = np.bincount(open_owner[own[open_codes]], minlength=len(names))
        own[mine] = False
        near = np.flatnonzero(shared / np.maximum(size[at] + size - shared, 1) >= SIMILARITY)
        if len(near):
            joined, first = np.unique(label[near], return_index=True)
            links.extend((int(at), int(x)) for x in near[first])
            label[np.isin(label, joined)] = current
            left = label[open_owner] != current
            open_codes, open_owner = open_codes[left], open_owner[left]
    return links


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which follow one another."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        band, block = table.column("band").to_numpy(), table.column("block").to_numpy()
        cuts = np.flatnonzero((band[1:] != band[:-1]) | (block[1:] != block[:-1])) + 1
        for low, high in zip([0, *cuts], cuts, strict=False):
            yield table.slice(low, high - low)
        held = table.slice(cuts[-1] if len(cuts) else 0)
    if held:
        yield held


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        if len(block) == 1:
            continue
        ids, label, seeks, home = (block.column(c).to_numpy() for c in ("id", "label", "seeks", "home"))
        names = [np.frombuffer(x, np.uint64) for x in block.column("names").to_pylist()]
        links = np.array(near_links(names, label, seeks, home), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])


def _compare(dealt: DataFrame, names: DataFrame) -> DataFrame:
    """Links found in each block of ``dealt``."""
    rows = dealt.join(names, "id").select("band", "block", "id", "label", "seeks", "home", "names")
    rows = rows.repartition("band", "block").sortWithinPartitions("band", "block")
    return stored(rows.mapInArrow(_linked, "a long, b long"), "links")


def _across_blocks(large: DataFrame, labels: DataFrame) -> DataFrame:
    """Bands of several blocks dealt anew: texts outside a band's main class go to each of its blocks.

    Any link still missing has such a text at one end, so none is lost, and the main class is not copied.
    """
    known = large.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    sizes = known.groupBy("band", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    known = known.join(main, "band").withColumn("seeks", F.col("label") != F.col("main"))
    every = F.when(F.col("seeks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    placed = known.withColumn("own", F.col("block")).withColumn("block", F.explode(every))
    return placed.withColumn("home", F.col("block") == F.col("own"))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", volume: int = VOLUME) -> DataFrame:
    """The class of each document: ``id`` and ``class_id``, the smallest id of its class.

    Texts with equal bags count as one from the start. Texts that share a band of their signatures are
    compared shingle by shingle, in blocks of about ``volume`` shingles; bands that hold the same texts
    are looked at once. Texts of a band that is larger than a block first meet those of their own block,
    then those outside its main class meet all.

    Null texts and texts without words are alone in their class. Rows without an id are left out, and
    rows that repeat an id are texts of one document. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with small_batches(docs.sparkSession):
        slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        slim = slim.where("id is not null")
        sketches = stored(slim.mapInArrow(_sketches, _SKETCHES), "sketches")
        texts = sketches.groupBy("bag").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
        texts = stored(texts, "distinct-texts")
        bands = texts.select("id", "size", F.xxhash64("bag").alias("one"), F.xxhash64("bag", F.lit(1)).alias("two"), F.explode("bands").alias("band"))
        groups = bands.groupBy("band").agg(
            F.count("*").alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.sum("size").alias("size")
        )
        groups = groups.where("n > 1").groupBy("n", "one", "two").agg(F.min("band").alias("band"), F.first("size").alias("size"))
        groups = stored(groups.select("band", F.ceil(F.col("size") / volume).alias("blocks")), "shared-bands")
        members = bands.select("id", "band").join(groups, "band")
        members = stored(members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")), "members")
        names = stored(_names_of(slim, members), "bags")
        alone = members.withColumns({"label": F.col("id"), "seeks": F.lit(True), "home": F.lit(True)})
        links = _compare(alone, names)
        labels = components(links)
        large = members.where("blocks > 1")
        if not large.isEmpty():
            labels = components(links.union(_compare(_across_blocks(large, labels), names)))
    known = texts.select("bag", F.col("id").alias("first")).join(labels.withColumnRenamed("id", "first"), "first", "left")
    return sketches.select("id", "bag").join(known, "bag").select("id", F.coalesce("label", "first").alias("class_id"))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copies(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")
