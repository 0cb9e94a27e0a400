"""Benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, other words stay in
lower case. The first word of a sentence is read both as a word and as a name. Windows of template words that a document shares with a benchmark item are joined by
hash; what stands in the placeholders must then translate one to one from the item to its copy.
Word-for-word copies are also found by a hash of the whole item, however short it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm import arrowtext
from stridegrid.llm.arrowtext import BYTE_VALUES, mix, powers, text_bytes, word_hashes
from stridegrid.llm.storage import hash_filter, maybe_in, stored
from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

WINDOW = 8
"""Template words of a window."""

LITERALS = 5
"""Words of a window that must not be placeholders."""

SHARE = 0.5
"""Share of an item's windows that make a document count as holding it."""

UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz t ml l gal s sec min h hr day days week weeks month months year years "
    "minute minutes hour hours second seconds meter meters metre metres mile miles foot feet inch inches gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres dollar dollars euro euros cent cents "
    "percent degree degrees w kw v a hz mph kmh"
).split()
"""Words that are units after a number."""

_LETTER, _DIGIT, _OTHER = 1, 2, 0
_KIND = np.zeros(256, np.int8)
_KIND[[i for i in range(128) if chr(i).isalpha()]] = _LETTER
_KIND[128:] = _LETTER
_KIND[48:58] = _DIGIT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 22, 33))
_SIGN = np.zeros(256, np.uint64)
_SIGN[list(b"+-/=<>^%")] = BYTE_VALUES[list(b"+-/=<>^%")]

HEAD = 16
"""Words at most by which the start of a whole copy is looked up."""

_OPENERS_ARE_WORDS, _OPENERS_ARE_NAMES, _WHOLE, _HEAD = range(4)


def _unit_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(UNITS))
    return np.sort(word_hashes(data, bounds[:-1], bounds[1:]))


class Words(NamedTuple):
    """Words of a column's texts: hashes, what they may stand for, and each text's first word."""

    own: np.ndarray
    number: np.ndarray
    unit: np.ndarray
    capital: np.ndarray
    opens: np.ndarray
    """Whether a sentence starts here."""
    sign: np.ndarray
    """The signs of arithmetic before the word, 0 if there are none."""
    first: np.ndarray


def split_words(column: pa.Array) -> Words:
    """The words of a column's texts, in lower case.

    Characters of three or more bytes are words of their own, since most scripts that use them, such as
    Chinese, put no spaces between words.
    """
    data, bounds = text_bytes(column)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    wide = np.flatnonzero(data >= 0xE0)
    if len(wide):
        edge[wide] = edge[np.minimum(wide + np.where(data[wide] >= 0xF0, 4, 3), len(data))] = True
        lead, then = data[wide], data[np.minimum(wide + 1, len(data) - 1)]
        kind[wide[((lead == 0xE2) & (then <= 0x81)) | ((lead == 0xE3) & (then == 0x80))]] = _OTHER  # punctuation
    cut = np.flatnonzero(edge)
    starts, ends = cut[:-1], cut[1:]
    word = kind[starts] != _OTHER if len(starts) else np.zeros(0, bool)
    starts, ends = starts[word], ends[word]
    if not len(starts):
        none = np.empty(0, bool)
        return Words(np.empty(0, np.uint64), none, none, none, none, np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    own = word_hashes(_LOWER[data], starts, ends)
    number = kind[starts] == _DIGIT
    stops = np.zeros(len(data) + 1, np.int64)
    stops[1:] = np.cumsum(np.isin(data, np.frombuffer(b".!?:\n\"", np.uint8)))
    opens = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
    first = np.searchsorted(starts, bounds)
    opens[first[:-1][first[:-1] < len(starts)]] = True
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    units = _unit_hashes()
    known = units[np.minimum(np.searchsorted(units, own), len(units) - 1)] == own
    unit = np.append(False, number[:-1]) & known & ~number
    signs = np.append(np.uint64(0), np.cumsum(_SIGN[data], dtype=np.uint64))
    sign = np.append(np.uint64(0), signs[starts[1:]] - signs[ends[:-1]])
    return Words(own, number, unit, capital, opens, sign, first)


def template(words: Words, openers: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words, whether each is a placeholder, what it stood for, and each text's first word.

    A capital letter marks a name. At the start of a sentence it may also mark any other word, so
    there it only counts in the reading with ``openers``.
    """
    own, number, unit, capital, opens, _, first = words
    if not len(own):
        return own, number, own, first
    name = capital if openers else capital & ~opens
    slot = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    heads = np.zeros(len(own) + 1, bool)
    heads[first] = True
    heads = heads[:-1] | (opens & (slot == _NAME))
    more = np.append(False, (slot[1:] == slot[:-1]) & (slot[1:] > 0)) & ~heads  # one placeholder for "New York"
    keep = np.append(0, np.cumsum(~more))
    group = keep[1:] - 1
    value = np.zeros(keep[-1], np.uint64)
    np.add.at(value, group, own * (np.uint64(1) + more.astype(np.uint64)))
    slot = slot[~more]
    return np.where(slot > 0, mix(slot), value), slot > 0, value, keep[first]


def _head(size):
    """Words by which the start of a copy of ``size`` words is looked up: a power of two."""
    return min(HEAD, 1 << (int(size).bit_length() - 1))


def _stretches(words: Words):
    """A function that hashes the ``size`` words from each of some places on, with the signs between them."""
    line = np.stack([words.sign, words.own], 1).ravel()
    up, down = powers(len(line) + 1)
    prefix = np.append(np.uint64(0), np.cumsum(line * up[: len(line)], dtype=np.uint64))
    return lambda at, size: mix((prefix[2 * (at + size)] - prefix[2 * at + 1]) * down[2 * at + 1])


def _whole_items(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of whole texts, and of their heads with the texts' lengths as places."""
    size = np.diff(words.first)
    row = np.flatnonzero(size)
    if len(row):
        at, size, hashed = words.first[row], size[row], _stretches(words)
        yield _WHOLE, row, np.zeros(len(row), np.int64), hashed(at, size)
        yield _HEAD, row, size, hashed(at, np.array([_head(x) for x in size]))


def _whole_copies(words: Words, sizes: list[int], wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of those stretches of ``sizes`` words that may be whole items, once per text."""
    hashed, first = _stretches(words), words.first
    for head in sorted({_head(x) for x in sizes}):
        at = np.arange(max(0, len(words.own) - head + 1))
        at = at[maybe_in(wanted, hashed(at, head))]
        row = np.searchsorted(first, at, "right") - 1
        for size in (x for x in sizes if _head(x) == head and len(at)):
            fits = at + size <= first[row + 1]
            hashes = hashed(at[fits], size)
            keep = maybe_in(wanted, hashes)
            found = np.unique(np.stack([row[fits][keep].astype(np.uint64), hashes[keep]]), axis=1)
            yield _WHOLE, found[0].astype(np.int64), np.zeros(found.shape[1], np.int64), found[1]


def _windows(wanted=None, sizes=()):
    """Template windows of texts in both readings, and whole items. Those of documents only if wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1, 1 << 20):
            words = split_words(batch.column(1))
            ids = batch.column(0)
            for reading in (_OPENERS_ARE_WORDS, _OPENERS_ARE_NAMES):
                yield from read(ids, reading, *template(words, reading == _OPENERS_ARE_NAMES))
            for reading, row, place, hashes in _whole_items(words) if wanted is None else _whole_copies(words, sizes, wanted.value):
                yield rows(ids.take(pa.array(row)), reading, place, hashes, np.zeros((len(row), WINDOW), np.int64))

    def rows(ids, reading, place, hashes, held) -> pa.RecordBatch:
        held = pa.FixedSizeListArray.from_arrays(pa.array(held.ravel()), WINDOW).cast(pa.list_(pa.int64()))
        reading = np.full(len(place), reading, np.int32)
        return pa.RecordBatch.from_arrays([ids, reading, place, hashes.view(np.int64), held], ["id", "reading", "place", "hash", "held"])

    def read(ids, reading, words, slots, values, firsts) -> Iterator[pa.RecordBatch]:
        up, down = powers()
        for base in range(0, max(1, len(words) - WINDOW + 1), arrowtext.CHUNK):
            part = words[base : base + arrowtext.CHUNK + WINDOW - 1]
            if len(part) < WINDOW:
                continue
            prefix = np.append(np.uint64(0), np.cumsum(part * up[: len(part)], dtype=np.uint64))
            hashes = mix((prefix[WINDOW:] - prefix[:-WINDOW]) * down[: len(part) - WINDOW + 1])
            at = np.arange(base, base + len(hashes))
            row = np.searchsorted(firsts, at, "right") - 1
            filled = np.append(0, np.cumsum(slots[base : base + len(part)]))
            keep = (at + WINDOW <= firsts[row + 1]) & (filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LITERALS)
            if wanted is not None:
                keep &= maybe_in(wanted.value, hashes)
            at, row, hashes = at[keep], row[keep], hashes[keep]
            inside = at[:, None] + np.arange(WINDOW)
            held = np.where(slots[inside], values[inside], np.uint64(0)).view(np.int64)
            yield rows(ids.take(pa.array(row)), reading, at - firsts[row], hashes, held)

    return run


_SCHEMA = "id struct<id:long,row:long>, reading int, place long, hash long, held array<long>"


def _key(column: str) -> Column:
    """The id of a row; rows without one are told apart by a number."""
    return F.struct(F.col(column).cast("long").alias("id"), F.when(F.col(column).isNull(), F.monotonically_increasing_id()).alias("row"))


def _parts() -> Column:
    """Parts of a document in which a shared window may belong to one copy of the item.

    A copy shifts all places by the same number, or by nearly the same if words were added or left
    out. So the parts are the whole document, overlapping ranges of shifts that are too short for two
    copies in a row, and each single shift, which also tells apart phrases that the item repeats.
    """
    shift = F.col("place") - F.col("item_place")
    near = F.floor(shift / F.floor(F.col("length") / 2))
    part = [(0, F.lit(0)), (1, near), (1, near + 1), (2, shift)]
    return F.array(*(F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in part))


def leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``id``, ``item_id``, ``n_windows``, ``share`` and ``changed``.

    ``items`` has ``item_id`` and ``text``. ``share`` is the part of the item's distinct windows found;
    ``changed`` tells that most of it has other numbers, names or units; these must
    match one to one within a copy, unless the document also holds the whole item unchanged. A word-for-word
    copy of an item always counts, so an item of one word is found wherever that word stands; an item without
    usable windows is found in no other way and has ``n_windows`` 1. Case, spaces and punctuation don't matter. Texts
    without words, null and empty texts match nothing. Repeated items are all reported. Each
    document or item without an id counts on its own and is reported with a null id. Works for benchmarks
    of any size: a bitmap of fixed size picks the documents' windows, then windows are joined.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = items.select(_key("item_id").alias("id"), F.col("text").cast("string").alias("text"))
    known = stored(known.mapInArrow(_windows(), _SCHEMA), "item-windows")
    wanted = spark.sparkContext.broadcast(hash_filter(known, "hash"))
    slim = docs.select(_key(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sizes = sorted(r.place for r in known.where(F.col("reading") == _HEAD).select("place").distinct().collect())
    found = slim.mapInArrow(_windows(wanted, sizes), _SCHEMA)
    item = known.groupBy("id", "reading").agg(F.countDistinct("hash").alias("size"), (F.max("place") + WINDOW).alias("length"))
    held = known.select(F.col("id").alias("item_id"), "reading", "hash", F.col("place").alias("item_place"), F.col("held").alias("item_held"))
    met = found.join(held, ["hash", "reading"]).join(item.withColumnRenamed("id", "item_id"), ["item_id", "reading"])
    pairs = F.array_distinct(F.filter(F.arrays_zip("item_held", "held"), lambda x: x["held"] != 0))
    found = met.withColumn("part", F.explode(_parts())).groupBy("id", "item_id", "reading", "part").agg(
        F.first("size").alias("size"),
        F.countDistinct("hash").alias("n_windows"),
        F.countDistinct(F.when(F.col("held") == F.col("item_held"), F.col("hash"))).alias("n_same"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    one_to_one = (F.size(F.array_distinct("pairs.item_held")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.held")) == F.size("pairs"))
    return (
        found.withColumn("share", F.col("n_windows") / F.col("size"))
        .withColumn("same", F.col("n_same") / F.col("size"))
        .where((F.col("share") >= SHARE) & (one_to_one | (F.col("same") == 1)))
        .groupBy("id", "item_id")
        .agg(F.max(F.struct("share", "same", "n_windows")).alias("best"))
        .select("id.id", F.col("item_id.id").alias("item_id"), "best.n_windows", "best.share", (F.col("best.same") < SHARE).alias("changed"))
    )


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, once per item."""
    found = leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
