"""Passages that repeat across a corpus, exactly, without comparing documents in pairs.

Both removers look for windows of fixed length (bytes or words) that also start elsewhere:

1. Texts are cut into segments under content-defined anchors (``anchors``); counting anchors shows
   which repeat. Most text ends here.
2. Segments of repeated anchors are counted by the hash of their content. Equal segments repeat as
   a whole; no text is needed for that.
3. Segments that share an anchor but differ, as at the ends of a shared passage, are compared
   byte by byte (Burrows-Wheeler transform) or word by word (suffix automaton), in groups of
   bounded size, unless what stands next to the anchor shows that they share no window. The text of each distinct segment is fetched once, from the first document that
   holds it. Anchors with too many distinct segments for one group are settled by counting the
   hashes of their windows, which spreads over the cluster.
4. What was found goes back to the documents by their ids.

Equal texts are settled first: a later copy repeats as a whole, so only the first copy goes through these steps.

Segments are cut anew for steps 2 and 4 rather than kept, and each step ends in a small table, so the
disk holds the shuffled rows of one step at a time.

Ids must be unique, but may be missing: texts without an id count as later than all others. Null texts count as empty. Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridegrid.llm import arrowtext
from stridegrid.llm.anchors import segments
from stridegrid.llm.arrowtext import BYTE_VALUES, mix, powers, text_bytes, word_bounds, word_hashes
from stridegrid.llm.automaton import SuffixAutomaton
from stridegrid.llm.bwt import SEPARATOR, repeated_windows
from stridegrid.llm.storage import hash_filter, maybe_in, small_batches, stored
from stridegrid.session import ship_package

GROUP_BYTES = 2 << 20
"""Text of differing segments that one task compares at a time, about."""

CROWDED = 50_000
"""Distinct segments of one anchor from which on its windows are counted by hash instead, and copies of
a segment from which on they are dealt to several tasks."""

_PIECE = 4 << 20
"""Bytes of text that a task looks at together, about."""


def _units(batch: pa.RecordBatch, words: bool):
    """Hashes of the texts' units, the texts' bounds in units, and each unit's first and last byte."""
    data, bounds = text_bytes(batch.column(1))
    if words:
        starts, ends, firsts = word_bounds(data, bounds)
        hashes = word_hashes(data, starts, ends)
        return data, (lambda i, j: hashes[i:j]), firsts, starts, ends
    return data, (lambda i, j: BYTE_VALUES[data[i:j]]), bounds, None, None


class Copies(NamedTuple):
    """What equal texts settle: ``covered`` has ``id`` and ``marks`` of the texts that repeat as a whole;
    ``searched`` is a filter of the marks of all other texts and of the first copies."""

    covered: DataFrame
    searched: Broadcast


def _mark(key: str) -> Column:
    """Names a row, also where ids repeat."""
    return F.xxhash64(key, "text")


def equal_texts(docs: DataFrame, words: bool) -> Copies:
    """Find equal texts by their digest; no text is shuffled.

    For words the first copy keeps what no earlier text has. For bytes it repeats as well, but stands for all in the search.
    """
    named = docs.select("id", F.sha2("text", 256).alias("digest"), _mark("id").alias("mark"))
    equal = named.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = stored(named.join(equal.drop("n"), "digest", "left").select("id", "mark", "first"), "equal-texts")
    covered = rows.where("id > first" if words else "first is not null").groupBy("id").agg(F.collect_set("mark").alias("marks"))
    searched = hash_filter(rows.where("first is null or id = first"), "mark")
    return Copies(covered, docs.sparkSession.sparkContext.broadcast(searched))


def _first_copies(run, searched: Broadcast):
    """``run`` on the texts to search. The filter may let a later copy through, which changes no result."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(b.filter(pa.array(maybe_in(searched.value, b.column(2).to_numpy().view(np.uint64)))) for b in batches)

    return filtered


def _anchors(words: bool, window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1, _PIECE):
            ids = batch.column(0).to_numpy()
            _, values, bounds, _, _ = _units(batch, words)
            for found in segments(values, bounds, window, gram):
                text = np.searchsorted(bounds, found.start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [found.anchor.view(np.int64), found.content.view(np.int64), ids[text]],
                    ["anchor", "content", "id"],
                )

    return run


_PLACES = "anchor long, content long, id long, start long, windows int, at int, mixed boolean, share int"


def _places(words: bool, window: int, gram: int, repeated, mixed, frequent: tuple[np.ndarray, np.ndarray]):
    """Segments whose anchor may repeat, and whether those under it may differ.

    ``frequent`` has the contents, in order, whose copies are dealt to several tasks, and how many shares each gets.
    """
    contents, shares = (np.append(x, 1) for x in frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1, _PIECE):
            ids = batch.column(0).to_numpy()
            _, values, bounds, _, _ = _units(batch, words)
            for found in segments(values, bounds, window, gram):
                keep = maybe_in(repeated.value, found.anchor)
                start, windows, at, anchor, content = (x[keep] for x in found)
                text = np.searchsorted(bounds, start, "right") - 1
                known = np.searchsorted(contents[:-1], content.view(np.int64))
                known = np.where(contents[known] == content.view(np.int64), known, len(shares) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        anchor.view(np.int64),
                        content.view(np.int64),
                        ids[text],
                        start - bounds[text],
                        windows.astype(np.int32),
                        at.astype(np.int32),
                        maybe_in(mixed.value, anchor),
                        ((ids[text] + start) % shares[known]).astype(np.int32),
                    ],
                    ["anchor", "content", "id", "start", "windows", "at", "mixed", "share"],
                )

    return run


_TEXTS = "anchor long, content long, copies long, at int, first_id long, text binary"


def _texts(words: bool, window: int):
    """The text of the segments listed in ``wanted``; columns ``id``, ``text`` and ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1, _PIECE):
            data, bounds = text_bytes(batch.column(1))
            firsts = bounds
            if words:
                starts, ends, firsts = word_bounds(data, bounds)
            wanted = batch.column(2)
            row = np.repeat(np.arange(len(wanted)), pa.compute.list_value_length(wanted).to_numpy(zero_copy_only=False).astype(np.int64))
            flat = wanted.flatten()
            low = flat.field("start").to_numpy() + firsts[row]
            high = low + flat.field("windows").to_numpy() - 1 + window
            fits = high <= firsts[row + 1]
            row, low, high, flat = row[fits], low[fits], high[fits], flat.filter(pa.array(fits))
            if words:
                low, high = starts[low], ends[high - 1]
            raw = data.tobytes()
            text = pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())
            columns = [*(flat.field(c) for c in ("anchor", "content", "copies", "at")), batch.column(0).take(pa.array(row)), text]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "copies", "at", "first_id", "text"])

    return run


def _candidates(group: pa.Table, words: bool, window: int, gram: int) -> pa.Table:
    """The segments of a group that may share a window with another one, each once.

    A window holds its anchor and ``window - gram`` more units, at least half of them on one side. So segments
    share none if they differ within that half on both sides of the anchor.
    """
    half = (window - gram + 1) // 2
    rows: dict[tuple[int, int], tuple[int, list]] = {}  # documents that come twice send their segments twice
    seen: Counter = Counter()
    for i, (anchor, content, at, text) in enumerate(zip(*(group.column(c).to_pylist() for c in ("anchor", "content", "at", "text")), strict=True)):
        if (anchor, content) in rows:
            continue
        units = tuple(text.split()) if words else text
        sides = [(anchor, 0, units[at - half : at + gram])] if at >= half else []
        if at + gram + half <= len(units):
            sides.append((anchor, 1, units[at : at + gram + half]))
        rows[anchor, content] = i, sides
        seen.update(sides)
    return group.take(pa.array([i for i, sides in rows.values() if any(seen[x] > 1 for x in sides)], pa.int64()))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the runs of true flags, and the places after their last."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


_FOUND = "anchor long, content long, parts array<struct<low:int,high:int>>"


def _found(rows: list[tuple[int, int, list[tuple[int, int]]]]) -> pa.Table:
    part = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
    anchor, content, parts = zip(*rows, strict=True) if rows else ((), (), ())
    parts = [[{"low": a, "high": b} for a, b in x] for x in parts]
    return pa.table({"anchor": pa.array(anchor, pa.int64()), "content": pa.array(content, pa.int64()), "parts": pa.array(parts, part)})


def _compare_bytes(window: int, gram: int):
    def run(group: pa.Table) -> pa.Table:
        group = _candidates(group, False, window, gram)
        if not len(group):
            return _found([])
        texts = group.column("text").to_pylist()
        ends = np.cumsum([len(x) + 1 for x in texts])
        joined = np.frombuffer(bytes([SEPARATOR]).join(texts) + bytes([SEPARATOR]), np.uint8)
        again = repeated_windows(joined, window)
        rows = []
        for anchor, content, copies, text, end in zip(
            *(group.column(c).to_pylist() for c in ("anchor", "content", "copies")), texts, ends.tolist(), strict=True
        ):
            if copies == 1:
                low, high = _runs(again[end - len(text) - 1 : end - window])
                if len(low):
                    rows.append((anchor, content, list(zip(low.tolist(), high.tolist(), strict=True))))
        return _found(rows)

    return run


def _compare_words(window: int, gram: int):
    def run(group: pa.Table) -> pa.Table:
        group = _candidates(group, True, window, gram).sort_by([("anchor", "ascending"), ("first_id", "ascending")])
        rows, waiting, at, automaton = [], [], (None, None), SuffixAutomaton()
        for anchor, content, first, text in zip(
            *(group.column(c).to_pylist() for c in ("anchor", "content", "first_id", "text")), strict=True
        ):
            if (anchor, first) != at:  # a document's own segments join after all of them are matched
                if anchor != at[0]:
                    automaton, waiting = SuffixAutomaton(), []
                for words in waiting:
                    automaton.add(words)
                at, waiting = (anchor, first), []
            words = text.split()
            if found := automaton.matches(words, window):
                flags = np.zeros(found[-1] + 1, bool)
                flags[found] = True
                low, high = _runs(flags)
                rows.append((anchor, content, list(zip(low.tolist(), high.tolist(), strict=True))))
            waiting.append(words)
        return _found(rows)

    return run


_WINDOWS = "anchor long, content long, first_id long, copies long, place int, hash long"


def _window_hashes(words: bool, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = powers()
        for batch in batches:
            for anchor, content, first, copies, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "first_id", "copies", "text")), strict=True):
                data = np.frombuffer(text, np.uint8)
                if words:
                    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
                    values = word_hashes(data, starts, ends)
                else:
                    values = BYTE_VALUES[data]
                prefix = np.append(np.uint64(0), np.cumsum(values * up[: len(values)], dtype=np.uint64))
                hashes = mix((prefix[window:] - prefix[:-window]) * down[: len(values) - window + 1])
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [np.full(n, x, np.int64) for x in (anchor, content, first, copies)] + [np.arange(n, dtype=np.int32), hashes.view(np.int64)],
                    ["anchor", "content", "first_id", "copies", "place", "hash"],
                )

    return run


def _crowded(contents: DataFrame, words: bool, window: int) -> DataFrame:
    """The same answer for anchors with very many segments: count windows by hash."""
    windows = stored(contents.mapInArrow(_window_hashes(words, window), _WINDOWS), "window-hashes")
    counted = windows.groupBy("hash").agg(F.sum("copies").alias("n"), F.min("first_id").alias("least"))
    rule = F.col("first_id") > F.col("least") if words else F.col("n") > 1
    return (
        windows.join(counted, "hash")
        .where(rule)
        .groupBy("anchor", "content")
        .agg(F.collect_list(F.struct(F.col("place").alias("low"), (F.col("place") + 1).alias("high"))).alias("parts"))
    )


def repeated_parts(
    docs: DataFrame, words: bool, window: int, gram: int, searched: Broadcast, crowded: int = CROWDED
) -> DataFrame:
    """Runs of repeated windows: ``id`` and ``parts``, an array of (low, high) first units.

    ``docs`` has ``id`` (long) and ``text``; ``searched`` comes from ``equal_texts``. For bytes a window repeats if it starts anywhere else;
    for words, if it also starts in a text with a smaller id.
    """
    spark = docs.sparkSession
    marked = docs.withColumn("mark", _mark("id"))
    keys = (
        marked.mapInArrow(_first_copies(_anchors(words, window, gram), searched), "anchor long, content long, id long")
        .groupBy("anchor")
        .agg(
            F.min("content").alias("c0"),
            F.max("content").alias("c1"),
            *([F.min("id").alias("i0"), F.max("id").alias("i1")] if words else [F.count("*").alias("n")]),
        )
        .where("i0 <> i1" if words else "n > 1")
        .select("anchor", (F.col("c0") != F.col("c1")).alias("mixed"))
    )
    keys = stored(keys, "anchors")
    repeated, differing = (spark.sparkContext.broadcast(hash_filter(x, "anchor")) for x in (keys, keys.where("mixed")))
    none = np.empty(0, np.int64)
    places = marked.mapInArrow(_first_copies(_places(words, window, gram, repeated, differing, (none, none)), searched), _PLACES)
    contents = places.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.min_by("start", "id").alias("start"),
        F.max("windows").alias("windows"), F.max("at").alias("at"), F.max("mixed").alias("mixed"),
    )
    contents = stored(contents.where("copies > 1 or mixed"), "contents")
    parts = stored(_shared_parts(docs, contents, words, window, gram, crowded), "shared-parts")

    whole = F.col("id") > F.col("first_id") if words else F.col("copies") > 1
    known = contents.select("anchor", "content", "copies", "first_id").join(parts, ["anchor", "content"], "left")
    shares = F.ceil(F.col("copies") / crowded)
    known = known.where("copies > 1 or parts is not null").withColumn("share", F.explode(F.sequence(F.lit(0), (shares - 1).cast("int"))))
    frequent = contents.where(F.col("copies") > crowded).groupBy("content").agg(F.min(shares).alias("shares")).orderBy("content").toArrow()
    frequent = tuple(frequent.column(c).to_numpy() for c in ("content", "shares"))
    dealt = marked.mapInArrow(_first_copies(_places(words, window, gram, repeated, differing, frequent), searched), _PLACES).drop("at", "mixed")
    start = F.col("start")
    every = F.array(F.struct(start.alias("low"), (start + F.col("windows")).alias("high")))
    some = F.transform("parts", lambda p: F.struct((start + p["low"]).alias("low"), (start + p["high"]).alias("high")))
    found = (
        dealt.join(known, ["anchor", "content", "share"])
        .select("id", F.when(whole, every).otherwise(some).alias("parts"))
        .where("parts is not null")
        .groupBy("id")
        .agg(F.flatten(F.collect_list("parts")).alias("parts"))
    )
    return stored(found, "repeated-parts")


def _shared_parts(docs: DataFrame, contents: DataFrame, words: bool, window: int, gram: int, crowded: int) -> DataFrame:
    """Runs of repeated windows in segments that share an anchor with different ones."""
    differing = contents.where("mixed")
    wanted = differing.groupBy(F.col("first_id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "content", "copies", "start", "windows", "at")).alias("wanted")
    )
    texts = stored(docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(_texts(words, window), _TEXTS), "segments")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    many = stored(differing.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"), "crowded-anchors")
    compare = _compare_words(window, gram) if words else _compare_bytes(window, gram)
    parts = (
        texts.join(F.broadcast(many), "anchor", "left_anti")
        .withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(compare, _FOUND)
    )
    if many.isEmpty():
        return parts
    rest = texts.join(F.broadcast(many), "anchor", "left_semi").dropDuplicates(["anchor", "content"])
    return parts.unionByName(_crowded(rest, words, window))


def _removed(parts: pa.Array, firsts: np.ndarray, total: int, window: int) -> np.ndarray:
    """Which units the windows in ``parts`` cover."""
    text = np.repeat(np.arange(len(parts)), np.nan_to_num(pa.compute.list_value_length(parts).to_numpy(zero_copy_only=False)).astype(np.int64))
    flat = parts.flatten()
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, flat.field("low").to_numpy() + firsts[text], 1)
    np.add.at(steps, flat.field("high").to_numpy() + firsts[text] + window - 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _cut(words: bool, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 1, _PIECE):
            data, bounds = text_bytes(batch.column(1))
            firsts = bounds
            if words:
                starts, ends, firsts = word_bounds(data, bounds)
            gone = _removed(batch.column(2), firsts, int(firsts[-1]), window)
            units = np.diff(firsts)
            gone |= np.repeat(batch.column(3).to_numpy(zero_copy_only=False) & (units >= window), units)
            before = np.append(0, np.cumsum(gone))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            at = firsts[:-1][firsts[:-1] < len(gone)]
            opens[at] = gone[at]
            runs = np.append(0, np.cumsum(opens))
            if words:
                steps = np.zeros(len(data) + 1, np.int32)
                kept_starts, kept_ends = starts[~gone], ends[~gone]
                inner = ~np.isin(kept_ends, bounds)
                steps[kept_starts] += 1
                np.add.at(steps, np.minimum(kept_ends + inner, len(data)), -1)
                keep = np.cumsum(steps[:-1]) > 0
                data = data.copy()
                data[kept_ends[inner]] = 0x20
            else:
                keep = ~gone
            left = np.append(0, np.cumsum(keep))[bounds]
            kept = data[keep].tobytes()
            texts = [kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
            if words:
                texts = [x.removesuffix(b" ") for x in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(firsts)),
                    pa.array(np.diff(before[firsts])),
                    pa.array(np.diff(runs[firsts])),
                    pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                    pa.array(texts, pa.binary()),
                ],
                ["id", "n_units", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def without_repeats(
    docs: DataFrame, words: bool, window: int, gram: int, id_column: str = "doc_id", text_column: str = "text",
    crowded: int = CROWDED,
) -> DataFrame:
    """Remove every unit covered by a repeated window.

    Returns ``id``, ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``
    and ``kept`` (the remaining bytes; for words, the remaining words joined by one space).
    """
    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    keyed = slim.withColumn("key", F.col("id"))
    if not slim.where("id is null").isEmpty():
        last = F.lit(2**63 - 1) - F.monotonically_increasing_id()
        nameless = stored(slim.where("id is null").withColumn("key", last), "texts-without-id")
        keyed = keyed.where("id is not null").unionByName(nameless)
    ship_package(docs.sparkSession)
    with small_batches(docs.sparkSession):
        texts = keyed.select(F.col("key").alias("id"), "text")
        copies = equal_texts(texts, words)
        parts = repeated_parts(texts, words, window, gram, copies.searched, crowded)
    found = parts.join(copies.covered, "id", "full").withColumnRenamed("id", "key")
    whole = F.coalesce(F.array_contains("marks", _mark("key")), F.lit(False)).alias("whole")
    return keyed.join(found, "key", "left").select("id", "text", "parts", whole).mapInArrow(
        _cut(words, window), "id long, n_units long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
