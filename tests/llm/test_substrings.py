"""Repeated-passage removal against brute force on small made-up texts."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from stridegrid.llm import repeats, storage
from stridegrid.llm.automaton import SuffixAutomaton
from stridegrid.llm.bwt import SEPARATOR, repeated_windows
from stridegrid.llm.substrings import drop_repeated_bytes, drop_seen_passages

np = pytest.importorskip("numpy")


def made_up_texts(seed: int) -> list[tuple[int, str | None, str]]:
    rng = random.Random(seed)
    words = ["al", "bé", "cor", "d", "ex", "fünf", "go", "中", "x" * 30]
    shared = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 40))) for _ in range(6)]
    rows: list[tuple[int, str | None, str]] = [(0, None, "a"), (1, "", "a"), (2, " \n\t ", "a")]
    for i in range(3, 60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choice(words) for _ in range(9)) for _ in range(rng.randint(1, 6))]
        rows.append((i * 7 % 61 + 3, rng.choice([" ", "\n", "  "]).join(parts), "b"))
    rows += [(200 + i, rows[10][1], "c") for i in range(5)]  # exact copies
    return rows


def brute_bytes(rows, length):
    seen = Counter()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    for t in texts.values():
        seen.update(t[i : i + length] for i in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for a in range(len(t) - length + 1):
            if seen[t[a : a + length]] > 1:
                gone[a : a + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def brute_words(rows, length):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    seen, out = set(), {}
    for i in sorted(texts):
        w = texts[i]
        gone = [False] * len(w)
        own = [tuple(w[a : a + length]) for a in range(len(w) - length + 1)]
        for a, x in enumerate(own):
            if x in seen:
                gone[a : a + length] = [True] * length
        seen.update(own)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [3, 50_000])
def test_bytes_match_brute_force(spark, crowded):
    rows = made_up_texts(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string")  # a clashing name
    got = {r.id: (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) for r in drop_repeated_bytes(docs, 20, crowded).collect()}
    assert got == brute_bytes(rows, 20)


@pytest.mark.parametrize("crowded", [3, 50_000])
def test_words_match_brute_force(spark, crowded):
    rows = made_up_texts(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    got = {r.id: (r.n_units, r.n_removed, r.kept_sha256) for r in drop_seen_passages(docs, 7, crowded).collect()}
    assert got == brute_words(rows, 7)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_bytes(docs).count() == 0
    assert drop_seen_passages(docs).count() == 0


def test_transform_finds_exactly_the_repeated_windows():
    for seed in range(100):
        rng = random.Random(seed)
        size = rng.choice([1, 2, 3, 9])
        mark = bytes([SEPARATOR])
        text = b"".join(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) + mark for _ in range(5))
        windows = [text[i : i + size] for i in range(len(text) - size + 1)]
        counts = Counter(w for w in windows if mark not in w)
        got = repeated_windows(np.frombuffer(text, np.uint8), size)
        assert all(got[i] == (counts[w] > 1) for i, w in enumerate(windows) if mark not in w)


def test_automaton_matches_windows_of_added_sequences():
    for seed in range(300):
        rng = random.Random(seed)
        automaton, seen = SuffixAutomaton(), set()
        for _ in range(5):
            words = [rng.choice("abc") for _ in range(rng.randint(0, 12))]
            assert automaton.matches(words, 3) == [i for i in range(len(words) - 2) if tuple(words[i : i + 3]) in seen]
            automaton.add(words)
            seen |= {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def test_stored_tables_leave_no_shuffled_rows(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {x for x in names if x.startswith("shuffle_")}

    before = shuffled()
    storage.stored(spark.range(100).repartition(4), "numbers")
    left = shuffled() - before
    for _ in range(50):  # files are deleted in the background
        if left := left & shuffled():
            time.sleep(0.2)
    assert not left


def test_text_of_a_segment_is_fetched_once(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(repeats, "stored", lambda df, name: tables.setdefault(name, storage.stored(df, name)))
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.range(40).selectExpr("id as doc_id", f"concat('{passage} ', id % 2) as text").repartition(4)
    assert drop_seen_passages(docs).where("n_removed = 0").count() == 1
    segments = tables["segments"]
    assert 0 < segments.count() == segments.select("anchor", "content").distinct().count()


def test_texts_without_an_id_come_last(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, f"{passage} a"), (None, f"{passage} b"), (None, None), (7, f"{passage} c")], "doc_id long, text string")
    assert sorted((r.id or 0, bytes(r.kept)) for r in drop_seen_passages(docs).collect()) == [(0, b""), (0, b"a"), (0, b"b"), (7, f"{passage} c".encode())]
    assert sorted((r.id or 0, bytes(r.kept)) for r in drop_repeated_bytes(docs, 30).collect()) == [(0, b""), (0, b"a"), (0, b"b"), (7, b"c")]


@pytest.mark.parametrize("words", [True, False])
def test_only_the_first_of_equal_texts_is_searched(spark, words):
    # Made-up texts: one comes three times, one is its first half, one is short, one is missing.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, text), (4, text[: len(text) // 2]), (5, "a b"), (6, "a b"), (7, None), (8, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    copies = repeats.equal_texts(docs, words)
    marked = {r.id: r.mark for r in docs.select("id", repeats._mark("id").alias("mark")).collect()}
    kept = repeats.maybe_in(copies.searched.value, np.array(list(marked.values()), np.int64).view(np.uint64))
    assert [i for i, x in zip(marked, kept) if x] == [1, 4, 5, 7, 8]
    out = drop_seen_passages(docs.withColumnRenamed("id", "doc_id")) if words else drop_repeated_bytes(docs.withColumnRenamed("id", "doc_id"), 20)
    left = {r.id: r.n_units - r.n_removed for r in out.collect()}
    short = 2 if words else 3
    assert left == {1: 60 if words else 0, 2: 0, 3: 0, 4: left[4], 5: short, 6: short, 7: 0, 8: 0}
    assert left[4] <= 1
