"""Exact copies against plain grouping of whole texts."""

import hashlib
from collections import defaultdict

from stridegrid.llm.exact_copies import copy_report, exact_copies, lower_ascii

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows):
    groups = defaultdict(list)
    for name, text in rows:
        groups[(text or "").translate(LOWER)].append(name)
    return {
        (name, max(names), len(names), name == max(names), hashlib.sha256(text.encode()).hexdigest())
        for text, names in groups.items()
        for name in names
    }


def test_corpus_matches_plain_grouping(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    assert {tuple(r) for r in copy_report(spark, f"{data_dir}/sf0.01").collect()} == plain(rows)


def test_texts_that_differ_little_or_only_in_case(spark):
    long = "Ein Satz. " * 40_000
    rows = [(1, long), (2, long.upper()), (3, long + "x"), (4, long[:-1]), (5, "É"), (6, "é"), (7, None), (8, ""), (9, " "), (10, "a\nB"), (11, "A\nb"), (12, "\n"), (13, "字" * 9000), (14, "字" * 9001)]
    table = spark.createDataFrame([(*r, "mine", [1]) for r in rows], "doc_id long, text string, recipe string, chunks array<int>")
    assert {tuple(r) for r in exact_copies(table).collect()} == plain(rows)
    assert exact_copies(table.limit(0)).count() == 0


def test_rows_without_an_id_or_with_the_same_id(spark):
    table = spark.createDataFrame([(None, "a"), (3, "a"), (3, "A"), (None, "b"), (None, "b"), (4, "c")], "doc_id long, text string")
    got = sorted(exact_copies(table).select("keep_id", "group_size", "kept").collect(), key=str)
    assert sorted(tuple(r) for r in got if r.keep_id) == [(3, 3, False), (3, 3, False), (3, 3, True), (4, 1, True)]
    assert sorted(tuple(r) for r in got if not r.keep_id) == [(None, 2, False), (None, 2, True)]


def test_only_ascii_capitals_become_small(spark):
    text = "".join(chr(c) + "B" for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    got = spark.createDataFrame([(text,)], "text string").select(lower_ascii("text")).first()[0]
    assert got == text.translate(LOWER)
