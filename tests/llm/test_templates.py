"""Leaked benchmark items, also with other values in their placeholders (made-up questions)."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from stridegrid.llm.templates import _windows, leaked_items, leaks

ITEM = "On Monday morning Tom Miller buys 12 red apples and 3 km of blue rope, then Tom Miller gives 12 apples away to his very old friend."
OTHER = ITEM.replace("Tom Miller", "Ana").replace("12", "40").replace("3 km", "7 miles")
MIXED = ITEM.replace("gives 12", "gives 99")


def test_changed_values_are_found_and_inconsistent_ones_are_not(spark):
    filler = "Nothing of note stands here and nobody minds. "
    rows = [(1, filler + ITEM), (2, filler + OTHER + " " + filler), (3, MIXED), (4, filler), (5, None), (6, ""), (7, ITEM[:40])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hash string")
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, "too short"), (13, ITEM)], "item_id long, text string")
    got = {(r.id, r.item_id): (r.changed, r.share) for r in leaks(docs, items).collect()}
    assert got == {(i, k): (i == 2, 1.0) for i in (1, 2) for k in (10, 13)}
    assert leaks(docs.limit(0), items).count() == 0 and leaks(docs, items.limit(0)).count() == 0


def test_names_that_open_sentences_may_change(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    rows = [(1, item.replace("Tom", "Ana")), (2, item.lower()), (3, item.replace("Tom buys", "Ana buys"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    assert {r.id: r.changed for r in leaks(docs, items).collect()} == {1: True, 2: False}


def test_each_copy_may_change_values_in_its_own_way(spark):
    third = OTHER.replace("40", "50").replace("Ana", "Bo")
    longer = [x.replace("blue rope", "very blue rope") for x in (OTHER, third)]
    rows = [(1, f"{OTHER} {third}"), (2, " ".join(longer)), (3, f"{MIXED} {MIXED}"), (4, f"{MIXED} {OTHER}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert {(r.id, r.changed) for r in leaks(docs, items).collect()} == {(1, True), (2, True), (4, True)}


def test_items_without_windows_are_found_word_for_word(spark):
    texts = ["What is the capital of Australia?", "12 + 7 - 3 + 9 - 4 = ?", "小明有五个苹果。", "谁?", "?!"]
    near = ["What is the capital of Austria?", "12 + 7 - 3 - 9 - 4 = ?", "小明有五个梨。", "你?", "?!"]
    docs = [(i, f"Task 7: {t} Think first.") for i, t in enumerate(texts)] + [(i + 10, f"问{t}") for i, t in enumerate(near)]
    docs = spark.createDataFrame([*docs, (20, f"问题{texts[2]}答")], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    got = {(r.id, r.item_id, r.share, r.changed) for r in leaks(docs, items).collect()}
    assert got == {(i, i % 18, 1.0, False) for i in (0, 1, 2, 3, 20)}


def test_rows_without_an_id_count_on_their_own(spark):
    docs = spark.createDataFrame([(None, ITEM), (None, OTHER), (None, MIXED), (None, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, ITEM), (None, "no such text")], "item_id long, text string")
    assert sorted(tuple(r) for r in leaks(docs, items).select("id", "item_id", "changed").collect()) == [(None, None, False), (None, None, True)]


def test_corpus_leaks_match_a_plain_text_search(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    items = spark.read.parquet(f"{base}/benchmark.parquet").collect()
    want = {(d.doc_id, i.item_id) for i in items for d in docs if len(i.text.split()) >= 10 and i.text in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in leaked_items(spark, base).collect()}
    print(len(want), len(got), sorted(got - want)[:5])
    assert want and want <= got and len(got - want) <= 0.1 * len(want) + 1


def test_large_batches_take_little_memory():
    texts = [ITEM * 30] * 1000
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], ["id", "text"])
    nothing = SimpleNamespace(value=np.zeros(1 << 20, np.uint64))
    tracemalloc.start()
    found = sum(len(x) for x in _windows(nothing, [])(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 0 and peak < 100 << 20
