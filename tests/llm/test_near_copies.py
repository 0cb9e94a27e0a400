"""Near-copy classes and signatures on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stridegrid.llm.components import components
from stridegrid.llm.near_copies import VOLUME, bags, near_copies, near_links, shingle_names, signatures


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) > 4 else Counter([tuple(words)] if words else [])


def jaccard(a, b):
    a, b = bag(a), bag(b)
    return (a & b).total() / max(1, (a | b).total())


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def made_up(rng):
    texts = []
    for _ in range(12):
        base = " ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randint(40, 300)))
        texts += [base, *(edited(rng, base, rng.randint(0, 12)) for _ in range(rng.randint(0, 8)))]
    return texts + [None, "", "  ", "one two", "one two", "same " * 50, "same " * 55, texts[0]]


def test_signatures_agree_as_often_as_bags_overlap():
    rng = random.Random(5)
    a = " ".join(rng.choice("abc") for _ in range(400))
    texts = [a, edited(rng, a, 20), edited(rng, a, 60)]
    hashes, rows = bags(pa.array(texts))
    values = signatures(hashes, rows, 3, 4000)
    for i in (1, 2):
        assert abs(np.mean(values[0] == values[i]) - jaccard(texts[0], texts[i])) < 0.04


def classes(n, links):
    label = list(range(n))
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


def brute_force(texts):
    return classes(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if jaccard(texts[i], texts[j]) >= 0.8])


def test_shared_names_match_counters():
    texts = made_up(random.Random(1))
    names = [set(x.tolist()) for x in shingle_names(pa.array(texts, pa.string()))]
    for i in range(1, len(texts)):
        a, b = names[i - 1], names[i]
        assert len(a & b) / max(1, len(a | b)) == jaccard(texts[i - 1], texts[i])


def test_links_of_a_block_join_all_near_copies():
    texts = [t for t in made_up(random.Random(3)) if bag(t)]
    names, every = shingle_names(pa.array(texts)), np.ones(len(texts), bool)
    links = near_links(names, np.arange(len(texts)), every, every)
    assert classes(len(texts), links) == brute_force(texts)
    assert len(links) == len(texts) - len(set(brute_force(texts)))


@pytest.mark.parametrize("volume", [VOLUME, 500])
def test_classes_match_brute_force(spark, volume):
    rng = random.Random(2)
    base = " ".join(f"w{rng.randrange(4000)}" for _ in range(120))
    texts = made_up(rng) + [edited(rng, base, rng.randint(0, 6)) for _ in range(60)]
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    got = {r.id: r.class_id for r in near_copies(docs, volume=volume).collect()}
    assert got == {i * 3: x * 3 for i, x in enumerate(brute_force(texts))}


def test_rows_without_id_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (4, "other words"), (9, "other words"), (2, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert {tuple(r) for r in got} == {(4, 4), (9, 4), (2, 2)}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101)], "a long, b long")
    assert {r.id: r.label for r in components(edges).collect()} == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}
