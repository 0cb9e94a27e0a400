"""Chunked encoding against the tokenizer on whole texts (made-up and corpus texts)."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stridegrid.llm import encoding
from stridegrid.llm.encoding import ChunkEncoder, encoded, encoder, vocabulary_path

ODD = [
    None, "", "   ", "Hello World, it's 42 café!", "a <|endoftext|> b", "I<|startoftext|>b  <|endoftext|>", "don' t 's",
    "a ́b ćd", "x\xa0y\x85z\x1cq \x1c r", "中文 字 ΣΑΣ Σ İ ß", "no " * 3000, "y" * 30000, "tab\tline\r\n\n  end ", "…… !!  ?? ''",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_ids_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, whole = ChunkEncoder(path, one_in=1), Tokenizer.from_file(path)
    ids = [whole.encode(x or "", add_special_tokens=False).ids for x in ODD]
    assert own.encode(pa.array(ODD)) == ids
    for _ in range(2):  # the second time from what is known
        assert own.spell(pa.array(ODD)) == ([" ".join(map(str, x)) for x in ids], [whole.decode(x, skip_special_tokens=False) for x in ids])


def test_corpus_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    whole = Tokenizer.from_file(vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.id: r.ids for r in encoded(docs, vocabulary_path()).collect()}
    assert got == {i: whole.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_repeated_passages_fall_into_known_chunks(name):
    # Made-up words in a passage that two texts share, after beginnings of different length.
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(4000)]
    passage = "".join(w + rng.choice(["\n", "\n", "\n\n", " \n", " "]) for w in words)
    own, whole = encoder(path), Tokenizer.from_file(path)
    own.forget()
    for start in ("one ", "some other words\n"):
        before = len(own.known)
        assert own.encode(pa.array([start + passage])) == [whole.encode(start + passage, add_special_tokens=False).ids]
        several = sum(len(x.split()) > 1 for x in own.known)
        assert before or several > len(own.known) / 2
    assert len(own.known) - before <= 2


@pytest.mark.parametrize("gap", ["", " "])
def test_memory_of_known_texts_is_bounded(monkeypatch, gap):
    # Made-up texts without spaces, which are one word each, and texts of many different words.
    monkeypatch.setattr(encoding, "LETTERS", 50_000, raising=False)
    own, rng = ChunkEncoder(vocabulary_path()), random.Random(3)
    whole = Tokenizer.from_file(vocabulary_path())
    for _ in range(20):
        text = gap.join("".join(rng.choices("abcdefgh", k=8)) for _ in range(1000))
        assert own.encode(pa.array([text])) == [whole.encode(text, add_special_tokens=False).ids]
        assert max(sum(map(len, known)) for known in (own.known, own.words)) < 70_000
