"""Token ids of whole texts, encoding content-defined chunks that texts share only once per worker."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm import arrowtext
from stridegrid.llm.arrowtext import BYTE_VALUES, mix, text_bytes
from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CHUNKS = 60_000
"""Chunks that a worker remembers, about 20 MB; it starts anew when they are full."""

WORDS = 250_000
"""Words that a worker remembers, about 40 MB. Most new chunks consist of them."""

LETTERS = 8 << 20
"""Bytes that remembered chunks, and words, may have in all: without spaces, a whole text is one word."""

PIECE = 1 << 19
"""Bytes of text that are encoded together, about."""

_SPACE = np.zeros(256, np.int64)
_SPACE[[0x20, 0x09, 0x0A, 0x0D]] = 1, 2, 3, 4


def _with_bounds(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Both together, each place once and in order."""
    marked = np.zeros(bounds[-1] + 1, bool)
    marked[places] = marked[bounds] = True
    return np.flatnonzero(marked)


class ChunkEncoder:
    """Encodes texts as the tokenizer does on the whole text, reusing the ids of chunks seen before.

    A rolling hash over the three bytes before white space decides where chunks end (one place in
    ``one_in``), so equal passages fall into equal chunks in any text. A new chunk is put together from
    its words, since most of them were seen in other chunks; the tokenizer encodes each distinct word once.

    A join may change tokens that reach over it. Which joins do depends on the characters on both sides and
    the white space between; the first time that they meet, the words around it are encoded together and
    apart. Where the two don't agree, the words stay together and are encoded as one.
    """

    def __init__(self, path: str, one_in: int = 16) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.one_in = one_in
        self.forget()
        self.joins = np.zeros(1 << 21, np.int8)  # 0: not tried, 1: exact, -1: changes tokens
        every = range(self.tokenizer.get_vocab_size())
        self.numbers = pa.array([f" {i}" for i in every])
        self.tokens = pa.array([f" {self.tokenizer.id_to_token(i)}" for i in every])

    def _apart(self, data: np.ndarray, cut: int) -> int:
        around = data[max(0, cut - 64) : cut + 64].tobytes()
        at = min(cut, 64)
        left = around[:at].split()[-1:] or [b""]
        right = around[at:].split()[:1] or [b""]
        gap = around[len(around[:at].rstrip()) : at]
        a, b = (x[0].decode("utf-8", "ignore") for x in (left, right))
        one, two, both = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in (a + gap.decode(), b, a + gap.decode() + b))
        return 1 if one + two == both else -1

    def _cuts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places after white space with an exact join, where a word may start, and those of them where a chunk does."""
        space = _SPACE[data]
        starts = np.flatnonzero((space[:-1] > 0) & (space[1:] == 0)) + 1
        last = np.maximum.accumulate(np.where(space > 0, -1, np.arange(len(data))))[starts - 1]  # last byte of the word before
        known = (last >= 2) & (starts - last <= 3)  # longer white space is too rare to be tried in all its forms
        starts, last = starts[known], last[known]
        between = space[starts - 1] + 5 * space[starts - 2]
        join = between << 16 | data[last].astype(np.int64) << 8 | data[starts]
        fresh, at = np.unique(join[self.joins[join] == 0], return_index=True)
        places = starts[self.joins[join] == 0][at]
        for key, place in zip(fresh.tolist(), places.tolist(), strict=True):
            self.joins[key] = self._apart(data, place)
        exact = self.joins[join] == 1
        starts, last = starts[exact], last[exact]
        rolling = mix(BYTE_VALUES[data[last]] * np.uint64(9) + BYTE_VALUES[data[last - 1]] * np.uint64(3) + BYTE_VALUES[data[last - 2]])
        return starts, starts[rolling % np.uint64(self.one_in) == 0]

    def forget(self) -> None:
        """Give back the memory of all known chunks and words."""
        self._forget_chunks()
        self._forget_words()

    def _forget_chunks(self) -> None:
        self.known: dict[bytes, bytes] = {}  # ids of a chunk, four bytes each
        self.known_bytes = 0

    def _forget_words(self) -> None:
        self.words: dict[bytes, bytes] = {}
        self.words_bytes = 0

    def _learn(self, chunks: dict[bytes, list[bytes]]) -> None:
        """Remember the ids of new chunks, given with their words."""
        fresh = list(set(chain.from_iterable(chunks.values())) - self.words.keys())
        encoded = self.tokenizer.encode_batch_fast([x.decode() for x in fresh], add_special_tokens=False)
        self.words.update((word, array("i", x.ids).tobytes()) for word, x in zip(fresh, encoded, strict=True))
        self.known.update((chunk, b"".join(map(self.words.__getitem__, words))) for chunk, words in chunks.items())
        self.words_bytes += sum(map(len, fresh))
        self.known_bytes += sum(map(len, chunks))

    def ids(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text of a column; null counts as empty."""
        data, bounds = text_bytes(column)
        if not len(data):
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        if len(self.known) > CHUNKS or self.known_bytes > LETTERS:
            self._forget_chunks()
        if len(self.words) > WORDS or self.words_bytes > LETTERS:
            self._forget_words()
        starts, chosen = self._cuts(data)
        edges, ends = _with_bounds(starts, bounds), _with_bounds(chosen, bounds)
        raw, cut, first = data.tobytes(), edges.tolist(), np.searchsorted(edges, ends).tolist()
        chunks = [raw[cut[a] : cut[b]] for a, b in pairwise(first)]
        fresh = {x: (a, b) for x, (a, b) in zip(chunks, pairwise(first), strict=True) if x not in self.known}
        self._learn({x: [raw[i:j] for i, j in pairwise(cut[a : b + 1])] for x, (a, b) in fresh.items()})
        found = list(map(self.known.__getitem__, chunks))
        sizes = np.cumsum([0, *map(len, found)]) // 4
        offsets = sizes[np.searchsorted(ends, bounds)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def encode(self, column: pa.Array) -> list[list[int]]:
        """The ids of each text of a column as lists."""
        return self.ids(column).to_pylist()

    def spell(self, column: pa.Array) -> tuple[list[str], list[str]]:
        """For each text, its decimal ids joined by one space, and the text that they decode to.

        Tokenizers without a decoder join their tokens by a space.
        """
        ids = self.ids(column)
        joined = lambda names: [x[1:] for x in pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), "").to_pylist()]
        if self.tokenizer.decoder is None:
            return joined(self.numbers), joined(self.tokens)
        return joined(self.numbers), [self.tokenizer.decode(x, skip_special_tokens=False) for x in ids.to_pylist()]


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder; later tasks find the chunks of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def encoded(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", digests: bool = False) -> DataFrame:
    """Token ids of every text: ``id``, ``n_tokens`` and ``ids``; null and empty texts have none.

    With ``digests``, instead of the ids: ``ids_sha256`` of the decimal ids joined by a space, and
    ``decoded_sha256`` of the text that they decode to.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in arrowtext.pieces(batches, 1, PIECE):
            if digests:
                numbers, decoded = own.spell(batch.column(1))
                columns = [pa.array([x.count(" ") + 1 if x else 0 for x in numbers], pa.int64()), *(pa.array(map(sha, x), pa.string()) for x in (numbers, decoded))]
            else:
                ids = own.ids(batch.column(1))
                columns = [ids.value_lengths().cast(pa.int64()), ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)
        if not digests:
            own.forget()  # ids are made for further jobs, which share these workers

    names = ["id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids"])]
    kinds = "id long, n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>")
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(run, kinds)


def vocabulary_path() -> str:
    """The word-end vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    return encoded(read_table(spark, sf_dir, "documents"), vocabulary_path(), digests=True).withColumnRenamed("id", "doc_id")
