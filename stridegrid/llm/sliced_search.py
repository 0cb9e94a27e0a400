"""Exact top-k inner products with a bit-sliced index.

Each dimension of quantised vectors is stored as bitmaps, one per binary digit. A query's scores of all
rows come from adding shifted bitmaps; the best rows are picked from the scores' highest digit down.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridegrid.session import ship_package
from stridegrid.sources.tables import read_table

ROWS = 16_384
QUERIES = 256
"""Rows and queries that one task compares at a time, about."""


class SlicedIndex:
    """Bitmaps of the digits of whole-number vectors, rows in the given order."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.count = len(vectors)
        self.lowest = int(vectors.min())
        self.digits = max(1, int(vectors.max() - self.lowest).bit_length())
        raised = (vectors - self.lowest).T
        padded = np.zeros((vectors.shape[1], self.digits, -(-self.count // 64) * 64), bool)
        for digit in range(self.digits):
            padded[:, digit, : self.count] = raised >> digit & 1
        self.slices = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        full = np.zeros(padded.shape[2], bool)
        full[: self.count] = True
        self.rows = np.packbits(full, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Digits, lowest first, of numbers that order the rows as their inner products with ``query``.

        A negative factor adds the complement of the dimension's digits, which differs by a constant.
        """
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for shift in range(int(np.abs(query).max()).bit_length()):
            used = np.abs(query) >> shift & 1 == 1
            for digit in range(self.digits):
                columns[shift + digit].append(self.slices[used & (query > 0), digit])
                columns[shift + digit].append(~self.slices[used & (query < 0), digit])
        out, at = [], 0
        while at in columns or at < max(columns, default=0):
            bits = np.concatenate(columns.pop(at, [np.zeros((0, len(self.rows)), np.uint64)]))
            while len(bits) > 1:
                n = len(bits) // 3
                if n:  # three digits make a digit here and one in the next column
                    a, b, c = bits[:n], bits[n : 2 * n], bits[2 * n : 3 * n]
                    either = a ^ b
                    columns[at + 1].append(a & b | c & either)
                    bits = np.concatenate([either ^ c, bits[3 * n :]])
                else:
                    columns[at + 1].append((bits[0] & bits[1])[None])
                    bits = (bits[0] ^ bits[1])[None]
            out.append(bits[0] if len(bits) else np.zeros(len(self.rows), np.uint64))
            at += 1
        return out

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Places of the ``k`` rows with the highest inner products; of equal ones, the first."""
        open_rows = self.rows.copy()
        if without is not None:
            open_rows[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        chosen = np.zeros_like(open_rows)
        for bits in reversed(self.scores(query)):
            high = open_rows & bits
            n = int(np.bitwise_count(high).sum())
            if n >= k:
                open_rows = high
            else:
                chosen |= high
                open_rows &= ~bits
                k -= n
        places = lambda x: np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little"))
        return np.concatenate([places(chosen), places(open_rows)[:k]])


def _quantised(vector: pa.Array, scale: float) -> np.ndarray:
    flat = vector.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vector), -1)


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other rows of each row for which ``queries`` holds: ``query_id``, ``rank``, ``id``, ``score``.

    Scores are inner products of floor(``scale`` * component). Ties go to the smaller id. Rows without an
    id, null or empty vectors and vectors with null or non-finite components take no part. Vectors of different lengths
    are compared only with those of the same length. Quantised products must fit in 64 bits.
    Rows and queries meet in blocks of bounded size.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & finite).withColumn("dims", F.size("v"))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = -(-count // ROWS) or 1, -(-asking // QUERIES) or 1
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "v", "dims", own(blocks, 1).alias("block"), every(chunks).alias("chunk"))
    asked = rows.where("asks").select("id", "v", "dims", own(chunks, 2).alias("chunk"), every(blocks).alias("block"))

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        out: tuple[list[int], list[int], list[int]] = ([], [], [])
        if len(held) and len(asked):
            held = held.sort_by("id").combine_chunks()
            ids = held.column("id").to_numpy()
            all_rows = _quantised(held.column("v").combine_chunks(), scale)
            index, place = SlicedIndex(all_rows), {x: i for i, x in enumerate(ids.tolist())}
            for name, query in zip(asked.column("id").to_pylist(), _quantised(asked.column("v").combine_chunks(), scale), strict=True):
                best = index.best(query, k, place.get(name))
                out[0].extend([name] * len(best))
                out[1].extend(ids[best].tolist())
                out[2].extend((all_rows[best] @ query).tolist())
        return pa.table(dict(zip(("query_id", "id", "score"), (pa.array(x, pa.int64()) for x in out), strict=True)))

    keys = ["dims", "block", "chunk"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
