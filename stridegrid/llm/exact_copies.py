"""Exact copies of texts, found by comparing lists of chunk names instead of the texts.

Texts are cut where their content says so, so equal texts are cut alike and passages that texts share
mostly fall into the same chunks. Each distinct chunk is sent once to make sure that no other chunk has
its name. From then on a text is the ordered list of its chunks' names, a small part of its size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm.storage import stored
from stridegrid.sources.tables import read_table

CHUNK = r"(?s).{512,8192}?[.!?\n。！？]|.{1,8192}"
"""A chunk ends with the first sentence or line that ends after 512 characters, or at 8,192 characters."""


PLAIN = r"\x00-\xBF\xDF-\xFF"
"""ASCII, and its neighbours that a change to lower case leaves as they are."""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is.

    Whole runs of plain characters are lowered at once, far faster than letter by letter.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[{PLAIN}]+|[^{PLAIN}]+"), F.lit(0))
    plain = lambda run: (run < "\xc0") | run.between("\xdf", "\xff\U0010ffff")  # by its first character
    return F.array_join(F.transform(runs, lambda run: F.when(plain(run), F.lower(run)).otherwise(run)), "")


def _name(chunk: Column, seed: int) -> Column:
    """A 128-bit name of a chunk."""
    return F.struct(F.xxhash64(chunk, F.lit(seed)).alias("high"), F.xxhash64(F.lit(seed), chunk).alias("low"))


def _all_differ(chunks: DataFrame, seed: int) -> bool:
    """Whether no two different chunks have the same name."""
    named = chunks.select(_name(F.col("chunk"), seed).alias("name"), "chunk").distinct()
    return named.groupBy("name").count().where("count > 1").isEmpty()


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row the one that stays of all rows with an equal text; A-Z count as a-z, null as empty.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text in lower case).
    The row with the largest id stays; rows without an id come last, and of rows that repeat an id, one
    stays. Other columns are not read.
    """
    text = lower_ascii(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    doc = F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"))
    texts = docs.select(doc.alias("doc"), text.alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    texts = stored(texts.select("doc", chunks.alias("chunks"), F.sha2("text", 256).alias("text_sha256")), "chunks")
    seed = next(s for s in count() if _all_differ(texts.select(F.explode("chunks").alias("chunk")), s))
    rows = stored(texts.select("doc", F.transform("chunks", lambda chunk: _name(chunk, seed)).alias("recipe"), "text_sha256"), "recipes")
    groups = rows.groupBy("recipe").agg(F.max("doc").alias("keep"), F.count("*").alias("group_size")).where("group_size > 1")
    # Written, so that the join can split the rows of a text with very many copies over several tasks.
    found = rows.join(stored(groups, "groups-of-copies"), "recipe", "left")
    keep = F.coalesce("keep", "doc")
    return found.select(
        F.col("doc.id").alias("id"),
        keep["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep["row"] == F.col("doc.row")).alias("kept"),
        "text_sha256",
    )


def copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each document of the corpus."""
    return exact_copies(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")
