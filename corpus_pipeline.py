"""Turns raw documents into token ids for training, in stages that each write a table.

Texts without a clear language go, then near copies, then texts that hold benchmark items. Secrets
are blanked, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridegrid.llm import encoding, languages, near_copies, secret_spans, templates
from stridegrid.llm.storage import small_batches, stored
from stridegrid.sources.tables import read_table

CLEAR_SHARE = 0.5
"""Share of a text that its main language must have."""


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table, computed in small batches: workers keep memory from stage to stage."""
    with small_batches(df.sparkSession):
        return stored(df, name)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts with a main language; fill in ``lang`` where it is missing.

    Documents without an id get one, from the smallest long up, so that later stages can tell them apart.
    """
    named = languages.identify(docs, languages.fit(docs, F.lit(True)))
    clear = named.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= CLEAR_SHARE))
    number = F.lit(-(2**63)) + F.monotonically_increasing_id()
    filled = clear.withColumns({"lang": F.coalesce("lang", "lang_pred"), "doc_id": F.coalesce("doc_id", number)})
    return _written(filled.select(docs.columns), "known-language")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Of rows that repeat an id and its text, the first in the order of the other columns stays.
    """
    copies = near_copies.near_copies(docs).where("id <> class_id").select(F.col("id").alias("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(0)]
    place = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(*others))
    return kept.withColumn("place", place).where("place = 1 or doc_id is null").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = templates.leaks(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("id").alias("doc_id"))
    leaked = _written(found.distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank secrets in the texts; every document stays."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")  # ids may repeat
    spans = secret_spans.find_secrets(rows, "row").where("size(spans) > 0").select(F.col("id").alias("row"), "spans")
    text = F.when(F.col("spans").isNotNull(), secret_spans.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    blanked = rows.join(spans, "row", "left").withColumn("text", text)
    return blanked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return _written(encoding.encoded(docs, encoding.vocabulary_path()).withColumnRenamed("id", "doc_id"), "token-ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
