"""Exact removal of long repeated passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridegrid.llm.repeats import CROWDED, without_repeats
from stridegrid.sources.tables import read_table


def drop_repeated_bytes(docs: DataFrame, length: int = 200, crowded: int = CROWDED) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Differing segments are compared by threshold-bounded interval expansion on their
    Burrows-Wheeler transform (see ``bwt``). Null and empty texts stay empty; texts shorter than
    ``length`` stay whole; both copies of a repeated passage go.
    """
    return without_repeats(docs, words=False, window=length, gram=max(1, length // 3), crowded=crowded)


def drop_seen_passages(docs: DataFrame, length: int = 13, crowded: int = CROWDED) -> DataFrame:
    """Remove each word covered by ``length`` words that also stand in a text with a smaller id.

    Segments are streamed through suffix automata of the earlier documents' segments (see
    ``automaton``). The first document that holds a passage keeps it. Null texts have no words.
    """
    return without_repeats(docs, words=True, window=length, gram=max(1, length // 3), crowded=crowded)


def repeated_bytes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What 200-byte repeats cost each document: bytes, removed bytes and runs, digest of the rest."""
    out = drop_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return out.selectExpr("id as doc_id", "n_units as n_bytes", "n_removed", "n_spans", "kept_sha256")


def seen_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What 13-word passages of earlier documents cost each document."""
    out = drop_seen_passages(read_table(spark, sf_dir, "documents"))
    return out.selectExpr("id as doc_id", "n_units as n_words", "n_removed", "kept_sha256")
