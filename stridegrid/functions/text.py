"""District keys from names: accent folding and slugs, computed natively.

Spark has no Unicode normaliser, so the accent folding uses tables generated from the Unicode
database: every character whose compatibility decomposition holds ASCII characters maps to
these. Most map to one character, which ``translate`` does at once; the few that map to several, such as
ligatures, are looked up one by one in texts that have any.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    one, several = {}, {}
    for char in map(chr, (c for c in range(128, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)):
        folded = unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode("ascii")
        if folded:
            (one if len(folded) == 1 else several)[char] = folded
    return "".join(one), "".join(one.values()), several


def ascii_fold(text: Column) -> Column:
    """NFKD-style folding to ASCII; other non-ASCII characters are dropped."""
    src, dst, several = _fold_tables()
    known = F.str_to_map(F.lit("\x01".join(f"{char}\x02{folded}" for char, folded in several.items())), F.lit("\x01"), F.lit("\x02"))
    spelled = F.array_join(F.transform(F.split(text, ""), lambda char: F.coalesce(known[char], char)), "")
    plain = F.translate(F.when(text.rlike(f"[{''.join(several)}]"), spelled).otherwise(text), src, dst)
    return F.regexp_replace(plain, r"[^\x00-\x7F]", "")


def slug(text: Column, prefix: str = "zona-") -> Column:
    """District key of a name: folded, lower-cased, punctuation removed, words hyphen-joined."""
    cleaned = F.regexp_replace(F.lower(ascii_fold(text)), r"[^a-z0-9\s]", "")
    words = F.split(F.trim(F.regexp_replace(cleaned, r"\s+", " ")), " ")
    joined = F.array_join(F.filter(words, lambda w: w != F.lit("")), "-")
    return F.when(text.isNotNull(), F.concat(F.lit(prefix), joined))


def blank_to_null(text: Column) -> Column:
    """Empty text means absent: '' becomes null."""
    return F.when(text != F.lit(""), text)


def non_empty(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(""))
