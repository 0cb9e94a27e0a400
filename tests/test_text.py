"""District keys of names in any script."""

import unicodedata

from pyspark.sql import functions as F

from stridegrid.functions.text import ascii_fold, slug


def test_folding_matches_the_unicode_database(spark):
    chars = [chr(c) for c in range(1, 0x1FFFF) if not 0xD800 <= c < 0xE000]
    texts = ["x".join(chars[i : i + 500]) for i in range(0, len(chars), 500)]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for i, folded in table.select("i", ascii_fold(table.text)).collect():
        assert folded == unicodedata.normalize("NFKD", texts[i]).encode("ascii", "ignore").decode()


def test_slugs(spark):
    names = ["ＡＢ Centro", "  L'Eixample – Nord ", "ﬁn de Ñu", None]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(names)), "i int, name string").orderBy("i").select(slug(F.col("name"))).collect()]
    assert got == ["zona-ab-centro", "zona-leixample-nord", "zona-fin-de-nu", None]
