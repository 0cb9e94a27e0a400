"""Language identification: held-out accuracy, mixtures and odd texts."""

import pyarrow as pa
from pyspark.sql import functions as F

from stridegrid.llm.languages import document_languages, fit, held_out, identify, mixtures


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out")
    right, n = got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_mixture_shares_follow_the_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit(docs, ~held_out())
    sample = {r.lang: r.text for r in docs.where("n_chars between 900 and 1100").collect()}
    text = sample["en"] + "\n" + sample["de"] + sample["de"]
    shares, _ = mixtures(pa.array([text, sample["fr"]]), model)
    of = dict(zip(model.languages, shares[0], strict=True))
    assert 0.5 < of["de"] < 0.8 and 0.2 < of["en"] < 0.5
    assert dict(zip(model.languages, shares[1], strict=True))["fr"] > 0.99


def test_odd_texts(spark):
    rows = [(1, "hello there my friend", "en"), (2, None, "en"), (3, "", None), (4, "12 !?", "en"), (5, "é", "fr"), (6, "x" * 99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, fit(docs, F.lit(True))).collect()}
    assert [got[i] for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert got[1][0] == "en" and got[5][0] in ("en", "fr") and got[6][0] in ("en", "fr")
    nothing = fit(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), nothing).count() == 0
