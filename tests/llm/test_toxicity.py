"""Toxicity scores on held-out documents and odd texts."""

from pyspark.sql import functions as F

from stridegrid.llm.toxicity import toxicity, toxicity_scores


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic is not null")
    rows = toxicity_scores(spark, base).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    hit = sum(r.predicted and r.toxic for r in rows)
    found, there = sum(r.predicted for r in rows), sum(r.toxic for r in rows)
    print(hit, found, there)
    assert there > 50 and hit / there > 0.9 and hit / found > 0.9


def test_odd_texts_and_single_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "!", "y"), (4, "fine day", "y")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, 0), (4, None)], "doc_id long, toxic int")
    assert {r.doc_id: r.score for r in toxicity(docs, labels, F.lit(True)).collect()} == dict.fromkeys(range(1, 5), 0.0)
    assert toxicity(docs.limit(0), labels, F.lit(True)).count() == 0
