"""Stages of the corpus pipeline on small made-up documents; the credentials are made up for the test."""

from corpus_pipeline import one_of_each, without_secrets


def test_repeated_rows_stay_once_and_secrets_do_not_multiply_rows(spark):
    secret, other = "the password = hunter22x opens the old door", "nobody knows any secret: abcdef12 in this town"
    rows = [(1, secret, 9), (1, secret, 8), (1, secret, 8), (1, other, 7), (2, "quite another text about green apples", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = one_of_each(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == sorted([rows[1], rows[3], rows[4]])
    blanked = sorted((r.doc_id, r.text) for r in without_secrets(spark, docs, "").collect())
    texts = [secret.replace("password = hunter22x", "[SECRET]")] * 3 + [other.replace("secret: abcdef12", "[SECRET]")]
    assert blanked == sorted([(1, t) for t in texts] + [(2, rows[4][1])])
