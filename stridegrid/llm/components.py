"""Connected components of a large graph by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridegrid.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id of its component) for every id in ``edges`` (``a``, ``b``).

    Every step takes the smallest label around each id, then the label of that label, so long
    chains shorten by half each time. Only minima are shuffled: a node of any degree is fine.
    """
    ways = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(ways.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            ways.join(labels, ways["b"] == labels["id"])
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        closer = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("id").alias("at"), F.col("label").alias("further"))
        moved = closer.join(jump, closer["label"] == jump["at"]).select(
            "id", F.least("label", "further").alias("label"), (F.least("label", "further") != F.col("old")).alias("moved")
        )
        moved = stored(moved, "labels")
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels
