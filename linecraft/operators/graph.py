"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str = "node", b: str = "leader") -> DataFrame:
    """Each linked ``node`` with the smallest node of its component as ``label``.

    Every round each node takes the smallest label around it and then that node's own
    label, so labels cross a chain in a number of rounds that grows with its logarithm.
    """
    edges = links.select(F.explode(F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("next")),
                                           F.struct(F.col(b).alias("node"), F.col(a).alias("next")))).alias("e")) \
        .select("e.*").distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("next")).alias("label")).checkpoint()
    while True:
        around = edges.join(labels.toDF("next", "offer"), "next").groupBy("node") \
            .agg(F.min("offer").alias("offer"))
        nearer = labels.join(around, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        jumped = nearer.join(labels.toDF("label", "further"), "label", "left").select(
            "node", "old", F.least("label", F.coalesce("further", "label")).alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.filter("label != old").isEmpty():
            return labels
