"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links.

    ``links`` has the longs ``a`` and ``b``. In each round a node takes the
    smallest label around it, then the label of its label, so chains shorten
    by more than half. Links and labels stay in tables.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    links = stored(both, "links")
    labels = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        around = links.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(around, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("a").alias("label"), F.col("label").alias("next"))
        labels = stored(closer.join(further, "label").select("a", "old", F.least("label", "next").alias("label")), "labels")
        if labels.where("label < old").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
        labels = labels.select("a", "label")
