"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b); a component's id is its smallest node.

    Each turn a node takes the smallest label among its neighbours, then the
    label of its label, so labels cross long chains in few turns.  Labels only
    fall: when their sum stays, they are final.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    before = None
    while (now := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != before:
        before = now
        sent = both.join(labels, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "component")
        nearer = written(sent.unionByName(labels).groupBy("node").agg(F.min("component").alias("component")), "labels")
        ahead = nearer.select(F.col("node").alias("via"), F.col("component").alias("next"))
        labels = written(
            nearer.join(ahead, F.col("component") == F.col("via")).select("node", F.least("component", "next").alias("component")),
            "labels",
        )
    return labels
