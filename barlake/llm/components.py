"""Connected components of a graph given as memberships in hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest node connected to each node, as ``(node, component)``.

    ``links`` has ``(node, hub)``: the node and the hub, itself a node with a row of
    its own, are connected. Every node starts with its own label. In each round a hub
    hears the smallest label of its members and passes it on to them and to the nodes
    whose labels they carried; then every label is replaced by its own label. Paths
    shorten by half or more in a round, so the rounds grow with the logarithm of the
    longest path. Sizes of components do not matter: minima are combined before they
    are shuffled, and every join has one row per key on one side.
    """
    links = materialize(links.select("node", "hub").distinct())
    labels = links.select("node", F.col("node").alias("label")).distinct()
    while True:
        seen = links.join(labels, "node")
        lowest = seen.groupBy("hub").agg(F.min("label").alias("low"))
        news = materialize(seen.join(lowest, "hub").where("low < label").select("node", "label", "low"))
        if news.isEmpty():
            return labels.withColumnRenamed("label", "component")
        heard = (news.select("node", "low").union(news.select("label", "low"))
                 .groupBy("node").agg(F.min("low").alias("low")))
        lowered = labels.join(heard, "node", "left").select("node", F.least("label", "low").alias("label"))
        jump = lowered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(lowered.join(jump, "label").select("node", F.col("next").alias("label")))
