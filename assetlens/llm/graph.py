"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, directly or not) for each node of ``links`` (``a``, ``b``).

    Each step moves every node to its smallest neighbour, then to that one's
    own target, and contracts the links; no component is ever gathered in one place.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    labels = links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("component"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "link_steps")
        further = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(further, "to").select("a", F.col("next").alias("to")), "link_steps")
        labels = stored(labels.join(step, labels["component"] == step["a"], "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = links.join(step, "a").select(F.col("to").alias("from"), F.col("b").alias("a")).join(step, "a")
        links = stored(ends.select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
                       .where("a < b").distinct(), "links")
    return labels
