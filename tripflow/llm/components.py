"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link to another node with its component.

    ``links`` has the long columns ``a`` and ``b``; self-links, repeated links
    and nulls are ignored.  Returns ``node`` and ``component``, one of the
    component's nodes.  Each round joins every node to the neighbour (or
    itself) of the lowest random priority and contracts the graph, so a
    constant share of the nodes goes per round whatever the graph's shape.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    round_no = 0
    while not edges.isEmpty():
        priority = F.struct(F.xxhash64("b", F.lit(round_no)).alias("p"), F.col("b").alias("parent"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(priority).alias("best"))
        own = F.struct(F.xxhash64("a", F.lit(round_no)).alias("p"), F.col("a").alias("parent"))
        parents = staged(best.select(F.col("a").alias("node"), F.least("best", own)["parent"].alias("parent")), "parents")
        at = lambda side: parents.select(F.col("node").alias(side), F.col("parent").alias(f"p{side}"))
        edges = staged(
            edges.join(at("a"), "a")
            .join(at("b"), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "links",
        )
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            labels = staged(
                labels.join(step, "component", "left").select("node", F.coalesce("parent", "component").alias("component")),
                "labels",
            )
        round_no += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
