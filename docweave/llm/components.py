"""Connected components of a graph given as a table of links, by repeated re-linking.

Each step groups the neighbours of a node only through an aggregate (their
minimum), which tasks combine before the shuffle, and a join that adaptive
execution can split.  A node with very many neighbours therefore never has to
fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.tables import stored


def _relink(pairs: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the least of them; ``pairs`` are (node, other)."""
    least = stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
    joined = pairs.join(least, "node")
    return joined.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
        least.select("node", F.col("least").alias("other"))
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its least node.

    ``links`` has the columns ``node`` and ``other``.  Repeated links, links in
    both directions and links of a node to itself are allowed; links with a null
    end are left out.  Steps alternate between linking larger neighbours to the
    least neighbour and linking smaller neighbours to it, until nothing changes:
    then every node is linked to its component's least node.  The number of steps
    grows with the logarithm of the number of nodes.
    """

    def tidy(df: DataFrame) -> DataFrame:
        return stored(df.where("node > other").distinct())

    oriented = links.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).where("node is not null and other is not null")
    ends = links.where("node = other").select("node", F.col("node").alias("component"))
    current = tidy(oriented.where(F.col("node") != F.col("other")))
    before, now = None, _signature(current)
    while now != before:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
        larger = both.where("other > node").join(least, "node")
        current = tidy(larger.select(F.col("other").alias("node"), F.col("least").alias("other")))
        current = tidy(_relink(current))
        before, now = now, _signature(current)
    roots = current.select(F.col("other").alias("node")).distinct()
    linked = current.withColumnRenamed("other", "component").unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
    alone = ends.distinct().join(linked, "node", "left_anti")
    return linked.unionByName(alone)
