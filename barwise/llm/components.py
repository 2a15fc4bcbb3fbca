"""Connected components of a graph given as a table of links, by repeated contraction.

In each step every node hooks on to one neighbour, the one with the smallest
hash of that step, and the links are rewritten between the nodes hooked to.
Hashes change from step to step, so chains shrink by a constant share and the
number of steps grows with the logarithm of the longest one.  Every step is
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; nodes share a root if links join them.

    Repeated links, links in both directions and links of a node to itself are
    allowed; a link with a null end is ignored.  The root is some node of the
    component, not the smallest.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), job)
    levels: list[DataFrame] = []
    while not links.isEmpty():
        step = len(levels)
        both = links.union(links.select("b", "a"))
        # min of (hash, node): a hot node's links meet as one partial result per task
        order = lambda c: F.struct(F.xxhash64(c, F.lit(step)).alias("h"), F.col(c).alias("n"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("near"))
        hooks = materialize(
            hooks.select("node", F.least(F.col("near"), order("node"))["n"].alias("root")), job
        )
        levels.append(hooks)
        left = hooks.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = hooks.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = materialize(
            links.join(left, "a").join(right, "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            job,
        )
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = levels.pop()
    while levels:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = levels.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
