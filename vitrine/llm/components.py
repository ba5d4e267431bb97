"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest member, for every node of ``links`` (a, b).

    Every node points to a smaller or equal one.  In each round a link joins the
    roots of its ends, and pointers are then halved, so even a chain of links
    takes few rounds.  Nodes that already share a root drop their link.

    All joins are merge joins: the many rounds would otherwise leave one
    broadcast table after another in the driver's memory."""
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    roots = cut(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")))
    while links.take(1):
        # The larger root of a link takes the smallest root that it meets.
        hooks = links.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("lower"))
        roots = cut(roots.join(hooks.hint("merge"), "component", "left").select("node", F.coalesce("lower", "component").alias("component")))
        while True:
            above = roots.select(F.col("node").alias("component"), F.col("component").alias("upper"))
            raised = cut(roots.join(above.hint("merge"), "component").select("node", F.col("upper").alias("component"), (F.col("upper") < F.col("component")).alias("moved")))
            roots = raised.drop("moved")
            if not raised.where("moved").take(1):
                break
        a, b = (roots.select(F.col("node").alias(x), F.col("component").alias(f"{x}_root")) for x in "ab")
        moved = links.join(a.hint("merge"), "a").join(b.hint("merge"), "b")
        links = cut(moved.select(F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).where("a > b").distinct())
    return roots
