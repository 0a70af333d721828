"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, root``.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered. Every
    step takes the smallest root among a node's neighbours and then the root of
    that root, so long chains shorten by half each time. Steps go on until
    nothing changes. Minima are combined before the shuffle and the joins can be
    split, so a node with very many links does not hold up one task.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = written(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = written(roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("root", "near").alias("root"), F.col("root").alias("was")), "roots")
        above = lower.select(F.col("node").alias("above"), F.col("root").alias("top"))
        stepped = written(lower.join(above, F.col("root") == F.col("above")).select(
            "node", "was", F.col("top").alias("root")), "roots")
        roots = stepped.select("node", "root")
        if stepped.where("root <> was").isEmpty():
            return roots
