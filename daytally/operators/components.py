"""Connected groups of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.session import stage


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the smallest node that
    can be reached.

    Each round a node takes the smallest root among its neighbours, then that root's own root,
    so even long chains need few rounds."""
    edges = stage(links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a"))
                  .union(links.select("b", "b")).distinct(), "links")
    roots = stage(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "roots")
    while True:
        near = edges.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        following = stage(near.join(roots.toDF("near", "root"), "near").select("node", "root"), "roots")
        if roots.join(following.withColumnRenamed("root", "next"), "node").where("root != next").isEmpty():
            return roots
        roots = following
