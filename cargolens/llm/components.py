"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node, named by its smallest member: (node, component).

    ``links`` has two columns of nodes. Rounds of two steps hang every node
    on the smallest node that it or a neighbour knows, until each component
    is a star; their number grows with the logarithm of its size. Each round is written to
    shared storage. Self-links and nulls are left out.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least"))
             .distinct())
    before = None
    while True:
        ways = edges.union(edges.select("least", "node"))
        root = ways.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("root"))
        edges = (ways.where("least > node").join(root, "node")
                 .select(F.col("least").alias("node"), F.col("root").alias("least")).distinct())
        root = edges.groupBy("node").agg(F.min("least").alias("root"))
        edges = saved(edges.join(root, "node").where("least <> root").select("least", "root").union(root).distinct()
                      .toDF("node", "least"), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.withColumnRenamed("least", "component")
    return stars.union(stars.select("component", "component").distinct())
