"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``, long) with its component's smallest node.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it
    knows. The graph turns into one star per component in a logarithmic number
    of passes; each pass stores its edges, so a lost executor costs one pass.
    Self-loops and repeated edges are harmless. Returns ``node``, ``component``
    for nodes with at least one edge to another node.
    """
    smallest = F.least(F.col("u"), F.min("v").over(Window.partitionBy("u")))
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct()
    before = None
    while True:
        both = stars.select(F.col("v").alias("u"), F.col("m").alias("v")).union(stars.select(F.col("m").alias("u"), "v"))
        larger = both.withColumn("m", smallest).where("v > u").select("v", "m").distinct()
        down = larger.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        held = down.withColumn("m", smallest)
        stars = materialize(held.select("v", "m").union(held.select(F.col("u").alias("v"), "m"))
                            .where("v <> m").distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("v").alias("node"), F.col("m").alias("component"))
        before = now
