"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b) that is not the smallest of its component: node, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours, and
    then its smaller ones, to the smallest node it knows. The number of rounds
    grows with the logarithm of the largest component.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    before, mark = None, F.struct(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38)")))
    while True:
        stars = stored(stars, "components")
        now = stars.select(mark).first()[0]
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        nearest = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(nearest, "node").where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        stars = nearest.select("node", F.col("least").alias("component")).union(smaller).distinct()
