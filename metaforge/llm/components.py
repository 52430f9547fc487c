"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.sources.tables import fresh_dir


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the least of u and all its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(least, "u").withColumn("least", F.least("u", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of ``edges`` (u, v) but the roots.

    By turns, each node's larger and smaller partners are tied to the least of
    its partners, which makes every component a star within a number of rounds
    that grows with the logarithm of its size. Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    pairs, before = edges.filter("u <> v").select("u", "v").distinct(), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        found = _with_least(larger)
        tied = F.explode(F.array("u", "v")).alias("u")
        path = fresh_dir(spark, "components")
        found.select(tied, F.col("least").alias("v")).filter("u <> v").distinct().write.parquet(path)
        pairs = spark.read.parquet(path)
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
