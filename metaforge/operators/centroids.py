"""Label baskets by the labelled baskets that they resemble."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.operators.sizing import broadcast_if_bounded

#: An index of up to this many rows is broadcast. A larger one is joined by item, each item split over SPREAD keys.
MAX_BROADCAST_INDEX = 2_000_000
SPREAD = 32
#: Similarities this close are a tie.
SAME = 1e-9


def most_similar_label(items: DataFrame, labels: DataFrame, keep: Callable[[str, DataFrame], DataFrame],
                       basket: str = "participant_id", item: str = "card_name", label: str = "archetype") -> DataFrame:
    """For each basket of ``items`` without a label in ``labels``: the label it is most similar to, and how much.

    A label's centroid holds, for each item, the share of its baskets with that
    item. Similarity is the cosine between a basket's set of items and a
    centroid, from 0 to 1; ties go to the smallest label. A basket that shares
    no item with any centroid gets a NULL label and 0. Repeated items count
    once, NULL items not at all.

    Centroids are an inverted index: a basket meets only labels that share an
    item with it. ``keep(name, frame)`` writes the index and reads it back, so
    that its size can be checked before it is broadcast.
    """
    known = labels.select(basket, F.col(label).alias("label"))
    held = items.select(basket, F.col(item).alias("item")).distinct()
    sizes = known.groupBy("label").agg(F.count("*").alias("baskets"))
    counts = held.dropna(subset=["item"]).join(known, basket).groupBy("label", "item").agg(F.count("*").alias("n"))
    index = keep("centroids", counts.join(sizes, "label").select("item", "label", (F.col("n") / F.col("baskets")).alias("share")))
    norms = index.groupBy("label").agg(F.sum(F.col("share")**2).alias("norm"))

    open_ = held.join(known, basket, "left_anti")
    spread = F.pmod(F.xxhash64(basket), F.lit(SPREAD))
    index, small = broadcast_if_bounded(index, MAX_BROADCAST_INDEX)
    if small:
        met = open_.join(index, "item")
    else:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
        met = open_.withColumn("spread", spread).join(index.select("*", every.alias("spread")), ["item", "spread"])
    sums = met.groupBy(basket, "label").agg(F.sum("share").alias("shared"))
    n_items = open_.groupBy(basket).agg(F.count("item").alias("n_items"))
    scored = n_items.join(sums, basket, "left").join(norms, "label", "left").select(
        basket, "label", F.coalesce(F.col("shared") / F.sqrt(F.col("n_items") * F.col("norm")), F.lit(0.0)).alias("similarity"))
    best = F.max("similarity").over(Window.partitionBy(basket))
    return scored.withColumn("best", best).filter(F.col("similarity") >= F.col("best") - SAME).groupBy(basket).agg(
        F.min("label").alias(f"suggested_{label}"), F.least(F.max("best"), F.lit(1.0)).alias("similarity"))
