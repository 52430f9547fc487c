"""Rule-based classification of baskets (decks) by the items they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.operators.sizing import broadcast_if_bounded

# Rule tables beyond this many rows are joined by shuffle instead of broadcast.
MAX_BROADCAST_RULES = 200_000

# Rank of a matching rule: higher score first, then smaller rule order.
_SCORE_SHIFT = 1 << 40


def _rank(order: str, second: str) -> Column:
    """Among the rules that a basket satisfies, the one of the smallest rank labels it."""
    return F.when(F.col(second).isNull(), F.lit(_SCORE_SHIFT)).otherwise(F.lit(0)) + F.col(order)


def _satisfied(items: DataFrame, rules: DataFrame, small: bool, basket: str, item: str, first: str, second: str, order: str) -> DataFrame:
    """``basket`` and ``_rank`` of each rule that the basket satisfies."""
    needs = rules.select(
        _rank(order, second).alias("_rank"), F.array_distinct(F.array_compact(F.array(first, second))).alias("_cards")
    ).distinct().select("_rank", F.size("_cards").alias("_needed"), F.explode("_cards").alias("_card"))
    # Repeated items are dropped after the join, so that only items which some rule names are held in memory.
    held = items.select(basket, F.col(item).alias("_card")).join(F.broadcast(needs) if small else needs, "_card", "inner").distinct()
    found = held.groupBy(basket, "_rank", "_needed").agg(F.count("*").alias("_found"))
    return found.filter(F.col("_found") == F.col("_needed")).select(basket, "_rank")


def classify_baskets(
    items: DataFrame,
    rules: DataFrame,
    basket: str = "participant_id",
    item: str = "card_name",
    first: str = "card_name_1",
    second: str = "card_name_2",
    order: str = "rule_order",
    labels: tuple[str, ...] = ("archetype", "sub_archetype"),
) -> DataFrame:
    """Label each basket by the best rule it satisfies.

    A rule names one or two items, all required, compared exactly. A two-item
    rule scores 2 and a one-item rule 1; the highest score wins, ties going to
    the smallest ``order`` (unique per rule). Baskets matching no rule get no
    row, and repeated rules change nothing.

    Works as relational division: each rule becomes one row per required
    item; a basket's items are joined to those rows and a rule holds when all its
    required items were found. With ``items`` clustered by
    ``basket`` (as the deck models are) every step runs inside the existing
    partitions: the rule side is broadcast after a size check, and both
    aggregations group by the basket. Work per basket is linear in its items.
    """
    _, small = broadcast_if_bounded(rules, MAX_BROADCAST_RULES)
    best = _satisfied(items, rules, small, basket, item, first, second, order).groupBy(basket).agg(F.min("_rank").alias("_rank"))
    label_side = rules.select(_rank(order, second).alias("_rank"), *labels).distinct()
    return best.join(F.broadcast(label_side) if small else label_side, "_rank", "inner").select(basket, *labels)


def rule_coverage(
    items: DataFrame,
    rules: DataFrame,
    basket: str = "participant_id",
    item: str = "card_name",
    first: str = "card_name_1",
    second: str = "card_name_2",
    order: str = "rule_order",
) -> DataFrame:
    """``rules`` with the number of baskets that each satisfies and labels: ``decks_matched`` and ``decks_labelled``.

    Rules hold and win as in ``classify_baskets``. A rule that matches but never
    labels is shadowed by better ones, such as an earlier copy of itself; one
    that matches nothing gets 0 twice. The winner of a basket is found where its
    items are, and counts are summed before they move.
    """
    _, small = broadcast_if_bounded(rules, MAX_BROADCAST_RULES)
    labels_it = F.col("_rank") == F.min("_rank").over(Window.partitionBy(basket))
    counts = _satisfied(items, rules, small, basket, item, first, second, order).withColumn("_labels", labels_it).groupBy("_rank").agg(
        F.count("*").alias("decks_matched"), F.count_if("_labels").alias("decks_labelled"))
    return rules.withColumn("_rank", _rank(order, second)).join(counts, "_rank", "left").fillna(
        0, ["decks_matched", "decks_labelled"]).drop("_rank")
