"""Card suggestions for losing matchups.

Stages:

1. ``difficult_matchups`` - (period, archetype, opponent archetype) groups,
   both sides labelled, with enough match rows and a win fraction below a cap.
2. ``card_lift_in_matchups`` - per difficult matchup and card name: win rate
   of the matches whose deck holds the card against the rate of the others.
3. ``card_lift_without_staples`` - drops cards common in the archetype or
   overall and the basic energies.
4. ``matchup_suggestions`` - keeps a clear lift and the best five per matchup.

The matches x cards fan-out is the largest intermediate of the whole build,
so both sides are reduced first: match rows to (participant, matchup) match
and win counts, and decks to one row per (participant, card name). Those meet
on ``participant_id``, where both are already clustered, and the per-card
sums are combined map-side before the shuffle on (matchup, card).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.functions.numeric import hundredths_to_double, pct, pct_hundredths, round_ratio_half_up
from metaforge.operators.asof import next_period
from metaforge.operators.sizing import broadcast_if_bounded
from metaforge.operators.topk import top_k_per_group
from metaforge.plans.marts import archetype_card_staples, cards_used
from metaforge.plans.models import MATCHUP, Models

# The eight basic energy cards, never suggested.
BASIC_ENERGIES = [
    "Ember Energy", "Tide Energy", "Leaf Energy", "Spark Energy",
    "Mind Energy", "Stone Energy", "Shade Energy", "Alloy Energy",
]

# Suggestions up to this many rows are broadcast to the matches of the next release.
MAX_BROADCAST_SUGGESTIONS = 500_000


def _difficult(counts: DataFrame, min_matches: int, max_rate: float) -> DataFrame:
    grouped = counts.groupBy(*MATCHUP).agg(
        F.sum("n").cast("long").alias("total_matches"), F.sum("w").cast("long").alias("_wins")
    )
    return grouped.withColumn("win_rate", F.col("_wins") / F.col("total_matches")).filter(
        (F.col("total_matches") >= min_matches) & (F.col("win_rate") < max_rate)
    ).select(*MATCHUP, "total_matches", "win_rate")


def difficult_matchups(m: Models, min_matches: int = 10, max_rate: float = 0.5) -> DataFrame:
    """Matchups with at least ``min_matches`` rows and a win fraction below ``max_rate``."""
    return _difficult(m.matchup_counts, min_matches, max_rate)


def copies_by_name(cards: str) -> Column:
    """Staged cards as one (card_name, quantity) entry per name: printings are summed within the deck's list."""
    def entry(name: Column) -> Column:
        copies = F.transform(F.filter(cards, lambda c: c["card_name"].eqNullSafe(name) & c["quantity"].isNotNull()), lambda c: c["quantity"])
        total = F.aggregate(copies, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
        return F.struct(name.alias("card_name"), F.when(F.size(copies) > 0, total).alias("quantity"))

    names = F.array_distinct(F.transform(cards, lambda c: c["card_name"]))
    as_they_are = F.transform(cards, lambda c: F.struct(c["card_name"].alias("card_name"), c["quantity"].alias("quantity")))
    return F.when(F.size(names) == F.size(cards), as_they_are).otherwise(F.transform(names, entry))


def _lift_hundredths(m: Models, min_matches: int, max_rate: float, min_sample: int) -> DataFrame:
    """Card lift per (matchup, card name) with rates kept in exact hundredths."""
    hard = _difficult(m.matchup_counts, min_matches, max_rate).filter(F.col("set_name").isNotNull()).select(*MATCHUP)
    per_participant = m.matchups_among(hard)
    decks = m.staged_decks.filter(F.size("cards") > 0).select("participant_id", copies_by_name("cards").alias("cards"))
    with_deck = per_participant.join(decks, "participant_id", "left_semi")
    totals = with_deck.groupBy(*MATCHUP).agg(
        F.sum("n").cast("long").alias("_total"), F.sum("w").cast("long").alias("_total_wins")
    )
    held = per_participant.join(decks, "participant_id", "inner").select(*MATCHUP, "n", "w", F.inline("cards"))
    per_card = held.groupBy(*MATCHUP, "card_name").agg(
        F.sum("n").cast("long").alias("sample_size"),
        F.sum("w").cast("long").alias("_wins_with"),
        F.sum(F.col("w") * F.col("quantity")).cast("long").alias("_qty_in_wins"),
    ).filter(F.col("sample_size") >= min_sample)
    lift = per_card.join(totals, MATCHUP, "inner")
    return lift.select(
        *MATCHUP,
        F.col("card_name").alias("suggested_card"),
        "sample_size",
        pct_hundredths("_wins_with", "sample_size").alias("_with_h"),
        pct_hundredths(F.col("_total_wins") - F.col("_wins_with"), F.col("_total") - F.col("sample_size")).alias("_without_h"),
        round_ratio_half_up("_qty_in_wins", "_wins_with", 1).alias("_qty_t"),
    )


def _present(df: DataFrame) -> DataFrame:
    return df.withColumn("win_rate_with_card", hundredths_to_double("_with_h")).withColumn(
        "win_rate_without_card", hundredths_to_double("_without_h")
    ).withColumn("suggested_quantity", hundredths_to_double("_qty_t", 1))


LIFT_COLUMNS = [*MATCHUP, "suggested_card", "sample_size", "win_rate_with_card", "win_rate_without_card",
                "suggested_quantity"]


def card_lift_in_matchups(m: Models, min_matches: int = 10, max_rate: float = 0.5, min_sample: int = 3) -> DataFrame:
    """Per difficult matchup and card name held in at least ``min_sample`` of its matches."""
    return _present(_lift_hundredths(m, min_matches, max_rate, min_sample)).select(*LIFT_COLUMNS)


def archetype_card_max_inclusion(m: Models, staples: DataFrame | None = None) -> DataFrame:
    """Per (archetype, card name): the highest inclusion rate over its printings."""
    staples = staples if staples is not None else archetype_card_staples(m)
    return staples.groupBy("archetype", "card_name").agg(F.max("inclusion_rate").alias("inclusion_rate"))


def global_card_inclusion(m: Models, used: DataFrame | None = None) -> DataFrame:
    """Per card name: the smallest decks_containing * 100 / labelled decks over its rows."""
    used = used if used is not None else cards_used(m)
    rate = F.try_divide(F.col("decks_containing") * 100.0, m.labelled_count)  # NULL when no deck has a label
    return used.groupBy("card_name").agg(F.min(rate).alias("global_inclusion_rate"))


def _without_staples_hundredths(
    m: Models, min_matches: int, max_rate: float, min_sample: int, max_inclusion: float, deny: list[str]
) -> DataFrame:
    lift = _lift_hundredths(m, min_matches, max_rate, min_sample)
    # The catalogue is the distinct (name, code, kind) of the staged cards, so the
    # smallest kind per name can be read off the staged cards directly.
    kinds = m.deck_cards.groupBy(F.col("card_name").alias("suggested_card")).agg(F.min("card_kind").alias("card_kind"))
    arche = archetype_card_max_inclusion(m).select(
        "archetype", F.col("card_name").alias("suggested_card"), F.col("inclusion_rate").alias("_arch_incl")
    )
    glob = global_card_inclusion(m).select(
        F.col("card_name").alias("suggested_card"), F.col("global_inclusion_rate").alias("_glob_incl")
    )
    kept = (
        lift.join(kinds, "suggested_card", "inner")
        .join(arche, ["archetype", "suggested_card"], "left")
        .join(glob, "suggested_card", "left")
        .filter(F.col("_arch_incl").isNull() | (F.col("_arch_incl") < max_inclusion))
        .filter(F.col("_glob_incl").isNull() | (F.col("_glob_incl") < max_inclusion))
        .filter(~F.col("suggested_card").isin(deny))
    )
    return kept.withColumn("_score_h", F.col("_with_h") - F.col("_without_h"))


SUGGESTION_COLUMNS = [*MATCHUP, "suggested_card", "card_kind", "sample_size", "win_rate_with_card",
                      "win_rate_without_card", "suggested_quantity", "relevance_score"]


def _finish(df: DataFrame) -> DataFrame:
    return _present(df).withColumn("relevance_score", hundredths_to_double("_score_h")).select(*SUGGESTION_COLUMNS)


def card_lift_without_staples(
    m: Models, min_matches: int = 10, max_rate: float = 0.5, min_sample: int = 3,
    max_inclusion: float = 50, deny: list[str] | None = None,
) -> DataFrame:
    deny = BASIC_ENERGIES if deny is None else deny
    return _finish(_without_staples_hundredths(m, min_matches, max_rate, min_sample, max_inclusion, deny))


def matchup_suggestions(
    m: Models, min_matches: int = 10, max_rate: float = 0.5, min_sample: int = 3,
    max_inclusion: float = 50, deny: list[str] | None = None, min_lift: float = 5, k: int = 5,
) -> DataFrame:
    """Up to ``k`` cards per losing matchup whose lift exceeds ``min_lift`` points."""
    deny = BASIC_ENERGIES if deny is None else deny
    scored = _without_staples_hundredths(m, min_matches, max_rate, min_sample, max_inclusion, deny)
    clear = scored.filter(F.col("_score_h") > int(round(min_lift * 100)))
    best = top_k_per_group(clear, MATCHUP, [F.col("_score_h").desc(), F.col("suggested_card").asc()], k)
    return _finish(best)


def backtest_suggestions(m: Models, keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Each suggestion with the win rates of decks with and without the card in the same matchup one release later.

    ``held_up`` tells whether decks with the card won more there; it is NULL if
    either side has no matches. ``keep(name, frame)`` writes the suggestions
    once, as several branches read them. The later matches meet whole decks
    where both lie, so no deck is spread over its cards.
    """
    chosen = keep("suggestions", matchup_suggestions(m)).select(*MATCHUP, "suggested_card", "relevance_score")
    chosen = chosen.join(next_period(m.raw.releases), "set_name", "left")
    later = chosen.select(F.col("next_set_name").alias("set_name"), "archetype", "opponent_archetype", "suggested_card").distinct()
    later, _ = broadcast_if_bounded(later, MAX_BROADCAST_SUGGESTIONS)
    decks = m.staged_decks.filter(F.size("cards") > 0).select("participant_id", F.transform("cards", lambda c: c["card_name"]).alias("names"))
    counts = m.matchup_counts.join(decks, "participant_id").join(later, MATCHUP, "left_semi")
    totals = counts.groupBy(*MATCHUP).agg(F.sum("n").alias("_n"), F.sum("w").alias("_w"))
    held = counts.join(later, MATCHUP).filter(F.array_contains("names", F.col("suggested_card"))).groupBy(
        *MATCHUP, "suggested_card").agg(F.sum("n").alias("_n_with"), F.sum("w").alias("_w_with"))
    found = totals.join(later, MATCHUP).join(held, [*MATCHUP, "suggested_card"], "left").withColumnRenamed("set_name", "next_set_name")
    none = F.lit(0).cast("long")
    n, w, n_with, w_with = (F.coalesce(c, none) for c in ("_n", "_w", "_n_with", "_w_with"))
    rated = chosen.join(found, ["next_set_name", "archetype", "opponent_archetype", "suggested_card"], "left").select(
        *MATCHUP, "suggested_card", "relevance_score", "next_set_name", n_with.alias("with_card"), (n - n_with).alias("without_card"),
        pct(w_with, n_with).alias("win_rate_with_card"), pct(w - w_with, n - n_with).alias("win_rate_without_card"))
    return rated.withColumn("held_up", F.col("win_rate_with_card") > F.col("win_rate_without_card"))
