"""Marts and ad-hoc analyses over the models.

Rates are exact: ``pct(a, b)`` is ``a * 100 / b`` rounded half up to two
places in integer arithmetic. ``total_matches`` counts every match row, also
one whose result is none of WIN, LOSS or TIE.

Match rows are first reduced per participant (or per participant and
opponent) inside the partitions they were deduplicated in, and only those
small per-participant rows meet labels and periods. Grouped outputs are small
and finish with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.functions.keys import surrogate_key
from metaforge.functions.numeric import hundredths_to_double, pct, round_ratio_half_up
from metaforge.operators.dedup import latest_per_key
from metaforge.plans.models import Models, count_results, tournament_month

UNKNOWN = "Unknown"


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(c).cast("long").alias(prefix + c) for c in ("total_matches", "wins", "losses", "ties")]


def archetype_stats(m: Models) -> DataFrame:
    """Per (set_name, archetype, sub_archetype): the four counts and win_rate."""
    facts = m.labelled_participants.select("participant_id", "set_name", "archetype", "sub_archetype")
    per = m.match_counts.join(facts, "participant_id", "inner")
    return (
        per.groupBy("set_name", "archetype", "sub_archetype")
        .agg(*_sum_counts())
        .withColumn("win_rate", pct("wins", "total_matches"))
    )


def _opponent_labels(m: Models) -> DataFrame:
    return m.dim_deck_archetypes.select(
        F.col("participant_id").alias("opponent_id"),
        F.col("archetype").alias("p2_archetype"),
        F.col("sub_archetype").alias("p2_sub_archetype"),
    )


def archetype_matchups(m: Models) -> DataFrame:
    """Head-to-head counts and rates per period between player and opponent labels."""
    pair_counts = count_results(m.fct_matches.groupBy("participant_id", "opponent_id"))
    facts = m.labelled_participants.select(
        "participant_id", "set_name",
        F.col("archetype").alias("p1_archetype"), F.col("sub_archetype").alias("p1_sub_archetype"),
    )
    per = pair_counts.join(facts, "participant_id", "inner").join(_opponent_labels(m), "opponent_id", "left")
    per = per.withColumn("p2_archetype", F.coalesce("p2_archetype", F.lit(UNKNOWN))).withColumn(
        "p2_sub_archetype", F.coalesce("p2_sub_archetype", F.lit(UNKNOWN))
    )
    return (
        per.groupBy("set_name", "p1_archetype", "p1_sub_archetype", "p2_archetype", "p2_sub_archetype")
        .agg(*_sum_counts())
        .withColumn("win_ties_rate", pct(F.col("wins") + F.col("ties"), "total_matches"))
        .withColumn("win_no_ties_rate", pct("wins", "total_matches"))
    )


def cards_used(m: Models) -> DataFrame:
    """Copies played and decks holding each card printing, per release period."""
    periods = m.participant_periods.select("participant_id", "set_name")
    cards = m.cards_with(periods, "left")
    # A deck holds each (name, code, kind) on one staged row, so rows count decks.
    return cards.groupBy("set_name", "card_name", "card_code", "card_kind").agg(
        F.sum("quantity").cast("long").alias("total_used"),
        F.count("*").alias("decks_containing"),
    )


def archetype_card_staples(m: Models) -> DataFrame:
    """Per archetype and card printing over all time: inclusion rate and mean copies."""
    labels = m.dim_deck_archetypes.select("participant_id", "archetype")
    totals = labels.groupBy("archetype").agg(F.count("*").alias("total_archetype_decks"))
    held = m.cards_with(labels)
    per_card = held.groupBy("archetype", "card_name", "card_code", "card_kind").agg(
        F.count("*").alias("decks_with_card"),
        F.sum("quantity").cast("long").alias("_qty"),
    )
    return per_card.join(totals, "archetype", "inner").select(
        "archetype", "card_name", "card_code", "card_kind", "decks_with_card", "total_archetype_decks",
        pct("decks_with_card", "total_archetype_decks").alias("inclusion_rate"),
        hundredths_to_double(round_ratio_half_up("_qty", "decks_with_card", 2)).alias("mean_quantity"),
    )


def deck_analysis(m: Models) -> DataFrame:
    """Per participant: period, match counts and an unrounded 0-1 win fraction."""
    facts = m.participant_periods.select("participant_id", "set_name", "player_name", "tournament_url")
    per = facts.join(m.match_counts, "participant_id", "left")
    return per.select(
        "set_name", "player_name", "tournament_url", "total_matches", "wins", "losses", "ties",
        F.when(F.col("total_matches") > 0, F.col("wins") / F.col("total_matches"))
        .otherwise(F.lit(0.0)).alias("win_rate"),
    )


def tournament_analysis(m: Models) -> DataFrame:
    """Every tournament with its period and its number of directed match rows."""
    per_event = m.fct_matches.groupBy("tournament_id").agg(F.count("*").alias("total_matches"))
    periods = m.tournament_periods.select("tournament_id", "set_name")
    return (
        m.dim_tournaments.join(periods, "tournament_id", "left")
        .join(per_event, "tournament_id", "left")
        .withColumn("total_matches", F.coalesce("total_matches", F.lit(0)).cast("long"))
    )


def monthly_meta_shifts(m: Models) -> DataFrame:
    """Per month and archetype: participants, meta share, match rows, wins and win rate."""
    dated = m.participant_facts.filter(F.col("tournament_date").isNotNull()).select(
        "participant_id", "archetype", tournament_month().alias("tournament_month")
    )
    month_totals = dated.groupBy("tournament_month").agg(F.count("*").alias("total_participants"))
    labelled = dated.filter(F.col("archetype").isNotNull()).join(m.match_counts, "participant_id", "left")
    per = labelled.groupBy("tournament_month", "archetype").agg(
        F.count("*").alias("archetype_participants"),
        F.coalesce(F.sum("total_matches"), F.lit(0)).cast("long").alias("total_matches"),
        F.coalesce(F.sum("wins"), F.lit(0)).cast("long").alias("wins"),
    )
    return per.join(month_totals, "tournament_month", "inner").select(
        "tournament_month", "archetype", "archetype_participants", "total_participants",
        "total_matches", "wins",
        pct("archetype_participants", "total_participants").alias("meta_share"),
        pct("wins", "total_matches").alias("win_rate"),
    )


def player_lifetime_stats(m: Models) -> DataFrame:
    """Per player name: lifetime match counts, win rate and favourite archetype by match rows."""
    facts = m.participant_facts.select("participant_id", "player_name", "archetype")
    per = m.match_counts.join(facts, "participant_id", "inner")
    per_label = per.groupBy("player_name", "archetype").agg(*_sum_counts())
    favourite = F.min_by(
        F.col("archetype"),
        F.when(F.col("archetype").isNotNull(), F.struct(-F.col("total_matches"), F.col("archetype"))),
    )
    return per_label.groupBy("player_name").agg(
        *_sum_counts(), favourite.alias("favorite_archetype")
    ).select(
        "player_name", "total_matches", "wins", "losses", "ties", "favorite_archetype",
        pct("wins", "total_matches").alias("win_rate"),
    )


def like_lower(col: str | Column, pattern: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    p = pattern if isinstance(pattern, Column) else F.lit(pattern)
    return F.coalesce(F.like(F.lower(c), p), F.lit(False))


def matches_involving_archetype(m: Models, pattern: str | Column) -> DataFrame:
    """Match rows where either side's lower-cased archetype is like ``pattern``."""
    mine = m.dim_deck_archetypes.select("participant_id", F.col("archetype").alias("player_archetype"))
    theirs = m.dim_deck_archetypes.select(
        F.col("participant_id").alias("opponent_id"), F.col("archetype").alias("opponent_archetype")
    )
    rows = (
        m.fct_matches.select("match_id", "participant_id", "opponent_id", "result")
        .join(mine, "participant_id", "left")
        .join(theirs, "opponent_id", "left")
    )
    hit = like_lower("player_archetype", pattern) | like_lower("opponent_archetype", pattern)
    return rows.filter(hit).select(
        "match_id", "participant_id", "opponent_id", "result", "player_archetype", "opponent_archetype"
    )


def decks_with_card_in_archetype(m: Models, pattern: str | Column, card: str | Column) -> DataFrame:
    """Full card lists of decks of a matching archetype that hold ``card``."""
    card_col = card if isinstance(card, Column) else F.lit(card)
    decks = m.dim_deck_archetypes.filter(like_lower("archetype", pattern)).select("participant_id")
    holders = m.fct_deck_composition.filter(F.col("card_name") == card_col).select("participant_id")
    chosen = decks.join(holders, "participant_id", "left_semi")
    return m.fct_deck_composition.join(chosen, "participant_id", "left_semi").select("participant_id", "card_name")


def escape_like(text: Column) -> Column:
    """Escape like wildcards so text matches itself literally."""
    return F.regexp_replace(text, r"([\\%_])", r"\\$1")


def most_played_archetype(m: Models) -> Column:
    """Scalar: the archetype with the most labelled decks, ties to the smallest name."""
    counts = m.dim_deck_archetypes.groupBy("archetype").agg(F.count("*").alias("n"))
    return counts.select(F.min_by("archetype", F.struct(-F.col("n"), F.col("archetype")))).scalar()


def most_held_card(m: Models, archetype: str | Column) -> Column:
    """Scalar: the card name held by most decks of ``archetype``, ties to the smallest name."""
    value = archetype if isinstance(archetype, Column) else F.lit(archetype)
    decks = m.dim_deck_archetypes.filter(F.col("archetype") == value).select("participant_id")
    held = m.fct_deck_composition.join(decks, "participant_id", "left_semi")
    counts = held.groupBy("card_name").agg(F.count_distinct("participant_id").alias("n"))
    return counts.select(F.min_by("card_name", F.struct(-F.col("n"), F.col("card_name")))).scalar()


def approx_monthly_players(m: Models, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct participants and player names per tournament month.

    HyperLogLog++ sketches are built per partition and merged, so no
    participant or name is shuffled; ``relative_error`` is the sketch's
    standard error.
    """
    dated = m.participant_periods.filter(F.col("tournament_date").isNotNull()).select(
        tournament_month().alias("tournament_month"), "participant_id", "player_name"
    )
    return dated.groupBy("tournament_month").agg(
        F.approx_count_distinct("participant_id", relative_error).cast("long").alias("participants_estimate"),
        F.approx_count_distinct("player_name", relative_error).cast("long").alias("players_estimate"),
    )


def _change(now: str, before: str) -> Column:
    """Exact difference of two 2-place values, NULL when either is NULL."""
    def as_hundredths(c: str) -> Column:
        return F.round(F.col(c) * 100).cast("long")

    return (as_hundredths(now) - as_hundredths(before)) / 100.0


def archetype_meta_trend(m: Models) -> DataFrame:
    """Month-over-month change of each archetype's meta share and win rate.

    Each (month, archetype) row of the monthly meta mart is paired with the
    same archetype's row of the calendar month before (NULL when the
    archetype had no row then, even if it appeared earlier).
    """
    monthly = monthly_meta_shifts(m).select("tournament_month", "archetype", "meta_share", "win_rate")
    before = monthly.select(
        F.add_months("tournament_month", 1).alias("tournament_month"), "archetype",
        F.col("meta_share").alias("previous_meta_share"), F.col("win_rate").alias("previous_win_rate"),
    )
    return monthly.join(before, ["tournament_month", "archetype"], "left").select(
        "tournament_month", "archetype", "meta_share", "previous_meta_share",
        _change("meta_share", "previous_meta_share").alias("meta_share_change"),
        "win_rate", "previous_win_rate",
        _change("win_rate", "previous_win_rate").alias("win_rate_change"),
    )


def player_event_history(m: Models) -> DataFrame:
    """One row per standings entry (newest load per event and name) for player profile pages.

    Standings carry the place, record and the site's own deck label. The
    release period comes from the event, the match record from the player's
    own match rows (also when the deck failed to load), and the archetype
    label from the loaded deck (NULL without one). Standings meet decks and
    match counts on the participant key, so no shuffle on the event is needed.
    """
    standings = latest_per_key(m.raw.participants, ["tournament_link", "name"]).select(
        surrogate_key("name", "tournament_link").alias("participant_id"),
        surrogate_key("tournament_link").alias("tournament_id"),
        F.col("name").alias("player_name"), F.col("tournament_link").alias("tournament_url"),
        F.col("place").try_cast("int").alias("place"), "record", F.col("deck").alias("site_deck"),
    )
    periods = m.tournament_periods.select("tournament_id", "set_name")
    labels = m.dim_deck_archetypes.select("participant_id", "archetype")
    return (
        standings.join(periods, "tournament_id", "left")
        .join(labels, "participant_id", "left")
        .join(m.match_counts, "participant_id", "left")
        .select("player_name", "tournament_url", "set_name", "place", "record", "site_deck", "archetype",
                "total_matches", "wins", pct("wins", "total_matches").alias("win_rate"))
    )


def deck_choice_by_period(m: Models) -> DataFrame:
    """Per (set_name, archetype): how common it is, and its expected win rate against the field of its period.

    ``field_share`` is the archetype's part of the period's labelled
    participants. ``expected_win_rate`` weights the win rate against each
    opponent archetype by that opponent's share, over the opponents met (NULL
    if none was); ``field_covered`` is the part of the field that they make up.
    Ties are non-wins, mirror matchups count, unlabelled opponents don't. Rates
    are fractions from 0 to 1. A NULL period is a group of its own.
    """
    decks = m.labelled_participants.groupBy("set_name", "archetype").agg(F.count("*").alias("participants"))
    in_period = F.sum("participants").over(Window.partitionBy("set_name"))  # over one row per archetype
    field = decks.withColumn("_all", in_period)
    met = archetype_matchups(m).filter(F.col("p2_archetype") != UNKNOWN).groupBy(
        F.col("set_name").alias("_set"), F.col("p1_archetype").alias("_player"), F.col("p2_archetype").alias("_opponent")
    ).agg((F.sum("wins") / F.sum("total_matches")).alias("_rate"))
    other = field.select(F.col("set_name").alias("_field_set"), F.col("archetype").alias("_opponent"), F.col("participants").alias("_decks"))
    expected = met.join(other, met["_set"].eqNullSafe(other["_field_set"]) & (met["_opponent"] == other["_opponent"])).groupBy(
        "_set", "_player").agg(F.sum("_decks").alias("_covered"), F.sum(F.col("_rate") * F.col("_decks")).alias("_weighted"))
    return field.join(expected, F.col("set_name").eqNullSafe(F.col("_set")) & (F.col("archetype") == F.col("_player")), "left").select(
        "set_name", "archetype", "participants", (F.col("participants") / F.col("_all")).alias("field_share"),
        (F.col("_weighted") / F.col("_covered")).alias("expected_win_rate"),
        (F.coalesce("_covered", F.lit(0)) / F.col("_all")).alias("field_covered"))


def top_cut_conversion(m: Models, cut: int = 8) -> DataFrame:
    """Per (set_name, archetype): entrants, event wins and top-``cut`` finishes, against what chance would give.

    Entrants are the newest standings rows, ``Unknown`` without a labelled
    deck. By chance an entrant of an event of n finishes in the cut with
    probability min(1, cut / n). A place that isn't written in digits is no
    finish. Entrants are counted per event and archetype before they meet the
    event's size, so a huge event is never joined row by row.
    """
    place = F.when(F.col("place").rlike("^[0-9]+$"), F.col("place").try_cast("long"))
    entrants = latest_per_key(m.raw.participants, ["tournament_link", "name"]).select(
        surrogate_key("name", "tournament_link").alias("participant_id"), surrogate_key("tournament_link").alias("tournament_id"),
        place.alias("place"))
    labels = m.dim_deck_archetypes.select("participant_id", "archetype")
    per_event = entrants.join(labels, "participant_id", "left").groupBy(
        "tournament_id", F.coalesce("archetype", F.lit(UNKNOWN)).alias("archetype")
    ).agg(F.count("*").alias("n"), F.count_if(F.col("place") == 1).alias("won"), F.count_if(F.col("place").between(1, cut)).alias("in_cut"))
    sizes = per_event.groupBy("tournament_id").agg(F.sum("n").alias("size"))
    periods = m.tournament_periods.select("tournament_id", "set_name")
    return per_event.join(sizes, "tournament_id").join(periods, "tournament_id", "left").groupBy("set_name", "archetype").agg(
        F.sum("n").alias("entrants"), F.sum("won").alias("event_wins"), F.sum("in_cut").alias(f"top_{cut}"),
        F.sum(F.col("n") * F.least(F.lit(1.0), cut / F.col("size"))).alias("expected"),
    ).select("set_name", "archetype", "entrants", "event_wins", f"top_{cut}", pct(f"top_{cut}", "entrants").alias("conversion_rate"),
             F.col("expected").alias(f"expected_top_{cut}"))
