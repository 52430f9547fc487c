"""Small hand-made inputs with worked-out expected rows."""

import pytest
from pyspark.sql import functions as F

from metaforge.functions.keys import surrogate_key
from metaforge.functions.numeric import pct
from metaforge.plans import marts, metrics, suggestions
from metaforge.plans.models import Models
from tests.builders import EVENT, deck, match, raw, release, rule, tournament

E1 = EVENT + "e1"
E2 = EVENT + "e2"
RELEASES = [release("Early", "EAR", "2024-01-01")]


def creature(name, code="AAA-1", qty=1):
    return (name, code, qty, "creature")


def test_pct_rounds_half_up_exactly(spark):
    row = spark.range(1).select(pct(F.lit(201), F.lit(20000)).alias("a"), pct(F.lit(2), F.lit(3)).alias("b"),
                                pct(F.lit(1), F.lit(0)).alias("c")).first()
    assert (row.a, row.b, row.c) == (1.01, 66.67, None)


def test_keys_keep_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    row = df.select(surrogate_key("x", "y").alias("k1"), surrogate_key("y", "x").alias("k2")).first()
    assert row.k1 != row.k2 and len(row.k1) == 32


def test_trainer_printings_merge_and_creature_codes_stay(spark):
    cards = [("Net", "AAA-1", 2, "trainer"), ("Net", "BBB-9", 1, "trainer"),
             ("Fox", "AAA-2", 1, "creature"), ("Fox", "BBB-3", 2, "creature")]
    m = Models(raw(spark, decks=[deck("ann", E1, cards)]))
    got = sorted((r.card_name, r.card_code, r.quantity) for r in m.stg_deck_cards.collect())
    assert got == [("Fox", "AAA-2", 1), ("Fox", "BBB-3", 2), ("Net", None, 3)]


def test_classification_scores_then_rule_order(spark):
    rules = [rule(1, "A", None, "x", "x1"), rule(2, "A", "B", "y", "y1"), rule(3, "B", "A", "z", "z1"),
             rule(4, "A", "B", "y", "y1")]
    decks = [deck("p1", E1, [creature("A")]), deck("p2", E1, [creature("A"), creature("B")]),
             deck("p3", E1, [creature("B")]), deck("p4", E1, [])]
    m = Models(raw(spark, decks=decks, rules=rules))
    by_player = {r.player_name: r.participant_id for r in m.dim_participants.collect()}
    labels = {r.participant_id: r.archetype for r in m.dim_deck_archetypes.collect()}
    assert labels == {by_player["p1"]: "x", by_player["p2"]: "y"}


def test_period_is_backward_as_of_with_shared_dates(spark):
    rels = [release("P", "PPP", "2024-03-01"), release("R", "RRR", "2024-06-01"), release("Q", "QQQ", "2024-06-01")]
    events = [tournament(EVENT + "a", "2024-02-28"), tournament(EVENT + "b", "2024-03-01T10:00:00.000Z"),
              tournament(EVENT + "c", "2024-06-01"), tournament(EVENT + "d", None)]
    m = Models(raw(spark, tournaments=events, releases=rels))
    got = {r.tournament_date.isoformat() if r.tournament_date else None: r.set_name
           for r in m.tournament_periods.collect()}
    assert got == {"2024-02-28": None, "2024-03-01": "P", "2024-06-01": "Q", None: None}


def _classified_event(spark, p1_results, opponents_labelled=False):
    """ann (label x) plays one match per result; opponents o<i> are labelled y when asked."""
    rules = [rule(1, "Xc", None, "x", "x1"), rule(2, "Yc", None, "y", "y1")]
    decks = [deck("ann", E1, [creature("Xc")])]
    if opponents_labelled:
        decks += [deck(f"o{i}", E1, [creature("Yc")]) for i in range(len(p1_results))]
    matches = [match(E1, i + 1, "ann", f"o{i}", r) for i, r in enumerate(p1_results)]
    return Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, matches=matches,
                      rules=rules, releases=RELEASES))


def test_unknown_opponents_and_tie_rates(spark):
    m = _classified_event(spark, ["WIN", "LOSS", "TIE"])
    row = marts.archetype_matchups(m).first()
    assert (row.p2_archetype, row.p2_sub_archetype, row.total_matches) == ("Unknown", "Unknown", 3)
    assert (row.win_ties_rate, row.win_no_ties_rate) == (66.67, 33.33)
    stats = marts.archetype_stats(m).first()
    assert (stats.total_matches, stats.wins, stats.losses, stats.ties, stats.win_rate) == (3, 1, 1, 1, 33.33)


def test_participant_without_matches(spark):
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=[deck("ann", E1, [])],
                   releases=RELEASES))
    row = marts.deck_analysis(m).first()
    assert (row.total_matches, row.wins, row.win_rate, row.set_name) == (None, None, 0.0, "Early")


def test_game_seen_from_both_sides_counts_twice(spark):
    matches = [match(E1, 1, "ann", "bob", "WIN"), match(E1, 1, "bob", "ann", "LOSS")]
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], matches=matches, releases=RELEASES))
    assert marts.tournament_analysis(m).first().total_matches == 2


def test_monthly_share_counts_unlabelled_players(spark):
    rules = [rule(1, "Xc", None, "x", "x1")]
    decks = [deck("ann", E1, [creature("Xc")]), deck("bob", E1, [creature("Zz")]), deck("cy", E1, [])]
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, rules=rules, releases=RELEASES))
    rows = marts.monthly_meta_shifts(m).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.archetype, r.archetype_participants, r.total_participants, r.meta_share) == ("x", 1, 3, 33.33)
    assert (r.total_matches, r.wins, r.win_rate) == (0, 0, None)


def test_favourite_archetype_ties_to_smallest(spark):
    rules = [rule(1, "Xc", None, "x", "x1"), rule(2, "Yc", None, "y", "y1")]
    decks = [deck("ann", E1, [creature("Yc")]), deck("ann", E2, [creature("Xc")])]
    matches = [match(E1, 1, "ann", "o1", "WIN"), match(E1, 2, "ann", "o2", "WIN"),
               match(E2, 1, "ann", "o3", "LOSS"), match(E2, 2, "ann", "o4", "TIE")]
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-05-05"), tournament(E2, "2024-05-06")],
                   decks=decks, matches=matches, rules=rules, releases=RELEASES))
    row = marts.player_lifetime_stats(m).first()
    assert (row.player_name, row.total_matches, row.favorite_archetype, row.win_rate) == ("ann", 4, "x", 50.0)


def _matchup_event(spark, wins, total, extra_card_players=()):
    """Players a<i> (label x) each play b<i> (label y) once; a<i> wins for i < wins."""
    rules = [rule(1, "Xc", None, "x", "x1"), rule(2, "Yc", None, "y", "y1")]
    decks, matches = [], []
    for i in range(total):
        cards = [creature("Xc")] + ([("Boost", None, 2, "trainer")] if i in extra_card_players else [])
        decks.append(deck(f"a{i}", E1, cards))
        decks.append(deck(f"b{i}", E1, [creature("Yc")]))
        matches.append(match(E1, 1, f"a{i}", f"b{i}", "WIN" if i < wins else "LOSS"))
    return Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, matches=matches,
                      rules=rules, releases=RELEASES))


@pytest.mark.parametrize("wins,total,hard", [(4, 10, True), (5, 10, False), (0, 9, False)])
def test_difficult_matchup_thresholds(spark, wins, total, hard):
    rows = suggestions.difficult_matchups(_matchup_event(spark, wins, total)).collect()
    assert [(r.archetype, r.opponent_archetype) for r in rows] == ([("x", "y")] if hard else [])


def test_card_lift_and_suggestion(spark):
    m = _matchup_event(spark, 4, 10, extra_card_players={0, 1, 2, 4})
    lift = {r.suggested_card: r for r in suggestions.card_lift_in_matchups(m).collect()}
    boost = lift["Boost"]
    assert (boost.sample_size, boost.win_rate_with_card, boost.win_rate_without_card) == (4, 75.0, 16.67)
    assert boost.suggested_quantity == 2.0
    assert lift["Xc"].win_rate_without_card is None
    sugg = suggestions.matchup_suggestions(m).collect()
    assert [(r.suggested_card, r.card_kind, r.relevance_score) for r in sugg] == [("Boost", "trainer", 58.33)]


def test_basic_energy_and_staples_are_never_suggested(spark):
    m = _matchup_event(spark, 4, 10, extra_card_players={0, 1, 2, 4})
    deny = ["Boost"]
    assert suggestions.matchup_suggestions(m, deny=deny).count() == 0
    assert suggestions.matchup_suggestions(m, max_inclusion=40).count() == 0


def test_mean_of_rates_not_pooled(spark):
    rules = [rule(1, "Xc", "Aa", "x", "x-a"), rule(2, "Xc", None, "x", "x-plain")]
    decks = [deck("ann", E1, [creature("Xc"), creature("Aa")])] + [deck(f"p{i}", E1, [creature("Xc")])
                                                                     for i in range(9)]
    matches = [match(E1, 1, "ann", "o", "WIN")] + [match(E1, 1, f"p{i}", "o", "LOSS") for i in range(9)]
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, matches=matches,
                   rules=rules, releases=RELEASES))
    row = metrics.metrics_archetype_stats(m).first()
    assert (row.archetype, row.total_matches, row.total_wins, row.avg_win_rate) == ("x", 10, 1, 50.0)


def test_metric_query_without_measures_and_with_limit(spark):
    m = _classified_event(spark, ["WIN", "LOSS", "TIE", "WIN"], opponents_labelled=True)
    model = metrics.METRIC_MODELS["matches"]
    distinct = metrics.query_model(m, "matches", ["result"])
    assert sorted(r.result for r in distinct.collect()) == ["LOSS", "TIE", "WIN"]
    total = metrics.query_model(m, "matches")
    assert total.first().row_count == 4
    top = metrics.query_model(m, "matches", ["result"], ["match_count"], order_by=[("match_count", "desc")], limit=2)
    assert [(r.result, r.match_count) for r in top.collect()] == [("WIN", 2), ("LOSS", 1)]
    with pytest.raises(ValueError):
        metrics.metric_query(m.fct_matches, model, ["no_such_dimension"])


def test_meta_trend_pairs_with_the_previous_calendar_month_only(spark):
    rules = [rule(1, "Xc", None, "x", "x1")]
    events = [tournament(EVENT + "jan", "2024-01-10"), tournament(EVENT + "feb", "2024-02-10"),
              tournament(EVENT + "apr", "2024-04-10")]
    decks = [deck("a", EVENT + "jan", [creature("Xc")]), deck("b", EVENT + "jan", []),
             deck("a", EVENT + "feb", [creature("Xc")]), deck("b", EVENT + "feb", [creature("Xc")]),
             deck("c", EVENT + "feb", []), deck("a", EVENT + "apr", [creature("Xc")])]
    m = Models(raw(spark, tournaments=events, decks=decks, rules=rules, releases=RELEASES))
    rows = {r.tournament_month.isoformat(): r for r in marts.archetype_meta_trend(m).collect()}
    assert (rows["2024-01-01"].meta_share, rows["2024-01-01"].previous_meta_share) == (50.0, None)
    assert (rows["2024-02-01"].meta_share, rows["2024-02-01"].meta_share_change) == (66.67, 16.67)
    assert rows["2024-04-01"].previous_meta_share is None and rows["2024-04-01"].meta_share_change is None


def test_periods_carry_across_years_without_releases(spark):
    rels = [release("A", "AAA", "2023-11-01"), release("B", "BBB", "2024-03-01"), release("C", "CCC", "2026-01-01")]
    events = [tournament(EVENT + "1", "2023-12-31"), tournament(EVENT + "2", "2024-02-29"),
              tournament(EVENT + "3", "2025-06-01"), tournament(EVENT + "4", "2026-01-01"),
              tournament(EVENT + "5", "2030-01-01"), tournament(EVENT + "6", "2023-10-31")]
    m = Models(raw(spark, tournaments=events, releases=rels))
    got = {r.tournament_date.isoformat(): r.set_name for r in m.tournament_periods.collect()}
    assert got == {"2023-12-31": "A", "2024-02-29": "A", "2025-06-01": "B", "2026-01-01": "C",
                   "2030-01-01": "C", "2023-10-31": None}
