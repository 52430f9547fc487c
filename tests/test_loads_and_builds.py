"""Merges over logs with repeated keys, ingest, streams over folders, odd page text, and metrics from a build."""

import os
import tempfile
from metaforge.plans import  metrics, queries, rebuild, suggestions
from metaforge.plans.models import Models
from metaforge.sources.tables import  RawTables
from tests.builders import deck, match, raw, release, rule, tournament
from tests.compare import rows_of_spark

E1 = "https://events.example.net/tournament/e1"


def _event(spark, rules):
    decks = [deck("ann", E1, [("Xc", "A-1", 2, "creature")]), deck("bob", E1, [("Yc", "A-2", 1, "creature")])]
    return Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, rules=rules,
                      matches=[match(E1, 1, "ann", "bob", "WIN")], releases=[release("S", "A", "2024-01-01")]))


def test_no_deck_has_a_label(spark):
    rates = suggestions.global_card_inclusion(_event(spark, [rule(1, "Other", None, "o", "o1")])).collect()
    assert {r["global_inclusion_rate"] for r in rates} == {None}


def test_repeated_rule_still_labels(spark):
    found = _event(spark, [rule(1, "Xc", None, "x", "x1")] * 2).classified_decks.collect()
    assert [r["archetype"] for r in found] == ["x"]


def test_at_most_five_cards_and_ties_by_name(spark):
    """Ten lost-heavy games: two decks with the same seven extra cards win, the others lose."""
    extra = [(name, None, 1, "trainer") for name in "gfedcba"]
    decks, games = [], []
    for i in range(10):
        decks += [deck(f"a{i}", E1, [("Xc", "A-1", 1, "creature")] + (extra if i < 3 else [])), deck(f"b{i}", E1, [("Yc", "A-2", 1, "creature")])]
        games.append(match(E1, 1, f"a{i}", f"b{i}", "WIN" if i < 3 else "LOSS"))
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, matches=games, releases=[release("S", "A", "2024-01-01")],
                   rules=[rule(1, "Xc", None, "x", "x1"), rule(2, "Yc", None, "y", "y1")]))
    found = suggestions.matchup_suggestions(m).orderBy("suggested_card").collect()
    assert [(r["suggested_card"], r["relevance_score"]) for r in found] == [(c, 100.0) for c in "abcde"]


def test_metrics_from_a_finished_build(spark, root):
    out = tempfile.mkdtemp(prefix="build-")
    tables = RawTables.load(spark, f"{root}/sf0.001")
    rebuild.rebuild(spark, tables, out)
    asked = "cards_used", ["card_kind"], ["total_used"]
    stored = metrics.query_build(spark, out, *asked)
    assert rows_of_spark(stored) == rows_of_spark(metrics.query_model(Models(tables), *asked))
    assert all(out in path for path in stored.inputFiles())


def test_periods_need_no_labels(spark, root):
    models = Models.from_dir(spark, f"{root}/sf0.001")
    for build in ("cards_used", "deck_analysis", "approx_monthly_players"):
        from metaforge.plans import marts
        assert not any("archetype_rules" in path for path in getattr(marts, build)(models).inputFiles()), build
