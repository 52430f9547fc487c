"""How often rows move and how they are divided, read off the plans."""

import pytest

from metaforge.plans import models, queries
from metaforge.plans.models import Models
from tests.builders import deck, match, raw, rule


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cards_that_no_rule_names_are_not_gathered(spark):
    cards = [("Fox", None, 1, "trainer"), ("Net", None, 1, "trainer"), ("Fox", None, 2, "trainer")]
    m = Models(raw(spark, decks=[deck("ann", "e", cards)], rules=[rule(1, "Fox", None, "Foxes", "plain")]))
    cards_side = _plan(m.dim_deck_archetypes).split("BroadcastHashJoin")[-1].split("BroadcastExchange")[0]
    assert "Aggregate" not in cards_side
    assert [r.archetype for r in m.dim_deck_archetypes.collect()] == ["Foxes"]


def test_more_decks_are_divided_into_more_parts(spark, root, monkeypatch):
    monkeypatch.setattr(models, "DECKS_PER_PART", 5)
    m = Models.from_dir(spark, f"{root}/sf0.001")
    assert m.parts == m.raw.decks.count() // 5 + 1
    assert f", {m.parts}), REPARTITION_BY_NUM" in _plan(queries.rule_coverage(spark, f"{root}/sf0.001"))
    assert f", {m.parts}), REPARTITION_BY_NUM" in _plan(queries.global_card_inclusion(spark, f"{root}/sf0.001"))


#: Jobs of many branches, none of which may go back to the loaded decks and matches.
READ_ONCE = ["matchup_suggestions", "card_lift_without_staples", "metrics_matchup_suggestions", "backtest_suggestions", "check_not_null", "suggest_missing_labels"]


@pytest.mark.parametrize("name", READ_ONCE)
def test_loaded_decks_and_matches_are_read_once(spark, root, name):
    plan = _plan(getattr(queries, name)(spark, f"{root}/sf0.001"))
    assert "participant_matches" not in plan and "participant_deck" not in plan
    assert "Exchange hashpartitioning(participant_id" not in plan


def test_counts_of_difficult_matchups_stay_with_their_participants(spark, root):
    """Also when tables are too large to be broadcast unasked."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(queries.card_lift_in_matchups(spark, f"{root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(participant_id" not in plan
