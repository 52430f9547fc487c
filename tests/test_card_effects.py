"""Card pairings, card effects and rule coverage on hand-made rows. All players, decks and results are made up."""

import random
import tempfile

import numpy as np
import pytest
from metaforge.operators.classify import rule_coverage
from metaforge.plans.models import Models
from tests.builders import deck, match, raw, rule

E1, E2 = (f"https://events.example.net/tournament/e{i}" for i in (1, 2))


@pytest.fixture
def keep(spark):
    folder = tempfile.mkdtemp(prefix="kept-")

    def written(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return written


def _deck(player, cards, event=E1, **extra):
    return deck(player, event, [(c, None, 1, "trainer") for c in cards], **extra)


def _weights(contests, cards):
    """Newton's method on the same objective, with one dense row per contest."""
    at = {c: i for i, c in enumerate(cards)}
    x = np.zeros((len(contests), len(cards)))
    for i, (first, second, _) in enumerate(contests):
        for c in first - second:
            x[i, at[c]] = 1
        for c in second - first:
            x[i, at[c]] = -1
    s = np.array([1 if won else -1 for *_, won in contests])
    w = np.zeros(len(cards))
    for _ in range(50):
        p = 1 / (1 + np.exp(s * (x @ w)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(cards)), w - x.T @ (s * p))
    return np.exp(w), np.abs(x).sum(axis=0)


def test_dead_and_shadowed_rules_show(spark):
    rules = [rule(1, "Fox", None, "Foxes", "plain"), rule(2, "Fox", "Owl", "Foxes", "owl"), rule(3, "Owl", "Fox", "Owls", "fox"),
             rule(4, "Fox", None, "Foxes", "copy"), rule(5, "Elk", None, "Elks", "plain"), rule(6, "Owl", "Owl", "Owls", "plain")]
    m = Models(raw(spark, decks=[_deck("ann", ["Fox", "Fox"]), _deck("bob", ["Fox", "Owl"]), _deck("cy", ["Owl"]), _deck("di", ["fox", None])], rules=rules))
    found = rule_coverage(m.deck_lines.withColumnRenamed("name", "card_name"), m.raw.rules)
    assert found.columns == [*m.raw.rules.columns, "decks_matched", "decks_labelled"]
    assert {r.rule_order: (r.decks_matched, r.decks_labelled) for r in found.collect()} == {
        1: (2, 1), 2: (1, 1), 3: (1, 0), 4: (2, 0), 5: (0, 0), 6: (2, 1)}
