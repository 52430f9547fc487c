"""Replayed loads, reconciled games, ratings, label suggestions, backtests and the warehouse run on hand-made rows.

All players, decks and results are made up for the tests.
"""

import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from metaforge.operators import centroids
from metaforge.operators.asof import next_period
from metaforge.plans import queries, replay, suggestions
from metaforge.plans.models import Models
from metaforge.sources.tables import RAW_KEYS, read_jsonl
from tests.builders import deck, match, raw, release, rule, tournament
from tests.compare import rows_of_spark

E1, E2, E3 = (f"https://events.example.net/tournament/e{i}" for i in (1, 2, 3))


@pytest.fixture
def keep(spark):
    folder = tempfile.mkdtemp(prefix="kept-")

    def written(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return written


def test_changes_of_each_load(spark):
    first = match(E1, 1, "ann", "bob", "WIN", load="1.0", row="a")
    log = [first, first,  # delivered twice
           match(E1, 2, "ann", "cy", "TIE", load="1.0", row="b"),
           match(E1, 1, "ann", "bob", "WIN", load="2.0", row="c"), match(E1, 2, "ann", "cy", "LOSS", load="2.0", row="d"),
           match(E1, 2, "ann", "cy", "WIN", load="2.0", row="e"),  # of two rows the greater row id counts
           match(E1, 2, "ann", "cy", "WIN", load="3.0", row="f"), match(E1, 3, "ann", "di", "WIN", load="3.0", row="g")]
    changes = replay.load_changes(raw(spark, matches=log).matches, RAW_KEYS["participant_matches"])
    assert sorted(map(tuple, changes.collect())) == [("1.0", 2, 2, 0, 0), ("2.0", 3, 0, 1, 1), ("3.0", 2, 1, 0, 1)]


def test_null_keys_and_card_order_in_changes(spark):
    pages = [tournament(None, "2024-01-01", load=f"{i}.0", data_name=n) for i, n in enumerate(["x", "x", None, None])]
    changes = replay.load_changes(raw(spark, tournaments=pages).tournaments, RAW_KEYS["tournaments"])
    assert sorted(tuple(r)[2:] for r in changes.collect()) == [(0, 0, 1), (0, 0, 1), (0, 1, 0), (1, 0, 0)]
    two = [("Fox", None, 1, "creature"), ("Owl", None, 1, "creature")]
    decks = [deck("ann", E1, cards, load=f"{i}.0") for i, cards in enumerate([two, two[::-1], two[::-1]])]
    changes = replay.load_changes(raw(spark, decks=decks).decks, RAW_KEYS["participant_deck"])
    assert sorted(tuple(r)[2:] for r in changes.collect()) == [(0, 0, 1), (0, 1, 0), (1, 0, 0)]


def test_staged_batches_take_less_disk_than_their_text(spark, tmp_path):
    cards = [(f"Fox {i}", f"ABC-{i}", 1, "creature") for i in range(20)]
    log = raw(spark, decks=[deck(f"p{i}", E1, cards, load=f"{i % 2}.0") for i in range(200)]).decks
    replay.stage_batches(log, str(tmp_path / "decks"))
    text = log.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    assert sum(f.stat().st_size for f in (tmp_path / "decks").rglob("part-*")) < text / 4
    assert rows_of_spark(read_jsonl(spark, str(tmp_path / "decks"), log.schema).drop("load")) == rows_of_spark(log)


def test_rows_move_once_to_be_compared_with_the_load_before(spark):
    changes = replay.load_changes(raw(spark, matches=[match(E1, 1, "ann", "bob", "WIN")]).matches, RAW_KEYS["participant_matches"])
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # by key, and the counts by load


def plain_ratings(months):
    """Glicko-1 by the book: each month from the values before it."""
    q, known = math.log(10) / 400, {}
    for played in months:
        after = {}
        for player in {p for p, _, _ in played}:
            r, d, n = known.get(player, (1500.0, 350.0, 0))
            surprise = v = 0.0
            for _, other, score in (x for x in played if x[0] == player):
                r2, d2, _ = known.get(other, (1500.0, 350.0, 0))
                g = 1 / math.sqrt(1 + 3 * q**2 * d2**2 / math.pi**2)
                e = 1 / (1 + 10**(-g * (r - r2) / 400))
                surprise, v, n = surprise + g * (score - e), v + q**2 * g**2 * e * (1 - e), n + 1
            after[player] = (r + q * surprise / (1 / d**2 + v), math.sqrt(1 / (1 / d**2 + v)), n)
        known |= after
    return known


def test_large_index_gives_the_same_labels(spark, root, monkeypatch):
    small = rows_of_spark(queries.suggest_missing_labels(spark, f"{root}/odd"))
    monkeypatch.setattr(centroids, "MAX_BROADCAST_INDEX", 10)
    assert rows_of_spark(queries.suggest_missing_labels(spark, f"{root}/odd")) == small


def test_next_period(spark):
    sets = raw(spark, releases=[release("B", "b", "2024-01-01"), release("A", "a", "2024-01-01"), release("D", "d", "2024-06-01"),
                                release("C", "c", "2024-06-01"), release("E", "e", "2025-06-01")]).releases
    assert dict(map(tuple, next_period(sets).collect())) == {"A": "C", "B": "C", "C": "E", "D": "E", "E": None}


def test_suggestions_one_release_later(spark, keep):
    """In S, decks with Gem win all of their games against y; in T one of two, while those without win none."""
    decks, log = [], []
    for event, n, winners in ((E1, 10, {0, 1, 2}), (E2, 4, {0})):
        for i in range(n):
            gem = [("Gem", None, 1, "trainer")] if i < (3 if event == E1 else 2) else []
            decks += [deck(f"a{i}", event, [("Xc", "A-1", 1, "creature")] + gem), deck(f"b{i}", event, [("Yc", "A-2", 1, "creature")])]
            log.append(match(event, 1, f"a{i}", f"b{i}", "WIN" if i in winners else "LOSS"))
    m = Models(raw(spark, tournaments=[tournament(E1, "2024-02-02"), tournament(E2, "2024-08-02")], decks=decks, matches=log,
                   releases=[release("S", "s", "2024-01-01"), release("T", "t", "2024-07-01")],
                   rules=[rule(1, "Xc", None, "x", "x1"), rule(2, "Yc", None, "y", "y1")]))
    found = suggestions.backtest_suggestions(m, keep).collect()
    assert list(map(tuple, found)) == [("S", "x", "y", "Gem", 100.0, "T", 2, 2, 50.0, 0.0, True)]
