"""Result versions, gaps in the loaded data, typical decklists and set rotation on hand-made rows.

All players, decks and results are made up for the tests.
"""

import datetime as dt
import os
import random
import tempfile

import pytest

from metaforge.plans import gaps, history
from tests.builders import deck, frame, match, raw, rid, rule, tournament
from tests.compare import rows_of_spark

E1, E2, E3 = (f"https://events.example.net/tournament/e{i}" for i in (1, 2, 3))


@pytest.fixture
def keep(spark):
    folder = tempfile.mkdtemp(prefix="kept-")

    def written(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return written


def _history(spark, *batches):
    folder = tempfile.mkdtemp(prefix="history-") + "/table"
    for batch in batches:
        history.apply_loads(frame(spark, "participant_matches", batch), folder)
    return folder


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(f"{folder}/rows") for name in names if name.endswith(".parquet")}


def test_versions_of_a_result(spark):
    said = [("1.0", "LOSS"), ("2.0", "WIN"), ("3.0", "LOSS"), ("4.0", "LOSS"), ("6.0", "TIE")]
    log = {load: [match(E1, 1, "ann", "bob", result, load=load)] for load, result in said}
    log["3.0"].insert(0, match(E1, 1, "ann", "bob", "WIN", load="3.0", row="a"))  # of two rows the greater row id counts
    expected = [(1, "LOSS", "1.0", "2.0"), (2, "WIN", "2.0", "3.0"), (3, "LOSS", "3.0", "6.0"), (4, "TIE", "6.0", None)]
    orders = [["1.0", "2.0", "3.0", "4.0", "6.0"], ["4.0", "1.0", "6.0", "4.0", "3.0", "2.0"]]
    for order in orders:  # the late load 2.0 splits what looked like one version
        found = history.result_history(spark, _history(spark, *[log[load] for load in order]))
        assert sorted(tuple(r)[3:4] + tuple(r)[5:] for r in found.collect()) == expected
    together = history.result_history(spark, _history(spark, sum(log.values(), [])))
    assert rows_of_spark(together) == rows_of_spark(found)


def test_a_load_touches_only_its_parts(spark):
    first = [match(E1, i, f"p{j}", "bob", "WIN", load="1.0") for i in range(5) for j in range(40)]
    second = [match(E1, 2, "p7", "bob", "TIE", load="2.0")]
    folder = _history(spark, first)
    before = _files(folder)
    history.apply_loads(frame(spark, "participant_matches", second), folder)
    after = _files(folder)
    assert len({os.path.dirname(p) for p in before.keys() ^ after.keys()}) == 1 and len(before) > 10
    history.apply_loads(frame(spark, "participant_matches", second), folder)
    history.apply_loads(frame(spark, "participant_matches", first + first), folder)
    assert _files(folder) == after

    expected = rows_of_spark(history.result_history(spark, folder))
    lost = os.path.dirname(next(iter(after.keys() - before.keys())))
    os.rename(lost, folder + "/lost")  # as if a stop came after the old part was gone and before the new one was there
    history.apply_loads(frame(spark, "participant_matches", second), folder)
    assert rows_of_spark(history.result_history(spark, folder)) == expected


def test_history_without_loads(spark):
    assert history.result_history(spark, _history(spark, [])).count() == 0


def _standing(event, name, record, linked=True, **extra):
    page = f"{event}/player/{name}" if linked else None
    return {"tournament_link": event, "name": name, "place": "1", "record": record, "matches": page,
            "decklist_link": page and page + "/decklist", "_load_id": "1.0", "_row_id": rid(), **extra}


def test_gaps_in_the_loaded_data(spark):
    fox = [("Fox", "AAA-1", 4, "creature")]
    players = [_standing(E1, "ann", " 1 - 01-0 "), _standing(E1, "bob", "2-0-0"), _standing(E1, "cy", "0-0-0"), _standing(E1, "di", "dropped"),
               _standing(E1, "eve", "1-0-0"), _standing(E1, "flo", "3-0-0", linked=False), _standing(E1, "gus", None),
               _standing(E1, "bob", "1-0-0", _load_id="0.5")]
    own = [match(E1, 1, "ann", "bob", "WIN"), match(E1, 2, "ann", "BYE", "LOSS"), match(E1, 1, "bob", "cy", "WIN", load="1.0"),
           match(E1, 1, "bob", "cy", "LOSS", load="0.5"), match(E1, 1, "di", "x", "WIN")]
    lists = [deck("ann", E1, fox), deck("bob", E1, fox, load="1.0"), deck("bob", E1, [], load="2.0"), deck("cy", E1, fox), deck("di", E1, fox),
             deck("eve", E2, fox), deck("gus", E1, fox)]
    events = [tournament(E1, "2024-01-01"), tournament(E3, "2024-01-01"), tournament(E3, "2024-01-02", load="1800000000.000001"),
              tournament(None, "2024-01-01")]
    found = gaps.pages_to_refetch(raw(spark, events, lists, own, participants=players)).collect()
    assert sorted((r.gap, r.player or "", r.page_url) for r in found) == [
        ("deck", "bob", f"{E1}/player/bob/decklist"), ("deck", "eve", f"{E1}/player/eve/decklist"),
        ("history", "eve", f"{E1}/player/eve"), ("history", "gus", f"{E1}/player/gus"), ("results", "bob", f"{E1}/player/bob"),
        ("standings", "", E3)]


FOX = rule(1, "Fox", None, "Foxes", "plain")
