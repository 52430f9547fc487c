"""Small raw tables built in tests, with the declared raw schemas."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from metaforge.sources.tables import RAW_SCHEMAS, RawTables

EVENT = "https://events.example.net/tournament/"
_ids = itertools.count(1)


def rid() -> str:
    return f"r{next(_ids):013d}"


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tournament(page, date, load="1700000000.000001", row=None, **extra):
    return {"tournament_page": page, "data_date": date, "date": date, "_load_id": load,
            "_row_id": row or rid(), **extra}


def deck(player, event, cards, load="1700000000.000001", row=None):
    """``cards`` are (name, code, quantity, kind) tuples."""
    return {"player": player, "tournament": event, "decklist_link": f"{event}/player/{player}/decklist",
            "decklist": [{"name": n, "code": c, "quantity": q, "kind": k} for n, c, q, k in cards],
            "_load_id": load, "_row_id": row or rid()}


def match(event, rnd, p1, p2, result, load="1700000000.000001", row=None):
    return {"tournament": event, "round": str(rnd), "p1": p1, "p2": p2, "result": result,
            "_load_id": load, "_row_id": row or rid()}


def rule(order, first, second, archetype, sub):
    return {"rule_order": order, "card_name_1": first, "card_name_2": second,
            "archetype": archetype, "sub_archetype": sub}


def release(name, abbr, date: str):
    return {"set_name": name, "abbreviation": abbr, "release_date": dt.date.fromisoformat(date),
            "regulation": "H"}


def raw(spark, tournaments=(), decks=(), matches=(), rules=(), releases=(), participants=()) -> RawTables:
    return RawTables(
        tournaments=frame(spark, "tournaments", list(tournaments)),
        participants=frame(spark, "tournament_participants", list(participants)),
        decks=frame(spark, "participant_deck", list(decks)),
        matches=frame(spark, "participant_matches", list(matches)),
        rules=frame(spark, "archetype_rules", list(rules)),
        releases=frame(spark, "release_sets", list(releases)),
    )
