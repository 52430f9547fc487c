"""Which pages to fetch again, told from the raw tables alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.operators.dedup import latest_per_key
from metaforge.sources.tables import RAW_KEYS, RawTables


def _record(text: Column) -> Column:
    """A record like ``5 - 02 - 0`` as ``5-2-0``; NULL for any other text."""
    packed = F.regexp_replace(text, r"\s+", "")
    return F.when(packed.rlike(r"^[0-9]+-[0-9]+-[0-9]+$"), F.regexp_replace(packed, r"(^|-)0+(?=[0-9])", "$1"))


def pages_to_refetch(raw: RawTables) -> DataFrame:
    """One row per gap in the loaded data, with the page that would close it.

    ``standings``: a listed event without any standings row. ``deck``: a
    standings row links a decklist, but none or an empty one is loaded.
    ``history``: it links a match history of which no row is loaded, though the
    player's record isn't 0-0-0. ``results``: the loaded history has other
    numbers of wins, losses and ties than the record; a record that isn't three
    numbers is not compared. The newest load of each row counts.

    Decks and matches are reduced to one small row per player and event before
    they meet the standings, so a huge event is spread over its players.
    """
    newest = F.struct("_load_id", "_row_id")
    standings = latest_per_key(raw.participants, RAW_KEYS["tournament_participants"])
    decks = raw.decks.groupBy(F.col("tournament").alias("tournament_link"), F.col("player").alias("name")).agg(
        F.max_by(F.coalesce(F.size("decklist"), F.lit(0)), newest).alias("cards"))
    results = raw.matches.groupBy("tournament", "p1", "round").agg(F.max_by("result", newest).alias("result"))
    played = results.groupBy(F.col("tournament").alias("tournament_link"), F.col("p1").alias("name")).agg(
        F.concat_ws("-", *[F.count_if(F.col("result") == r).cast("string") for r in ("WIN", "LOSS", "TIE")]).alias("played"))

    def gap(name: str, page: str, holds: Column) -> Column:
        return F.when(F.col(page).isNotNull() & holds, F.struct(F.lit(name).alias("gap"), F.col(page).alias("page_url")))

    record, loaded = _record(F.col("record")), F.col("played")
    of_player = F.array_compact(F.array(
        gap("deck", "decklist_link", F.coalesce("cards", F.lit(0)) <= 0),
        gap("history", "matches", loaded.isNull() & ~record.eqNullSafe(F.lit("0-0-0"))),
        gap("results", "matches", record != loaded)))
    keys = ["tournament_link", "name"]
    in_standings = standings.join(decks, keys, "left").join(played, keys, "left").select(
        F.explode(of_player).alias("found"), F.col("tournament_link").alias("tournament"), F.col("name").alias("player"))

    listed = raw.tournaments.select(F.col("tournament_page").alias("tournament")).dropna().distinct()
    known = raw.participants.select(F.col("tournament_link").alias("tournament")).distinct()
    unseen = listed.join(known, "tournament", "left_anti").select(
        F.lit("standings").alias("gap"), F.col("tournament").alias("page_url"), "tournament", F.lit(None).cast("string").alias("player"))
    return unseen.unionByName(in_standings.select("found.*", "tournament", "player"))
