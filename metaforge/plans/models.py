"""Staging models, dimensions and facts.

``Models`` builds every model lazily from the raw tables and seeds, and
hands out the same DataFrame each time one is asked for, so a mart built from
several models is one Catalyst plan in which shared pieces are planned once.

Partitioning: the newest deck row per participant and the newest match row
per key are both hashed on ``participant_id``. Card staging, classification,
per-participant match counts and the joins between them then run without
another shuffle of the two large tables. The one huge event never becomes a
shuffle key of match rows: match-to-tournament facts are attached through
the participant, and per-tournament counts are aggregated map-side first.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.functions.dates import date_before_t, month_start
from metaforge.functions.keys import surrogate_key
from metaforge.operators.asof import assign_period
from metaforge.operators.classify import classify_baskets
from metaforge.operators.dedup import latest_per_key
from metaforge.operators.sizing import broadcast_if_bounded
from metaforge.sources.tables import RawTables, fresh_dir, write_bucketed

# The card kind whose printings are told apart by their code.
CODED_KIND = "creature"

# Event dimensions up to this many rows are broadcast to the participant side.
MAX_BROADCAST_EVENTS = 1_000_000

# Chosen matchups up to this many rows are broadcast to the counts of all.
MAX_BROADCAST_MATCHUPS = 500_000

# What a matchup is: a release period and the archetypes of both sides.
MATCHUP = ["set_name", "archetype", "opponent_archetype"]

# What decks and matches are hashed on.
BUCKET_KEY = "participant_id"

# Loaded decks and match rows that one task handles. Decklists take many times their compressed size in memory, so
# partitions cut by compressed size would outgrow it.
DECKS_PER_PART = 25_000
MATCHES_PER_PART = 160_000


def participant_parts(raw: RawTables) -> int:
    """Into how many partitions decks and matches are hashed: by their rows, but at least one per core."""
    cores = raw.decks.sparkSession.sparkContext.defaultParallelism
    return max(cores, raw.decks.count() // DECKS_PER_PART + 1, raw.matches.count() // MATCHES_PER_PART + 1)


class Models:
    """All models of one build over one set of raw tables."""

    def __init__(self, raw: RawTables, parts: int | None = None):
        """``parts`` fixes into how many partitions decks and matches are hashed; by default the session's settings decide."""
        self.raw = raw
        self.parts = parts

    @classmethod
    def from_dir(cls, spark, base: str) -> "Models":
        raw = RawTables.load(spark, base)
        return cls(raw, participant_parts(raw))

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Hook for frames that many results share; plain models keep them lazy."""
        return df

    def _small(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Hook for frames to be broadcast if they fit; plain models would have to compute them twice to know."""
        return df

    def _clustered(self, df: DataFrame, participant: Column) -> DataFrame:
        """``df`` hashed on its participant, with ``participant_id`` added after the move so that the key itself doesn't travel.

        Rows that have a ``participant_id`` are stored by it and stay where they are.
        """
        if "participant_id" in df.columns:
            return df
        return self.hashed(df, participant).withColumn("participant_id", participant)

    def hashed(self, df: DataFrame, participant: Column | str) -> DataFrame:
        """``df`` divided by its participant in the same way as decks and matches."""
        return df.repartition(participant) if self.parts is None else df.repartition(self.parts, participant)

    # ---------------------------------------------------------------- tournaments
    @cached_property
    def dim_tournaments(self) -> DataFrame:
        """One typed row per event page, newest load winning."""
        latest = latest_per_key(self.raw.tournaments, ["tournament_page"])
        return self._keep("dim_tournaments", latest.select(
            surrogate_key("tournament_page").alias("tournament_id"),
            F.col("tournament_page").alias("tournament_url"),
            date_before_t("data_date", strict=False).alias("tournament_date"),
            F.col("data_name").alias("tournament_name"),
            F.col("data_organizer").alias("organizer"),
            F.col("data_format").alias("format"),
            F.col("data_players").try_cast("int").alias("player_count"),
            F.col("data_winner").alias("winner_name"),
        ))

    @cached_property
    def dim_sets(self) -> DataFrame:
        """Release periods with the online start one day before release."""
        return self.raw.releases.select(
            "set_name",
            F.col("abbreviation").alias("set_abbreviation"),
            "release_date",
            F.date_sub("release_date", 1).alias("online_start_date"),
        )

    @cached_property
    def tournament_periods(self) -> DataFrame:
        """tournament_id, tournament_date and the release period in force on that date."""
        events = self.dim_tournaments.select("tournament_id", "tournament_date")
        return self._keep("tournament_periods", assign_period(events, self.raw.releases.select("set_name", "release_date")))

    # ---------------------------------------------------------------- decks
    @cached_property
    def latest_decks(self) -> DataFrame:
        """Newest deck row per participant, hashed on participant_id."""
        decks = self._clustered(self.raw.decks, surrogate_key("player", "tournament"))
        return self._keep("latest_decks", latest_per_key(decks, ["participant_id"]))

    @cached_property
    def dim_participants(self) -> DataFrame:
        return self.latest_decks.select(
            "participant_id",
            surrogate_key("tournament").alias("tournament_id"),
            F.col("player").alias("player_name"),
            F.col("tournament").alias("tournament_url"),
            "decklist_link",
            F.col("_row_id").alias("source_id"),
        )

    @cached_property
    def deck_lines(self) -> DataFrame:
        """Card lines of the newest deck rows: participant_id, source row id, line fields."""
        return self.latest_decks.select(
            "participant_id", "_row_id", F.explode("decklist").alias("line")
        ).select("participant_id", "_row_id", "line.name", "line.code", "line.quantity", "line.kind")

    @cached_property
    def staged_decks(self) -> DataFrame:
        """One row per participant with the staged cards of the newest deck as a list."""
        return self._keep("staged_decks", self.latest_decks.select(
            "participant_id", F.col("_row_id").alias("source_participant_id"), staged_cards("decklist").alias("cards")))

    def cards_with(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Staged card rows with the columns of ``facts``, which has at most one row per participant.

        Decks meet the facts as whole lists, so that only one row per deck moves.
        """
        return self.staged_decks.join(facts, "participant_id", how).select(*facts.columns, F.inline("cards"))

    @cached_property
    def deck_cards(self) -> DataFrame:
        """Staged card rows plus the participant_id of their deck (internal form)."""
        return self.staged_decks.select("participant_id", "source_participant_id", F.inline("cards")).withColumn(
            "card_entry_id", surrogate_key("source_participant_id", "card_name", "card_kind", "card_code")
        )

    @cached_property
    def stg_deck_cards(self) -> DataFrame:
        return self.deck_cards.select(
            "card_entry_id", "source_participant_id", "card_name", "card_code", "card_kind", "quantity"
        )

    @cached_property
    def fct_deck_composition(self) -> DataFrame:
        return self.deck_cards.select(
            "participant_id", "card_entry_id", "card_name", "card_code", "quantity", "card_kind"
        )

    @cached_property
    def dim_cards(self) -> DataFrame:
        cards = self.deck_cards.select("card_name", "card_code", "card_kind").distinct()
        return cards.select(
            surrogate_key("card_name", "card_kind", "card_code").alias("card_id"),
            "card_name", "card_code", "card_kind",
        )

    @cached_property
    def classified_decks(self) -> DataFrame:
        """Archetype and sub-archetype of each deck that matches a rule, by the rules."""
        names = self.deck_lines.select("participant_id", F.col("name").alias("card_name"))
        return self._keep("dim_deck_archetypes", classify_baskets(names, self.raw.rules))

    @cached_property
    def dim_deck_archetypes(self) -> DataFrame:
        """Archetype and sub-archetype of each deck that matches a rule."""
        return self.classified_decks

    # ---------------------------------------------------------------- matches
    @cached_property
    def latest_matches(self) -> DataFrame:
        """Newest match row per (tournament, player, round), hashed on participant_id."""
        keyed = self._clustered(self.raw.matches, surrogate_key("p1", "tournament"))
        latest = latest_per_key(keyed, ["participant_id", surrogate_key("tournament", "p1", "round")])
        return self._keep("latest_matches", latest.select("participant_id", "tournament", "round", "p1", "p2", "result"))

    @cached_property
    def fct_matches(self) -> DataFrame:
        """Directed match rows, newest load per (tournament, player, round)."""
        return self._keep("fct_matches", self.latest_matches.select(
            surrogate_key("tournament", "p1", "round").alias("match_id"),
            surrogate_key("tournament").alias("tournament_id"),
            "participant_id",
            surrogate_key("p2", "tournament").alias("opponent_id"),
            F.col("tournament").alias("tournament_url"),
            "round",
            F.col("p1").alias("player_name"),
            F.col("p2").alias("opponent_name"),
            "result",
        ))

    @cached_property
    def match_counts(self) -> DataFrame:
        """Per participant_id with match rows: the four counts."""
        return count_results(self.fct_matches.groupBy("participant_id"))

    # ---------------------------------------------------------------- participant facts
    @cached_property
    def participant_periods(self) -> DataFrame:
        """Each participant with its period and tournament date.

        The event dimension is broadcast when it provably fits, so the
        participants keep their ``participant_id`` partitioning and the huge
        event never becomes a shuffle key; beyond the bound it is a shuffle
        join, which adaptive execution splits for skew.
        """
        periods = self.tournament_periods.select("tournament_id", "tournament_date", "set_name")
        periods, _ = broadcast_if_bounded(periods, MAX_BROADCAST_EVENTS)
        return self.dim_participants.select("participant_id", "tournament_id", "player_name", "tournament_url").join(
            periods, "tournament_id", "left")

    @cached_property
    def participant_facts(self) -> DataFrame:
        """Each participant with its period, tournament date and label (NULL when unlabelled)."""
        return self._keep("participant_facts", self.participant_periods.join(self.classified_decks, "participant_id", "left"))

    @cached_property
    def labelled_participants(self) -> DataFrame:
        return self.participant_facts.filter(F.col("archetype").isNotNull())

    @cached_property
    def matchup_counts(self) -> DataFrame:
        """Per participant and matchup, both sides labelled: match rows ``n`` and wins ``w``.

        Match rows are first reduced to (participant, opponent) pairs inside the
        partitions of the match table. Pairs of labelled players move to meet the
        opponent labels, and back to get the player's own. Only ids and counts
        travel, ids as bytes, which take half the room of their text. The result
        is hashed on ``participant_id`` so the deck side joins it without another
        shuffle.
        """
        mine = self.labelled_participants.select("participant_id", "set_name", "archetype")
        theirs = self.dim_deck_archetypes.select(
            F.col("participant_id").alias("opponent_id"), F.col("archetype").alias("opponent_archetype")
        )
        pairs = self.fct_matches.groupBy("participant_id", "opponent_id").agg(
            F.count("*").alias("n"), F.count_if(F.col("result") == "WIN").alias("w")
        ).join(mine, "participant_id", "left_semi")
        packed = pairs.select(F.unhex("participant_id").alias("player"), F.unhex("opponent_id").alias("opponent"), "n", "w")
        player, opponent = (F.lower(F.hex(c)) for c in ("player", "opponent"))
        met = self.hashed(packed, opponent).select("player", opponent.alias("opponent_id"), "n", "w").join(theirs, "opponent_id", "inner")
        back = self.hashed(met.select("player", "opponent_archetype", "n", "w"), player).withColumn("participant_id", player)
        counts = back.groupBy("participant_id", "opponent_archetype").agg(F.sum("n").cast("long").alias("n"), F.sum("w").cast("long").alias("w"))
        return self._keep("matchup_counts", counts.join(mine, "participant_id", "inner").select("participant_id", *MATCHUP, "n", "w"))

    def matchups_among(self, chosen: DataFrame) -> DataFrame:
        """``matchup_counts`` of the ``chosen`` matchups. If these are few, the counts stay where their participants are."""
        return self.matchup_counts.join(self._small(chosen, MAX_BROADCAST_MATCHUPS), MATCHUP, "left_semi")

    @cached_property
    def labelled_count(self):
        """Scalar: the number of labelled participants over all time."""
        return self.dim_deck_archetypes.select(F.count("*")).scalar()


class MaterializedModels(Models):
    """Models whose hub frames are computed once per instance and written out.

    For jobs that read the same decks, classified participants, staged cards
    and matchups in many branches (the suggestion chain, the broad quality
    checks), recomputing them per branch would repeat the deduplication and
    the classification many times. The frames in ``shared`` are written once
    as Parquet under the session's checkpoint root and read back, which also
    cuts the lineage; labels are then read off the participant hub, so
    classification runs exactly once. With ``parts`` set they are bucketed on
    the participant, so that what starts from them needn't move them again.
    """

    SHARED = frozenset({"latest_decks", "participant_facts", "staged_decks", "matchup_counts"})

    def __init__(self, raw: RawTables, parts: int | None = None, shared: frozenset[str] = SHARED):
        super().__init__(raw, parts)
        self.shared = shared
        self._folder: str | None = None

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.shared:
            return df
        spark = df.sparkSession
        if self._folder is None:
            self._folder = fresh_dir(spark, "shared-models")
        path = f"{self._folder}/{name}"
        if self.parts is None:
            df.write.parquet(path)
            return spark.read.parquet(path)
        table = f"metaforge_shared_{uuid.uuid4().hex}"
        write_bucketed(df, path, table, self.parts, BUCKET_KEY)
        kept = spark.table(table)
        spark.sql(f"DROP TABLE {table}")  # the files stay, and so does the frame that reads them
        return kept

    def _small(self, df: DataFrame, max_rows: int) -> DataFrame:
        return broadcast_if_bounded(df, max_rows)[0]

    @cached_property
    def dim_deck_archetypes(self) -> DataFrame:
        return self.participant_facts.filter(F.col("archetype").isNotNull()).select(
            "participant_id", "archetype", "sub_archetype")


def staged_cards(decklist: str) -> Column:
    """The lines of a decklist as staged cards: codes of creatures only, and one entry per card with its summed quantity.

    Works on the list where it is, so a deck's lines are never spread over rows to be grouped.
    """
    zero = F.lit(0).cast("long")

    def card(line: Column) -> Column:
        return F.struct(line["name"].alias("card_name"), line["kind"].alias("card_kind"),
                        F.when(line["kind"] == CODED_KIND, line["code"]).alias("card_code"))

    def entry(of: Column, quantity: Column) -> Column:
        return F.struct(of["card_name"].alias("card_name"), of["card_kind"].alias("card_kind"),
                        of["card_code"].alias("card_code"), quantity.cast("long").alias("quantity"))

    def total(of: Column) -> Column:
        lines = F.filter(decklist, lambda line: card(line).eqNullSafe(of) & line["quantity"].isNotNull())
        return F.aggregate(lines, F.lit(None).cast("long"), lambda so_far, line: F.coalesce(so_far, zero) + line["quantity"])

    different = F.array_distinct(F.transform(decklist, card))
    return F.when(F.size(different) == F.size(decklist), F.transform(decklist, lambda line: entry(card(line), line["quantity"]))).otherwise(
        F.transform(different, lambda of: entry(of, total(of))))


def count_results(grouped, prefix: str = "") -> DataFrame:
    """The four match counts of a grouped frame of match rows."""
    return grouped.agg(
        F.count("*").alias(prefix + "total_matches"),
        F.count_if(F.col("result") == "WIN").alias(prefix + "wins"),
        F.count_if(F.col("result") == "LOSS").alias(prefix + "losses"),
        F.count_if(F.col("result") == "TIE").alias(prefix + "ties"),
    )


def tournament_month(date_col: str = "tournament_date"):
    return month_start(date_col)
