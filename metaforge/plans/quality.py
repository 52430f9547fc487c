"""Declared data-quality checks over the built models.

Each check returns its violating rows and passes when there are none. The
not-null checks of one model are a single aggregation pass with one
``count_if`` per column, so a model is scanned once however many columns it
declares. ``quality_report`` runs all 67 declared checks and reports each
one's failure count, severity and status; warn-level failures never block.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.plans import marts, suggestions
from metaforge.plans.models import Models

# (model, columns) declared not null.
NOT_NULL = [
    ("stg_tournaments", ["tournament_id", "tournament_url", "tournament_date"]),
    ("stg_participants", ["participant_id", "tournament_id"]),
    ("stg_deck_cards", ["card_entry_id", "source_participant_id", "card_kind"]),
    ("stg_matches", ["match_id", "participant_id"]),
    ("dim_cards", ["card_id", "card_name"]),
    ("dim_participants", ["participant_id", "player_name"]),
    ("dim_tournaments", ["tournament_id"]),
    ("dim_deck_archetypes", ["participant_id", "archetype", "sub_archetype"]),
    ("fct_deck_composition", ["participant_id", "card_name", "quantity"]),
    ("fct_matches", ["match_id", "participant_id"]),
    ("dim_sets", ["set_name", "set_abbreviation", "release_date", "online_start_date"]),
    ("archetype_stats", ["archetype"]),
    ("archetype_matchups", ["p1_archetype", "p2_archetype"]),
    ("cards_used", ["card_name"]),
    ("deck_analysis", ["player_name"]),
    ("tournament_analysis", ["tournament_id"]),
    ("monthly_meta_shifts", ["tournament_month", "archetype"]),
    ("archetype_card_staples", ["archetype", "card_name"]),
    ("player_lifetime_stats", ["player_name"]),
    ("matchup_suggestions", ["set_name", "archetype", "opponent_archetype", "suggested_card"]),
]

# (model, column) declared unique.
UNIQUE = [
    ("stg_tournaments", "tournament_id"),
    ("stg_participants", "participant_id"),
    ("stg_deck_cards", "card_entry_id"),
    ("stg_matches", "match_id"),
    ("dim_cards", "card_id"),
    ("dim_participants", "participant_id"),
    ("dim_tournaments", "tournament_id"),
    ("dim_deck_archetypes", "participant_id"),
    ("fct_matches", "match_id"),
    ("dim_sets", "set_abbreviation"),
    ("tournament_analysis", "tournament_id"),
    ("player_lifetime_stats", "player_name"),
]

CARD_KINDS = ["creature", "trainer", "energy"]
RESULTS = ["WIN", "LOSS", "TIE"]

# (model, column, allowed values).
ACCEPTED_VALUES = [
    ("stg_deck_cards", "card_kind", CARD_KINDS),
    ("dim_cards", "card_kind", CARD_KINDS),
    ("fct_matches", "result", RESULTS),
]

# (child, column, parent, parent column, severity).
RELATIONSHIPS = [
    ("dim_participants", "tournament_id", "dim_tournaments", "tournament_id", "warn"),
    ("dim_deck_archetypes", "participant_id", "dim_participants", "participant_id", "error"),
    ("fct_deck_composition", "participant_id", "dim_participants", "participant_id", "error"),
    ("fct_matches", "participant_id", "dim_participants", "participant_id", "error"),
    ("fct_matches", "tournament_id", "dim_tournaments", "tournament_id", "warn"),
]

# (model, columns) whose combination is declared unique.
UNIQUE_COMBINATIONS = [
    ("monthly_meta_shifts", ["tournament_month", "archetype"]),
    ("archetype_card_staples", ["archetype", "card_name", "card_kind", "card_code"]),
]

ASSERTIONS = ["check_noncreature_codes_absent", "check_creature_codes_present", "check_single_card_identity"]


class ModelTables:
    """Looks up a model's table by its declared name."""

    def __init__(self, m: Models, overrides: dict[str, DataFrame] | None = None):
        self.m = m
        self.cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.cache:
            self.cache[name] = self._build(name)
        return self.cache[name]

    def _build(self, name: str) -> DataFrame:
        m = self.m
        aliases = {
            "stg_tournaments": "dim_tournaments",
            "stg_participants": "dim_participants",
            "stg_matches": "fct_matches",
        }
        name = aliases.get(name, name)
        if isinstance(getattr(type(m), name, None), cached_property):
            return getattr(m, name)
        if hasattr(marts, name):
            return getattr(marts, name)(m)
        if name == "matchup_suggestions":
            return suggestions.matchup_suggestions(m)
        raise KeyError(name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: ModelTables) -> DataFrame:
    """One row per declared (model, column): rows holding NULL there."""
    frames = []
    for model, cols in NOT_NULL:
        counts = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))])
        frames.append(counts.select(F.lit(model).alias("model"), stacked.alias("column_name", "failing_rows")))
    return _union(frames).select("model", "column_name", F.col("failing_rows").cast("long"))


def check_unique(tables: ModelTables) -> DataFrame:
    frames = []
    for model, col in UNIQUE:
        # Hexadecimal keys move as bytes, which take half the room of their text.
        text = F.col(col).cast("string")
        key = F.when(text.rlike("^([0-9a-f]{2})+$"), F.unhex(text))
        repeated = (
            tables[model].filter(F.col(col).isNotNull()).groupBy(key.alias("key"), F.when(key.isNull(), text).alias("other"))
            .agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)
            .select(F.coalesce("other", F.lower(F.hex("key"))).alias("value"), "occurrences")
        )
        frames.append(repeated.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                      "value", "occurrences"))
    return _union(frames)


def check_accepted_values(tables: ModelTables) -> DataFrame:
    frames = []
    for model, col, values in ACCEPTED_VALUES:
        bad = (
            tables[model].filter(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).alias("value")).agg(F.count("*").alias("failing_rows"))
        )
        frames.append(bad.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                 "value", "failing_rows"))
    return _union(frames)


def check_relationships(tables: ModelTables) -> DataFrame:
    frames = []
    for child, col, parent, pcol, severity in RELATIONSHIPS:
        keys = tables[child].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count("*").alias("failing_rows"))
        parents = tables[parent].select(F.col(pcol).alias("value"))
        orphans = keys.join(parents, "value", "left_anti")
        frames.append(orphans.select(F.lit(child).alias("child"), F.lit(col).alias("column_name"), "value",
                                     "failing_rows", F.lit(severity).alias("severity")))
    return _union(frames)


def check_unique_combinations(tables: ModelTables) -> DataFrame:
    frames = []
    for model, cols in UNIQUE_COMBINATIONS:
        combo = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        repeated = tables[model].groupBy(*cols).agg(F.count("*").alias("occurrences")).filter(
            F.col("occurrences") > 1)
        frames.append(repeated.select(F.lit(model).alias("model"), combo.alias("combination"), "occurrences"))
    return _union(frames)


def check_noncreature_codes_absent(tables: ModelTables) -> DataFrame:
    cards = tables["stg_deck_cards"]
    return cards.filter(F.col("card_kind").isin("trainer", "energy") & F.col("card_code").isNotNull()).select(
        "card_name", "card_kind", "card_code")


def check_creature_codes_present(tables: ModelTables) -> DataFrame:
    cards = tables["stg_deck_cards"]
    return cards.filter((F.col("card_kind") == "creature") & F.col("card_code").isNull()).select(
        "card_name", "card_kind", "card_code")


def check_single_card_identity(tables: ModelTables) -> DataFrame:
    cards = tables["dim_cards"].filter(F.col("card_kind").isin("trainer", "energy"))
    return cards.groupBy("card_name", "card_kind").agg(F.count_distinct("card_id").alias("card_id_count")).filter(
        F.col("card_id_count") > 1)


def _report_rows(detail: DataFrame, check_id: str, severity: str, count_col: str | None) -> DataFrame:
    failures = F.sum(count_col) if count_col else F.count("*")
    return detail.agg(F.coalesce(failures, F.lit(0)).cast("long").alias("failures")).select(
        F.lit(check_id).alias("check_id"), "failures", F.lit(severity).alias("severity"))


def quality_report(tables: ModelTables) -> DataFrame:
    """All declared checks with failure count, severity and pass/warn/error status."""
    frames = []
    not_null = check_not_null(tables)
    frames.append(not_null.select(
        F.concat(F.lit("not_null:"), "model", F.lit(":"), "column_name").alias("check_id"),
        "failing_rows", F.lit("error").alias("severity")).withColumnRenamed("failing_rows", "failures"))
    unique = check_unique(tables)
    for model, col in UNIQUE:
        frames.append(_report_rows(unique.filter((F.col("model") == model) & (F.col("column_name") == col)),
                                   f"unique:{model}:{col}", "error", None))
    accepted = check_accepted_values(tables)
    for model, col, _values in ACCEPTED_VALUES:
        frames.append(_report_rows(accepted.filter((F.col("model") == model) & (F.col("column_name") == col)),
                                   f"accepted_values:{model}:{col}", "error", "failing_rows"))
    rel = check_relationships(tables)
    for child, col, _p, _pc, severity in RELATIONSHIPS:
        frames.append(_report_rows(rel.filter((F.col("child") == child) & (F.col("column_name") == col)),
                                   f"relationships:{child}:{col}", severity, None))
    combos = check_unique_combinations(tables)
    for model, cols in UNIQUE_COMBINATIONS:
        frames.append(_report_rows(combos.filter(F.col("model") == model),
                                   f"unique_combination:{model}:{','.join(cols)}", "error", None))
    for name, fn in ((ASSERTIONS[0], check_noncreature_codes_absent), (ASSERTIONS[1], check_creature_codes_present),
                     (ASSERTIONS[2], check_single_card_identity)):
        frames.append(_report_rows(fn(tables), f"assertion:{name}:", "error", None))
    report = _union(frames)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    ).select("check_id", "failures", "severity", "status")


def blocking_failures(report: DataFrame) -> DataFrame:
    """Error-level checks that failed; warn-level failures do not block a build."""
    return report.filter(F.col("status") == "error")
