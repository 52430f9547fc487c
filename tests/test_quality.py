"""Declared checks: a clean build passes, planted faults are found."""

from pyspark.sql import functions as F

from metaforge.plans import quality
from metaforge.plans.models import Models
from tests.builders import EVENT, deck, match, raw, release, rule, tournament

E1 = EVENT + "q1"


def _clean(spark):
    rules = [rule(1, "Xc", None, "x", "x1")]
    decks = [deck("ann", E1, [("Xc", "AAA-1", 2, "creature"), ("Net", None, 1, "trainer")]),
             deck("bob", E1, [("Xc", "AAA-2", 2, "creature")])]
    matches = [match(E1, 1, "ann", "bob", "WIN"), match(E1, 1, "bob", "ann", "LOSS")]
    return Models(raw(spark, tournaments=[tournament(E1, "2024-05-05")], decks=decks, matches=matches,
                      rules=rules, releases=[release("Early", "EAR", "2024-01-01")]))


def test_report_has_all_declared_checks_and_clean_build_passes(spark):
    report = quality.quality_report(quality.ModelTables(_clean(spark))).collect()
    assert len(report) == 67
    assert len({r.check_id for r in report}) == 67
    failing = {r.check_id: r.failures for r in report if r.status != "pass"}
    # The clean build has no matchup suggestions, so only that mart's not-null checks see no rows: all pass.
    assert failing == {}
    severities = {r.check_id: r.severity for r in report}
    assert severities["relationships:fct_matches:tournament_id"] == "warn"
    assert severities["relationships:fct_matches:participant_id"] == "error"


def test_planted_faults_are_found(spark):
    m = _clean(spark)
    bad_matches = m.fct_matches.unionByName(
        m.fct_matches.limit(1).withColumn("result", F.lit("win")).withColumn("participant_id", F.lit("orphan")))
    bad_cards = m.stg_deck_cards.unionByName(
        m.stg_deck_cards.filter(F.col("card_kind") == "trainer").withColumn("card_code", F.lit("ZZZ-1")))
    tables = quality.ModelTables(m, {"fct_matches": bad_matches, "stg_matches": bad_matches,
                                     "stg_deck_cards": bad_cards})
    report = {r.check_id: (r.failures, r.status) for r in quality.quality_report(tables).collect()}
    assert report["unique:fct_matches:match_id"] == (1, "error")
    assert report["accepted_values:fct_matches:result"] == (1, "error")
    assert report["relationships:fct_matches:participant_id"] == (1, "error")
    assert report["assertion:check_noncreature_codes_absent:"] == (1, "error")
    assert report["not_null:dim_tournaments:tournament_id"] == (0, "pass")
    detail = quality.check_accepted_values(tables).collect()
    assert [(r.model, r.column_name, r.value, r.failing_rows) for r in detail] == [("fct_matches", "result", "win", 1)]


def test_warn_relationships_do_not_block(spark):
    m = _clean(spark)
    orphan_event = m.fct_matches.withColumn("tournament_id", F.lit("elsewhere"))
    tables = quality.ModelTables(m, {"fct_matches": orphan_event})
    report = quality.quality_report(tables)
    statuses = {r.check_id: r.status for r in report.collect()}
    assert statuses["relationships:fct_matches:tournament_id"] == "warn"
    assert quality.blocking_failures(report).count() == 0


def test_every_kind_of_check_finds_its_planted_fault(spark):
    m = _clean(spark)
    tables = quality.ModelTables(m)
    no_id = m.dim_tournaments.unionByName(m.dim_tournaments.withColumn("tournament_id", F.lit(None).cast("string")))
    repeated_month = tables["monthly_meta_shifts"].unionByName(tables["monthly_meta_shifts"])
    uncoded = m.stg_deck_cards.unionByName(
        m.stg_deck_cards.filter(F.col("card_kind") == "creature").limit(1)
        .withColumn("card_code", F.lit(None).cast("string")).withColumn("card_entry_id", F.lit("extra")))
    split_identity = m.dim_cards.unionByName(
        m.dim_cards.filter(F.col("card_kind") == "trainer").withColumn("card_id", F.lit("another-id")))
    planted = quality.ModelTables(m, {"dim_tournaments": no_id, "monthly_meta_shifts": repeated_month,
                                      "stg_deck_cards": uncoded, "dim_cards": split_identity})
    report = {r.check_id: (r.failures, r.status) for r in quality.quality_report(planted).collect()}
    assert report["not_null:dim_tournaments:tournament_id"] == (1, "error")
    assert report["unique_combination:monthly_meta_shifts:tournament_month,archetype"] == (1, "error")
    assert report["assertion:check_creature_codes_present:"] == (1, "error")
    assert report["assertion:check_single_card_identity:"] == (1, "error")
    failing = {k for k, (n, _s) in report.items() if n}
    assert failing == {"not_null:dim_tournaments:tournament_id",
                       "unique_combination:monthly_meta_shifts:tournament_month,archetype",
                       "assertion:check_creature_codes_present:", "assertion:check_single_card_identity:"}


def test_repeated_keys_are_reported_as_text_whatever_their_form(spark):
    values = ["0a1b", "0a1b", "0A1B", "0A1B", "abc", "abc", "", "", "0a1c", None, None]
    twice = spark.createDataFrame([(v,) for v in values], "player_name string")
    tables = quality.ModelTables(_clean(spark), {"player_lifetime_stats": twice})
    found = quality.check_unique(tables).filter(F.col("model") == "player_lifetime_stats").collect()
    assert {(r.value, r.occurrences) for r in found} == {("0a1b", 2), ("0A1B", 2), ("abc", 2), ("", 2)}
