"""Runnable jobs: one function per query, each taking (spark, base_dir).

``base_dir`` holds the raw tables and seeds as ``<name>.parquet``. Jobs that
write (merges, stamping, ingest, rebuild, streams) write under a fresh folder
of the session's checkpoint root and return what they wrote, read back.
Parameterised analyses take their parameter from the data when none is
given: the most played archetype, its most held card, or the latest month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from metaforge.operators.centroids import most_similar_label
from metaforge.operators.classify import rule_coverage as coverage_of_rules
from metaforge.plans import  gaps, history, marts, metrics, quality, rebuild, replay, suggestions
from metaforge.plans.models import MaterializedModels, Models, participant_parts
from metaforge.sources.tables import RawTables, fresh_dir, read_raw


def _models(spark: SparkSession, base: str) -> Models:
    """Lazy models: one plan per result, for results that read each model once."""
    return Models.from_dir(spark, base)


def _shared(spark: SparkSession, base: str) -> Models:
    """Models whose shared frames are checkpointed once, for results that read them in many branches."""
    return MaterializedModels.from_dir(spark, base)


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "fetched_pages")


# ---------------------------------------------------------------- extraction and loading


def _written(spark: SparkSession, purpose: str):
    """A keep hook writing each frame once under a fresh folder and reading it back."""
    folder = fresh_dir(spark, purpose)

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return keep


def replay_staged_loads(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the raw tables from batches staged as JSON lines; returns what each load changed."""
    return replay.replay_loads(spark, base, fresh_dir(spark, "replay"))


def match_result_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each match result: the history of all earlier loads, then the newest load applied to it."""
    log, folder = read_raw(spark, base, "participant_matches"), fresh_dir(spark, "match-history")
    newest = log.agg(F.max("_load_id")).first()[0]
    history.apply_loads(log.filter(F.col("_load_id") < newest), folder)
    history.apply_loads(log.filter(F.col("_load_id") == newest), folder)
    return history.result_history(spark, folder)


def pages_to_refetch(spark: SparkSession, base: str) -> DataFrame:
    """The pages whose data never arrived or contradicts the standings."""
    return gaps.pages_to_refetch(RawTables.load(spark, base))


def transform_rebuild(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "build")
    return rebuild.rebuild(spark, RawTables.load(spark, base), out)


# ---------------------------------------------------------------- models

def dim_tournaments(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).dim_tournaments


def dim_participants(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).dim_participants


def fct_matches(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).fct_matches


def stg_deck_cards(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).stg_deck_cards


def fct_deck_composition(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).fct_deck_composition


def dim_cards(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).dim_cards


def dim_sets(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).dim_sets


def classify_decks(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).dim_deck_archetypes


def tournament_release_period(spark: SparkSession, base: str) -> DataFrame:
    return _models(spark, base).tournament_periods


# ---------------------------------------------------------------- marts

def archetype_stats(spark: SparkSession, base: str) -> DataFrame:
    return marts.archetype_stats(_models(spark, base))


def archetype_matchups(spark: SparkSession, base: str) -> DataFrame:
    return marts.archetype_matchups(_models(spark, base))


def cards_used(spark: SparkSession, base: str) -> DataFrame:
    return marts.cards_used(_models(spark, base))


def archetype_card_staples(spark: SparkSession, base: str) -> DataFrame:
    return marts.archetype_card_staples(_models(spark, base))


def deck_analysis(spark: SparkSession, base: str) -> DataFrame:
    return marts.deck_analysis(_models(spark, base))


def tournament_analysis(spark: SparkSession, base: str) -> DataFrame:
    return marts.tournament_analysis(_models(spark, base))


def monthly_meta_shifts(spark: SparkSession, base: str) -> DataFrame:
    return marts.monthly_meta_shifts(_models(spark, base))


def player_lifetime_stats(spark: SparkSession, base: str) -> DataFrame:
    return marts.player_lifetime_stats(_models(spark, base))


def player_event_history(spark: SparkSession, base: str) -> DataFrame:
    return marts.player_event_history(_models(spark, base))


def archetype_meta_trend(spark: SparkSession, base: str) -> DataFrame:
    return marts.archetype_meta_trend(_models(spark, base))


def approx_monthly_players(spark: SparkSession, base: str) -> DataFrame:
    return marts.approx_monthly_players(_models(spark, base))


def deck_choice_by_period(spark: SparkSession, base: str) -> DataFrame:
    return marts.deck_choice_by_period(_shared(spark, base))


def top_cut_conversion(spark: SparkSession, base: str) -> DataFrame:
    return marts.top_cut_conversion(_models(spark, base))


def suggest_missing_labels(spark: SparkSession, base: str) -> DataFrame:
    """An archetype for each deck that no rule matches: the one whose decks it most resembles."""
    m = _shared(spark, base)
    return most_similar_label(m.fct_deck_composition, m.dim_deck_archetypes, _written(spark, "missing-labels"))


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many decks each classification rule matches and labels."""
    m = _models(spark, base)
    return coverage_of_rules(m.deck_lines.withColumnRenamed("name", "card_name"), m.raw.rules)


# ---------------------------------------------------------------- games and ratings


def _top_archetype_pattern(m: Models):
    return F.concat(F.lit("%"), marts.escape_like(F.lower(marts.most_played_archetype(m))), F.lit("%"))


def matches_involving_archetype(spark: SparkSession, base: str) -> DataFrame:
    m = _models(spark, base)
    return marts.matches_involving_archetype(m, _top_archetype_pattern(m))


def decks_with_card_in_archetype(spark: SparkSession, base: str) -> DataFrame:
    m = _models(spark, base)
    top = marts.most_played_archetype(m)
    return marts.decks_with_card_in_archetype(m, _top_archetype_pattern(m), marts.most_held_card(m, top))


# ---------------------------------------------------------------- suggestions

def difficult_matchups(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.difficult_matchups(_shared(spark, base))


def card_lift_in_matchups(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.card_lift_in_matchups(_shared(spark, base))


def card_lift_without_staples(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.card_lift_without_staples(_shared(spark, base))


def matchup_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.matchup_suggestions(_shared(spark, base))


def backtest_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """How each suggested card did in the same matchup one release later."""
    return suggestions.backtest_suggestions(_shared(spark, base), _written(spark, "backtest"))


def archetype_card_max_inclusion(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.archetype_card_max_inclusion(_models(spark, base))


def global_card_inclusion(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.global_card_inclusion(_models(spark, base))


# ---------------------------------------------------------------- metric layer

def metric_query(spark: SparkSession, base: str) -> DataFrame:
    """An example serving call: archetypes by period with at least 20 match rows, best mean rate first."""
    return metrics.query_model(
        _models(spark, base), "archetype_stats", ["set_name", "archetype"], ["total_matches", "avg_win_rate"],
        filters=[F.col("total_matches") >= 20], order_by=[("avg_win_rate", "desc")], limit=25,
    )


def metrics_archetype_stats(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_archetype_stats(_models(spark, base))


def metrics_monthly_meta_shifts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_monthly_meta_shifts(_models(spark, base))


def metrics_archetype_matchups(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_archetype_matchups(_models(spark, base))


def metrics_cards_used(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_cards_used(_models(spark, base))


def metrics_card_staples(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_card_staples(_models(spark, base))


def metrics_matchup_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_matchup_suggestions(_shared(spark, base))


def metrics_tournament_analysis(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_tournament_analysis(_models(spark, base))


def metrics_deck_analysis(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_deck_analysis(_models(spark, base))


def metrics_cards(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_cards(_models(spark, base))


def metrics_matches(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_matches(_models(spark, base))


def smoke_archetype_win_rate(spark: SparkSession, base: str) -> DataFrame:
    m = _models(spark, base)
    return metrics.smoke_archetype_win_rate(m, marts.most_played_archetype(m))


def smoke_top_staples(spark: SparkSession, base: str) -> DataFrame:
    m = _models(spark, base)
    return metrics.smoke_top_staples(m, marts.most_played_archetype(m))


def smoke_top_matchups(spark: SparkSession, base: str) -> DataFrame:
    m = _models(spark, base)
    return metrics.smoke_top_matchups(m, marts.most_played_archetype(m))


# ---------------------------------------------------------------- quality

def _tables(spark: SparkSession, base: str) -> quality.ModelTables:
    return quality.ModelTables(_models(spark, base))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.load(spark, base)
    m = MaterializedModels(raw, participant_parts(raw), MaterializedModels.SHARED | {"latest_matches"})
    return quality.check_not_null(quality.ModelTables(m))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(_tables(spark, base))


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_accepted_values(_tables(spark, base))


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_relationships(_tables(spark, base))


def check_unique_combinations(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique_combinations(_tables(spark, base))


def check_noncreature_codes_absent(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_noncreature_codes_absent(_tables(spark, base))


def check_creature_codes_present(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_creature_codes_present(_tables(spark, base))


def check_single_card_identity(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_single_card_identity(_tables(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """All declared checks over a fresh build written under the checkpoint root."""
    out = fresh_dir(spark, "build")
    rebuild.rebuild(spark, RawTables.load(spark, base), out)
    return spark.read.parquet(f"{out}/quality_report")


# ---------------------------------------------------------------- streaming
