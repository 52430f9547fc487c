"""Every model, mart, suggestion stage and metric query equals its reference SQL."""

import pytest

from metaforge.plans import marts, metrics, reference_sql as R, suggestions as S
from metaforge.plans.models import Models
from tests.compare import diff, duckdb_over

CASES = {
    "dim_tournaments": (lambda m: m.dim_tournaments, R.DIM_TOURNAMENTS_SQL),
    "dim_participants": (lambda m: m.dim_participants, R.DIM_PARTICIPANTS_SQL),
    "fct_matches": (lambda m: m.fct_matches, R.FCT_MATCHES_SQL),
    "stg_deck_cards": (lambda m: m.stg_deck_cards, R.STG_DECK_CARDS_SQL),
    "fct_deck_composition": (lambda m: m.fct_deck_composition, R.FCT_DECK_COMPOSITION_SQL),
    "dim_cards": (lambda m: m.dim_cards, R.DIM_CARDS_SQL),
    "dim_sets": (lambda m: m.dim_sets, R.DIM_SETS_SQL),
    "classify_decks": (lambda m: m.dim_deck_archetypes, R.CLASSIFY_DECKS_SQL),
    "tournament_release_period": (lambda m: m.tournament_periods, R.TOURNAMENT_RELEASE_PERIOD_SQL),
    "archetype_stats": (marts.archetype_stats, R.ARCHETYPE_STATS_SQL),
    "archetype_matchups": (marts.archetype_matchups, R.ARCHETYPE_MATCHUPS_SQL),
    "cards_used": (marts.cards_used, R.CARDS_USED_SQL),
    "archetype_card_staples": (marts.archetype_card_staples, R.ARCHETYPE_CARD_STAPLES_SQL),
    "deck_analysis": (marts.deck_analysis, R.DECK_ANALYSIS_SQL),
    "tournament_analysis": (marts.tournament_analysis, R.TOURNAMENT_ANALYSIS_SQL),
    "monthly_meta_shifts": (marts.monthly_meta_shifts, R.MONTHLY_META_SHIFTS_SQL),
    "player_lifetime_stats": (marts.player_lifetime_stats, R.PLAYER_LIFETIME_STATS_SQL),
    "metrics_archetype_stats": (metrics.metrics_archetype_stats, R.METRICS_ARCHETYPE_STATS_SQL),
    "metrics_monthly_meta_shifts": (metrics.metrics_monthly_meta_shifts, R.METRICS_MONTHLY_META_SHIFTS_SQL),
    "metrics_archetype_matchups": (metrics.metrics_archetype_matchups, R.METRICS_ARCHETYPE_MATCHUPS_SQL),
    "metrics_cards_used": (metrics.metrics_cards_used, R.METRICS_CARDS_USED_SQL),
    "metrics_card_staples": (metrics.metrics_card_staples, R.METRICS_CARD_STAPLES_SQL),
    "metrics_tournament_analysis": (metrics.metrics_tournament_analysis, R.METRICS_TOURNAMENT_ANALYSIS_SQL),
    "metrics_deck_analysis": (metrics.metrics_deck_analysis, R.METRICS_DECK_ANALYSIS_SQL),
    "metrics_cards": (metrics.metrics_cards, R.METRICS_CARDS_SQL),
    "metrics_matches": (metrics.metrics_matches, R.METRICS_MATCHES_SQL),
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def engines(spark, root):
    return {d: (Models.from_dir(spark, f"{root}/{d}"), duckdb_over(f"{root}/{d}")) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(engines, dataset, name):
    build, sql = CASES[name]
    models, con = engines[dataset]
    problem = diff(build(models), con, sql)
    assert problem is None, problem


def test_suggestions_not_empty(engines):
    models, _con = engines["sf0.01"]
    assert S.matchup_suggestions(models).count() > 0


SHARED_CASES = ["classify_decks", "fct_deck_composition", "archetype_stats"]


@pytest.fixture(scope="module")
def shared_engine(spark, root):
    from metaforge.plans.models import MaterializedModels
    return MaterializedModels.from_dir(spark, f"{root}/sf0.01"), duckdb_over(f"{root}/sf0.01")


@pytest.mark.parametrize("name", SHARED_CASES)
def test_materialized_models_match_reference_sql(shared_engine, name):
    build, sql = CASES[name]
    models, con = shared_engine
    problem = diff(build(models), con, sql)
    assert problem is None, problem
