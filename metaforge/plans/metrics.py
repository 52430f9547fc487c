"""Metric models and the metric query.

A metric model is one table with named dimensions (plain columns) and named
measures (aggregate expressions). ``metric_query`` filters the table (also on
columns that are not selected), groups by the chosen dimensions, computes the
chosen measures, sorts and limits, all as one lazy DataFrame.

Rate measures are unweighted means of the stored per-group rates, and
repeated denominators are summed as stored; neither is re-derived from
counts. A model queried with no measures returns its distinct dimension
rows, and with no dimensions one total row. NULLs sort last, and the
dimensions break ties before a limit, so a limited result is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.plans import marts, suggestions
from metaforge.plans.models import Models


def sum_of(col: str) -> Callable[[], Column]:
    return lambda: F.sum(col).cast("long")


def mean_of(col: str) -> Callable[[], Column]:
    return lambda: F.avg(col).cast("double")


def row_count() -> Callable[[], Column]:
    return lambda: F.count("*")


@dataclass(frozen=True)
class MetricModel:
    name: str
    table: Callable[[Models], DataFrame]
    dimensions: tuple[str, ...]
    measures: dict[str, Callable[[], Column]] = field(default_factory=dict)


Filter = Column | Callable[[DataFrame], Column]


def metric_query(
    table: DataFrame,
    model: MetricModel,
    dimensions: Sequence[str] | None = None,
    measures: Sequence[str] | None = None,
    filters: Iterable[Filter] = (),
    order_by: Sequence[tuple[str, str]] = (),
    limit: int | None = None,
) -> DataFrame:
    """Query one metric model; every argument but the table and model is optional."""
    dims = list(dimensions or [])
    meas = list(measures or [])
    for d in dims:
        if d not in model.dimensions:
            raise ValueError(f"{model.name} has no dimension {d!r}")
    for m in meas:
        if m not in model.measures:
            raise ValueError(f"{model.name} has no measure {m!r}")
    df = table
    for f in filters:
        df = df.filter(f(df) if callable(f) else f)
    if meas:
        out = df.groupBy(*dims).agg(*[model.measures[m]().alias(m) for m in meas])
    elif dims:
        out = df.select(*dims).distinct()
    else:
        out = df.agg(F.count("*").alias("row_count"))
    if order_by or limit is not None:
        keys = []
        for name, direction in order_by:
            c = F.col(name)
            keys.append(c.desc_nulls_last() if direction.lower() == "desc" else c.asc_nulls_last())
        seen = {n for n, _ in order_by}
        keys += [F.col(d).asc_nulls_last() for d in dims if d not in seen]
        out = out.orderBy(*keys)
        if limit is not None:
            out = out.limit(limit)
    return out


_COUNT_SUMS = {
    "total_matches": sum_of("total_matches"),
    "total_wins": sum_of("wins"),
    "total_losses": sum_of("losses"),
    "total_ties": sum_of("ties"),
}

ARCHETYPE_STATS = MetricModel(
    "archetype_stats", marts.archetype_stats, ("set_name", "archetype", "sub_archetype"),
    {**_COUNT_SUMS, "avg_win_rate": mean_of("win_rate")},
)
MONTHLY_META_SHIFTS = MetricModel(
    "monthly_meta_shifts", marts.monthly_meta_shifts, ("tournament_month", "archetype"),
    {
        "archetype_participants": sum_of("archetype_participants"),
        "total_participants": sum_of("total_participants"),
        "total_matches": sum_of("total_matches"),
        "total_wins": sum_of("wins"),
        "avg_meta_share": mean_of("meta_share"),
        "avg_win_rate": mean_of("win_rate"),
    },
)
ARCHETYPE_MATCHUPS = MetricModel(
    "archetype_matchups", marts.archetype_matchups,
    ("set_name", "p1_archetype", "p1_sub_archetype", "p2_archetype", "p2_sub_archetype"),
    {**_COUNT_SUMS, "win_ties_rate": mean_of("win_ties_rate"), "win_no_ties_rate": mean_of("win_no_ties_rate")},
)
CARDS_USED = MetricModel(
    "cards_used", marts.cards_used, ("set_name", "card_name", "card_code", "card_kind"),
    {"total_used": sum_of("total_used"), "decks_containing": sum_of("decks_containing")},
)
CARD_STAPLES = MetricModel(
    "card_staples", marts.archetype_card_staples, ("archetype", "card_name", "card_code", "card_kind"),
    {
        "decks_with_card": sum_of("decks_with_card"),
        "total_archetype_decks": sum_of("total_archetype_decks"),
        "avg_inclusion_rate": mean_of("inclusion_rate"),
        "avg_mean_quantity": mean_of("mean_quantity"),
    },
)
MATCHUP_SUGGESTIONS = MetricModel(
    "matchup_suggestions", suggestions.matchup_suggestions,
    ("set_name", "archetype", "opponent_archetype", "suggested_card", "card_kind"),
    {
        "sample_size": sum_of("sample_size"),
        "avg_win_rate_with_card": mean_of("win_rate_with_card"),
        "avg_win_rate_without_card": mean_of("win_rate_without_card"),
        "avg_relevance_score": mean_of("relevance_score"),
        "avg_suggested_quantity": mean_of("suggested_quantity"),
    },
)
TOURNAMENT_ANALYSIS = MetricModel(
    "tournament_analysis", marts.tournament_analysis,
    ("tournament_id", "tournament_name", "tournament_date", "format", "winner_name", "set_name"),
    {"player_count": sum_of("player_count"), "total_matches": sum_of("total_matches")},
)
DECK_ANALYSIS = MetricModel(
    "deck_analysis", marts.deck_analysis, ("set_name", "player_name", "tournament_url"),
    {**_COUNT_SUMS, "avg_win_rate": mean_of("win_rate")},
)
CARDS = MetricModel("cards", lambda m: m.dim_cards, ("card_id", "card_name", "card_code", "card_kind"), {})
MATCHES = MetricModel(
    "matches", lambda m: m.fct_matches,
    ("match_id", "participant_id", "opponent_id", "tournament_id", "result", "opponent_name", "round"),
    {"match_count": row_count()},
)

METRIC_MODELS: dict[str, MetricModel] = {
    mm.name: mm
    for mm in (ARCHETYPE_STATS, MONTHLY_META_SHIFTS, ARCHETYPE_MATCHUPS, CARDS_USED, CARD_STAPLES,
               MATCHUP_SUGGESTIONS, TOURNAMENT_ANALYSIS, DECK_ANALYSIS, CARDS, MATCHES)
}


#: Models whose table has another name in a build.
STORED_AS = {"card_staples": "archetype_card_staples", "cards": "dim_cards", "matches": "fct_matches"}


def query_model(
    m: Models, model_name: str, dimensions: Sequence[str] | None = None, measures: Sequence[str] | None = None,
    filters: Iterable[Filter] = (), order_by: Sequence[tuple[str, str]] = (), limit: int | None = None,
) -> DataFrame:
    """Build the named model's table and query it; ``query_build`` reads it from a finished build instead."""
    model = METRIC_MODELS[model_name]
    return metric_query(model.table(m), model, dimensions, measures, filters, order_by, limit)


def query_build(spark: SparkSession, build_dir: str, model_name: str, *args, **options) -> DataFrame:
    """Query the table of the named model that a rebuild wrote under ``build_dir``; reads no raw table.

    Takes the arguments of ``metric_query`` after the model.
    """
    model = METRIC_MODELS[model_name]
    table = STORED_AS.get(model_name, model_name)
    return metric_query(spark.read.parquet(f"{build_dir.rstrip('/')}/{table}"), model, *args, **options)


# ---------------------------------------------------------------- the declared queries

def metrics_archetype_stats(m: Models) -> DataFrame:
    return query_model(m, "archetype_stats", ["archetype"],
                       ["total_matches", "total_wins", "total_losses", "total_ties", "avg_win_rate"])


def metrics_monthly_meta_shifts(m: Models) -> DataFrame:
    return query_model(m, "monthly_meta_shifts", ["tournament_month"],
                       ["archetype_participants", "total_participants", "total_matches", "total_wins",
                        "avg_meta_share", "avg_win_rate"])


def metrics_archetype_matchups(m: Models) -> DataFrame:
    return query_model(m, "archetype_matchups", ["p1_archetype", "p2_archetype"],
                       ["total_matches", "total_wins", "total_losses", "total_ties",
                        "win_ties_rate", "win_no_ties_rate"])


def metrics_cards_used(m: Models) -> DataFrame:
    return query_model(m, "cards_used", ["card_name", "card_kind"], ["total_used", "decks_containing"])


def metrics_card_staples(m: Models) -> DataFrame:
    return query_model(m, "card_staples", ["archetype", "card_name"],
                       ["decks_with_card", "total_archetype_decks", "avg_inclusion_rate", "avg_mean_quantity"])


def metrics_matchup_suggestions(m: Models) -> DataFrame:
    return query_model(m, "matchup_suggestions", ["archetype", "suggested_card"],
                       ["sample_size", "avg_win_rate_with_card", "avg_win_rate_without_card",
                        "avg_relevance_score", "avg_suggested_quantity"])


def metrics_tournament_analysis(m: Models) -> DataFrame:
    return query_model(m, "tournament_analysis", ["format", "set_name"], ["player_count", "total_matches"])


def metrics_deck_analysis(m: Models) -> DataFrame:
    return query_model(m, "deck_analysis", ["set_name"],
                       ["total_matches", "total_wins", "total_losses", "total_ties", "avg_win_rate"])


def metrics_cards(m: Models) -> DataFrame:
    return query_model(m, "cards", ["card_id", "card_name", "card_code", "card_kind"])


def metrics_matches(m: Models) -> DataFrame:
    return query_model(m, "matches", ["round", "result"], ["match_count"])


# ---------------------------------------------------------------- serving smoke queries

def smoke_archetype_win_rate(m: Models, archetype: str | Column) -> DataFrame:
    """Mean win rate of one archetype across periods and sub-archetypes."""
    value = archetype if isinstance(archetype, Column) else F.lit(archetype)
    return query_model(m, "archetype_stats", ["archetype"], ["avg_win_rate"],
                       filters=[F.col("archetype") == value])


def smoke_top_staples(m: Models, archetype: str | Column, k: int = 10) -> DataFrame:
    """The ``k`` cards with the highest mean inclusion rate in one archetype."""
    value = archetype if isinstance(archetype, Column) else F.lit(archetype)
    return query_model(m, "card_staples", ["card_name"], ["avg_inclusion_rate"],
                       filters=[F.col("archetype") == value],
                       order_by=[("avg_inclusion_rate", "desc")], limit=k)


def smoke_top_matchups(m: Models, opponent: str | Column, k: int = 5) -> DataFrame:
    """The ``k`` player archetypes with the best mean no-ties win rate against one opponent."""
    value = opponent if isinstance(opponent, Column) else F.lit(opponent)
    return query_model(m, "archetype_matchups", ["p1_archetype"], ["win_no_ties_rate"],
                       filters=[F.col("p2_archetype") == value],
                       order_by=[("win_no_ties_rate", "desc")], limit=k)
