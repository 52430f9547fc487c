"""Full rebuild of the stored models.

Layers are written in dependency order, and each layer is built from the
tables the previous layer wrote, not from its plan: the marts read the
written dimensions and facts, so the deduplication, staging and
classification run once per build and the lineage stays short. Models of
one layer do not depend on each other, so their write jobs run concurrently.
The quality report runs last over the written tables and is written beside
them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.plans import marts, quality, suggestions
from metaforge.plans.models import BUCKET_KEY, Models, participant_parts
from metaforge.sources.tables import RawTables, register_view, write_bucketed, write_table

# Dimensions and facts, written first. ``deck_cards`` is the staged card table
# with its participant_id, from which both card models are projections.
BASE_MODELS = ["dim_tournaments", "dim_participants", "fct_matches", "deck_cards", "dim_cards", "dim_sets",
               "dim_deck_archetypes", "tournament_periods"]

MART_BUILDERS = {
    "archetype_stats": marts.archetype_stats,
    "archetype_matchups": marts.archetype_matchups,
    "cards_used": marts.cards_used,
    "archetype_card_staples": marts.archetype_card_staples,
    "deck_analysis": marts.deck_analysis,
    "tournament_analysis": marts.tournament_analysis,
    "monthly_meta_shifts": marts.monthly_meta_shifts,
    "player_lifetime_stats": marts.player_lifetime_stats,
    "matchup_suggestions": suggestions.matchup_suggestions,
}


# Participant-keyed base models, written bucketed by participant_id so the
# marts join and aggregate them without a shuffle.
BUCKETED_MODELS = frozenset({"latest_decks", "dim_participants", "fct_matches", "deck_cards", "dim_deck_archetypes"})


class StoredModels(Models):
    """Models whose base layer is read from a finished build.

    ``tables`` maps model names to catalog tables (the bucketed ones); the
    other models are read from their folders under ``model_dir``.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, model_dir: str, tables: dict[str, str] | None = None):
        super().__init__(raw)
        self.spark = spark
        self.model_dir = model_dir.rstrip("/")
        self.tables = dict(tables or {})

    def _read(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.spark.table(self.tables[name])
        return self.spark.read.parquet(f"{self.model_dir}/{name}")

    @cached_property
    def dim_tournaments(self) -> DataFrame:
        return self._read("dim_tournaments")

    @cached_property
    def latest_decks(self) -> DataFrame:
        return self._read("latest_decks")

    @cached_property
    def dim_participants(self) -> DataFrame:
        return self._read("dim_participants")

    @cached_property
    def fct_matches(self) -> DataFrame:
        return self._read("fct_matches")

    @cached_property
    def deck_cards(self) -> DataFrame:
        return self._read("deck_cards")

    @cached_property
    def dim_cards(self) -> DataFrame:
        return self._read("dim_cards")

    @cached_property
    def dim_sets(self) -> DataFrame:
        return self._read("dim_sets")

    @cached_property
    def classified_decks(self) -> DataFrame:
        return self._read("dim_deck_archetypes")

    @cached_property
    def tournament_periods(self) -> DataFrame:
        return self._read("tournament_periods")


def write_layer(frames: dict[str, Callable[[], DataFrame]], out: str, workers: int = 8,
                tables: dict[str, str] | None = None, buckets: int | None = None) -> None:
    """Write independent models concurrently; each is one Spark job submitted from its own thread.

    Models named in ``tables`` are written bucketed, as those catalog tables.
    """
    tables = tables or {}

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        if name in tables and buckets:
            write_bucketed(build(), f"{out}/{name}", tables[name], buckets, BUCKET_KEY)
        else:
            write_table(build(), f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(frames)))) as pool:
        futures = [pool.submit(write, name, build) for name, build in frames.items()]
        for f in futures:
            f.result()


def rebuild(spark: SparkSession, raw: RawTables, out_dir: str, workers: int = 8,
            buckets: int | None = None) -> DataFrame:
    """Rebuild every model under ``out_dir``; returns (model, rows) read back from the build.

    While the build runs, the participant-keyed base models are also catalog
    tables, bucketed so that the marts join them without a shuffle; ``buckets``
    defaults to the session's shuffle partition count, or more for many rows.
    """
    out = out_dir.rstrip("/")
    buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), participant_parts(raw))
    prefix = f"metaforge_build_{uuid.uuid4().hex}"
    tables = {name: f"{prefix}_{name}" for name in BUCKETED_MODELS}
    built = Models(raw, buckets)
    # Four base models start from the newest decks.
    write_bucketed(built.latest_decks, f"{out}/latest_decks", tables["latest_decks"], buckets, BUCKET_KEY)
    built.latest_decks = spark.table(tables["latest_decks"])
    write_layer({name: (lambda n=name: getattr(built, n)) for name in BASE_MODELS}, out, workers, tables, buckets)
    stored = StoredModels(spark, raw, out, tables)
    # Staging models stay views over the written base layer.
    files = StoredModels(spark, raw, out)
    for view, frame in (("stg_tournaments", files.dim_tournaments), ("stg_participants", files.dim_participants),
                        ("stg_matches", files.fct_matches), ("stg_deck_cards", files.stg_deck_cards)):
        register_view(frame, view)
    write_layer({name: (lambda b=builder: b(stored)) for name, builder in MART_BUILDERS.items()}, out, workers)
    checked = quality.ModelTables(stored, {name: spark.read.parquet(f"{out}/{name}") for name in MART_BUILDERS})
    write_table(quality.quality_report(checked), f"{out}/quality_report")
    for table in tables.values():
        spark.sql(f"DROP TABLE {table}")  # the files stay
    summary = None
    for name in BASE_MODELS + list(MART_BUILDERS) + ["quality_report"]:
        counted = spark.read.parquet(f"{out}/{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("model"), "rows")
        summary = counted if summary is None else summary.unionByName(counted)
    return summary
