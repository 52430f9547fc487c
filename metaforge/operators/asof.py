"""Backward as-of assignment of events to release periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.operators.sizing import broadcast_if_bounded

# Period tables up to this many rows are broadcast; larger ones use a
# year-bucketed equi-join.
MAX_BROADCAST_PERIODS = 1_000


def period_intervals(periods: DataFrame, name: str = "set_name", start: str = "release_date") -> DataFrame:
    """Half-open validity intervals ``[start, end)`` of the periods.

    Periods sharing a start date collapse to the one with the smallest name;
    the latest period is open-ended (``end`` NULL). After that collapse a
    year holds at most 366 start dates, so the next start is found by a
    window partitioned by year, and a year's last period ends at the first
    start of the next year that has one, taken from a table of one row per
    year. No step orders the whole period table in one task.
    """
    per_date = periods.filter(F.col(start).isNotNull()).groupBy(F.col(start).alias("_start")).agg(
        F.min(name).alias(name)
    ).withColumn("_year", F.year("_start"))
    in_year = per_date.withColumn("_next", F.lead("_start").over(Window.partitionBy("_year").orderBy("_start")))
    year_starts = per_date.groupBy("_year").agg(F.min("_start").alias("_first"))
    next_year = year_starts.select(
        "_year", F.lead("_first").over(Window.orderBy("_year")).alias("_next_year_first")
    )
    return in_year.join(next_year, "_year", "left").select(
        "_start", name, F.coalesce("_next", "_next_year_first").alias("_end")
    )


def assign_period(
    events: DataFrame,
    periods: DataFrame,
    date_col: str = "tournament_date",
    name: str = "set_name",
    start: str = "release_date",
) -> DataFrame:
    """Add the period in force on each event's date.

    The period of a date is the one with the latest start on or before it,
    ties to the smallest name; NULL when the date is NULL or precedes every
    period. Every event row is kept.
    """
    intervals = period_intervals(periods, name, start)
    _, hinted = broadcast_if_bounded(periods, MAX_BROADCAST_PERIODS)
    d = F.col(date_col)
    if hinted:
        small = F.broadcast(intervals)
        cond = (d >= small["_start"]) & (small["_end"].isNull() | (d < small["_end"]))
        return events.join(small, cond, "left").drop("_start", "_end")
    # Bucket both sides by year so the range test runs inside an equi-join.
    last_year = events.select(F.max(F.year(d))).scalar()
    years = F.sequence(
        F.year("_start"),
        F.coalesce(F.year(F.date_sub("_end", 1)), F.greatest(F.year("_start"), last_year)),
    )
    bucketed = intervals.withColumn("_year", F.explode(years))
    keyed = events.withColumn("_year", F.year(d))
    cond = (
        (keyed["_year"] == bucketed["_year"])
        & (d >= bucketed["_start"])
        & (bucketed["_end"].isNull() | (d < bucketed["_end"]))
    )
    return keyed.join(bucketed, cond, "left").drop("_start", "_end", "_year")


def next_period(periods: DataFrame, name: str = "set_name", start: str = "release_date") -> DataFrame:
    """Each period's name and ``next_<name>``: the one with the earliest later start, ties to the smallest name, else NULL."""
    intervals = period_intervals(periods, name, start)
    after = intervals.select(F.col("_start").alias("_end"), F.col(name).alias(f"next_{name}"))
    return periods.select(name, F.col(start).alias("_start")).join(intervals.drop(name), "_start", "left").join(
        after, "_end", "left").select(name, f"next_{name}")
