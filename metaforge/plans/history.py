"""Every version of each reported match result, kept as loads arrive.

The history is a stored table divided by a hash of the match key. It holds
what each load said about a key, also where it only repeated the version
before, since an older load that arrives late may come to stand between the
two. A load rewrites only the parts that its keys fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaforge.operators.dedup import latest_per_key
from metaforge.operators.sizing import broadcast_if_bounded
from metaforge.sources.tables import RAW_KEYS, fresh_dir, remove_dir
from metaforge.streaming.keyed_table import PARTS, SLICE, KeyedTable, name_of_batch

KEYS = RAW_KEYS["participant_matches"]
REPORT = [*KEYS, "p2", "result", "_load_id", "_row_id"]
# Load ids up to this many are broadcast to the stored reports.
MAX_BROADCAST_LOADS = 1_000_000
HISTORY_SCHEMA = "tournament string, round string, p1 string, version int, p2 string, result string, valid_from string, valid_to string"


def one_per_load(reports: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """What each load says about a key: its row with the greatest row id. ``by`` names columns that the key determines."""
    return latest_per_key(reports.select(*by, *REPORT), [*by, *KEYS, "_load_id"], [F.desc("_row_id")])


def number_versions(reports: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each report with the version it belongs to; a new one starts where opponent or result differ from the load before."""
    in_order = Window.partitionBy(*by, *KEYS).orderBy("_load_id")
    later = Window.partitionBy(*by, *KEYS).orderBy(F.desc("_load_id")).rowsBetween(Window.unboundedPreceding, -1)
    said = F.struct("p2", "result")
    start = F.when(~said.eqNullSafe(F.lag(said).over(in_order)), F.col("_load_id"))
    return reports.withColumn("start", start).select(
        *by, *REPORT, F.count("start").over(in_order).cast("int").alias("version"),
        F.max("start").over(in_order).alias("valid_from"), F.min("start").over(later).alias("valid_to"))


def apply_loads(log: DataFrame, folder: str, parts: int = PARTS) -> None:
    """Bring the loads in ``log`` into the history under ``folder``.

    Loads may come together or one by one, in any order and repeatedly: the
    history is the same. Reports that it already holds touch no file. After a
    stop, apply the same log again before any other.
    """
    spark, log = log.sparkSession, log.select(*REPORT)
    table = KeyedTable(spark, folder, KEYS, parts)
    stored, batch = table.read(), name_of_batch(log, 0)

    def merged(known: DataFrame | None) -> DataFrame:
        rows = log if known is None else known.select(*REPORT).unionByName(log)
        return number_versions(one_per_load(table.spread(rows), (SLICE,)), (SLICE,))

    if stored is None:
        table.merge(log, batch, merged)
        return
    staged = fresh_dir(spark, "new-reports")
    # A known report comes from a load of the same id, so no others are compared.
    loads, _ = broadcast_if_bounded(log.select("_load_id").distinct(), MAX_BROADCAST_LOADS)
    one_per_load(log).subtract(stored.select(*REPORT).join(loads, "_load_id", "left_semi").select(*REPORT)).select(*KEYS).write.parquet(staged)
    new = spark.read.parquet(staged)
    if not new.isEmpty():
        table.merge(new, batch, merged)
    remove_dir(spark, staged)


def result_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per match key and version; ``valid_to`` is NULL for the current one."""
    stored = KeyedTable(spark, folder, KEYS).read()
    if stored is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return stored.filter(F.col("_load_id") == F.col("valid_from")).select(
        *KEYS, "version", "p2", "result", "valid_from", "valid_to")


def results_as_of(history: DataFrame, load_id: str) -> DataFrame:
    """The results in force once the load ``load_id`` was merged: key, opponent and result."""
    in_force = (F.col("valid_from") <= load_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > load_id))
    return history.filter(in_force).select(*KEYS, "p2", "result")
