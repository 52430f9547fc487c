"""Rebuild the raw tables from their staged load batches, and tell what each load changed.

The log of a raw table is staged as JSON lines, one folder per load, and read
back with declared types. What a load added or corrected follows from one pass
over all loads: each key's rows are put in load order and compared with the row
before, so the work doesn't grow with the number of loads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaforge.plans.loads import merge_loads
from metaforge.sources.tables import RAW_KEYS, RAW_SCHEMAS, is_complete, read_jsonl, read_raw, write_jsonl, write_once


def stage_batches(log: DataFrame, path: str) -> None:
    """Write a log as JSON lines, one folder per load. Large loads are spread over tasks, small ones share them."""
    write_jsonl(log.withColumn("load", F.col("_load_id")).hint("rebalance", "load"), path, ["load"])


def load_changes(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per load of a log: rows delivered, and keys that are new, changed or unchanged.

    Rows that repeat a row id in a load are copies and count once; of several
    rows of a key in one load the greatest row id counts. NULL is a key value.
    A key is changed if any column but the load and row id differs from its row
    in the load before; NULL equals NULL, and lists compare in order. Rows are
    compared by a hash, so card lists aren't shuffled. Rows move once, to where
    their key is; copies have the same key and meet there too.
    """
    content = F.to_json(F.struct(*(c for c in log.columns if c not in ("_load_id", "_row_id"))), {"ignoreNullFields": "false"})
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, 16)
    rows = log.select(*keys, "_load_id", "_row_id", digest.alias("content")).repartition(*keys).dropDuplicates(
        [*keys, "_load_id", "_row_id"])
    per_load = rows.groupBy(*keys, "_load_id").agg(F.count("*").alias("rows"), F.max_by("content", "_row_id").alias("content"))
    before = F.lag("content").over(Window.partitionBy(*keys).orderBy("_load_id"))
    return per_load.withColumn("before", before).groupBy(F.col("_load_id").alias("load_id")).agg(
        F.sum("rows").alias("delivered_rows"),
        F.count_if(F.col("before").isNull()).alias("new_keys"),
        F.count_if(F.col("before") != F.col("content")).alias("changed_keys"),
        F.count_if(F.col("before") == F.col("content")).alias("unchanged_keys"))


def replay_loads(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Replay the loads of the four raw tables of ``raw_dir``; returns one row per table and load.

    Writes ``staged/<table>`` (the batches), ``raw/<table>`` (the merged tables)
    and ``report`` under ``out_dir``. A run that was stopped goes on from there
    with the first unfinished step, and gives the same tables and report.
    ``stored_rows`` counts the merged table's rows after each load.
    """
    out = out_dir.rstrip("/")

    def replay(table: str) -> DataFrame:
        staged = f"{out}/staged/{table}"
        if not is_complete(spark, staged):
            stage_batches(read_raw(spark, raw_dir, table), staged)
        batches = read_jsonl(spark, staged, RAW_SCHEMAS[table]).drop("load")
        write_once(spark, f"{out}/raw/{table}", lambda: merge_loads(batches, table))
        changes = write_once(spark, f"{out}/changes/{table}", lambda: load_changes(batches, RAW_KEYS[table]))
        return changes.withColumn("table_name", F.lit(table))

    with ThreadPoolExecutor(max_workers=len(RAW_KEYS)) as pool:
        changes = reduce(DataFrame.unionByName, pool.map(replay, RAW_KEYS))
    stored = F.sum("new_keys").over(Window.partitionBy("table_name").orderBy("load_id"))
    return write_once(spark, f"{out}/report", lambda: changes.select(
        "table_name", "load_id", "delivered_rows", "new_keys", "changed_keys", "unchanged_keys", stored.alias("stored_rows")))
