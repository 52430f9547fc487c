"""Seed CSV files and JSON-lines batches read back exactly."""

import os
import subprocess
import sys
import tempfile

import pytest
from metaforge.sources.tables import RAW_SCHEMAS, exists, fresh_dir, read_jsonl, read_raw, remove_dir, write_jsonl
from tests.compare import rows_of_spark


def test_jsonl_batches_keep_nested_decklists(spark, root):
    decks = read_raw(spark, f"{root}/odd", "participant_deck")
    path = tempfile.mkdtemp(prefix="jsonl-") + "/decks"
    write_jsonl(decks, path)
    back = read_jsonl(spark, path, RAW_SCHEMAS["participant_deck"])
    assert rows_of_spark(back) == rows_of_spark(decks)


def test_only_own_intermediate_folders_are_removed(spark):
    own, other = fresh_dir(spark, "own"), tempfile.mkdtemp(prefix="other-")
    spark.range(3).write.parquet(own)
    remove_dir(spark, own)
    assert not exists(spark, own)
    for path in (other, own):
        with pytest.raises(ValueError):
            remove_dir(spark, path)
    assert exists(spark, other)


def test_a_local_session_without_a_checkpoint_folder_gets_one():
    """In a process of its own, since the setting is read when a session starts."""
    code = ("from pyspark.sql import SparkSession\n"
            "from metaforge.sources.tables import fresh_dir\n"
            "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "folders = [fresh_dir(spark, 'x'), fresh_dir(spark, 'x')]\n"
            "assert folders[0] != folders[1]\n"
            "for folder in folders:\n"
            "    spark.range(1).write.parquet(folder)\n")
    environment = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-settings-"), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=environment, check=True, timeout=300)
