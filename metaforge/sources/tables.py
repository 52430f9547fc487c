"""Raw table schemas and table IO.

Raw tables are append logs of loads: every row carries ``_load_id`` (text of
``<unix seconds>.<6 digits>``, so text order is time order) and ``_row_id``.
Models are materialised by full rebuild into a new location; nothing is ever
written over a path that the same job reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD_LINE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("kind", T.StringType()),
    ]
)
DECKLIST = T.ArrayType(CARD_LINE)

_LOAD_COLS = [T.StructField("_load_id", T.StringType()), T.StructField("_row_id", T.StringType())]


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


TOURNAMENT_COLS = ["tournament_page", "data_date", "data_time", "data_name", "data_organizer",
                   "data_format", "data_players", "data_winner", "date"]
STANDING_COLS = ["tournament_link", "place", "name", "record", "deck", "points", "decklist_link", "matches"]
MATCH_COLS = ["tournament", "round", "p1", "p2", "result"]
DECK_COLS = ["player", "tournament", "decklist_link", "decklist"]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "tournaments": T.StructType(_strings(*TOURNAMENT_COLS) + _LOAD_COLS),
    "tournament_participants": T.StructType(_strings(*STANDING_COLS) + _LOAD_COLS),
    "participant_deck": T.StructType(
        _strings("player", "tournament", "decklist_link") + [T.StructField("decklist", DECKLIST)] + _LOAD_COLS
    ),
    "participant_matches": T.StructType(_strings(*MATCH_COLS) + _LOAD_COLS),
    "archetype_rules": T.StructType(
        [T.StructField("rule_order", T.LongType())]
        + _strings("card_name_1", "card_name_2", "archetype", "sub_archetype")
    ),
    "release_sets": T.StructType(
        _strings("set_name", "abbreviation")
        + [T.StructField("release_date", T.DateType()), T.StructField("regulation", T.StringType())]
    ),
    "fetched_pages": T.StructType(
        _strings("url", "html") + [T.StructField("fetched_at", T.TimestampType())]
    ),
}

# Keys of the four keyed raw tables, in the order the loader declares them.
RAW_KEYS: dict[str, list[str]] = {
    "tournaments": ["tournament_page"],
    "tournament_participants": ["tournament_link", "name"],
    "participant_deck": ["tournament", "player"],
    "participant_matches": ["tournament", "round", "p1"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table; with ``schema`` the declared types are enforced."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table or seed from ``base`` with its declared schema."""
    return read_table(spark, table_path(base, name), RAW_SCHEMAS[name])


@dataclass(frozen=True)
class RawTables:
    """The raw tables and seeds a build reads."""

    tournaments: DataFrame
    participants: DataFrame
    decks: DataFrame
    matches: DataFrame
    rules: DataFrame
    releases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "RawTables":
        return cls(
            tournaments=read_raw(spark, base, "tournaments"),
            participants=read_raw(spark, base, "tournament_participants"),
            decks=read_raw(spark, base, "participant_deck"),
            matches=read_raw(spark, base, "participant_matches"),
            rules=read_raw(spark, base, "archetype_rules"),
            releases=read_raw(spark, base, "release_sets"),
        )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Materialise ``df`` at ``path`` by full rebuild."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, path: str, table: str, buckets: int, key: str) -> None:
    """Write ``df`` at ``path`` as catalog table ``table``, bucketed on ``key``.

    Hand over rows that are already hashed on ``key`` into ``buckets``
    partitions, or read from such a table: the buckets use the same hash, so
    each task then writes few files, and the rows needn't move again.
    """
    df.write.mode("overwrite").option("compression", "zstd").bucketBy(buckets, key).option("path", path).saveAsTable(table)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging model as a temporary view, the lazy form of a model."""
    df.createOrReplaceTempView(name)
    return df


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged batch of JSON lines (nested decklists included) with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


#: Rows of one staged file. Compressed files are read whole by one task each, so they must not grow with the batch.
STAGED_FILE_ROWS = 200_000


def write_jsonl(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Stage a batch as compressed JSON lines; NULL fields are kept as explicit nulls."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", False).option("compression", "gzip").option(
        "maxRecordsPerFile", STAGED_FILE_ROWS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def _file(spark: SparkSession, path: str):
    """A path and the file system that it lies in."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    file, system = _file(spark, path)
    return system.exists(file)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has finished."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written from ``build()`` unless an earlier run finished it.

    A job that writes all its steps this way can be started again after a
    stop, and goes on with the first step that is missing or incomplete.
    """
    if not is_complete(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh folder of its own; on a cluster
    the setting is required, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="metaforge-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


# Folders that fresh_dir named in this process: the only ones that may be removed.
_MADE: set[str] = set()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that nothing reads any more. It must come from ``fresh_dir`` in this process."""
    if path not in _MADE:
        raise ValueError(f"not an intermediate folder of this run: {path}")
    file, system = _file(spark, path)
    system.delete(file, True)
    _MADE.discard(path)
