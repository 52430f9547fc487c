"""From raw documents to token ids for training: filter, remove copies and benchmark passages, encode.

Each stage takes (spark, documents, folder of tables) and returns the
documents that it keeps; the last returns them with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm import bpe, leaks, lines, near_copies, quality
from metaforge.llm.queries import byte_bpe_file, read
from metaforge.sources.tables import fresh_dir, remove_dir


def keep_prose(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return quality.score_quality(docs).filter("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those of which nothing is left go."""
    left = lines.drop_repeated_lines(docs)
    return left.filter((F.col("lines_removed") == 0) | (F.trim("text") != "")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return leaks.find_leaks(docs, read(spark, base, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each text, which decode to the text again."""
    tokens = bpe.encode_texts(docs, byte_bpe_file(), keep=["doc_id", "lang", "source"])
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [("quality classifier", keep_prose), ("line dedup", drop_repeated_lines), ("n-gram Jaccard join", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("BPE encoding", encode)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``, each written to the shared folder for the next and removed after it."""
    docs, before = read(spark, base, "documents"), None
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_dir(spark, before)
        before = path
    return STAGES[-1][1](spark, docs, base)
