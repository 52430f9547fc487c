"""Jobs over a folder of tables: each reads what it needs and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm import bpe, infill, leaks, lines, near_copies, nearest, personal, quality, secrets, token_counts


def byte_bpe_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and hashes of all documents' token ids and of the texts they decode to."""
    tokens = bpe.encode_texts(read(spark, base, "documents"), byte_bpe_file(), keep=["doc_id"])
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all."""
    return nearest.top_k(read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and other random-looking strings in all documents."""
    return secrets.secret_digests(secrets.find_secrets(read(spark, base, "documents").select("doc_id", "text")))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    found = leaks.find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"), keep=["doc_id"])
    return leaks.leak_digests(found)


def document_token_counts(spark: SparkSession, base: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of all documents, and which are longer than a context of ``limit`` tokens."""
    docs = read(spark, base, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.prefix_token_counts(docs, byte_bpe_file(), keep=["doc_id", "n_bytes"])
    n = token_counts.token_count(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without passages of 50 words or more that stand earlier in the corpus."""
    return lines.drop_repeated_lines(read(spark, base, "documents"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group and number of near copies of each document."""
    found = near_copies.near_copies(read(spark, base, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "group_id", "n_links")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is prose, and whether to keep it."""
    return quality.score_quality(read(spark, base, "documents"), keep=["doc_id"])


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where all documents are cut, and hashes of their rearranged and of their restored texts."""
    filled = infill.fill_in_middle(read(spark, base, "documents"), keep=["doc_id"])
    return infill.restore_texts(filled).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in all documents."""
    return personal.personal_digests(personal.find_personal_data(read(spark, base, "documents"), keep=["doc_id"]))
