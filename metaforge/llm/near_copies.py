"""Link documents whose sets of five-word shingles are nearly the same.

Texts with the same set are one class. MinHash signatures of the classes are
cut into bands; classes that share a band are candidates. Candidates meet in
tasks of bounded size, which compare full sets and return counts and groups,
never the pairs. A group of connected candidates is compared as a whole or
band by band, whichever moves less data: copies of one text share nearly all
bands, while texts that chance matches have chained share few.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns
from metaforge.llm.bpe import Remembered
from metaforge.llm.components import connected_components
from metaforge.llm.leaks import normal_words
from metaforge.sources.tables import fresh_dir

SHINGLE = 5
#: Shingles that one task compares with as many others, at most (but for a single longer text).
BLOCK_SHINGLES = 400_000


def band_plan(similarity: float, recall: float, hashes: int = 256) -> tuple[int, int]:
    """Bands and rows: the most selective bands that find a pair of this similarity with this probability."""
    for rows in range(16, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


class Shingler:
    def __init__(self):
        self.hashes = Remembered(xxhash.xxh3_64_intdigest)

    def shingles(self, text: str) -> np.ndarray:
        """Sorted 64-bit hashes of all runs of five words, or of all words of a shorter text."""
        words = np.fromiter(map(self.hashes.__getitem__, normal_words(text)), np.uint64)
        if not len(words):
            return words
        width = min(SHINGLE, len(words))
        mixed = np.zeros(len(words) - width + 1, np.uint64)
        for at in range(width):
            mixed = (mixed ^ words[at:at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def _signatures(docs: DataFrame, text: str, bands: int, rows: int) -> DataFrame:
    """``docs`` with a digest of each text's shingles, their number, and a key for each band."""
    def start():
        shingler = Shingler()
        random = np.random.default_rng(7)
        factor = random.integers(0, 1 << 32, (bands * rows, 1), np.uint32) | np.uint32(1)
        offset = random.integers(0, 1 << 32, (bands * rows, 1), np.uint32)
        names = np.arange(bands, dtype=np.uint64).tobytes()

        def sign(found: np.ndarray) -> list[int]:
            short = (found >> np.uint64(32)).astype(np.uint32)
            least = np.full(bands * rows, (1 << 32) - 1, np.uint32)
            for at in range(0, len(short), 256):
                np.minimum(least, (factor * short[at:at + 256] + offset).min(1), out=least)
            each = least.reshape(bands, rows)
            return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(each)]

        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = [shingler.shingles(t or "") for t in texts.to_pylist()]
            return [pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([sign(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))]

        return compute

    fields = T.StructType.fromDDL("digest binary, size long, bands array<long>")
    return add_columns(docs, text, fields.fields, start, keep=["doc", "content"])


def _with_shingles(docs: DataFrame) -> DataFrame:
    def start():
        shingler = Shingler()
        return lambda texts: [pa.array([shingler.shingles(t).tobytes() for t in texts.to_pylist()], pa.binary())]

    return add_columns(docs, "text", [T.StructField("shingles", T.BinaryType())], start,
                       keep=[c for c in docs.columns if c != "text"])


def linked(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and groups among the rows of one task.

    A row has a node, how many documents it stands for, and its shingles. If
    the task compares two parts of a group (``low`` and ``high`` differ), only
    pairs across them count; ``first`` tells the parts apart. If it compares
    the rows of one band, a pair counts where that is the first band they share.
    Overlaps come from posting lists of shingles.
    """
    first, copies = group["first"].to_numpy(), group["copies"].to_numpy()
    across = group["low"].iat[0] != group["high"].iat[0]
    if across and first.all() or not first.any():
        return pd.DataFrame({"u": [], "v": [], "links": []})
    band = group["key"].iat[0] if group["by_band"].iat[0] else None
    bands = np.stack(group["bands"]) if band is not None else None
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    postings = owner[np.argsort(terms, kind="stable")]
    ends = np.cumsum(np.bincount(terms))
    begins = np.concatenate([[0], ends[:-1]])
    links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
    at = 0
    for i, size in enumerate(sizes):
        own = terms[at:at + size]
        at += size
        lengths = ends[own] - begins[own]
        where = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(postings[where], minlength=len(sets))[:i]
        near = overlap >= similarity * (size + sizes[:i] - overlap) - 1e-9
        if across:
            near &= first[:i] != first[i]
        others = np.flatnonzero(near)
        if band is not None and len(others):
            others = others[bands[i][(bands[others] == bands[i]).argmax(1)] == band]
        if len(others):
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined = np.unique(np.append(label[others], label[i]))
            label[np.isin(label, joined)] = joined[0]
    nodes = group["node"].to_numpy()
    least = pd.Series(nodes).groupby(label).transform("min").to_numpy()
    found = links > 0
    return pd.DataFrame({"u": nodes[found], "v": least[found], "links": links[found]})


def _meetings(classes: DataFrame) -> DataFrame:
    """Each class that has candidates, with its ``meetings``: key, whether it is a band, and in how many blocks it is compared."""
    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK_SHINGLES)

    members = classes.select("node", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("v"), F.sum("size").alias("in_band")).filter("n > 1").drop("n")
    candidates = connected_components(members.join(shared, "band").select(F.col("node").alias("u"), "v"))
    groups = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())

    # What the comparison of a group moves: its sets, once for each block.
    whole = groups.join(classes.select("node", "size"), "node").groupBy("root").agg(F.sum("size").alias("in_group"))
    banded = shared.join(groups, F.col("v") == F.col("node")).groupBy("root").agg(F.sum(F.col("in_band") * blocks("in_band")).alias("by_bands"))
    plan = whole.join(banded, "root").select("root", blocks("in_group").alias("blocks"),
                                             (F.col("by_bands") < F.col("in_group") * blocks("in_group")).alias("by_band"))
    groups = groups.join(plan, "root")
    by_group = groups.filter("NOT by_band").select("node", F.col("root").alias("key"), "by_band", "blocks")
    by_band = members.join(groups.filter("by_band").select("node", "by_band"), "node").join(shared, "band").select(
        "node", F.col("band").alias("key"), "by_band", blocks("in_band").alias("blocks"))
    meeting = F.struct("key", "by_band", F.col("blocks").cast("int").alias("blocks"))
    return by_group.unionByName(by_band).groupBy("node").agg(F.collect_list(meeting).alias("meetings"))  # one for each band at most


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                recall: float = 0.9999) -> DataFrame:
    """One row for each of ``docs``: ``doc``, ``content`` (a hash of the text), ``group_id``, ``n_links`` and ``is_first``.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of ``similarity`` or more; a pair of just that
    similarity is found with probability ``recall``, closer ones more surely.
    ``n_links`` counts a document's links, ``group_id`` is the least id that it
    is linked to over any number of links (its own without any), and ``is_first``
    marks the document of that id. Case and
    punctuation don't count, and a text of fewer words is one shingle. Texts
    without words, null ones included, have no links. Repeated rows are copies
    like any others. Other columns are left out.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(id).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    signed = written(_signatures(docs, "text", *band_plan(similarity, recall)), "signatures")
    classes = signed.dropna(subset=["digest"]).groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "content")).alias("sample"),
        F.first("size").alias("size"), F.first("bands").alias("bands"))
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    # The texts of all candidates, in blocks that a task can compare.
    chosen = written(_meetings(classes), "candidates").join(classes.select("node", "copies", "sample", "bands"), "node")
    same = docs["doc"].eqNullSafe(chosen["sample.doc"]) & (docs["content"] == chosen["sample.content"])
    texts = chosen.hint("shuffle_hash").join(docs, same).select("node", "copies", "bands", "meetings", "text")
    sets = _with_shingles(texts).dropDuplicates(["node"]).withColumn("meeting", F.explode("meetings")).select(
        "node", "copies", "shingles", "meeting.*", F.when(F.col("meeting.by_band"), F.col("bands")).alias("bands"))
    sets = sets.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    tasks = sets.withColumn("pair", F.explode(pairs)).select(
        "key", "by_band", "pair.low", "pair.high", "node", "copies", "bands", "shingles", (F.col("own") == F.col("pair.low")).alias("first"))
    found = written(tasks.groupBy("key", "by_band", "low", "high").applyInPandas(
        lambda group: linked(group, similarity), "u long, v long, links long"), "links")

    roots = connected_components(found)
    labelled = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("sample").alias("least"))
    links = found.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    labelled = labelled.join(least, "root").join(links, "node", "left")
    labelled = labelled.select("digest", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc", "content", "digest").join(labelled, "digest", "left").select(
        "doc", "content", F.when(F.col("least").isNull(), F.col("doc")).otherwise(F.col("least.doc")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("least").isNull() | F.struct("doc", "content").eqNullSafe(F.col("least"))).alias("is_first"))


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the least id.

    All texts without words stay. Of rows that repeat both id and text one
    stays; columns and their order stay as they are.
    """
    found = near_copies(docs, id, text, **options).groupBy("doc", "content").agg(
        F.count("*").alias("rows"), F.bool_or("is_first").alias("stays")).filter("rows > 1 OR NOT stays")
    path = fresh_dir(docs.sparkSession, "copies")
    found.write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    def rows_of(some: DataFrame, how: str) -> DataFrame:
        same = docs[id].eqNullSafe(some["doc"]) & (F.xxhash64(docs[text]) == some["content"])
        return docs.join(some.hint("shuffle_hash") if how == "left_anti" else some, same, how)

    return rows_of(found, "left_anti").unionByName(rows_of(found.filter("stays"), "left_semi").dropDuplicates([id, text]))
