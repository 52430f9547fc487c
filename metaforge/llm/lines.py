"""Remove runs of lines that an earlier place of the corpus has already.

The lines of all documents are sequences of line ids. Suffixes that begin at a
repeated line are ranked by their first line, then by their first 2, 4, 8...
lines: the rank for twice the depth comes from the ranks of the two halves.
Suffixes of equal rank form an interval of the suffix array whose longest
common prefix is at least that deep. Its first member in corpus order stays,
the others are later copies. Ranking stops at the depth where every run of
enough words has been told apart, and unique suffixes drop out at once, so
each round is smaller than the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.sources.tables import fresh_dir

#: A line and the blank lines after it are one: the text is cut where a line with content begins.
CUT = r"\n(?=[^\S\n]*\S)"
DOCUMENT = ("doc", "content")


def _document(id: str, text: str) -> list[Column]:
    return [F.col(id).alias("doc"), F.xxhash64(text).alias("content")]


def _extends(words: Column, first: Column, last: Column, min_words: int) -> Column:
    """Whether a run is short enough to matter: without its first or last line it has too few words."""
    return (words - first < min_words) | (words - last < min_words)


def _ranked(runs: DataFrame) -> DataFrame:
    """Runs that occur more than once, with their rank in lexical order and the place of the first."""
    key = ["length", "left", "right"]
    place = F.struct(*DOCUMENT, "pos")
    groups = runs.groupBy(*key).agg(F.count("*").alias("n"), F.min(place).alias("earliest")).filter("n > 1").drop("n")
    groups = groups.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("rank", F.monotonically_increasing_id())
    return runs.join(groups, key).drop("left", "right")


def _longer(ranked: DataFrame, depth: int, min_words: int) -> DataFrame:
    """Runs of more than ``depth`` lines, up to twice as many, as pairs of ranked runs of that depth."""
    ahead = Window.partitionBy(*DOCUMENT).orderBy("pos").rangeBetween(0, depth)
    near = F.collect_list(F.struct("pos", "rank", "through", "last")).over(ahead)

    def wanted(other: Column) -> Column:
        words = other["through"] - F.col("before")
        follows = (other["pos"] == F.col("pos") + depth) | (words >= min_words)
        return (other["pos"] > F.col("pos")) & follows & _extends(words, F.col("first"), other["last"], min_words)

    pairs = ranked.withColumn("near", near).withColumn("other", F.explode(F.filter("near", wanted)))
    return pairs.select(*DOCUMENT, "pos", (F.col("other.pos") - F.col("pos") + depth).alias("length"), F.col("rank").alias("left"),
                        F.col("other.rank").alias("right"), "before", "first", "other.through", "other.last")


def later_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Lines to remove, as an array ``gone`` of line numbers for each document (``doc``, ``content``) that has any."""
    spark = docs.sparkSession
    trimmed = F.transform(F.split(text, CUT, -1), lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    lines = F.transform(trimmed, lambda line: F.struct(
        F.xxhash64(line).alias("left"), F.xxhash64(F.lit(1), line).alias("right"), F.size(F.split(line, r"\s+")).alias("first")))
    # Repeated rows are one document. They meet as hashes, so that no text is shuffled.
    once = docs.select(*_document(id, text), lines.alias("lines")).dropDuplicates([*DOCUMENT])
    runs = once.select(*DOCUMENT, F.posexplode("lines").alias("pos", "line")).select(*DOCUMENT, "pos", F.lit(1).alias("length"), "line.*")
    copies, depth = [], 1
    while True:
        path = fresh_dir(spark, "line-runs")
        _ranked(runs).write.parquet(path)
        ranked = spark.read.parquet(path)
        if depth == 1:  # running totals of words, over repeated lines only: runs never reach across others
            so_far = F.sum("first").over(Window.partitionBy(*DOCUMENT).orderBy("pos"))
            ranked = ranked.withColumns({"through": so_far, "last": F.col("first"), "before": so_far - F.col("first")})
        later = F.struct(*DOCUMENT, "pos") > F.col("earliest")
        copies.append(ranked.filter((F.col("through") - F.col("before") >= min_words) & later).select(*DOCUMENT, "pos", "length"))
        if depth > min_words or ranked.isEmpty():
            break
        runs = _longer(ranked.filter(F.col("length") == depth), depth, min_words)
        depth *= 2
    found = copies[0]
    for more in copies[1:]:
        found = found.unionByName(more)
    numbers = F.collect_list(F.sequence("pos", F.col("pos") + F.col("length") - 1))
    return found.groupBy(*DOCUMENT).agg(F.array_distinct(F.flatten(numbers)).alias("gone"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines, and ``lines_removed``.

    A run counts when it has ``min_words`` words or more, within one document
    or across documents; its first copy by ``id`` and position stays. Lines
    are compared without white space at their ends, blank lines go with the
    line before them. A text of which nothing is left becomes empty. Null and
    empty texts stay as they are. Rows that repeat both id and text count as
    one document and come out alike; a null id comes first in order. An
    existing column ``lines_removed`` is replaced, others stay.
    """
    gone = later_copies(docs, id, text, min_words)
    kept = [c for c in docs.columns if c.lower() != "lines_removed"]
    marked = docs.select(*(F.col(f"`{c}`").alias(f"own {c}") for c in kept), *_document(id, text))
    same = marked["doc"].eqNullSafe(gone["doc"]) & (marked["content"] == gone["content"])
    joined = marked.join(gone.hint("shuffle_hash"), same, "left")
    lines = F.split(f"own {text}", CUT, -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    rest = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    columns = [F.when(F.col("gone").isNull(), F.col(f"own {c}")).otherwise(rest).alias(c) if c == text else F.col(f"own {c}").alias(c)
               for c in kept]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
