"""Exact top-k search by inner product, score at a time.

The components of a block of vectors are kept in segments by quantised impact,
their size. Queries take the segments by falling impact and add them to the
scores so far. The norm of what is left of each vector bounds how far its score
can still move; once this proves that only few vectors can be among the best,
the search stops and these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.vector_blocks import search_blocks, whole_numbers

#: Lower ends of the segments, as shares of the root mean square of a block's components.
IMPACTS = (1.2, 0.7, 0.4, 0.2, 0.1, 0.0)
#: Scores held at once: rows of a block times queries.
SCORES = 4_000_000


class ImpactIndex:
    """Segments of a block of integer vectors, by falling impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors.astype(np.float64))
        scale = np.sqrt((size**2).mean()) if size.size else 0.0
        self.norms = np.sqrt((size**2).sum(1))
        #: Components of each segment (all others zero), and the norm of what comes after it in each vector.
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        above = np.inf
        for impact in IMPACTS:
            least = impact * scale
            part = np.where((size >= least) & (size < above), vectors, 0).astype(np.float64)
            self.segments.append((part, np.sqrt((np.where(size < least, size, 0)**2).sum(1))))
            above = least

    def possible(self, queries: np.ndarray, k: int) -> tuple[list[np.ndarray], int]:
        """For each query the rows that can be among the ``k`` with the highest scores, all ties included.

        Also returns how many segments of all queries together were left unread.
        """
        rows, found, unread = len(self.vectors), [np.arange(len(self.vectors))] * len(queries), 0
        if rows <= 4 * k:
            return found, unread
        open_, norms = np.arange(len(queries)), np.sqrt((queries.astype(np.float64)**2).sum(1))
        scores = np.zeros((len(queries), rows))
        for step, (part, rest) in enumerate(self.segments, 1):
            scores += queries[open_] @ part.T
            # Cauchy-Schwarz for the rest, and room for rounding in the sums.
            left = norms[open_, None] * (rest + 1e-12 * self.norms)
            least = np.partition(scores - left, rows - k, 1)[:, rows - k]  # k vectors score this at least
            can = scores + left >= least[:, None]
            done = (can.sum(1) <= max(4 * k, rows // 50)) | (step == len(self.segments))
            for at in np.flatnonzero(done):
                found[open_[at]] = np.flatnonzero(can[at])
            unread += int(done.sum()) * (len(self.segments) - step)
            open_, scores = open_[~done], scores[~done]
            if not len(open_):
                break
        return found, unread

    def best(self, queries: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and exact scores of the ``k`` best for each query, ties to the smaller id."""
        out = []
        at_once = max(1, SCORES // max(1, len(self.vectors)))
        for at in range(0, len(queries), at_once):
            some = queries[at:at + at_once]
            for query, rows in zip(some, self.possible(some, k)[0]):
                scores = self.vectors[rows] @ query
                first = np.lexsort((ids[rows], -scores))[:k]
                out.append((rows[first], scores[first]))
        return out


def top_k(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row of ``vectors`` that fulfils ``queries``.

    Components count as integers, ``scale`` times their value, rounded down. A
    query's own row is no candidate; ties go to the smaller id. Returns
    query_id, rank (from 1), vec_id and score, with fewer rows where there are
    fewer candidates. Rows with a null id or vector, or a null or non-finite
    component, take no part. Vectors of other lengths meet in the components
    that both have. Repeated rows are candidates each, also for one another,
    but as queries they are one. Other columns are left out.
    """
    rows = whole_numbers(vectors, id, vector, scale, queries.alias("asks"))
    asking = rows.filter("asks").select("id", "v").dropDuplicates().withColumn("ask", F.struct(F.xxhash64("id", "v").alias("query")))

    def index(block: pa.Table, own: np.ndarray):
        ids, segments = block["id"].to_numpy(), ImpactIndex(own)

        def search(asked: pa.Table, wanted: np.ndarray) -> pa.RecordBatch:
            found = segments.best(wanted, ids, k + 1)
            counts = [len(places) for places, _ in found]
            places, scores = (np.concatenate(part) for part in zip(*found))
            asker, query = asked["id"].to_numpy(), asked["ask"].combine_chunks().field("query").to_numpy()
            itself = (ids[places] == np.repeat(asker, counts)) & (own[places] == np.repeat(wanted, counts, 0)).all(1)
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(asker, counts)), pa.array(np.repeat(query, counts)), pa.array(ids[places]),
                                               pa.array(scores), pa.array(itself)], ["query_id", "query", "vec_id", "score", "itself"])

        return search

    best = search_blocks(rows.select("id", "v"), asking, index, "query_id long, query long, vec_id long, score long, itself boolean")
    one = Window.partitionBy("query_id", "query")
    ranked = best.withColumn("place", F.row_number().over(one.orderBy(F.desc("score"), "vec_id", F.desc("itself"))))
    own_place = F.min(F.when(F.col("itself"), F.col("place"))).over(one)
    rank = F.col("place") - F.when(F.col("place") > F.col("own_place"), 1).otherwise(0)
    return (ranked.withColumn("own_place", own_place).filter("own_place IS NULL OR place <> own_place")
            .withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
