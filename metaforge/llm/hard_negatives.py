"""Mine hard negatives: rows of another label that an anchor scores nearly as high as one of its own.

Both searches are threshold joins over blocks of vectors. The index of a block
leaves out the last dimensions of each vector once their norm is small. A query
adds up partial scores from the index; with the norms of what was left out they
bound each score. Rows are scored exactly by falling upper bound, which lowers
the threshold until each window holds enough rows and the next bound is below
them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.vector_blocks import search_blocks, whole_numbers

#: Dimensions are indexed in groups of this many.
GROUP = 8
#: The index leaves out the end of a vector that has this share of its norm or less.
COVERED = 0.3
#: Scores held at once: rows of a block times queries.
SCORES = 4_000_000


class PrunedIndex:
    """An inverted index of integer vectors by groups of dimensions, those of most weight first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        values = vectors.astype(np.float64)
        self.dimensions = np.argsort(-(values**2).sum(0), kind="stable")
        values = values[:, self.dimensions]
        rest = self.rests(values)
        depth = (rest > COVERED * rest[:, :1]).sum(1)  # groups that are indexed; norms only fall
        rows = np.argsort(-depth, kind="stable")
        self.vectors, self.ids, self.labels, self.depth = vectors[rows], ids[rows], labels[rows], depth[rows]
        self.norm, self.rest = rest[rows, 0], rest[rows, depth[rows]]
        #: The list of each group: its values in the rows that need it, which come first.
        self.lists = [values[rows[:np.count_nonzero(depth > g)], g * GROUP:(g + 1) * GROUP] for g in range(rest.shape[1] - 1)]

    @staticmethod
    def rests(values: np.ndarray) -> np.ndarray:
        """The norm of what follows the first 0, 1, ... groups of each vector."""
        squares = [(values[:, at:at + GROUP]**2).sum(1) for at in range(0, values.shape[1], GROUP)]
        return np.sqrt(np.cumsum([np.zeros(len(values)), *squares[::-1]], 0)[::-1].T)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The partial score of each query and row, and how far the true one can be from it."""
        queries = queries.astype(np.float64)[:, self.dimensions]
        scores = np.zeros((len(queries), len(self.vectors)))
        for g, values in enumerate(self.lists):
            scores[:, :len(values)] += queries[:, g * GROUP:(g + 1) * GROUP] @ values.T
        rest = self.rests(queries)
        return scores, rest[:, self.depth] * self.rest + 1e-12 * rest[:, :1] * self.norm  # with room for rounding

    def best(self, query: np.ndarray, partial: np.ndarray, slack: np.ndarray, able: np.ndarray, low: float, high: float,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest scores from ``low`` to ``high`` among the rows ``able``, ties to the smaller id."""
        upper = partial + slack
        rows = np.flatnonzero(able & (upper >= low) & (partial - slack <= high))
        rows = rows[np.argsort(-upper[rows])]
        ids, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4 * k
        while at < len(rows) and (len(ids) < k or upper[rows[at]] >= scores[-1]):
            some = rows[at:at + step]
            exact = self.vectors[some] @ query
            inside = (exact >= low) & (exact <= high)
            ids, scores = np.append(ids, self.ids[some[inside]]), np.append(scores, exact[inside])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            at, step = at + step, 2 * step
        return ids, scores


def _index(same_label: bool, k: int, least_percent: int):
    """How a block is searched: for the best rows of the anchor's label, or for those of others in each positive's window."""
    def index(block: pa.Table, vectors: np.ndarray):
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        if len(np.unique(ids)) < len(ids):  # repeated rows count once
            whole = np.ascontiguousarray(np.column_stack([ids, labels, vectors]))
            once = np.unique(whole.view(f"V{whole.shape[1] * 8}").ravel(), return_index=True)[1]
            ids, labels, vectors = ids[once], labels[once], vectors[once]
        pruned = PrunedIndex(vectors, ids, labels)

        def search(asked: pa.Table, queries: np.ndarray) -> pa.RecordBatch:
            found = []
            at_once = max(1, SCORES // max(1, len(ids)))
            anchors = list(zip(asked["id"].to_pylist(), asked["label"].to_pylist(), asked["ask"].to_pylist()))
            for begin in range(0, len(queries), at_once):
                some = slice(begin, begin + at_once)
                for query, (anchor, label, ask), partial, slack in zip(queries[some], anchors[some], *pruned.bounds(queries[some])):
                    able = ((pruned.labels == label) == same_label) & (pruned.ids != anchor)
                    for positive in ask["positives"]:
                        high = np.inf if same_label else positive["score"]
                        low = -np.inf if same_label else -(-least_percent * high // 100)
                        near = pruned.best(query, partial, slack, able, low, high, k)
                        found += [(anchor, positive["id"], positive["score"], *pair) for pair in zip(*near)]
            columns = zip(*found) if found else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              ["anchor_id", "positive_id", "positive_score", "id", "score"])

        return search

    return index


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """The best rows of other labels for each anchor and each of its best rows of its own label.

    Anchors are the rows of ``vectors`` that fulfil ``anchors``. Scores are
    inner products of components times ``scale``, rounded down; ties go to the
    smaller id. An anchor's positives are its ``positives`` best rows of the
    same label. For each positive the result has the ``negatives`` best rows of
    other labels that score at most as high as it, and at least
    ``least_percent`` % of that: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. There are fewer rows where
    there are fewer such negatives, none at all under a negative positive_score.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Repeated rows count once, and an anchor is no candidate for
    its own id; of several anchors with one id the least by label and vector
    counts. Vectors of other lengths meet in the components that both have.
    Other columns are left out.
    """
    rows = whole_numbers(vectors, id, vector, scale, F.col(label).cast("long").alias("label"), anchors.alias("asks")).dropna(subset=["label"])
    asking = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*")
    rows = rows.drop("asks")

    one = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    none = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    near = search_blocks(rows, asking.withColumn("ask", F.struct(none.alias("positives"))), _index(True, positives, least_percent), FOUND)
    near = near.withColumn("rank", F.row_number().over(one)).filter(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    asking = asking.join(near, F.col("id") == F.col("anchor_id")).select("id", "label", "v", F.struct("positives").alias("ask"))
    far = search_blocks(rows, asking, _index(False, negatives, least_percent), FOUND)
    one = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return far.withColumn("rank", F.row_number().over(one)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
