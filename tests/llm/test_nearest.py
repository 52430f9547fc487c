"""Top-k search against scoring all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from metaforge.llm import nearest, vector_blocks


def expected(rows, k):
    sound = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found, asked = [], set()
    for place, (i, q) in enumerate(sound):
        if i % 100 or (i, tuple(q)) in asked:
            continue
        asked.add((i, tuple(q)))
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for at, (j, v) in enumerate(sound) if at != place)[:k]
        found += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(found)


def test_equals_all_pairs(spark):
    chance = random.Random(5)
    rows = [(i, [round(chance.gauss(0, 0.3), 1 if i % 3 else 6) for _ in range(6)]) for i in range(600)]
    rows += [(700, None), (None, [0.1] * 6), (800, [0.1, None, 0.2, 0.0, 0.0, 0.0]), (801, [math.nan] * 6), (802, [math.inf] * 6),
             rows[100], rows[100], rows[7]]  # nulls, no numbers, repeated rows
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("other"))
    asked = F.col("vec_id") % 100 == 0
    assert sorted(map(tuple, nearest.top_k(vectors, asked).collect())) == expected(rows, 10)
    few = vectors.filter("vec_id < 4")
    assert sorted(map(tuple, nearest.top_k(few, asked).collect())) == expected([r for r in rows if r[0] is not None and r[0] < 4], 10)
    assert nearest.top_k(vectors.limit(0), asked).count() == 0


def test_several_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_BYTES", 4_000)
    test_equals_all_pairs(spark)


def test_real_vectors_stop_early(spark, root):
    rows = nearest.whole_numbers(spark.read.parquet(f"{root}/sf0.1/embeddings.parquet"), "vec_id", "embedding", 1024)
    vectors = np.array([r["v"] for r in rows.collect()])
    queries = vectors[::100]
    found, unread = nearest.ImpactIndex(vectors).possible(queries, 11)
    assert unread >= len(queries)  # a segment or more of each query
    scores = queries @ vectors.T
    for own, rows in zip(scores, found):
        assert set(np.flatnonzero(own >= np.sort(own)[-11])) <= set(rows)
