"""Hard negatives against scoring all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from metaforge.llm import vector_blocks
from metaforge.llm.hard_negatives import PrunedIndex, hard_negatives


def expected(rows):
    sound = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    anchors = {i: min((label, v) for j, label, v in sound if j == i) for i, _, _ in sound if i % 100 == 0}
    found = []
    for anchor, (label, q) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, other, v in sound if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(found)


def test_equals_all_pairs(spark, monkeypatch):
    chance = random.Random(8)
    rows = [(i, [round(chance.gauss(0, 0.3), 1 if i % 3 else 6) for _ in range(20)], chance.randrange(4)) for i in range(900)]
    rows += [(1000, None, 1), (None, [0.1] * 20, 1), (1100, [0.1] * 20, None), (1200, [0.1, None] * 10, 2), (1300, [math.nan] * 20, 2),
             (1400, [0.0] * 20, 3), (1500, [0.4, -0.2], 1), (1600, [], 0), rows[100], rows[7], (200, rows[3][1], 0)]
    rows += [(2000 + i, rows[100][1], i % 4) for i in range(40)]  # a group of copies under several labels
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("other"))
    anchors = F.col("vec_id") % 100 == 0
    assert sorted(map(tuple, hard_negatives(vectors, anchors).collect())) == expected(rows)
    monkeypatch.setattr(vector_blocks, "BLOCK_BYTES", 30_000)  # several blocks
    assert sorted(map(tuple, hard_negatives(vectors, anchors).collect())) == expected(rows)
    assert hard_negatives(vectors.limit(0), anchors).count() == 0
    assert hard_negatives(vectors.filter("label = 2"), anchors).count() == 0


def test_index_leaves_out_what_norms_cover():
    chance = np.random.default_rng(1)
    vectors = np.floor(chance.normal(0, 50, (500, 64)) * np.linspace(1, 0.05, 64)).astype(np.int64)
    index = PrunedIndex(vectors, np.arange(500), np.zeros(500))
    assert sum(v.size for v in index.lists) < 0.8 * vectors.size
    scores, slack = index.bounds(vectors[:20])
    exact = vectors[:20] @ index.vectors.T
    assert (abs(scores - exact) <= slack).all() and (slack > 0).any()
