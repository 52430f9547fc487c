"""Tell prose from junk without labels.

Simple labellers vote on each document, good, bad or nothing. How often each
is right is estimated from how they agree over the whole corpus, by
expectation-maximisation; that turns each pattern of votes into a probability.
A linear scorer over hashed word shapes learns these probabilities from a
sample and then judges every document, also where the labellers are silent.
"""

from __future__ import annotations

import re
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns
from metaforge.llm.bpe import Remembered

#: Hashed features; the last one counts words that repeat the word before them.
BUCKETS = 512
#: The scorer learns from about this many documents, chosen by a hash over the whole corpus.
SAMPLE = 10_000
#: A text of so many words shows half of what a long one does.
STEADY = 20
GOOD, BAD, SILENT = 0, 1, 2
SHOUTED, MARKED, ENDING, SHORT = (1 << 16 << i for i in range(4))
RUNS = re.compile(r"[^\W\d_]+|\d+")
MARKS = re.compile(r"[#$%&*|<>{}\\^~=+@_]|(.)\1\1")


def describe(word: str) -> int:
    """The bucket of a word's shape, with bits for what the labellers look at."""
    def shape(run: re.Match) -> str:
        letters = run[0]
        kind = "0" if letters.isdigit() else "A" if letters.isupper() and len(letters) > 1 else "a"
        return kind + ("" if len(letters) < 4 else "+")

    code = crc32(RUNS.sub(shape, word).encode()) % (BUCKETS - 1)
    letters = word.strip(".,;:!?\"'()")
    return (code | SHOUTED * (len(letters) > 1 and letters.isupper()) | MARKED * bool(MARKS.search(word))
            | ENDING * (word[-1] in ".!?") | SHORT * (len(letters) < 4 and letters.isalpha() and not letters.isupper()))


class Reader:
    """Features and votes of texts."""

    def __init__(self):
        self.codes = Remembered(describe)

    def read(self, text: str) -> tuple[np.ndarray, int, int, list[str]]:
        words = text.split()
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        return codes, len(words), sum(map(eq, words, words[1:])), words

    def features(self, text: str) -> np.ndarray:
        """The share of words in each bucket, less in short texts, which show less."""
        codes, n, again, _ = self.read(text)
        shares = np.bincount(codes & 0xFFFF, minlength=BUCKETS).astype(np.float32)
        shares[-1] = again
        return shares / (n + STEADY)

    def votes(self, text: str) -> list[int]:
        """One vote of each labeller."""
        codes, n, again, words = self.read(text)
        if not n:
            return [SILENT] * 6

        def share(flag: int) -> float:
            return np.count_nonzero(codes & flag) / n

        def low_is_good(value: float, good: float, bad: float) -> int:
            return GOOD if value <= good else BAD if value >= bad else SILENT

        long = n >= 30  # a few words don't show how often sentences end or words come back
        return [low_is_good(share(SHOUTED), 0.05, 0.25),
                low_is_good(share(MARKED), 0.04, 0.2),
                low_is_good(again / n, 0.02, 0.15),
                low_is_good(-len({*words}) / n, -0.35, -0.15) if long else SILENT,
                low_is_good(-share(ENDING), -0.02, -0.008) if long else SILENT,
                low_is_good(-share(SHORT), -0.15, -0.07) if long else SILENT]


def agree(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that documents of each vote pattern are good.

    Expectation-maximisation over how often each labeller says what about good
    and about bad documents. It begins with labellers that are mostly right.
    """
    votes = np.eye(3)[patterns]  # pattern, labeller, vote
    says = np.empty((2, patterns.shape[1], 3))
    says[0], says[1] = (0.6, 0.1, 0.3), (0.25, 0.45, 0.3)
    good = 0.8
    for _ in range(rounds):
        likely = np.einsum("plv,clv->cp", votes, np.log(says)) + np.log([[good], [1 - good]])
        likely = np.exp(likely - likely.max(0))
        likely /= likely.sum(0)
        weights = likely * counts
        says = np.einsum("cp,plv->clv", weights, votes) + 1
        says /= says.sum(2, keepdims=True)
        good = np.clip(weights[0].sum() / counts.sum(), 0.01, 0.99)
    return likely[0]


def fit(features: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of a logistic scorer for probabilities ``target``, and its constant.

    The constant stands for the share of good documents, so that a text which
    shows nothing is judged like the corpus as a whole.
    """
    scale = 1 / (np.sqrt((features**2).mean(0)) + 0.01)
    x = features * scale
    share = np.clip(target.mean(), 0.01, 0.99)
    constant = float(np.log(share / (1 - share)))
    weights, pace = np.zeros((2, x.shape[1]), np.float32)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-(x @ weights + constant))) - target
        pace = 0.9 * pace + x.T @ miss / len(x) + 1e-4 * weights
        weights = weights - 0.1 * pace
    return weights * scale, constant


def score_quality(docs: DataFrame, text: str = "text", sample: int = SAMPLE, least: float = 0.3,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is prose, and ``accepted`` (``least`` or more).

    Votes are counted over all documents; the scorer is fitted on about
    ``sample`` of them, never more than twice that. Texts without words, null
    ones included, have quality 0. Repeated texts have equal results; existing
    columns with the two names are replaced, others stay.
    """
    def vote():
        reader = Reader()
        return lambda texts: [pa.array([reader.votes(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))]

    votes = T.StructField("votes", T.ArrayType(T.IntegerType()))
    counted = add_columns(docs, text, [votes], vote, keep=[]).groupBy("votes").count().collect()  # 3^6 rows at most
    patterns, counts = np.array([r[0] for r in counted]).reshape(-1, 6), np.array([r[1] for r in counted])
    weights, constant = np.zeros(BUCKETS), 0.0
    if len(counts):
        known = dict(zip(map(tuple, patterns.tolist()), agree(patterns, counts)))
        share = min(1.0, sample / counts.sum())
        body = docs.select(F.col(text).alias("body"), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)).alias("number"))
        chosen = body.filter(F.pmod("number", F.lit(1_000_000)) < share * 1_000_000).select("body").limit(2 * sample)

        def learn():
            reader = Reader()

            def compute(texts: pa.Array) -> list[pa.Array]:
                found = texts.to_pylist()
                return [pa.array([reader.votes(t or "") for t in found], pa.list_(pa.int32())),
                        pa.array([reader.features(t or "").tobytes() for t in found], pa.binary())]

            return compute

        fields = [votes, T.StructField("features", T.BinaryType())]
        rows = add_columns(chosen, "body", fields, learn, keep=[]).collect()
        if rows:
            features = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(-1, BUCKETS)
            weights, constant = fit(features, np.array([known.get(tuple(r[0]), 0.5) for r in rows], np.float32))

    def score():
        reader = Reader()

        def quality(text: str | None) -> float:
            features = reader.features(text or "")
            return float(1 / (1 + np.exp(-(features @ weights + constant)))) if features.any() else 0.0

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [quality(t) for t in texts.to_pylist()]
            return [pa.array(found, pa.float64()), pa.array([q >= least for q in found], pa.bool_())]

        return compute

    return add_columns(docs, text, [*T.StructType.fromDDL("quality double, accepted boolean").fields], score, keep)
