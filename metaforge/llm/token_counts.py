"""Exact token counts of every prefix of a text.

Within a piece, the last token of the encoding of each prefix is the one
token ending there that fits the last token of the prefix before it. One pass
over a piece therefore gives the count at all its prefixes. The stored counts
answer how many tokens a text or any beginning of it has, and how much of it
fits a budget, without encoding again.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate
from operator import sub
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns
from metaforge.llm.bpe import Remembered, Vocabulary, cut, shared_vocabulary

#: Pieces as for encoding, but white space before a word stays with that word:
#: where a prefix ends decides to which of the two pieces the last blank goes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
UNITS = rf"{WORDS}|\s+(?!\S)(?: \p{{L}}+| \p{{N}}+| [^\s\p{{L}}\p{{N}}]+|\s(?:{WORDS}))?|\s+"


class PrefixCounter:
    """Token counts of all prefixes, for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.units = regex.compile(UNITS)
        self.steps = Remembered(self.unit_steps)

    def piece_counts(self, piece: str) -> list[int]:
        """Counts after each character of a piece that is cut nowhere else."""
        v = self.vocabulary
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        last = [-1] * (len(text) + 1)
        count = [0] * (len(text) + 1)
        known = v.compatible.get
        for end, (length, token) in v.automaton.iter(text):
            end += 1
            if last[end] < 0:
                begin = end - length
                fits = known((last[begin], token)) if begin else True
                if fits or fits is None and v.fits(last[begin], token):
                    last[end], count[end] = token, count[begin] + 1
        if text is piece:
            return count[1:]
        return [count[n] for n in accumulate(len(c.encode()) for c in piece)]

    def unit_steps(self, unit: str) -> bytes:
        """How the count changes with each character of a unit, as 32-bit integers."""
        # Only white space of two or more characters is followed by another piece.
        blank, *rest = cut(self.vocabulary.pieces, unit) if len(unit) > 1 and unit[:2].isspace() else [unit]
        counts = self.piece_counts(blank)
        if unit in ("'re", "'ve", "'ll"):
            counts[1] = 2  # without its end it is a mark and a letter, not a contraction
        if rest:
            before = self.piece_counts(blank + rest[0][0])  # a prefix that ends in white space has it as one piece
            after = accumulate((step for piece in rest for step in np.frombuffer(self.unit_steps(piece), "<i4").tolist()),
                               initial=counts[-1])
            counts = before + [*after][2:]
        return pack(f"<{len(counts)}i", *map(sub, counts, [0, *counts]))

    def ordinary(self, text: str) -> np.ndarray:
        steps = np.frombuffer(b"".join(map(self.steps.__getitem__, cut(self.units, text))), "<i4")
        return np.cumsum(steps, dtype=np.int32)

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i + 1]`` for each i."""
        parts = self.vocabulary.sections(text)
        if len(parts) == 1:
            return self.ordinary(text)
        found, total = [], 0
        for section, special in zip(parts[::2], [*parts[1::2], ""]):
            # A special string counts as ordinary text until it is complete.
            counts = self.ordinary(section + special[:-1]) + total
            if special:
                total = (counts[len(section) - 1] if section else total) + 1
                counts = np.append(counts, total)
            found.append(counts)
        return np.concatenate(found).astype(np.int32)


@lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary) -> PrefixCounter:
    """One counter for all tasks of a Python worker, so that later tasks find the pieces of earlier ones."""
    return PrefixCounter(vocabulary)


def prefix_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``prefix_tokens``: element i is the token count of the first i characters.

    Characters are code points, and ``tokenizer`` is the path of a byte-level
    BPE file of the ``tokenizers`` library. A null or empty text has an empty
    array. Rows are independent, so repeated rows give repeated results; an
    existing column named ``prefix_tokens`` is replaced, others stay.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer)

    def start():
        counter = _counter(vocabulary())

        def compute(texts: pa.Array) -> list[pa.Array]:
            each = [counter.counts(t) if t else np.empty(0, np.int32) for t in texts.to_pylist()]
            offsets = np.cumsum([0, *map(len, each)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(each)))]

        return compute

    return add_columns(docs, text, [T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))], start, keep)


def token_count(prefix_tokens: Column) -> Column:
    """The number of tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def fitting_length(prefix_tokens: Column, budget: int) -> Column:
    """The length of the longest beginning of the text that has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
