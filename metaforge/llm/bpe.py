"""Byte-level byte-pair encoding: exact merges in linear time, and decoding.

A sequence of tokens is the result of the merges exactly when each
neighbouring pair is what its own bytes would merge to. So the encoder takes
the longest token at each place (found for all places by one Aho-Corasick
scan), checks the pair with its predecessor in a compatibility table, and
steps back to a shorter token when a pair is impossible.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import cache, cached_property, partial
from hashlib import sha256
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from metaforge.llm.arrow import add_columns

#: How byte-level vocabularies cut a text before any merge.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces of up to this many characters are remembered: the latest ones, up to twice this many.
CACHED_LENGTH, CACHED_PIECES = 48, 150_000
#: A rank after all others.
NEVER = 1 << 60


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def _newer() -> regex.Pattern:
    """Letters and digits that ``regex`` knows, from a later Unicode version than that of ``tokenizers``."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    newer = [ord(c) for c in known if unicodedata.category(c) == "Cn" and len(split("!" + c)) == 1]
    there = set(newer)
    first = [c for c in newer if c - 1 not in there]
    last = [c for c in newer if c + 1 not in there]
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last)) + "]" if newer else r"(?!)")


def _is_latin(text: str) -> bool:
    """Whether all characters are among the first 256, which no Unicode version changes."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def cut(pattern: regex.Pattern, text: str) -> list[str]:
    """The parts of ``text`` that ``pattern`` finds, with characters classed as ``tokenizers`` does."""
    if text.isascii() or _is_latin(text) or not _newer().search(text):
        return pattern.findall(text)
    parts, at = [], 0
    for part in pattern.findall(_newer().sub("\N{DAGGER}", text)):
        parts.append(text[at:at + len(part)])
        at += len(part)
    return parts


class Remembered(dict):
    """Results by piece, computed when missing.

    Long pieces are not kept. A full table becomes the old one, from which
    pieces that come again move to the new one.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.old: dict = {}

    def __missing__(self, piece):
        value = self.old.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.old = dict(self)
                self.clear()
            self[piece] = value
        return value


class Vocabulary:
    """A byte-level BPE vocabulary from the text of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        to_byte = _printable_bytes()
        vocab = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        # Tokens are held as strings of one character for each byte.
        self.ids = {"".join(chr(to_byte[c]) for c in token): i for token, i in vocab.items() if token not in self.special}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.merges, self.parts = {}, {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            pair = left, right = tuple(vocab[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            new = self.ids[self.tokens[left] + self.tokens[right]]
            self.merges[pair] = rank
            self.parts.setdefault(new, (left, right, rank))
        self.compatible = {}
        self.edge = cache(self._edge)  # its results go when the vocabulary goes
        self.lengths = [0] * (max(self.tokens) + 1)
        #: The longest token that is a proper prefix of each token, or -1.
        self.shorter = [-1] * len(self.lengths)
        for token, i in self.ids.items():
            self.lengths[i] = len(token)
            self.shorter[i] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.codes = Remembered(self.encode_piece)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that ``token`` has had at its left (0) or right (1) edge while it was merged
        from single bytes, each with the rank of the merge that ended it."""
        found = [(token, NEVER)]
        while token in self.parts:
            *halves, rank = self.parts[token]
            token = halves[side]
            found.append((token, rank))
        return found[::-1]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``; the table of pairs fills as they occur."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > 400_000:
                self.compatible.clear()
            known = self.compatible[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge across the boundary comes before those that complete both tokens."""
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self.merges.get((a, b), NEVER)
            if across < a_ends and across <= b_ends and across < NEVER:  # of equal ranks the first pair merges
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of a piece as little-endian unsigned 32-bit integers."""
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return self.ids[text].to_bytes(4, "little")
        longest = [0] * (len(text) + 1)
        for end, (length, token) in self.automaton.iter(text):
            longest[end - length + 1] = token  # a later end is a longer token
        lengths, shorter, known = self.lengths, self.shorter, self.compatible.get
        dead = bytearray(len(text) + 1)  # places from which no valid sequence goes on
        taken: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0:
                end = at + lengths[token]
                if not dead[end]:
                    fits = known((taken[-1], token)) if taken else True
                    if fits or fits is None and self.fits(taken[-1], token):
                        break
                token = shorter[token]
            if token < 0:
                dead[at] = 1
                token = taken.pop()
                at -= lengths[token]
            else:
                taken.append(token)
                at = end
                token = longest[at]
        return pack(f"<{len(taken)}I", *taken)

    def sections(self, text: str) -> list[str]:
        """Ordinary text and special strings by turns, beginning and ending with ordinary text."""
        return self.specials.split(text) if self.specials else [text]

    def encode(self, text: str) -> bytes:
        """Token ids of a text; a special string in it is its special token."""
        codes = self.codes.__getitem__
        return b"".join(self.special[part].to_bytes(4, "little") if i % 2 else b"".join(map(codes, cut(self.pieces, part)))
                        for i, part in enumerate(self.sections(text)))

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in one array, and where the bytes of each id begin."""
        by_id = {i: t.encode("latin-1") for i, t in self.tokens.items()} | {i: s.encode() for s, i in self.special.items()}
        each = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        return np.frombuffer(b"".join(each), np.uint8), np.cumsum([0, *map(len, each)])

    def decode(self, ids: bytes) -> str:
        """The text of token ids, by one gather from the offset table."""
        data, offsets = self.table
        tokens = np.frombuffer(ids, "<u4")
        lengths = offsets[tokens + 1] - offsets[tokens]
        ends = np.cumsum(lengths)
        source = np.repeat(offsets[tokens] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return data[source].tobytes().decode("utf-8", "replace")


_LOADED: dict[str, Vocabulary] = {}


def _load(key: str, spec: Broadcast) -> Vocabulary:
    """The vocabulary of this Python worker. Tasks import this function by name, so all of a worker share it."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(spec.value)
    return _LOADED[key]


def shared_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    """A function that gives tasks the vocabulary at ``path``, a file the driver reads; built once in each Python worker."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return partial(_load, sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, for every whole text.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library. ``token_ids`` holds little-endian unsigned 32-bit integers as
    binary, which is what training reads from disk; ``decoded`` is the text
    that they decode to. A null text has no tokens and decodes to the empty
    text, as the empty text does. Rows are independent: repeated rows and any
    other columns come out as they went in, but for columns that already have
    one of the two names, which are replaced.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer)

    def start():
        v = vocabulary()

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = [v.encode(t) if t else b"" for t in texts.to_pylist()]
            return [pa.array(ids, pa.binary()), pa.array(map(v.decode, ids), pa.string())]

        return compute

    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return add_columns(docs, text, fields, start, keep)
