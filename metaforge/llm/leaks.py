"""Find benchmark items in texts with one Aho-Corasick automaton.

All windows of ten words of the benchmark are patterns of the automaton, which
reads each normalised text once. Matches are mapped back to the original text.
"""

from __future__ import annotations

import re
from functools import partial
from uuid import uuid4

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns
from metaforge.sources.tables import fresh_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW = 10
#: Bytes of UTF-8 text: letters to lower case, all other ASCII but digits to blanks.
NORMAL = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: One automaton holds the windows of so many characters of benchmark text at most (about 1 GB in memory).
AUTOMATON_CHARS = 4_000_000


def normal_words(text: str) -> list[bytes]:
    """The words of a text: lower-cased letters of A-Z, digits and everything outside ASCII."""
    return text.encode().translate(NORMAL).split()


def window_patterns(items: list[tuple[object, str]]) -> dict[str, set]:
    """Each window of the items as it stands in a normalised text, with the ids of its items."""
    patterns: dict[str, set] = {}
    for item, text in items:
        words = normal_words(text or "")
        for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
            key = (b" " + b" ".join(words[at:at + WINDOW]) + b" ").decode("latin-1")
            patterns.setdefault(key, set()).add(item)
    return patterns


class Scanner:
    def __init__(self, patterns: dict[str, set]):
        self.automaton = ahocorasick.Automaton()
        for window, items in patterns.items():
            self.automaton.add_word(window, (window.count(" ") - 1, items))
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], set]:
        """The number of words, the ranges of words inside windows, and the items found."""
        words = normal_words(text)
        if not words or not len(self.automaton):
            return len(words), [], set()
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        ranges: list[tuple[int, int]] = []
        found: set = set()
        at, word = 1, 0
        for end, (n, items) in self.automaton.iter(line):
            word += line.count(" ", at, end + 1)  # words that end by the match's last blank
            at = end + 1
            first, last = word - n, word
            while ranges and first <= ranges[-1][1]:
                before = ranges.pop()
                first, last = min(first, before[0]), max(last, before[1])
            ranges.append((first, last))
            found.update(items)
        return len(words), ranges, found


_LOADED: dict[str, Scanner] = {}


def _load(key: str, items: Broadcast) -> Scanner:
    """The automaton of this Python worker. Tasks import this function by name, so all of a worker share it."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Scanner(window_patterns(items.value))
    return _LOADED[key]


def _scan(docs: DataFrame, items: list, text: str, keep: list[str] | None) -> DataFrame:
    shared = partial(_load, uuid4().hex, docs.sparkSession.sparkContext.broadcast(items))

    def start():
        scanner = shared()

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, hits, spans, ids = [], [], [], []
            for text in texts.to_pylist():
                n, ranges, found = scanner.scan(text or "")
                counts.append(n)
                hits.append([{"start": a, "end": b} for a, b in ranges])
                where = [m.span() for m in WORD.finditer(text)] if ranges else []
                spans.append([{"start": where[a][0], "end": where[b - 1][1]} for a, b in ranges])
                ids.append(sorted(str(i) for i in found if i is not None))
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return [pa.array(counts, pa.int64()), pa.array(hits, span), pa.array(spans, span), pa.array(ids, pa.list_(pa.string()))]

        return compute

    fields = T.StructType.fromDDL("n_words long, hit_words array<struct<start int, end int>>, "
                                  "leaks array<struct<start int, end int>>, leaked_items array<string>")
    return add_columns(docs, text, fields.fields, start, keep)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
               automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """``docs`` with what each text shares with the items of ``benchmark`` (item_id, text).

    Any ten consecutive words of an item are a leak, or all words of a shorter
    item; case and punctuation don't count. Adds ``n_words``, ``hit_words``
    (ranges of word numbers inside leaks), ``leaks`` (the same as code points
    of the original text, end exclusive) and ``leaked_items`` (their ids as
    strings, sorted). Null and empty texts have no words and leak nothing, a
    null item_id is not listed, repeated rows and items change nothing else,
    and existing columns with these names are replaced.

    Only a benchmark of up to ``automaton_chars`` characters goes to the tasks
    as a whole. A larger one is split by item and the texts are read once for
    each part.
    """
    items = benchmark.select("item_id", "text").dropna(subset=["text"])
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // automaton_chars) or 1
    keep = docs.columns if keep is None else keep
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        rows = [(r[0], r[1]) for r in own.collect()]
        if not part:
            docs = _scan(docs, rows, text, [*keep, *({text} - {*keep} if parts > 1 else ())])
            continue
        path = fresh_dir(docs.sparkSession, "leaks")
        docs.write.parquet(path)  # so that one automaton is in memory at a time
        before = docs.sparkSession.read.parquet(path)
        new = ("hit_words", "leaks", "leaked_items")
        before = before.withColumnsRenamed({c: f"{c} before" for c in new})
        docs = _scan(before, rows, text, None)
        docs = docs.withColumns({c: F.array_sort(F.array_union(c, f"`{c} before`")) for c in new}).drop(*(f"{c} before" for c in new))
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != text or text in keep))


def n_hit_words() -> Column:
    """How many words of a text lie in leaks."""
    numbers = F.transform("hit_words", lambda r: F.sequence(r["start"], r["end"] - 1))
    return F.size(F.array_distinct(F.flatten(numbers))).cast("long")


def leak_digests(found: DataFrame) -> DataFrame:
    """One row for each document with counts and a hash of the items found in it."""
    return found.select(
        "doc_id", "n_words", n_hit_words().alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
