"""Find credentials in texts with column functions alone.

Three patterns find known forms. For others, the Shannon entropy of a sliding
window is followed along each long string of code characters, with character
counts updated as the window moves by one; strings that look random enough for
their character class are reported, unless an allow-list explains them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A run of at least 20 code characters, tried only where the run begins.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits for each character from which a window of a character class counts as random.
ENTROPY = {"hex": 3.0, "letters": 3.6, "alphanumeric": 3.7, "symbols": 3.9}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Names of several words, told apart by case or signs: no small letter stands alone, as many do in random strings.
NAME = r"^(?=.*([a-z][A-Z]|[A-Z][a-z]|[A-Za-z][+/_=-]+[A-Za-z]))(?!.*(?<![a-z])[a-z](?![a-z]))[A-Za-z+/_=-]+$"
#: Long strings that are no secrets: UUIDs, dates, paths of plain words, sample keys, alphabets, names.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^\d{4}-\d\d-\d\d",
           r"^/?([A-Za-z_-]+/)+[A-Za-z_-]*\d*$", r"(?i)example|sample|placeholder|abcdefgh", NAME)
#: The place of random-looking strings among the kinds, after the three known ones.
ENTROPY_ORDER = 3
#: A count in a window takes five bits; so many fit into a long.
COUNT_BITS, COUNTS = 5, 12


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """All states, of type ``kind``, that ``step(state, item)`` passes through from ``start`` on.

    An array grows by copying. So the items are taken in about as many chunks
    as each has items; then n items cost n * sqrt(n) quick copies, not n * n.
    """
    def states(xs: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(xs))).cast("int")
        chunks = F.transform(F.sequence(F.lit(0), F.size(xs) - 1, width), lambda at: F.slice(xs, at + 1, width))

        def chunk(state: Column, part: Column) -> Column:
            begin = F.struct(state["last"].alias("last"), F.expr(f"CAST(array() AS array<{kind}>)").alias("new"))
            done = F.aggregate(part, begin, lambda s, x: let(step(s["last"], x), lambda now: F.struct(
                now.alias("last"), F.concat(s["new"], F.array(now)).alias("new"))))
            return let(done, lambda s: F.struct(s["last"].alias("last"), F.concat(state["all"], F.array(s["new"])).alias("all")))

        begin = F.struct(start.cast(kind).alias("last"), F.expr(f"CAST(array() AS array<array<{kind}>>)").alias("all"))
        return F.aggregate(chunks, begin, chunk, lambda s: F.flatten(s["all"]))

    return let(items, lambda xs: F.when(F.size(xs) > 0, states(xs)).otherwise(F.expr(f"CAST(array() AS array<{kind}>)")))


MATCH = "struct<start: int, end: int, value: string>"


def find_all(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: start and end (code points, end exclusive) and the string.

    Positions come from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.transform(F.split(text, pattern, -1), lambda between: F.length(between))
    matches = F.zip_with(found, before, lambda value, n: F.struct(value.alias("value"), n.alias("before")))
    matches = F.filter(matches, lambda m: m["value"].isNotNull())  # nothing follows the last part of the text

    def place(last: Column, match: Column) -> Column:
        start = last["end"] + match["before"]
        return F.struct(start.alias("start"), (start + F.length(match["value"])).alias("end"), match["value"].alias("value"))

    begin = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"))
    return F.when(text.rlike(pattern), running(matches, begin, place, MATCH)).otherwise(F.expr(f"CAST(array() AS array<{MATCH}>)"))


def window_entropy(text: Column) -> Column:
    """The highest entropy, in bits for each character, of any ``WINDOW`` characters of ``text``.

    With c for the count of each character in a window of n, entropy is
    log2(n) - sum(c * log2(c)) / n. Moving the window changes two counts, and
    so two terms of the sum. The counts are packed into a few numbers, so a
    move is two additions.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    codes = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    moves = let(codes, lambda own: F.transform(own, lambda c, i: F.struct(
        c.alias("enters"), F.coalesce(F.get(own, i - WINDOW), F.lit(0)).alias("leaves"), (i >= WINDOW - 1).alias("full"))))
    counts = F.array_repeat(F.lit(0).cast("long"), len(ALPHABET) // COUNTS + 1)
    start = F.struct(counts.alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def bit(code: Column) -> Column:
        return (code % COUNTS * COUNT_BITS).cast("int")

    def one(code: Column, k: Column) -> Column:
        own = (code > 0) & (F.floor(code / COUNTS) == k)
        return F.when(own, F.call_function("shiftleft", F.lit(1).cast("long"), bit(code))).otherwise(F.lit(0).cast("long"))

    def count(counts: Column, code: Column) -> Column:
        word = F.get(counts, F.floor(code / COUNTS).cast("int"))
        return F.call_function("shiftright", word, bit(code)).bitwiseAND(F.lit((1 << COUNT_BITS) - 1)).cast("int")

    def move(state: Column, to: Column) -> Column:
        counts, enters, leaves = state["counts"], to["enters"], to["leaves"]
        more, less = count(counts, enters), count(counts, leaves)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(
            F.get(terms, more + 1) - F.get(terms, more)
            + F.when(leaves > 0, F.get(terms, less - 1) - F.get(terms, less)).otherwise(0.0))
        counts = F.transform(counts, lambda c, k: c + one(enters, k) - one(leaves, k))
        return let(total, lambda sum: F.struct(counts.alias("counts"), sum.alias("sum"), F.greatest(
            state["best"], F.when(to["full"], math.log2(WINDOW) - sum / WINDOW).otherwise(0.0)).alias("best")))

    return F.aggregate(moves, start, move, lambda state: state["best"])


SPAN = "struct<start: int, order: int, kind: string, end: int, value: string>"


def apart_from_known(spans: Column) -> Column:
    """``spans``, sorted, without those of the last order that overlap one of another."""
    known = f"struct<edge: int, apart: boolean, span: {SPAN}>"

    def begin(edge: int) -> Column:
        return F.struct(F.lit(edge).alias("edge"), F.lit(True).alias("apart"), F.lit(None).cast(SPAN).alias("span"))

    def from_left(last: Column, s: Column) -> Column:  # edge: how far known spans reach
        is_known = s["order"] < ENTROPY_ORDER
        return F.struct(F.when(is_known, F.greatest(last["edge"], s["end"])).otherwise(last["edge"]).alias("edge"),
                        (is_known | (last["edge"] <= s["start"])).alias("apart"), s.alias("span"))

    def from_right(last: Column, seen: Column) -> Column:  # edge: where the next known span begins
        s = seen["span"]
        is_known = s["order"] < ENTROPY_ORDER
        return F.struct(F.when(is_known, F.least(last["edge"], s["start"])).otherwise(last["edge"]).alias("edge"),
                        (seen["apart"] & (is_known | (s["end"] <= last["edge"]))).alias("apart"), s.alias("span"))

    seen = running(F.reverse(running(spans, begin(0), from_left, known)), begin((1 << 31) - 1), from_right, known)
    return F.reverse(F.transform(F.filter(seen, lambda s: s["apart"]), lambda s: s["span"]))


def looks_random(value: Column, allowed: Sequence[str]) -> Column:
    """Whether a string holds letters, is on no allow-list, and reaches the entropy of its class."""
    least = (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), ENTROPY["hex"])
             .when(value.rlike("^[A-Za-z]+$"), ENTROPY["letters"])
             .when(value.rlike("^[A-Za-z0-9]+$"), ENTROPY["alphanumeric"]).otherwise(ENTROPY["symbols"]))
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | value.rlike(pattern)
    return value.rlike("[A-Za-z]") & ~listed & (window_entropy(value) >= least)


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) of each, by start.

    Kinds are ``assign`` (a value of 6 or more characters given to a password,
    token or key), ``access`` (access key ids), ``hex`` (24 or more hex digits)
    and ``entropy`` (other random-looking strings that overlap none of these;
    ``allowed`` holds patterns of strings to leave out). A random key of
    20 letters can look like words and is then missed: about one in three of
    small letters alone, one in fifteen of both cases. A null or empty text
    has an empty array. Repeated rows give repeated results; an existing
    column named ``secrets`` is replaced, others stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"), F.lit(0).alias("no column"))
    assigned = F.filter(find_all(body, ASSIGNED), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= 6)

    def spans(found: Column, kind: str, order: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    known = F.concat(spans(assigned, "assign", 0), spans(find_all(body, ACCESS_KEY), "access", 1), spans(find_all(body, HEX), "hex", 2))
    found = docs.select(row.alias("row"), F.array_sort(known).alias("known"), spans(find_all(body, CANDIDATE), "entropy", ENTROPY_ORDER).alias("others"))
    both = F.when(F.size("others") == 0, F.col("known")).when(F.size("known") == 0, F.col("others")).otherwise(
        apart_from_known(F.array_sort(F.concat("known", "others"))))
    both = F.filter(both, lambda s: (s["order"] < ENTROPY_ORDER) | looks_random(s["value"], allowed))
    secrets = F.transform(both, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("row.*", secrets.alias("secrets")).drop("no column")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by kind, all spans as text, and a hash of those of the three patterns."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
