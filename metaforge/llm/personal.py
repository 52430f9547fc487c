"""Find personal data with a semi-Markov conditional random field.

The model scores whole spans: how many digits one has, how they are grouped,
whether a checksum holds, what stands around it. Dynamic programming over spans
of bounded length picks boundaries and kinds together, so that a phone number
and an address in one run of digits come apart. Exact patterns for the usual
forms follow, and add what the model left out.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns

KINDS = ("email", "ip", "card", "phone")

# The usual forms. Runs that repeat are possessive and begin where the run does, so that time is linear.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Where the model looks: digits with up to three signs between them, and words around an @.
REGION = re.compile(r"[+(]{0,2}[0-9](?:[ ().+/-]{0,3}[0-9])*+|(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}")
DIGITS = re.compile("[0-9]+")
#: A span has at most this many groups of digits and digits; fewer than the last number are no region.
GROUPS, LONGEST, SHORTEST = 6, 19, 7
#: Words before a span that tell of its kind.
CUES = {"phone": re.compile(r"(?i)\b(tel|phone|fax|call|mobile|cell)\w*\W*$"), "card": re.compile(r"(?i)\b(card|visa|credit|debit)\w*\W*$"),
        "ip": re.compile(r"(?i)\b(ip|host|server)\w*\W*$"), "email": re.compile(r"(?i)\be?mail\w*\W*$")}
DATE = re.compile(r"[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{2,4}")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of a card number."""
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def usual_forms(text: str) -> list[Span]:
    """All spans of the four patterns, leftmost first and without overlap within a kind."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        domain, begin = DOMAIN.match(text, at + 1), at
        if domain:
            while begin > end and LOCAL.match(text, begin - 1):
                begin -= 1
            if begin < at:
                end = domain.end()
                found.append((begin, end, "email"))
        at = text.find("@", max(end, at + 1))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 12, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if len(m[0]) >= least:
                digits = "".join(DIGITS.findall(m[0]))
                if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
                    found.append((*m.span(), kind))
    return found


def describe(text: str, begin: int, end: int, kind: str, before: str, after: str) -> list[str]:
    """The features of a whole span as a candidate of ``kind``; ``before`` and ``after`` surround its region."""
    span = text[begin:end]
    left, right = (text[begin - 1] if begin else before[-1:]), (text[end] if end < len(text) else after[:1])
    found = ["any"]
    if left.isalnum() or left in ("+", ".", "-", "/", "=") or right.isalnum() or right in ("-", "/"):
        found.append("glued")
    if CUES[kind].search(text[begin - 20:begin] if begin >= 20 else before + text[:begin]):
        found.append("cue")
    if kind == "email":
        local, domain = span.split("@")
        found += ["edge" if local[0] in ".%-" or local[-1] == "." else "clean", "ending" if domain.rsplit(".", 1)[1].isalpha() else "no ending"]
        return [f"{kind}: {f}" for f in found]
    groups = DIGITS.findall(span)
    digits, lengths = "".join(groups), [len(g) for g in groups]
    signs = {s for s in DIGITS.split(span) if s}
    if kind == "ip":
        found.append("bytes" if all(n <= 3 and int(g) <= 255 for n, g in zip(lengths, groups)) else "no bytes")
    if kind == "card":
        found.append("checksum" if luhn(digits) else "no checksum")
        found.append("whole" if len(groups) == 1 else "fours" if lengths[:-1] == [4] * (len(groups) - 1) and len(signs) == 1 else "uneven")
        found.append("usual length" if 15 <= len(digits) <= 16 else "other length")
    if kind == "phone":
        found.append("plus" if span[0] == "+" else "no plus")
        found.append(f"{min(len(digits), 13)} digits")
        found.append("whole" if len(groups) == 1 else "short groups" if max(lengths) <= 4 and min(lengths[1:]) >= 2 else "uneven")
        found += ["area"] * ("(" in span and ")" in span) + ["date"] * bool(DATE.search(span)) + ["dots"] * (signs == {"."})
        found += ["sign inside"] * ("+" in span[1:] or "/" in span) + ["open"] * (span.count("(") != span.count(")"))
    return [f"{kind}: {f}" for f in found]


#: First and last place in a region, begin, end, kind and features of a possible span.
Candidate = tuple[int, int, int, int, str, list[str]]


def candidates(region: str, before: str = "", after: str = "") -> Iterator[Candidate]:
    """The possible spans of a region, by their first place. Groups of digits are its places; an address is one alone."""
    if "@" in region:
        yield 0, 1, 0, len(region), "email", describe(region, 0, len(region), "email", before, after)
        return
    groups = [m.span() for m in DIGITS.finditer(region)]
    for i, (begin, _) in enumerate(groups):
        digits = 0
        while begin and region[begin - 1] in "+(":
            begin -= 1
        for j in range(i, min(i + GROUPS, len(groups))):
            end = groups[j][1]
            digits += end - groups[j][0]
            if digits > LONGEST:
                break
            kinds = ["phone"] * (SHORTEST <= digits <= 15) + ["card"] * (digits >= 12 and region[begin] not in "+(")
            kinds += ["ip"] * (j - i == 3 and region[begin:end].count(".") == 3 and end - begin == digits + 3)
            for kind in kinds:
                yield i, j + 1, begin, end, kind, describe(region, begin, end, kind, before, after)


def best_spans(spans: Iterable[Candidate], weights: dict[str, float]) -> list[Span]:
    """The spans, apart from each other, with the highest sum of scores; what lies in none scores 0."""
    best: list[float] = [0.0]  # for each place, of all that ends there or before
    taken: list[tuple[int, Span] | None] = [None]

    def reach(place: int) -> None:
        while len(best) <= place:
            best.append(-math.inf)
            taken.append(None)

    done = 0
    for first, last, begin, end, kind, features in spans:
        reach(last)
        while done < first:  # all spans that end up to here are known
            done += 1
            if best[done] <= best[done - 1]:
                best[done], taken[done] = best[done - 1], None
        score = best[first] + sum(weights.get(f, 0.0) for f in features)
        if score > best[last]:
            best[last], taken[last] = score, (first, (begin, end, kind))
    for place in range(done + 1, len(best)):
        if best[place] <= best[place - 1]:
            best[place], taken[place] = best[place - 1], None
    found, place = [], len(best) - 1
    while place:
        if taken[place]:
            place, span = taken[place]
            found.append(span)
        else:
            place -= 1
    return found[::-1]


def expected_features(spans: list[Candidate], weights: dict[str, float]) -> Iterator[tuple[float, list[str]]]:
    """The probability of each span over all ways to split the region, and its features."""
    scores = [math.exp(sum(weights.get(f, 0.0) for f in span[5])) for span in spans]
    places = max(span[1] for span in spans)
    ahead, behind = [1.0] + [0.0] * places, [0.0] * places + [1.0]
    order = sorted(zip(spans, scores), key=lambda s: s[0][1])
    at = 0
    for place in range(1, places + 1):
        ahead[place] = ahead[place - 1]
        while at < len(order) and order[at][0][1] == place:
            ahead[place] += ahead[order[at][0][0]] * order[at][1]
            at += 1
    order.sort(key=lambda s: -s[0][0])
    at = 0
    for place in range(places - 1, -1, -1):
        behind[place] = behind[place + 1]
        while at < len(order) and order[at][0][0] == place:
            behind[place] += behind[order[at][0][1]] * order[at][1]
            at += 1
    for span, score in zip(spans, scores):
        yield ahead[span[0]] * score * behind[span[1]] / ahead[places], span[5]


def made_up_examples(n: int, seed: int) -> list[tuple[str, str, list[Span]]]:
    """Regions made up to learn from: the text before each, the region, and its true spans. No number belongs to anyone."""
    chance = random.Random(seed)

    def number(digits: int) -> str:
        return "".join(chance.choice("0123456789") for _ in range(digits))

    def card(valid: bool) -> str:
        digits = chance.choice("3456") + number(14)
        last = next(str(d) for d in range(10) if luhn(digits + str(d)) == valid)
        sign = chance.choice(["", "", " ", "-"])
        return sign.join((digits + last)[at:at + 4] for at in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return chance.choice([f"+1 ({a}) {b}-{c}", f"+{chance.randint(1, 99)} {a} {b} {c}", f"+{chance.randint(1, 99)}{a}{b}{c}", f"({a}) {b}-{c}",
                              f"+1-{a}-{b}-{c}", f"+49 {a} {b}{c}", f"{a}-{b}-{c}"])

    def address(most: int) -> str:
        return ".".join(str(chance.randint(0, most)) for _ in range(4))

    def nothing() -> str:
        year, month = chance.randint(1950, 2050), chance.randint(1, 12)
        return chance.choice([card(False), card(False), number(chance.randint(7, 12)), f"{year}-{month:02}-{chance.randint(1, 28):02}",
                              f"{chance.randint(1, 28)}.{month}.{year}", f"{number(3)}.{number(4)}", f"{number(2)} {number(3)} {number(3)}",
                              f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"{year} {year + 1} {number(2)}", f"{number(1)}.{number(1)}.{number(1)}",
                              f"{chance.randint(256, 999)}.{number(3)}.{number(2)}.{number(1)}"])

    makers: list[tuple[str | None, Callable[[], str]]] = [
        ("phone", phone), ("card", lambda: card(True)), ("ip", lambda: address(255)), (None, nothing), (None, nothing)]
    words = {"phone": ["phone ", "Tel: ", "call "], "card": ["card ", "Visa: "], "ip": ["IP ", "host "], None: ["no. ", "order "]}
    examples = []
    for _ in range(n):
        if chance.random() < 0.1:
            name = chance.choice(["josé", "ann.lee", "üli-9", ".%", "x"])
            end = chance.choice(["example.com", "exämple.org", "example.4", "mail.example.net"])
            region = f"{name}@{end}"
            examples.append(("to ", region, [(0, len(region), "email")] if name != ".%" and end != "example.4" else []))
            continue
        region, spans, before = "", [], chance.choice(["", "the ", "was ", "\n"])
        for place in range(chance.choice([1, 1, 1, 2, 2, 3])):
            kind, make = chance.choice(makers)
            if not place and chance.random() < 0.3:
                before = chance.choice(words[kind])
            part = make()
            region += " " * bool(region)
            if kind:
                spans.append((len(region), len(region) + len(part), kind))
            region += part
        examples.append((before, region, spans))
    return examples


@cache
def learn(n: int = 3000, rounds: int = 6, seed: int = 1) -> dict[str, float]:
    """Weights of all features, by stochastic gradient ascent on the probability of the true spans of made-up examples."""
    read = []
    for before, region, truth in made_up_examples(n, seed):
        spans = [*candidates(region, before)]
        if spans:
            read.append((spans, [(s[2], s[3], s[4]) in truth for s in spans]))
    weights: dict[str, float] = {}
    for turn in range(rounds):
        for spans, true in read:
            for (likely, features), is_true in zip([*expected_features(spans, weights)], true):
                for feature in features:
                    weights[feature] = weights.get(feature, 0.0) + 0.2 / (1 + turn) * (is_true - likely)
    return weights


def find_spans(text: str, weights: dict[str, float]) -> list[tuple[int, int, str, bool]]:
    """All personal data of a text: begin, end, kind, and whether it has a usual form."""
    if "@" not in text and not DIGITS.search(text):
        return []
    usual = usual_forms(text)
    found = []
    for m in REGION.finditer(text):
        begin, end = m.span()
        if end - begin >= SHORTEST:
            around = text[max(0, begin - 20):begin], text[end:end + 1]
            found += [(begin + a, begin + b, kind) for a, b, kind in best_spans(candidates(m[0], *around), weights)]
    # Spans of the model stand where no usual form lies; both lists rise, so one pass tells.
    taken, at, added = sorted(usual), 0, []
    reach = 0
    for begin, end, kind in found:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= begin:
            added.append((begin, end, kind, False))
    return sorted([(*s, True) for s in usual] + added, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``personal``: kind, start and end (code points, end exclusive) of each span, and ``usual``.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``. ``usual`` spans have
    one of four exact forms: an address with ASCII letters; four numbers up to
    255; 12 to 19 digits with a valid checksum; ``+`` and 9 to 15 digits. They
    are always there, and may overlap between kinds. The others are those that
    the model finds besides: numbers that run into each other, phone numbers
    without ``+``, addresses with letters outside ASCII. A null or empty text
    has an empty array; repeated rows have equal results. An existing column
    named ``personal`` is replaced, others stay.
    """
    weights = learn()

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [[{"kind": k, "start": a, "end": b, "usual": u} for a, b, k, u in find_spans(t, weights)] if t else [] for t in texts.to_pylist()]
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_())])
            return [pa.array(found, pa.list_(span))]

        return compute

    return add_columns(docs, text, T.StructType.fromDDL("personal array<struct<kind string, start int, end int, usual boolean>>").fields, start, keep)


def personal_digests(found: DataFrame) -> DataFrame:
    """Counts and a hash of the spans of usual form in each document, and all spans as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    usual = F.filter("personal", lambda s: s["usual"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(usual), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))
