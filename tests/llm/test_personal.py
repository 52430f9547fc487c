"""Personal data: usual forms against plain patterns, the model against all ways to split and on held-out examples.

All names, addresses and numbers are made up for the test.
"""

import hashlib
import itertools
import math
import random
import re
import time

from metaforge.llm import personal

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checksum(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if p.isdigit()) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and checksum(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), [*PLAIN].index(kind), m.end()))
    return sorted(found)


def test_usual_forms(spark):
    chance = random.Random(9)
    parts = ["a.b", "@", ".", "x-1", " ", "@mail.example.com", "7", "+1 (555) 010-2", "4111 1111 1111 1111", "10.0.0.", "256", "+", "-", "é", "(",
             "1234", "378282246310005", "\n", "0", "🙂", "%", "1.2.3.4.5.6.7.8", "0000001.1.1.1"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 14))) for _ in range(3000)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, personal int")
    for row in personal.find_personal_data(docs).collect():
        usual = [(s["start"], personal.KINDS.index(s["kind"]), s["end"]) for s in row["personal"] if s["usual"]]
        assert usual == plain_spans(row["text"] or ""), row["text"]
        others = [s for s in row["personal"] if not s["usual"]]
        assert not any(a["start"] < b["end"] and b["start"] < a["end"] for a in others for b in row["personal"] if a is not b), row["text"]
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_digests(spark):
    texts = ["x@y.zz, 10.0.0.1 or josé@example.com", None, "+1 (826) 555-4081 190.137.223.204"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal.personal_digests(personal.find_personal_data(docs)).collect()}
    spans = ["email:0:6,ip:8:16", "", "ip:18:33"]
    assert {i: r["base_sha256"] for i, r in rows.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in enumerate(spans)}
    assert [rows[i]["spans"] for i in range(3)] == ["email:0:6,ip:8:16,email:20:36", "", "phone:0:17,ip:18:33"]
    assert [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in (rows[0], rows[1], rows[2])] == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 1, 0, 0)]


def splits(spans):
    """All sets of spans that don't overlap."""
    for n in range(len(spans) + 1):
        for some in itertools.combinations(spans, n):
            if all(a[1] <= b[0] or b[1] <= a[0] for a, b in itertools.combinations(some, 2)):
                yield some


def test_dynamic_programming_equals_all_splits():
    chance = random.Random(2)
    for _, region, _ in personal.made_up_examples(300, 5):
        spans = [*personal.candidates(region)]
        if not 0 < len(spans) <= 10:
            continue
        weights = {f: chance.gauss(0, 1) for s in spans for f in s[5]}
        scored = [(sum(weights[f] for s in some for f in s[5]), some) for some in splits(spans)]
        best = max(scored, key=lambda s: s[0])
        found = personal.best_spans(spans, weights)
        assert found == [(s[2], s[3], s[4]) for s in sorted(best[1], key=lambda s: s[0])]
        total = sum(math.exp(score) for score, _ in scored)
        for span, (likely, _) in zip(spans, personal.expected_features(spans, weights)):
            assert abs(likely - sum(math.exp(score) for score, some in scored if span in some) / total) < 1e-6


def test_held_out_examples():
    weights = personal.learn()
    hits = found = true = 0
    for before, region, spans in personal.made_up_examples(2000, 77):
        got = personal.best_spans(personal.candidates(region, before), weights)
        hits, found, true = hits + len({*got} & {*spans}), found + len(got), true + len(spans)
    assert hits / found > 0.95 and hits / true > 0.9, (hits / found, hits / true)


def test_numbers_that_run_into_each_other():
    weights = personal.learn()
    text = "to +1 (826) 555-4081 190.137.223.204 or 4111111111111111 4012888888881881, josé@example.com"
    found = {(text[a:b], kind) for a, b, kind, _ in personal.find_spans(text, weights)}
    assert found == {("+1 (826) 555-4081", "phone"), ("190.137.223.204", "ip"), ("4111111111111111", "card"), ("4012888888881881", "card"),
                     ("josé@example.com", "email")}
    for plain in ("version 3.0 of 2024-05-17", "4111111111111112 pieces", "CC BY-NC 4.0.", "1 2 3 4 5 6 7 8 9 10 11 12 13", "@ @@ a@b"):
        assert personal.find_spans(plain, weights) == [], plain


def test_long_texts_take_linear_time():
    weights = personal.learn()
    begin = time.monotonic()
    for part in ("a", "1", "1.", "@", "a@", "+1 ", "(", "+", "1 2 ", "a.b-", "4111111111111111 ", "x@y.zz ", "- "):
        personal.find_spans(part * (300_000 // len(part)) + "!", weights)
    assert time.monotonic() - begin < 30
