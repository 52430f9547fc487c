"""Secrets and benchmark leaks against plain Python over the same texts."""

import math
import random
import re
import time

from pyspark.sql import functions as F

from metaforge.llm import leaks, secrets

ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [("assign", 0, m) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", 1, m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", 2, m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, m.start(), m.end()) for kind, _, m in sorted(found, key=lambda x: (x[2].start(), x[1]))]


def test_secrets_of_known_forms(spark):
    # All credentials here are made up for the test.
    parts = ["token=", "secret: ", "API_KEY = '", "passwd:", "abc", "deadbeef" * 4, "AKIA" + "Q7" * 9, "AKIA12", " ", "é🙂", "\n", "zz9.",
             "password=\"hunter22\"", "token=token:abcdefgh", "0f" * 11]
    chance = random.Random(1)
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(1, 9))) for _ in range(300)] + [None, "", "token=abcdef " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secrets.find_secrets(docs).collect():
        found = [tuple(s) for s in row["secrets"] if s["kind"] != "entropy"]
        assert found == base_spans(row["text"] or ""), row["text"]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_and_allowed_ones(spark):
    # Made-up strings: a random one, a UUID, a long plain word with a number, a repeated pair.
    texts = ["key x9Kq2LmZ7vTbR4wYc8NdPf3 end", "id 123e4567-e89b-12d3-a456-426614174000", "internationalisations2", "xy1" * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [("entropy", 4, 27)], 1: [], 2: [], 3: []}


def test_random_strings_of_letters_alone(spark):
    # Made-up keys without a digit, and names and words that are none.
    keys = ["xKqZmLwvTbRnYcHdNPfJs", "qzkxwvjmfhbtrnypgdclsuea", "QWXZKVJMBTRNYPGDCLHF"]
    names = ["getApplicationContextFactory", "MAX_REDIRECTS_PER_CONNECTION", "internationalisations", "state-of-the-art-solutions", "-" * 30]
    docs = spark.createDataFrame([(t,) for t in keys + names], "text string")
    found = {r["text"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {k: [("entropy", 0, len(k))] for k in keys} | {n: [] for n in names}


def test_window_entropy_equals_a_plain_loop(spark):
    chance = random.Random(4)
    values = ["".join(chance.choice(letters) for _ in range(chance.randint(20, 90)))
              for letters in ("ab", "0123456789abcdef", secrets.ALPHABET) for _ in range(60)]

    def entropy(part):
        return -sum(part.count(c) / len(part) * math.log2(part.count(c) / len(part)) for c in set(part))

    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.window_entropy(F.col("v")).alias("e")).collect()
    for row in found:
        expected = max(entropy(row["v"][i:i + secrets.WINDOW]) for i in range(len(row["v"]) - secrets.WINDOW + 1))
        assert abs(row["e"] - expected) < 1e-9, row["v"]


def test_many_matches_in_one_text(spark):
    # Made-up assignments and random keys by turns.
    part = "token=abcdef x9Kq2LmZ7vTbR4wYc8NdPf3 "
    docs = spark.createDataFrame([(part * 50_000,)], "text string")
    begin = time.monotonic()
    found = secrets.find_secrets(docs).first()["secrets"]
    assert len(found) == 100_000 and found[-1]["start"] == 49_999 * len(part) + 13
    assert time.monotonic() - begin < 120


def test_planted_keys_in_given_documents(spark, root):
    # Keys without a known form, made up for the test and put between the words of real documents.
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").filter("text IS NOT NULL").select("doc_id", "text", F.lit(1).alias("known"))
    chance = random.Random(7)
    rows, planted = [], {}
    for doc, text, known in docs.collect():
        words = text.split(" ")
        key = "".join(chance.choice(secrets.ALPHABET[:62]) for _ in range(32))
        at = chance.randrange(len(words) + 1)
        planted[doc] = key
        rows.append((doc, " ".join(words[:at] + [key] + words[at:]), known))
    found = secrets.find_secrets(spark.createDataFrame(rows, docs.schema)).collect()
    hits = sum(planted[r["doc_id"]] in {r["text"][s["start"]:s["end"]] for s in r["secrets"] if s["kind"] == "entropy"} for r in found)
    assert hits >= 0.98 * len(rows)
    extra = sum(s["kind"] == "entropy" for r in found for s in r["secrets"]) - hits
    assert extra == 0 and found[0]["known"] == 1


def expected_leaks(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        for at in range(max(1, len(other) - 9) if other else 0):
            window = other[at:at + 10]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def test_leaks(spark):
    chance = random.Random(2)
    items = [(i, " ".join(chance.choice("ab") + chance.choice("cdé") for _ in range(chance.choice([3, 12, 25])))) for i in range(12)]
    items += [(50, None), (51, ""), (None, "null id has a text"), items[0]]
    texts = [None, "", "no leak", "A null ID, has a text!"]
    for _ in range(60):
        pieces = [chance.choice(items)[1] or "x" for _ in range(3)]
        texts.append(" ".join(p[chance.randint(0, 9):].upper().replace(" ", chance.choice([" ", ", ", "\n"])) for p in pieces))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (leaks.AUTOMATON_CHARS, 300):  # as a whole and in parts
        found = leaks.find_leaks(docs, benchmark, automaton_chars=limit).withColumn("n", leaks.n_hit_words())
        for row in found.collect():
            assert (row["n_words"], row["n"], row["leaked_items"]) == expected_leaks(row["text"], items), row["text"]
            for start, end in row["leaks"]:
                assert leaks.normal_words(row["text"][start:end])
    assert leaks.find_leaks(docs, benchmark.limit(0)).filter("size(leaked_items) > 0").count() == 0
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_many_items_with_a_common_beginning():
    begin = time.monotonic()
    common = " ".join(f"w{i}" for i in range(12))
    patterns = leaks.window_patterns([(i, f"{common} own{i}") for i in range(50_000)])
    assert len(patterns) == 50_003 and time.monotonic() - begin < 20
    n, ranges, found = leaks.Scanner(patterns).scan(f"x {common} own7 y")
    assert (n, ranges, len(found)) == (15, [(1, 14)], 50_000)
