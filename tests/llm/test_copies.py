"""Repeated lines and near copies against comparing everything with everything."""

import random
import re

import pytest

import metaforge.llm.near_copies as near_copies_module
from metaforge.llm.lines import drop_repeated_lines
from metaforge.llm.near_copies import band_plan, keep_one_of_each_group, near_copies


def without_copies(texts, least):
    """Each line that lies in a run of ``least`` words or more that begins earlier too is removed."""
    split = [t.split("\n") for t in texts]
    places = [(d, i) for d, lines in enumerate(split) for i in range(len(lines))]
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            run = 0
            while i + run < len(split[d]) and j + run < len(split[e]) and split[d][i + run] == split[e][j + run]:
                run += 1
            if sum(len(x.split()) for x in split[d][i:i + run]) >= least:
                gone.update((d, i + k) for k in range(run))
    return ["\n".join(x for i, x in enumerate(lines) if (d, i) not in gone) for d, lines in enumerate(split)]


def test_later_runs_go(spark):
    chance = random.Random(4)
    lines = ["a", "b c", "d e f", "g h i j k l m", "n", "o p"]
    texts = ["\n".join(chance.choice(lines) if chance.random() < 0.8 else f"own {chance.random()}" for _ in range(chance.randint(1, 14)))
             for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, gone string")
    found = drop_repeated_lines(docs, min_words=7).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == without_copies(texts, 7)
    assert {r["gone"] for r in found} == {"kept"}


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(2, f"first\n{long}\n\nlast"), (1, long), (3, None), (4, ""), (None, f"{long}  "), (5, "first\nlast"), (5, "first\nlast")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(drop_repeated_lines(docs).select("doc_id", "text").collect(), key=str)
    assert found == sorted([(2, "first\nlast"), (1, ""), (3, None), (4, ""), (None, f"{long}  "), (5, "first\nlast"), (5, "first\nlast")], key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    passage = "\n".join(" ".join(f"l{i}w{j}" for j in range(10)) for i in range(8))
    rows = [(1, f"one\n{passage}"), (2, f"two\n{passage}\nend"), (2, f"two\n{passage}\nend"), (None, "short\nlines"), (None, "short\nlines")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert found == sorted([(1, rows[0][1], 0), *[(2, "two\nend", 8)] * 2, *[(None, "short\nlines", 0)] * 2], key=str)


def shingles(text):
    """Runs of five words, or all words of a shorter text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_and_links(texts):
    sets = [shingles(t) for t in texts]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    group = {}
    for i in links:  # in rising order, so that the least id names the group
        stack = [i]
        while stack:
            at = stack.pop()
            if at not in group:
                group[at] = i
                stack += links[at]
    return {i: (group[i], len(links[i])) for i in links}


def families(chance):
    texts = []
    for family in range(8):
        words = [f"f{family}w{i}" for i in range(chance.randint(3, 120))]
        for _ in range(chance.randint(1, 9)):
            own = list(words)
            for _ in range(chance.randint(0, 3)):
                own[chance.randrange(len(own))] = f"x{chance.random()}".replace(".", "")
            texts.append(" ".join(own))
    return texts + [None, "", "!!", texts[0], texts[0].upper(), "two words", "Two, words"]


def chain(n):
    """Texts that each share most of their words with the next ones, and none with those far away."""
    return [" ".join(f"w{i}" for i in range(at * 3, at * 3 + 60)) for at in range(n)]


@pytest.mark.parametrize("block", [near_copies_module.BLOCK_SHINGLES, 150])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies_module, "BLOCK_SHINGLES", block)
    texts = families(random.Random(6)) + chain(250)
    expected = groups_and_links(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc"]: (r["group_id"], r["n_links"]) for r in near_copies(docs).collect()}
    assert found == expected
    assert {r["doc_id"] for r in keep_one_of_each_group(docs).collect()} == {g for g, _ in expected.values()}
    assert near_copies(docs.limit(0)).count() == 0


def test_groups_are_compared_where_less_moves(spark, monkeypatch):
    monkeypatch.setattr(near_copies_module, "BLOCK_SHINGLES", 150)
    # One class in 30 bands: copies share all of them, links of a chain one with each neighbour.
    copies = [(i, 50, list(range(30))) for i in range(20)]
    chained = [(100 + i, 50, [1000 + i, 1001 + i]) for i in range(200)]
    classes = spark.createDataFrame(copies + chained, "node long, size long, bands array<long>")
    by_band = {r["node"]: {m["by_band"] for m in r["meetings"]} for r in near_copies_module._meetings(classes).collect()}
    assert by_band == {i: {i >= 100} for i in [*range(20), *range(100, 300)]}


def test_bands_reach_the_recall():
    bands, rows = band_plan(0.8, 0.9999)
    assert bands * rows <= 256 and 1 - (1 - 0.8**rows) ** bands >= 0.9999


def test_one_of_repeated_rows_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, 5), (1, text, 5), (2, text + " more", 6), (3, "other words", 7), (3, "other words", 7), (None, None, 8), (None, None, 8), (4, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rows int")
    assert sorted(map(tuple, keep_one_of_each_group(docs).collect()), key=str) == sorted({rows[0], rows[3], rows[5], rows[7]}, key=str)
