"""Rearranged texts against plain string slicing, and their way back."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from metaforge.llm import infill


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_restores(spark):
    chance = random.Random(3)
    pieces = ["word", "É", "🙂", "\n", " ", "<", "<S", "P>", "7", "<P>", "ab", "ß", "\x00"]
    texts = ["".join(chance.choices(pieces, [9, 5, 5, 5, 9, 3, 2, 2, 4, 0.3, 5, 3, 1], k=chance.randint(0, 30))) for _ in range(500)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    rows += [(None, "no id here", "a"), (900, None, "b"), (901, "", None), (902, "<M>", "c"), (5, texts[5], "kept"), (903, "long " * 50_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infill.restore_texts(infill.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], r["text"]), r["text"]
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill.restore_texts(infill.fill_in_middle(docs.limit(0))).count() == 0


def test_batches_do_not_matter():
    texts = pa.array(["one two", None, "", "é🙂 x", "<P>", "a b c d"] * 5)
    numbers = [np.random.default_rng(i).integers(0, 1 << 32, len(texts)) for i in range(4)]
    whole = infill.rearrange(texts, numbers, 90, 20)
    for size in (1, 7):
        parts = [infill.rearrange(texts[at:at + size], [n[at:at + size] for n in numbers], 90, 20) for at in range(0, len(texts), size)]
        assert [pa.concat_arrays(column) for column in zip(*parts)] == whole
    assert infill.restore(whole[4], np.array(whole[1])).to_pylist() == [t or "" for t in texts.to_pylist()]
