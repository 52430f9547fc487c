"""Chat format round trips, URL rules, the quality scorer on labelled documents, and the pipeline."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from metaforge.llm import chat, quality, urls


def test_chat_reads_back():
    # Made-up texts that imitate the format's control strings.
    parts = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<\\\\|", "\n", "assistant", "\\", "<", "|", "ok", "\\n", ""]
    chance = random.Random(8)
    for _ in range(400):
        turns = [tuple("".join(chance.choice(parts) for _ in range(chance.randint(0, n))) for n in (2, 7)) for _ in range(3)]
        text, spans = chat.render(turns)
        assert chat.parse(text) == (turns, spans)
        assert text.count(chat.START) == text.count(chat.END) == len(turns)  # none is left in a text
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "assistant", "c"), (1, 1, "assistant", "b")]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(talk).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")]
    assert {r["conv_id"]: r["loss_chars"] for r in chat.conversation_digests(chat.format_conversations(talk)).collect()} == {1: 2, 2: 0, None: 1}
    assert chat.format_conversations(talk.limit(0)).count() == 0


def test_url_rules_and_list(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    listed = [f"listed{i}.org/a" for i in range(500)]
    cases = {"http://a.Example.com/en/1?q#f": "block", "https://www.example.com/en/x": "allow", "http://x.com/": "allow",
             "http://notexample.net/es/": "block", "http://a.net/fr": "allow", "https://www.listed7.org/a/?x": "block",
             "https://listed7.org/b": "allow", "no address": "allow", None: "allow", "": "allow", "http://com/en": "allow"}
    cases |= {f"http://free{i}.org/a": "allow" for i in range(300)}
    pages = spark.createDataFrame([(u, "old") for u in [*cases, "https://www.listed7.org/a/?x"]], "url string, verdict string")
    blocked = spark.createDataFrame([(u,) for u in [*listed, *listed[:3], None]], "address string")
    for words in (1 << 12, 4):  # with a filter that tells apart, and one that lets nearly all through
        found = urls.judge_urls(pages, rules, blocked, filter_words=words).collect()
        assert len(found) == len(cases) + 1
        assert {r["url"]: r["verdict"] for r in found} == cases
    assert urls.judge_urls(pages, rules, blocked.limit(0)).filter("verdict = 'block'").count() == 2
    assert urls.judge_urls(pages.limit(0), rules, blocked).count() == 0


def test_quality_agrees_with_labels(spark, root):
    """The scorer never sees the labels, so all of them are held out."""
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet").withColumnRenamed("quality", "label")
    found = quality.score_quality(docs, keep=["doc_id"]).join(labels, "doc_id")
    share = {r["label"]: r["kept"] for r in found.groupBy("label").agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.05


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "A short line.")], "doc_id long, text string")
    assert {r["doc_id"]: r["accepted"] for r in quality.score_quality(docs).collect()} == {1: False, 2: False, 3: True}
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_pipeline(spark, root):
    before = spark.read.parquet(f"{root}/odd/documents.parquet")
    out = corpus_pipeline.run(spark, f"{root}/odd")
    rows = out.collect()
    assert 0 < len(rows) < before.count()
    assert len({r["decoded"] for r in rows}) == len(rows)
    assert all(r["n_tokens"] for r in rows)


def test_passages_of_items_without_an_id_are_leaks_too(spark, tmp_path):
    items = [(None, "all of these words belong to an item without any id"), (1, "short item")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"So {items[0][1]}."), (2, "A short item."), (3, "own words"), (4, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4]


def test_urls_beside_columns_of_any_name(spark):
    rows = [("https://a.org/x", 1, 2, 3, 4)]
    pages = spark.createDataFrame(rows, "url string, word int, bits int, address int, asked int")
    blocked = spark.createDataFrame([("a.org/x",)], "address string")
    assert list(map(tuple, urls.judge_urls(pages, [], blocked).collect())) == [(*rows[0], "a.org", "/x", None, "block")]
