"""Encoding, decoding and prefix counts against the ``tokenizers`` library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metaforge.llm.bpe import Vocabulary, encode_texts
from metaforge.llm.queries import byte_bpe_file
from metaforge.llm.token_counts import PrefixCounter, fitting_length, prefix_token_counts, token_count

PARTS = ["'ve", "'", "v", " ", "  ", "\n", "\t", "a", "the", "ing", "12", "!", "?!", "<|endoftext|>", "<|endof", "é", "漢字", "🙂",
         "\xa0", "'s", "\r\n", "ll", "͸", "Ǆ", "aaaa"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(byte_bpe_file())


@pytest.fixture(scope="module")
def vocabulary():
    with open(byte_bpe_file(), encoding="utf-8") as file:
        return Vocabulary(file.read())


def texts(n):
    chance = random.Random(3)
    return ["".join(chance.choice(PARTS) for _ in range(chance.randint(1, 16))) for _ in range(n)]


def ids(encoded):
    return [int.from_bytes(encoded[i:i + 4], "little") for i in range(0, len(encoded), 4)]


def test_ids_and_round_trip(reference, vocabulary):
    for text in [*texts(600), "a" * 3000, " " * 999, "=-" * 800, "漢字" * 500]:
        encoded = vocabulary.encode(text)
        assert ids(encoded) == reference.encode(text, add_special_tokens=False).ids, text
        assert vocabulary.decode(encoded) == text


def test_count_of_every_prefix(reference, vocabulary):
    counter = PrefixCounter(vocabulary)
    for text in texts(250):
        expected = [len(reference.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert counter.counts(text).tolist() == expected, text


def test_columns_with_odd_rows(spark, reference):
    rows = [(1, "to be or not", "x"), (1, "to be or not", "x"), (None, None, None), (2, "", "y"), (3, "word " * 40_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")  # a column with the name of a new one
    found = encode_texts(docs, byte_bpe_file()).collect()
    assert len(found) == 5
    for row in found:
        assert row["decoded"] == (row["text"] or "")
        assert ids(row["token_ids"]) == reference.encode(row["text"] or "", add_special_tokens=False).ids
    prefixes = prefix_token_counts(docs, byte_bpe_file())
    short = prefixes.withColumn("fits", fitting_length(F.col("prefix_tokens"), 2)).withColumn("n", token_count(F.col("prefix_tokens")))
    by_text = {r["text"]: (r["n"], r["fits"]) for r in short.collect()}
    assert by_text[None] == by_text[""] == (0, 0)
    assert by_text["to be or not"] == (4, 5)
    assert encode_texts(docs.limit(0), byte_bpe_file()).count() == prefix_token_counts(docs.limit(0), byte_bpe_file()).count() == 0


def test_vocabulary_path_is_given():
    assert os.path.exists(byte_bpe_file())
