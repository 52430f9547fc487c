"""Judge URLs by host and path rules, and by a list of blocked addresses.

The list may be far larger than memory. A blocked Bloom filter of its
canonical addresses, which grows with the list up to a limit, tells most pages that
they are not on it; only possible hits are shuffled to an exact join with the
list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Each block of the filter is one 64-bit word, in which an address sets this many bits.
BITS = 4
#: Addresses for each word of a filter that isn't full.
ADDRESSES = 6


def url_host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty for null and other texts."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, query, fragment or last slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule (verdict, host, path) that holds the url; null without one.

    A rule holds for its host and all subdomains, where the path starts with
    that of the rule. Length counts host and path together.
    """
    name = verdict = F.lit(None).cast("string")
    for own_verdict, own_host, own_path in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r)):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        name = F.when(fits, own_host + own_path).otherwise(name)
        verdict = F.when(fits, own_verdict).otherwise(verdict)
    return name, verdict


def _bits(address: Column) -> Column:
    """The bits of an address in its word."""
    places = [F.xxhash64(address, F.lit(i)).bitwiseAND(63).cast("int") for i in range(BITS)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def _word(address: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(words))


def bloom_filter(addresses: DataFrame, words: int) -> DataFrame:
    """The filter's words that are not empty (``word``, ``bits``), at most ``words`` rows."""
    a = F.col("address")
    return addresses.groupBy(_word(a, words).alias("word")).agg(F.bit_or(_bits(a)).alias("bits"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], blocked: DataFrame, url: str = "url",
               filter_words: int = 1 << 22) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each row's url.

    A rule decides where one fits. All other pages are blocked if their
    canonical address is in ``blocked`` (a column ``address`` as
    ``canonical_address`` makes it; nulls and repeats don't matter) and
    allowed if not. The filter grows with the list up to ``filter_words`` words
    of 16 bytes each (64 MB, enough for 25 million addresses); beyond that it
    only lets more pages through to the exact join. A null url, or one without
    ``://``, has empty host and path and is allowed. Every row comes out once,
    repeated ones too; existing columns with the four names are replaced.
    """
    names = ("host", "path", "rule", "verdict")
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in names), F.col(url).alias("the url"))
    listed = blocked.select("address").dropna().distinct()
    words = min(max(listed.count() // ADDRESSES, 1024), filter_words)
    judged = pages.select(row.alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    asked = F.when(F.col("rule").isNull() & (F.col("host") != ""), canonical_address(F.col("host"), F.col("path")))
    marked = judged.withColumn("asked", asked).join(
        F.broadcast(bloom_filter(listed, words)), _word(F.col("asked"), words) == F.col("word"), "left")
    bits = _bits(F.col("asked"))
    possible = F.coalesce(bits.bitwiseAND(F.col("bits")) == bits, F.lit(False))
    # Only pages that the filter lets through meet the list.
    marked = marked.withColumn("asked", F.when(possible, F.col("asked"))).drop("word", "bits")
    cleared = marked.filter(F.col("asked").isNull()).withColumn("address", F.lit(None).cast("string"))
    checked = marked.filter(F.col("asked").isNotNull()).join(listed, F.col("asked") == F.col("address"), "left")
    by_list = F.when(F.col("address").isNotNull(), "block").otherwise("allow")
    found = cleared.unionByName(checked).withColumn("verdict", F.coalesce("verdict", by_list))
    return found.select("row.*", *names).drop("the url")
