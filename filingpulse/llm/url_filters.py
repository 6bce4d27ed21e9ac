"""URL filters: decide for every crawled address whether its page may be used.

Two kinds of entries are listed:

* Prefix rules such as ``example.com/en/``. A rule fits its host and all
  subdomains, if the path starts with the rule's path. The longest rule wins.
* Single addresses in canonical form. A listed address is blocked in all its
  forms: with another scheme, ``www.``, a fragment or tracking parameters.

Each page looks up a few keys: its canonical address, and its host and parent
domains with the beginnings of its path. Hardly any of them are listed, so a
blocked Bloom filter first drops most lookups without a shuffle. An exact hash
join of the rest removes its false positives. The filter's size is bounded: a
longer list makes it let more lookups through, never miss one.

A rule decides before a listed address; a page that neither touches is allowed.
An address without ``://`` or a null one has an empty host and path and is
allowed. Repeated rows get the same verdict.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Pages with at least this many different insults have their addresses listed.
MIN_INSULTS = 2
INSULTS = ["disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "worthless"]

#: One filter word of 64 bits serves about four keys; at most 32 MB in all.
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 22
BITS_PER_KEY = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host, path and query of an address, without what does not change the page."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    query = F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", "")
    return F.concat(
        F.regexp_replace(host_of(url), r"^www\.", ""), F.rtrim(path_of(url), F.lit("/")), F.lit("?"), F.ltrim(query, F.lit("&"))
    )


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, path)


def _address_key(url: Column) -> Column:
    return F.concat(F.lit("address "), canonical(url))


def listed_entries(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Entries ``key, rule, verdict`` from rules (``host, path, verdict``) and addresses to block (``url``)."""
    of_rules = rules.select(_rule_key(F.col("host"), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    of_addresses = addresses.where("url is not null").select(
        _address_key(F.col("url")).alias("key"), F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")
    )
    return of_rules.unionByName(of_addresses).groupBy("key").agg(F.min("rule").alias("rule"), F.max("verdict").alias("verdict"))


def _word_and_bits(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    bits = [F.shiftright(key_hash, 6 * i).bitwiseAND(F.lit(63)) for i in range(BITS_PER_KEY)]
    mask = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), b.cast("int")) for b in bits])
    return F.shiftrightunsigned(key_hash, 32).bitwiseAND(F.lit(n_words - 1)), mask


def bloom_filter(entries: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """A Bloom filter of the entries' keys, in blocks of one 64-bit word; built on the executors."""
    n_words = min(max_words, 1 << max(0, entries.count() // KEYS_PER_WORD).bit_length())
    word, mask = _word_and_bits(F.xxhash64("key"), n_words)
    words = entries.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits")).toPandas()
    held = np.zeros(n_words, np.int64)
    held[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return held


def judge_urls(pages: DataFrame, entries: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row. ``entries`` is read several times."""
    held = bloom_filter(entries, max_words)
    shared = pages.sparkSession.sparkContext.broadcast(held)

    @F.pandas_udf("boolean")
    def may_be_listed(word: pd.Series, mask: pd.Series) -> pd.Series:
        return pd.Series((shared.value[word.to_numpy()] & mask.to_numpy()) == mask.to_numpy())

    # Beginnings of a path are tried in the lengths that rule paths have.
    rule = F.col("rule")
    starts = F.length(rule) - F.coalesce(F.nullif(F.instr(rule, "/"), F.lit(0)), F.length(rule) + 1) + 1
    lengths = [r.n for r in entries.where("rule is not null").select(starts.alias("n")).distinct().collect()]
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))

    def tries_of(n: int) -> Column:
        start = F.substring("path", 1, n)
        return F.when(F.length("path") >= n, F.transform(domains, lambda domain: _rule_key(domain, start)))

    addresses = pages.where("url is not null").select("url").distinct()
    keys = F.flatten(F.array_compact(F.array(F.array(_address_key(F.col("url"))), *map(tries_of, lengths))))
    lookups = (
        addresses.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .where("host != '' or path != ''")
        .select("url", F.explode(keys).alias("key"))
    )
    possible = lookups.where(may_be_listed(*_word_and_bits(F.xxhash64("key"), len(held))))
    order = F.struct(rule.isNotNull().alias("is_rule"), F.length(rule).alias("length"), rule.alias("rule"), "verdict")
    decided = possible.join(entries, "key").groupBy("url").agg(F.max(order).alias("best"))
    return pages.select("page_id", "url").join(decided, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )


def flagged_addresses(pages: DataFrame, words: list[str] = INSULTS, at_least: int = MIN_INSULTS) -> DataFrame:
    """Addresses of the pages that hold several different words of a list."""
    held = reduce(Column.__add__, [F.contains(F.lower("html"), F.lit(w)).cast("int") for w in words])
    return pages.where(held >= at_least).select("url")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the addresses of all pages by the rules and by a list made from flagged pages."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    path = run_folder(spark, "url-entries")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    listed_entries(rules, flagged_addresses(pages)).write.parquet(path)
    return judge_urls(pages, spark.read.parquet(path))
