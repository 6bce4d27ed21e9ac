"""URL verdicts against a plain-Python reading of the rules and the list."""

from __future__ import annotations

import random
import re

import pytest

from filingpulse.llm import url_filters


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def plain(url, rules, blocked):
    host, path = parts(url)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if url in blocked else "allow"


@pytest.mark.parametrize("max_words", [url_filters.MAX_WORDS, 1])
def test_verdicts(spark, max_words):
    # Made-up addresses; with a filter of one word nearly every lookup passes and the join decides alone.
    rng = random.Random(6)
    hosts = ["example.com", "www.Example.com", "a.b.example.com", "xcom", "com", "t.example.net", "NET", "net", "", "a.org", "Éa.org", "a..com"]
    paths = ["", "/", "/en/", "/en", "/en/x", "/es/1/", "/fr/", "/EN/", "/en/a://b"]
    tails = ["", "?q=/en/", "#top", "?utm_source=x&page=2#a"]
    urls = [None, "", "example.com/en/", "://", "x://", "a://b://net/es/", "http://a\nb.com/en/\n?"]
    urls += [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(tails)}" for _ in range(600)]
    blocked = ["https://a.org/es/1/", "http://t.example.net/"]
    same = {u for u in urls if u and re.fullmatch(r"[a-z]*://(a\.org/es/1/?|t\.example\.net/?)(#top)?", u)}
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, verdict string")
    entries = url_filters.listed_entries(rules, spark.createDataFrame([(u,) for u in [*blocked, None]], "url string"))
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge_urls(pages, entries, max_words).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == plain(url, url_filters.RULES, same), url


def test_canonical_form(spark):
    urls = ["http://www.A.org/x/?utm_source=f&page=2&ref=q#t", "https://a.org/x?page=2", "https://a.org/x?page=2&utm_id"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filters.canonical(url_filters.F.col("url"))).collect()
    assert {r[0] for r in rows} == {"a.org/x?page=2"}


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert url_filters.judge_pages(spark, scratch).count() == 0
