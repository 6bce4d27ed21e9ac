"""Fingerprints and their search against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from filingpulse.llm import fingerprints

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix a vexing brew of jade"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    votes = [0] * 64
    for word, after in zip(words, [*words[1:], None]):
        value = xxhash.xxh64_intdigest(word.encode(), 42)
        if after is not None:
            value = xxhash.xxh64_intdigest(after.encode(), value)
        for i in range(64):
            votes[i] += len(word) if value >> i & 1 else -len(word)
    return sum(1 << i for i, vote in enumerate(votes) if vote > 0)


def results(spark, documents, folder) -> list:
    documents.write.parquet(f"{folder}/documents.parquet")
    return fingerprints.fingerprint_documents(spark, folder).collect()


def test_fingerprints_and_edited_texts(spark, documents, scratch):
    texts = [PROSE, PROSE, "", None, "a", "äöü ß " * 5, " lead\tand trail ", "x y z " * 1000, PROSE + " end", "#"]
    rows = [(100 - 7 * i, text, "a") for i, text in enumerate(texts)]
    clashing = documents(rows).selectExpr("*", "1 AS key", "2 AS fingerprint", "3 AS edited", "4 AS sha256")
    found = {r["doc_id"]: r for r in results(spark, clashing, scratch)}
    assert len(found) == len(rows)
    for i, (doc_id, text, _) in enumerate(rows):  # ids descend already
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        own, changed, following = map(plain_fingerprint, (text, edited, after))
        r = found[doc_id]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (int(r["fingerprint"], 16), int(r["edited_fingerprint"], 16)) == (own, changed)
        assert r["near_edited"] == pytest.approx(1 - (own ^ changed).bit_count() / 64)
        assert r["near_next"] == pytest.approx(1 - (own ^ following).bit_count() / 64)
    alike = [k for k, t, _ in rows if k != 100 and (plain_fingerprint(t) ^ plain_fingerprint(PROSE)).bit_count() <= 3]
    assert found[100]["n_near"] == len(alike) >= 1
    assert all(r["n_near"] is None for k, r in found.items() if k % 50)


def test_null_ids_repeated_rows_and_a_single_document(spark, documents, scratch):
    rows = [(3, PROSE, "a"), (3, PROSE, "a"), (3, "other words", "a"), (None, "no id", "a"), (None, None, "a")]
    found = results(spark, documents(rows), f"{scratch}/odd")
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (0, 5), (3, 11), (3, len(PROSE))]
    (alone,) = results(spark, documents([(50, "abcdef", "a")]), f"{scratch}/one")
    assert alone["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and alone["n_near"] == 0
    assert results(spark, documents([]), f"{scratch}/none") == []


def test_search_finds_every_fingerprint_within_the_radius(spark):
    draw = random.Random(5)
    centers = [draw.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    values = set(centers)
    for center in centers:
        for flips in range(1, 7):
            for _ in range(5):
                values.add(center ^ sum(1 << i for i in draw.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    index = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    queries = index.where(F.pmod("fingerprint", F.lit(3)) == 0)
    asked = [r[0] for r in queries.collect()]
    expected = {(a, b) for a in asked for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = [tuple(r) for r in fingerprints.within_radius(queries, index).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > len(asked)
