"""Collocations against counting in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from filingpulse.llm import collocations
from filingpulse.llm.collocations import CountAutomaton, summed


def brute_force(texts) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        longer = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], a)
        rows = []
        for p, a in candidates.items():
            if 100 * longer[p] >= 50 * a and longer[p]:
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:2000], start=1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(3)
    words = ["New", "york", "CITY", "the", "the", "a", "größe", "ÄRGER", "x\x1fy", "of", "b", "c-d", "#"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " ; "]
    rows = [("".join(draw.choice(words) + draw.choice(gaps) for _ in range(40)), draw.choice(["en", "de", None])) for _ in range(400)]
    fixed = [("in new York city halls", "en")] * 50 + [("rare words only here", "fr"), ("", "en"), (None, "en"), (" . ", None)]
    return rows + fixed + [("long long ago " * 20000, "la"), ("only nine " * 9, "xx"), ("only ten. " * 10, "yy")]


def test_collocations_equal_plain_counting(spark, texts):
    df = spark.createDataFrame(texts, "text string, lang string")
    clashing = df.selectExpr("*", "1 AS phrase", "2 AS n", "3 AS part", "null AS doc_id").repartition(7)
    found = [tuple(r) for r in collocations.collocations(clashing).collect()]
    expected = brute_force(texts)
    assert len(found) == len(expected) and set(found) == expected and len(found) > 100


def test_counts_do_not_depend_on_how_texts_are_dealt(spark, texts):
    df = spark.createDataFrame(texts[:100], "text string, lang string")
    counted = [collocations.phrase_counts(df.repartition(n)).collect() for n in (1, 20)]
    found, again = ({(r["lang"], *r["phrase"]): r["n"] for r in rows} for rows in counted)
    assert found == again and len(found) == len(counted[1])


def test_no_documents_give_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 3_000_000_019, 5_000_000_029, 7_000_000_001
    rows = [("en", [1, 2], a), ("en", [1], left), ("en", [2], right)]
    (cut,) = collocations.scored_cuts(spark.createDataFrame(rows, "lang string, phrase array<long>, n long")).collect()
    assert (cut["l"], cut["r"], cut["score"]) == (left, right, 10**6 * a * a // (left * right))


def test_automata_hold_and_add_up_phrases():
    first = {(0, 0, 0): 9, (5, 0, 0): 2, (5, 6, 7): 1, (6, 6, 7): 1, (6, 7, 0): 4}
    second = {(5, 6, 0): 5, (6, 7, 0): 6, (8, 0, 0): 7, (8, 1, 0): 1, (8, 1, 1): 1}
    held = []
    for counts in (first, second, {}, {(0, 0, 0): 3}):
        phrases = np.array(sorted(counts), np.uint64).reshape(-1, 3)
        automaton = CountAutomaton.of(phrases, np.array([counts[p] for p in sorted(counts)], np.int64))
        held.append(automaton.phrases())
        assert {tuple(map(int, p)): n for p, n in zip(*held[-1])} == counts
    _, phrases, n = summed([], *map(np.concatenate, zip(*held[:2])))
    assert {tuple(map(int, p)): count for p, count in zip(phrases, n)} == dict(Counter(first) + Counter(second))


def test_counts_travel_in_few_bytes():
    rng = np.random.default_rng(5)
    words = np.append(np.uint64(0), rng.integers(1, 2**64, 500, np.uint64))
    phrases = np.unique(words[rng.integers(1, 501, (4000, 3))], axis=0)
    phrases = np.unique(np.concatenate([phrases, phrases * np.array([1, 1, 0], np.uint64)]), axis=0)
    counts = rng.integers(1, 200, len(phrases))
    held = CountAutomaton.of(phrases, counts).stored()
    back = {tuple(map(int, p)): n for p, n in zip(*CountAutomaton.restored(held).phrases())}
    assert back == {tuple(map(int, p)): n for p, n in zip(phrases, counts)}
    assert len(held) < 8 * len(phrases)

    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    assert collocations.key_counts([keys, keys[:50]]).nbytes < 6 * len(keys)
