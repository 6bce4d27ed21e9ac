"""Quality rules against a plain-Python statement of each count."""

from __future__ import annotations

import random
import re

from filingpulse.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, p in enumerate(phrases) if phrases.count(p) > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)), len(covered), failed,
    )


def odd_texts():
    # Made-up texts with unusual white space, characters and repeats.
    rng = random.Random(5)
    some = ["ab", "é", "ü#", "x|y", " ", "　z", "𝄞", "end."]
    texts = [None, "", " ", "\n\n", "one", "a b c d e " * 4, "same line here\n" * 3, "\t\x0b\x0c\r x", "é" * 9]
    for _ in range(120):
        joined = "".join(rng.choice(some) + rng.choice([" ", "  ", "\n", "\t", "\r\n", ""]) for _ in range(rng.randrange(60)))
        texts.append(joined)
    return texts


def test_counts_match_plain_python(spark, documents):
    texts = odd_texts()
    got = {r.doc_id: r for r in quality.quality_measures(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert not (r.kept and r.base_failed)


def test_prose_stays_and_junk_goes(spark, documents):
    rng = random.Random(1)
    syllables = ["ka", "lo", "mi", "ren", "tas", "vor", "ul", "ine", "shu", "bred", "qua", "zi", "po", "dern"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, weights=[1 / (i + 20) for i in range(3000)], k=n))

    noise = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) + " " * (rng.random() < 0.2) for _ in range(4000))
    loop = " ".join(f"item {i % 7} of list {i}" for i in range(3000))  # no phrase repeats as a whole, the text does
    half = prose(3000) + " " + " ".join(f"row{i}=0000000000000000000000000000000000" for i in range(900))
    got = {r.doc_id: r for r in quality.quality_measures(documents([prose(40), prose(400), prose(9000), noise, loop, half])).collect()}
    assert [got[i].kept for i in range(6)] == [True, True, True, False, False, False]
    assert not got[4].base_failed


def test_filter_keeps_whole_rows_and_other_columns(spark, documents):
    df = documents(["word " * 3, " ".join(f"w{i * i}x" for i in range(50)), None]).selectExpr("*", "1 as kept", "'x' as ratio")
    kept = quality.keep_good(df)
    assert kept.schema == df.schema
    assert [r.doc_id for r in kept.collect()] == [1]
    assert quality.keep_good(df.limit(0)).count() == 0
