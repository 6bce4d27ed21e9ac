"""License scans against plain Python searches over the same words."""

from __future__ import annotations

import random
import re

from filingpulse.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text):
    words, phrases, notices, before = words_of(text), [], [], 0
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        phrases += [(label, i) for i in range(len(words)) if words[i : i + len(own)] == own]
    for line in (text or "").split("\n"):
        held = words_of(line)
        for notice, label in licenses.NOTICES:
            own = set(words_of(notice))
            if 100 * len(own & set(held)) >= 80 * len(own):
                notices.append((label, before, len(own & set(held)) / len(own)))
        before += len(held)
    return len(words), sorted(phrases), sorted(notices + wrapped(text))


def wrapped(text):
    """Notices in runs of lines, none of which has the notice alone."""
    longest, out, before = max(len(words_of(n)) for n, _ in licenses.NOTICES), [], 0
    lines = [words_of(line) for line in (text or "").split("\n")]

    def run(i):
        held, j = lines[i], i + 1
        while j < len(lines) and lines[i] and lines[j] and len(held) - len(lines[i]) < longest - 1:
            held, j = held + lines[j], j + 1
        return set(held), j

    for i, line in enumerate(lines):
        held, end = run(i)
        for notice, label in licenses.NOTICES:
            own = set(words_of(notice))
            shared = len(own & held)
            following = len(own & run(i + 1)[0]) if end > i + 1 else 0
            alone = any(100 * len(own & set(x)) >= 80 * len(own) for x in lines[i:end])
            if 100 * shared >= 80 * len(own) and shared > following and not alone:
                out.append((label, before, shared / len(own)))
        before += len(line)
    return out


def test_wrapped_notices(spark, documents):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "Some code.\r\nPermission is hereby granted,\r\nfree of charge, to any\r\nperson obtaining a copy\r\nof this software",
        "Permission is hereby granted, free of charge,\n\nto any person obtaining a copy of this software",
    ]
    found = {r.doc_id: [(n.label, n.word) for n in r.notices] for r in licenses.scan_licenses(documents(texts)).collect()}
    assert [found[i][:1] for i in range(4)] == [[("bsd", 0)], [("mpl-2.0", 0)], [("mit", 2)], []]
    assert all(len(f) <= 1 for f in found.values())


def test_scan_equals_plain_search(spark, documents, scratch):
    # Made-up documents from license words, some notices with words left out or moved.
    rng = random.Random(8)
    pool = [w for notice, _ in licenses.NOTICES for w in notice.split()] + ["É", "cc", "BY", "all", "rights", "reserved", "a-b"]
    texts = [None, "", "\n", "CC BY", "cc\nby", "all rights reserved all rights reserved.", "ALL  RIGHTS-RESERVED"]
    for _ in range(250):
        lines = []
        for _ in range(rng.randrange(6)):
            line = rng.choice(licenses.NOTICES)[0].split() if rng.random() < 0.5 else rng.choices(pool, k=rng.randrange(15))
            if len(line) > 2 and rng.random() < 0.6:
                line.pop(rng.randrange(len(line)))
                rng.shuffle(line)
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    df = documents(texts)
    got = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, sorted(map(tuple, r.phrases)), sorted(map(tuple, r.notices))) == plain(text), text
    df.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in licenses.label_licenses(spark, scratch).collect()}
    assert tuple(rows[0]) == (0, 0, 0, None, None, "", "", 0.0)
    assert tuple(rows[5])[1:] == (6, 2, 0, 3, "reserved", "reserved", 1.0)
    assert licenses.scan_licenses(df.limit(0)).count() == 0
