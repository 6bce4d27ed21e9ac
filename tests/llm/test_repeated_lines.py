"""Deleted lines against a plain search for earlier runs."""

from __future__ import annotations

import random

from filingpulse.llm import repeated_lines


def plain(texts):
    seen, gone = set(), []
    for text in texts:
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        cut = set()
        for i in range(len(lines)):
            runs = [tuple(lines[i : i + 2])] if i + 2 <= len(lines) else []
            runs += [(lines[i],)] if len(lines[i].split()) >= 5 else []
            for run in runs:
                cut |= set(range(i, i + len(run))) if run in seen else set()
                seen.add(run)
        gone.append(cut)
    return gone


def test_deleted_lines_equal_a_plain_search(spark, documents):
    rng = random.Random(9)
    pool = [f"line {i}" for i in range(60)] + ["", " ", "\t"] + [" ".join(f"{i}w{j}" for j in range(48 + i)) for i in range(6)]
    pool += [" ".join(f"{i}v{j}" for j in range(3 + i)) for i in range(6)]
    texts = [None, "", "\n\n", "line 1", "line 1\nline 1\nline 1\nline 1"]
    texts += ["\n".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(150)]
    rows = [(3 * i, t, "a") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(documents(rng.sample(rows, len(rows)))).collect()}
    want = plain(texts)
    assert sum(map(len, want)) > 50
    for i, text in enumerate(texts):
        assert got[3 * i].n_removed == len(want[i])
        assert got[3 * i].text == (text and repeated_lines.without_lines(text, want[i]))


def test_a_notice_between_differing_lines_stays_once(spark, documents):
    notice = "Please read the terms of use"
    rows = repeated_lines.drop_repeated_lines(documents([f"before {i}\n{notice}\nafter {i}" for i in range(3)])).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert texts == {0: f"before 0\n{notice}\nafter 0", 1: "before 1\nafter 1", 2: "before 2\nafter 2"}


def test_repeated_rows_and_no_rows(spark, documents):
    df = documents([(1, "a\nb\nc", "s"), (2, "x\na\nb", "s")]).selectExpr("*", "1 as runs")
    rows = repeated_lines.drop_repeated_lines(df.unionAll(df)).collect()
    assert sorted(map(tuple, rows)) == [(1, "a\nb\nc", 0)] * 2 + [(2, "x", 2)] * 2
    assert repeated_lines.drop_repeated_lines(df.limit(0)).count() == 0
