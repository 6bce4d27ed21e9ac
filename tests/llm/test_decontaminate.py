"""Test items in documents, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from filingpulse.llm import decontaminate

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def contained(item, text):
    a, b = WORD.findall((item or "").lower()), WORD.findall((text or "").lower())
    k = min(5, len(a))
    if not k:
        return False
    own = {tuple(a[i : i + k]) for i in range(len(a) - k + 1)}
    held = {tuple(b[i : i + k]) for i in range(len(b) - k + 1)}
    return 100 * len(own & held) >= 80 * len(own)


def test_matches_equal_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ka", "lé", "mi", "9") for b in ("to", "ren", "x")]

    def words(n):
        return [rng.choice(vocabulary) + rng.choice(["", "", ".", ","]) for _ in range(n)]

    items = [" ".join(words(rng.choice([1, 3, 5, 6, 9, 20, 40]))) for _ in range(25)] + [None, "", "...", "ka to", "ka to"]
    texts = [None, "", "ka", "ka to", "KA, TO!"]
    for _ in range(120):
        text = words(rng.randrange(200))
        for item in rng.sample(items[:25], rng.randrange(3)):
            part = item.upper().split()
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "changed"
            text[rng.randrange(len(text) + 1) : 0] = part
        texts.append(" ".join(text))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.contained_items(documents(texts), benchmark).collect()
    got = sorted((r.doc_id, r.item_id) for r in rows)
    want = sorted((d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if contained(item, t))
    assert got == want and len(want) > 50
    kept = decontaminate.drop_contaminated(documents(texts).selectExpr("*", "n_chars as item_id"), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(range(len(texts))) - {d for d, _ in want})


def test_no_items_or_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contained_items(documents(["a b"]), none).count() == 0
    assert decontaminate.drop_contaminated(documents(["a b"]), none).count() == 1
    assert decontaminate.contained_items(documents(["a b"]).limit(0), none).count() == 0


def test_sketches_hold_what_a_match_cannot_miss(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for i, n in enumerate([1, 4, 5, 9, 14, 60, 700])]
    shingled = decontaminate.item_shingles(spark.createDataFrame([(t,) for t in texts], "text string"))
    sizes = {r.item: r.n_item for r in shingled.collect()}
    held = {}
    for row in decontaminate.sketches(shingled).collect():
        held.setdefault(row.item, []).append(row.needed)
    assert sorted(sizes.values()) == [1, 1, 1, 5, 10, 56, 696] and held.keys() == sizes.keys()
    for item, needed in held.items():
        may_miss = sizes[item] * 20 // 100
        assert set(needed) == {len(needed) - may_miss} and needed[0] >= 1
    assert len(held[max(sizes, key=sizes.get)]) < 696 // 1.5


def test_repeated_and_unnamed_documents(spark, documents):
    item = "one two three four five six seven"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, item)], "item_id long, text string")
    rows = [(7, f"so {item}", "a"), (7, f"so {item}", "a"), (7, "clean", "a"), (None, f"{item} so", "a"), (None, "clean", "a"), (None, None, "a")]
    found = decontaminate.contained_items(documents(rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.containment) for r in found) == [(0, 1, 1.0), (0, 2, 1.0), (7, 1, 1.0), (7, 2, 1.0)]
    kept = decontaminate.drop_contaminated(documents(rows).selectExpr("*", "1 as digest", "2 as row"), benchmark)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "clean"), (7, "clean")]
    assert kept.columns[-2:] == ["digest", "row"]
