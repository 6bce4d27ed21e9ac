"""Mixing: shares, limits and chances of the drawn copies."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from filingpulse.llm import mixing


def shared(sizes, weights, total, most=2):
    """Share a total by weight; what lies above a source's limit goes to the others."""
    targets, left = {}, dict(weights)
    while left:
        unit = (total - sum(targets.values())) / sum(left.values())
        above = [s for s in left if unit * left[s] > most * sizes[s]]
        for s in above:
            targets[s] = most * sizes[s]
            del left[s]
        if not above:
            return targets | {s: unit * w for s, w in left.items()}
    return targets


@pytest.fixture()
def tables(spark, documents, scratch):
    def store(rows):
        documents(rows).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return store


def test_targets_and_taken_words(spark, tables):
    rng = random.Random(4)
    many = {"b": 1500, "a": 900, None: 300, "é": 40, "Z": 700, "": 5, "blank": 3}
    rows = [(s, "" if s == "blank" else " ".join(["w"] * int(rng.lognormvariate(3, 1.2)))) for s, n in many.items() for _ in range(n)]
    rng.shuffle(rows)
    folder = tables([(i, text, s) for i, (s, text) in enumerate(rows)])
    got = mixing.mix_documents(spark, folder).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.taken <= 2 * r.size and (not r.size or r.taken % r.size == 0)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = shared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s], s
    again = mixing.mix_documents(spark, folder)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_chances_follow_the_preference(spark):
    sized = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.when(F.col("id") % 2 == 0, 3).otherwise(900).alias("size"))
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    plan = mixing.mixing_plan(sized, weights, total_percent=30)
    row = plan.collect()[0]
    assert row.whole == 0
    taken = sized.join(plan, "source").groupBy("size").agg(F.avg(mixing.copies(F.col("doc_id"), F.col("size"))).alias("share"))
    share = {r["size"]: r.share for r in taken.collect()}
    assert share[3] == pytest.approx(row.scale * 2, abs=0.015) and share[900] == pytest.approx(row.scale * 10, abs=0.015)


def test_mix_repeats_rows_and_keeps_columns(spark, documents):
    df = documents([(i, "a b c " * (i % 5), "s") for i in range(60)] + [(100, None, None)]).selectExpr("*", "1 as size", "2 as whole")
    out = mixing.mixed(df, spark.createDataFrame([("s", 1), (None, 1)], "source string, weight int"))
    assert out.columns == df.columns
    words = sum(r["n"] * 3 * (r["doc_id"] % 5) for r in out.groupBy("doc_id").agg(F.count("*").alias("n")).collect() if r["doc_id"] < 60)
    assert abs(words - 1.5 * 360) <= 12
    assert mixing.mixed(df.limit(0)).count() == 0
