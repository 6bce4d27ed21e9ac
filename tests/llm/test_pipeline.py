"""The whole way from documents to token files, on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

ITEM = "which of these seven rivers reaches the northern sea first"


def prose(seed):
    """Made-up text that passes the quality rules."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ren", "ta", "vor", "su", "del"], k=rng.randrange(1, 4))) for _ in range(120)]
    return " ".join(words)


def test_each_stage_takes_effect(spark, documents, scratch):
    rows = [(i, prose(i), "ab"[i % 2]) for i in range(20)]
    rows += [(100, prose(0), "a"), (101, prose(1) + " more", "b"), (102, f"{prose(50)} {ITEM} {prose(51)}", "a")]
    rows += [(103, None, "a"), (104, "", None), (105, "too short", "b"), (None, prose(60), None), rows[2], rows[2]]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} <= {*range(20), None} and len({r.doc_id for r in found}) > 10
    assert all(r.n_tokens > 100 for r in found)
    starts = sorted((r.start, r.n_tokens) for r in found)
    assert [s for s, _ in starts] == [sum(n for _, n in starts[:i]) for i in range(len(starts))]


def test_no_documents(spark, documents, scratch):
    documents(["x"]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
