"""Toxicity scores: accuracy on texts whose insults the training texts do not hold."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from filingpulse.llm import toxicity


def made_up(rng, toxic, endings):
    """A made-up text; toxic ones hold invented insults with the given endings."""
    words = ["".join(rng.choices(["ka", "lo", "mi", "ren", "ta", "vor", "é"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(30, 300))]
    for _ in range(toxic * max(2, len(words) // 25)):
        words[rng.randrange(len(words))] = rng.choice(["Grubnik", "zwolch"]) + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i % 2, made_up(rng, i % 2, ["", "a", "en", "s"])) for i in range(600)] + [(0, None), (0, "")]
    return toxicity.train(spark.createDataFrame(rows, "toxic int, text string"))


def test_unseen_spellings_are_found(spark, documents, model):
    rng = random.Random(2)
    texts = [made_up(rng, i % 2, ["ox", "ing", "ü", "ster"]) for i in range(400)] + [None, "", "ka", "x" * 50_000]
    scores = {r.doc_id: r.score for r in toxicity.score_texts(documents(texts), model).collect()}
    right = sum((scores[i] >= toxicity.THRESHOLD) == bool(i % 2) for i in range(400))
    assert right >= 380
    assert all(0 <= s <= 1 for s in scores.values()) and all(scores[i] < toxicity.THRESHOLD for i in range(400, 404))


def test_score_does_not_depend_on_the_other_rows(spark, documents, model):
    texts = [made_up(random.Random(i), i % 2, ["a"]) for i in range(20)]
    together = {r.doc_id: r.score for r in toxicity.score_texts(documents(texts), model).collect()}
    alone = toxicity.score_texts(documents(texts[7:8]), model).collect()[0].score
    assert alone == pytest.approx(together[7])


def test_a_few_insults_in_a_long_text_are_found(spark, documents, model):
    rng = random.Random(4)
    clean = [" ".join(made_up(rng, 0, [""]) for _ in range(20)) for _ in range(20)]
    toxic = []
    for text in clean:
        words = text.split()
        for _ in range(len(words) // 80):  # one word in 80 is an invented insult
            words[rng.randrange(len(words))] = rng.choice(["grubniks", "zwolchen"])
        toxic.append(" ".join(words))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(documents(clean + toxic), model).collect()}
    assert sum(scores[i] < toxicity.THRESHOLD for i in range(20)) >= 19
    assert sum(scores[i] >= toxicity.THRESHOLD for i in range(20, 40)) >= 19


def test_held_out_documents_are_found_at_every_length(spark):
    """On labelled documents that training does not see; about a sixth of them hold no insult at all."""
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    size = {r.doc_id: r.n_chars for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "n_chars").collect()}
    rows = toxicity.score_documents(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(r.predicted == (r.score >= toxicity.THRESHOLD) for r in rows)
    known = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    for low, high in ((0, 2000), (2000, 1 << 40)):
        part = [r for r in known if low <= (size[r.doc_id] or 0) < high]
        found = [r.predicted for r in part if labels[r.doc_id] == 1]
        flagged = [r.predicted for r in part if labels[r.doc_id] == 0]
        assert sum(found) >= 0.75 * len(found) and sum(flagged) <= 0.02 * len(flagged), (low, sum(found), len(found), sum(flagged), len(flagged))


def test_repeated_rows_other_columns_and_no_rows(spark, documents, model):
    df = documents(["grubnik zwolch", None]).selectExpr("*", "1 as score", "2 as toxic")
    rows = toxicity.score_texts(df.unionAll(df), model).collect()
    assert len(rows) == 4 and len({tuple(r) for r in rows}) == 2
    assert toxicity.score_texts(df.limit(0), model).count() == 0


def test_no_labels(spark, documents, scratch):
    documents(["some text", None]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert [(r.score, r.predicted) for r in toxicity.score_documents(spark, scratch).collect()] == [(0.5, 0)] * 2
