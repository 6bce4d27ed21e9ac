"""Deleted bytes against a plain search for earlier 100-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from filingpulse.llm import repeated_passages
from filingpulse.llm.text_arrays import texts_of


def plain(rows):
    seen, out = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=False) if not g))
    return out


@pytest.mark.parametrize("common", [200_000, 3])
def test_deleted_bytes_equal_a_plain_search(spark, documents, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    rng = random.Random(7)
    def word():
        return "".join(rng.choices("abcdeé ", k=rng.randrange(1, 9)))

    passages = ["".join(word() for _ in range(rng.choice([5, 20, 25, 40, 120]))) for _ in range(25)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, "This " * 70, "y" * 101]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(passages) if rng.random() < 0.6 else "".join(word() for _ in range(30))
            at = rng.randrange(len(part))
            parts.append(rng.choice([part, part[at:], part[:at], part[:at] + "#" + part[at:]]))
        texts.append("".join(parts))
    rows = [(7 * i - 40, t, "a") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.drop_repeated_passages(documents(rows)).collect()}
    want = plain(rows)
    assert sum(w[1] > 0 for w in want.values()) > 40
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got == want


def test_pieces_of_a_common_phrase_are_spread(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON", 100)
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    rng = random.Random(5)
    phrase = "a phrase that stands in every one of these texts, each time with other words around it"
    texts = ["".join(rng.choices("abcdefgh ", k=90)) + phrase + "".join(rng.choices("abcdefgh ", k=90)) for _ in range(300)]
    common = repeated_passages.common_anchors(documents(texts))
    assert len(common)
    pieces = repeated_passages.find_pieces(texts_of(pa.array(texts)), np.arange(300))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(300), "text": texts})
    largest = 0
    for row in pa.Table.from_batches(repeated_passages._dealt(50, common)([batch])).to_pylist():
        dealt = np.frombuffer(row["pieces"], pieces.dtype)
        largest = max(largest, np.isin(dealt["anchor"], common).sum())
    assert 0 < largest < np.isin(pieces["anchor"], common).sum() / 10


def test_repeated_rows_lose_nothing_to_each_other(spark, documents):
    rng = random.Random(3)
    own, copied = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
    rows = [(1, own, "a"), (2, copied, "a"), (3, own[:50] + copied, "a")]
    twice = documents(rows + rows[:1])  # in one batch, and in others
    got = repeated_passages.drop_repeated_passages(twice.unionAll(documents(rows))).collect()
    want = plain(rows)
    assert want[1][1] == want[2][1] == 0 < want[3][1]
    assert len(got) == 7
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id] for r in got)


def test_no_documents(spark, documents):
    assert repeated_passages.drop_repeated_passages(documents(["a"]).limit(0)).count() == 0
