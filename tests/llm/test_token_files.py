"""Token files: exact round trips, and ids equal to tokenizing each text alone."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filingpulse.llm import token_files
from filingpulse.llm.text_arrays import texts_of


@pytest.fixture(scope="module")
def vocabulary():
    return token_files.read_vocabulary()


def odd_texts(n=400):
    # Made-up texts with unusual white space and characters.
    rng = random.Random(2)
    parts = ["The", "it's", "don't", "é", "été", "ß", "1234", "x_1", "...", " ", " ", "中文", "😀", "'", "\x85", "<|endoftext|>", "\x1c", "Ā", "̀"]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", " \n", "\t", "", "\r\n", "   "]
    return ["", None, " ", "a", " a", "a ", "\n"] + ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(30))) for _ in range(n)]


def test_pieces_give_the_ids_of_whole_texts(vocabulary):
    texts = odd_texts(3000)
    ids, sizes = token_files.Encoder(vocabulary).encode(texts_of(pa.array(texts)))
    whole = Tokenizer.from_str(vocabulary)
    ends = np.cumsum(sizes)
    for text, a, b in zip(texts, ends - sizes, ends, strict=True):
        assert ids[a:b].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("most", [1, 200, 70_000, 2**24])
def test_block_round_trip(most):
    rng = np.random.default_rng(most)
    lengths = rng.integers(0, 900, 150)
    ids = (most * rng.random(lengths.sum()) ** 3).astype(np.uint32)
    if most == 70_000:  # ranks beyond two bytes
        ids = np.arange(lengths.sum(), dtype=np.uint32)
        lengths, ids = np.array([70_000]), np.arange(70_000, dtype=np.uint32)
    doc_ids = np.arange(len(lengths)) - 5
    back = token_files.decode_block(token_files.encode_block(doc_ids, lengths, ids))
    assert all((x == y).all() and len(x) == len(y) for x, y in zip(back, (doc_ids, lengths, ids), strict=True))


def test_files_hold_every_document_in_order(spark, documents, vocabulary, monkeypatch):
    texts = odd_texts()
    rows = [(3 * i - 50, t, "a") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    got = {r.doc_id: r for r in token_files.tokenize(documents(rows).repartition(5)).collect()}
    whole, start = Tokenizer.from_str(vocabulary), 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        want = (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(got[doc_id]) == want
        start += len(ids)
    assert len(got) == len(rows)


def test_memory_does_not_grow_with_a_batch(vocabulary):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(400)) for _ in range(1_250)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    encoder = token_files.Encoder(vocabulary)
    encoder.encode(texts_of(pa.array(texts[:10])))
    tracemalloc.start()
    blocks = list(token_files.blocks_of([batch], encoder, 0))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(b.column("n_tokens")[0].as_py() for b in blocks) == 501_250
    assert peak < 30e6


def test_no_documents(spark, documents):
    assert token_files.tokenize(documents(["a"]).limit(0)).count() == 0


def test_documents_without_id_come_first(spark, documents):
    big = 2**62 + 1
    rows = [(big, "one", "a"), (None, "two three", "a"), (None, "four", "a"), (-5, "", "a"), (0, "five", "a")]
    got = sorted(token_files.tokenize(documents(rows)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, -5, 0, big]
    assert [r.start for r in got[1:]] == [r.start + r.n_tokens for r in got[:-1]]
