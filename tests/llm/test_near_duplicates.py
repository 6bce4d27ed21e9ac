"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from filingpulse.llm import near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain(texts, k):
    """Groups from all pairs; also says that no pair lies so near the threshold that MinHash may miss it alone."""
    sets, group = [shingle_set(t, k) for t in texts], list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("k", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, documents, k):
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "two", "a b", "A  B", "b a"]
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.randrange(3, 200))
        for _ in range(rng.choice([1, 1, 2, 4, 25])):
            if rng.random() < 0.3:
                text = text.copy()  # drift away from the first text, so that groups are chains
            near = text if rng.random() < 0.5 else text.copy()
            for _ in range(rng.randrange(1 + len(text) // 25)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(documents(texts), k).collect()}
    want = plain(texts, k)
    assert [got[i] for i in range(len(texts))] == want
    assert 5 < sum(g != i for i, (_, g) in enumerate(want)) < len(texts)


def test_one_of_each_group_stays_with_its_columns(spark, documents):
    df = documents(["a b c d e f", "x", "A b c d e f", None, None]).selectExpr("*", "1 as component_id", "2 as id")
    kept = near_duplicates.drop_duplicates(df.unionAll(df))
    assert sorted(kept.columns) == sorted(df.columns)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
    assert near_duplicates.drop_duplicates(df.limit(0)).count() == 0


def test_documents_without_an_own_id_are_told_by_text(spark, documents):
    rows = [(None, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (None, ""), (None, None)]
    rows += [(1, "m n o p q r"), (1, "s t u v w x"), (2, "A B C D E F"), (3, "m n o p q r"), (4, ""), (4, "")]
    kept = near_duplicates.drop_duplicates(documents([(i, text, "a") for i, text in rows])).collect()
    want = [(None, ""), (None, None), (None, "g h i j k l"), (1, "m n o p q r"), (1, "s t u v w x"), (2, "A B C D E F"), (4, "")]
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(want, key=repr)


def test_bounds_keep_similar_pairs():
    bounds = near_duplicates.least_matches(80)
    assert all(0 < needed < 0.8 * n for n, needed in bounds)
    assert bounds == sorted(bounds)


def test_very_large_unrelated_sets_share_no_bucket():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 1 << 40, 300_000))) for _ in range(2)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["doc_id", "text"])
    signed = pa.Table.from_batches(near_duplicates._signatures(2)([batch])).select(["doc_id", "signature"])
    buckets = pa.Table.from_batches(near_duplicates._buckets(signed.to_batches()))["bucket"].to_pylist()
    assert len(set(buckets)) == len(buckets) == 2 * near_duplicates.BANDS
