"""Near-duplicate documents: link texts whose word shingles overlap, and group linked texts.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold (100 * shared >= percent * united). Groups are the connected
components of all links. The search works in these steps:

1. Each document gets its set's MinHash signature. Documents with equal sets
   are one from here on, so a text copied a million times costs one row.
2. Bands of the signature put similar sets into common buckets. At the
   threshold a pair shares no bucket with a probability of about 1e-5.
3. Candidates are verified in sequence: signatures are compared in batches, and
   a pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold is below ``MISS``. Survivors are compared on full sets.

Pairs within a bucket are not emitted, so that work grows with the number of
documents and not with the square of a group. First each set is compared with
one pivot of each of its buckets, and its likeliest pair is verified. Linked sets
are one group from then on. Where sets of a bucket still lie in different groups,
nearly all of a large bucket is one group by now. Buckets with the same main group
form a family, and the sets outside the main group are compared with all others of
the family. Both sides are cut into blocks, a task compares one block with another,
and only links leave it. So no link within a bucket is lost; the cost is the size
of a family times the number of its sets outside the main group.

Words are stretches without space or the control characters from tab to carriage
return, with A-Z in lower case. A text of fewer words than a shingle gives its
whole sequence as its only shingle. A text without words, or a null one, is
linked with nothing. Repeated rows are copies of each other. Links, groups and
fingerprints stay in tables in the shared folder; the driver sees only counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import Texts, find_words, hashes, mix, shingles, slices, texts_of
from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_SIMILAR_PERCENT = 80
BANDS, ROWS = 30, 5
#: Greatest posterior probability of being similar enough at which a candidate is dropped.
MISS = 1e-6
#: Signature values compared before each decision.
STEP = 25
#: Bits of the filter that keeps texts which no comparison needs out of a shuffle: at most 262,144 rows to broadcast.
FILTER_BITS = 1 << 24
#: Sets on each side of a block comparison, about, and their shingles, about, unless one set has more.
BLOCK = 500
BLOCK_SHINGLES = 1_000_000

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)) | np.uint64(1)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder and go on from there."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` of ``ids``, which come once each.

    A hash filter of fixed size drops most other rows where they are read. With
    very many ids it lets more rows pass; the join after it is exact.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.floor(slot / 64).alias("word"), (slot % 64).cast("int")
    words = ids.select(word, F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    # A semi join would be moved below the filter, and all texts would be shuffled.
    likely = rows.select("*", word, bit.alias("bit")).join(F.broadcast(words), "word").where(F.getbit("bits", "bit") == 1)
    return likely.select(*rows.columns).join(ids, "doc_id").dropDuplicates(["doc_id"])


def _sets(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in one order for all texts, and where each text's begin."""
    words = find_words(texts)
    values, at = shingles(hashes(texts.sums(lower=True), words.start, words.end), words.first, k)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            values, at = _sets(texts, k)
            sizes = np.diff(at)
            some = sizes > 0
            signature = np.zeros((len(texts), len(_FACTORS)), np.uint16)
            keys = np.zeros((2, len(texts)), np.uint64)
            if some.any():
                starts = at[:-1][some]
                product = np.empty_like(values)
                for i, factor in enumerate(_FACTORS):
                    np.multiply(values, factor, out=product)
                    # The least value of a large set begins with zeros, so its bits are spread before some are kept.
                    signature[some, i] = mix(np.minimum.reduceat(product, starts)) >> np.uint64(48)
                keys[0, some] = np.add.reduceat(values, starts)
                keys[1, some] = np.add.reduceat(mix(values), starts)
            held = [s.tobytes() for s in signature]
            columns = [rows.column(0), pa.array(sizes), *map(pa.array, keys.view(np.int64)), pa.array(held, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "signature"])

    return run


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            signature = np.stack([np.frombuffer(x.as_buffer(), "<u2") for x in batch.column(1)]).astype(np.uint64)
            bands = signature.reshape(-1, BANDS, ROWS)
            value = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
            for i in range(ROWS):
                value = mix(value + bands[:, :, i])
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))
            yield pa.RecordBatch.from_arrays([pa.array(value.ravel().view(np.int64)), ids], ["bucket", "id"])


def least_matches(percent: int, miss: float = MISS) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) after each batch of a signature.

    With a uniform prior, m matches among n values give the similarity a
    Beta(m + 1, n - m + 1) posterior, whose upper tail is a binomial sum.
    """
    t, out = percent / 100, []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        tail, m = (1 - t) ** (n + 1), 0
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def _numbers(signatures: pa.Array) -> np.ndarray:
    """Signatures as the rows of a matrix."""
    return np.stack([np.frombuffer(x.as_buffer(), "<u2") for x in signatures])


def _survivors(a: np.ndarray, b: np.ndarray, bounds: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows at which no batch of signature values rules out that a and b are similar, and their matches."""
    left, matches, before = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, needed in bounds:
        matches[left] += (a[left, before:n] == b[left, before:n]).sum(axis=1)
        left, before = left[matches[left] >= needed], n
    return left, matches[left]


def _promising(percent: int) -> Callable:
    """Pairs that no batch of signature values rules out, with the number of matches."""
    bounds = least_matches(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, matches = _survivors(_numbers(batch.column(2)), _numbers(batch.column(3)), bounds)
            at = pa.array(left)
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(matches)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "matches"])

    return run


def _similar(k: int, percent: int) -> Callable:
    """Pairs whose full sets are similar, from rows of ``a, b, text, other``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            sides = [_sets(side, k) for side in (texts, texts_of(rows.column(3)))]
            sizes = [np.diff(at) for _, at in sides]
            values = np.concatenate([values for values, _ in sides])
            pair = np.concatenate([np.repeat(np.arange(len(texts)), size) for size in sizes])
            order = np.lexsort((values, pair))
            values, pair = values[order], pair[order]
            twice = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
            shared = np.bincount(pair[1:][twice], minlength=len(texts))
            good = 100 * shared >= percent * (sizes[0] + sizes[1] - shared)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"]).filter(pa.array(good))

    return run


def _linked_blocks(k: int, percent: int) -> Callable:
    """Links between outer and inner sets of a cell, only as many as it takes to join their groups."""
    bounds = least_matches(percent)

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        found = [_sets(texts, k) for _, texts in slices(cell.to_batches())]
        size = np.concatenate([np.diff(at) for _, at in found])
        held, code = np.unique(np.concatenate([values for values, _ in found]), return_inverse=True)
        first = np.append(0, np.cumsum(size))
        is_inner = cell["inner"].to_numpy()
        signature = _numbers(cell["signature"])
        group = np.array(cell["group"].combine_chunks().dictionary_encode().indices)
        inner = np.flatnonzero(is_inner)
        inner_code, inner_first = code[np.repeat(is_inner, size)], np.cumsum(size[inner]) - size[inner]
        inner_signature = signature[inner]
        mark, links = np.zeros(len(held), bool), [np.zeros((0, 2), np.int64)]
        for x in np.flatnonzero(cell["outer"].to_numpy()) if len(inner) else ():
            left, _ = _survivors(np.broadcast_to(signature[x], inner_signature.shape), inner_signature, bounds)
            left = left[group[inner[left]] != group[x]]
            if len(left):
                own = code[first[x] : first[x + 1]]
                mark[own] = True
                shared = np.add.reduceat(mark[inner_code], inner_first, dtype=np.int64)[left]
                mark[own] = False
                linked = inner[left[100 * shared >= percent * (size[x] + size[inner[left]] - shared)]]
                linked = linked[np.unique(group[linked], return_index=True)[1]]
                links.append(np.stack([np.full(len(linked), x), linked], axis=1))
                group[np.isin(group, group[linked])] = group[x]
        return pa.table({end: cell["id"].take(pa.array(at)) for end, at in zip("ab", np.concatenate(links).T, strict=True)})

    return run


def connected(links: DataFrame) -> DataFrame:
    """``id, group`` for every end of the links ``a, b``: the smallest id it reaches."""
    both = _stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    groups = _stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("group")), "groups")
    while True:
        near = both.join(groups, both.b == groups.id).groupBy("a").agg(F.min("group").alias("near"))
        lower = groups.join(near, groups.id == near.a).select("id", F.least("group", "near").alias("group"), F.col("group").alias("old"))
        # Follow the new group to its own group, which halves the distance to go.
        onward = groups.select(F.col("id").alias("next"), F.col("group").alias("further"))
        moved = lower.join(onward, lower.group == onward.next).select("id", F.least("group", "further").alias("group"), "old")
        moved = _stored(moved, "groups")
        groups = moved.select("id", "group")
        if moved.where("group != old").isEmpty():
            return groups


def _pivot(bucket: str) -> Column:
    """One id of each bucket, another one in each bucket that holds the same ids."""
    return F.min(F.struct(F.xxhash64(bucket, "id"), F.col("id"))).getField("id")


def _in_order(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _cells(mixed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets of buckets with several groups, dealt to the cells in which blocks of them are compared.

    Each ``outer`` set of a family, which is one outside the main group, meets
    every set of the family as an ``inner`` one in one cell. A set that is both
    in a cell comes there once. ``sizes`` has the ``n_shingles`` of each ``id``.
    """
    held = mixed.groupBy("bucket", "group").agg(F.count("*").alias("held"))
    main = held.groupBy("bucket").agg(F.max(F.struct("held", "group")).getField("group").alias("family"))
    members = mixed.join(main, "bucket").select("family", "id", "group").distinct().join(sizes, "id")
    outside = F.col("group") != F.col("family")

    def blocks_of(some: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(some) / BLOCK, F.sum(F.when(some, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES))

    blocks = [blocks_of(F.lit(True)).alias("inner_blocks"), blocks_of(outside).alias("outer_blocks")]
    members = members.join(members.groupBy("family").agg(*blocks), "family")

    own = [F.pmod(F.xxhash64("id"), f"{side}_blocks").alias(f"{side}_block") for side in ("inner", "outer")]
    every = [F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)).alias(f"{side}_block") for side in ("inner", "outer")]
    columns = ["family", "id", "group", "inner_block", "outer_block"]
    inner = members.select("*", own[0], own[1].alias("own"), every[1])
    outer = members.where(outside).select("*", own[0].alias("own"), own[1], every[0])
    return inner.select(*columns, F.lit(True).alias("inner"), (outside & (F.col("own") == F.col("outer_block"))).alias("outer")).unionByName(
        outer.where("own != inner_block").select(*columns, F.lit(False).alias("inner"), F.lit(True).alias("outer"))
    )


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that lie in different groups, with ``group_a`` and ``group_b``."""
    for end in "ab":
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}")), end)
    return pairs.where("group_a != group_b")


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after adding links between their members. ``groups`` has every id."""
    merged = connected(_apart(links, groups).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    merged = merged.select(F.col("id").alias("group"), F.col("group").alias("merged"))
    return _stored(groups.join(merged, "group", "left").select("id", F.coalesce("merged", "group").alias("group")), "groups")


def duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row; the component is the smallest ``doc_id`` of the group."""
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    layout = f"doc_id {kind}, n_shingles long, key_a long, key_b long, signature binary"
    signed = _stored(texts.mapInArrow(_signatures(shingle_words), layout), "signatures")
    same_set = ["n_shingles", "key_a", "key_b"]
    classes = _stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id")), "shingle-sets")
    signatures = signed.join(classes.select(F.col("id").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("id"), "n_shingles", "signature")
    signatures = _stored(signatures.dropDuplicates(["id"]), "set-signatures")

    members = signatures.select("id", "signature").mapInArrow(_buckets, f"bucket long, id {kind}")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), _pivot("bucket").alias("pivot")).where("n > 1")
    members = _stored(members.join(shared, "bucket"), "buckets")

    def promising(pairs: DataFrame) -> DataFrame:
        ends = [signatures.select(F.col("id").alias(end), F.col("signature").alias(f"signature_{end}")) for end in "ab"]
        joined = pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "signature_a", "signature_b")
        return _stored(joined.mapInArrow(_promising(percent), f"a {kind}, b {kind}, matches long"), "candidates")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = _stored(pairs, "pairs")
        needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        held = texts_with(needed)
        joined = pairs.join(held.withColumnRenamed("id", "a"), "a").join(held.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
        joined = joined.select("a", "b", "text", "other")
        return _stored(joined.mapInArrow(_similar(shingle_words, percent), f"a {kind}, b {kind}"), "links")

    def texts_with(ids: DataFrame) -> DataFrame:
        return _rows_of(texts, ids).withColumnRenamed("doc_id", "id")

    stars = promising(_in_order(members.where("id != pivot"), "id", "pivot"))
    ends = stars.select(F.col("a").alias("id"), "*").unionAll(stars.select(F.col("b").alias("id"), "*"))
    likeliest = ends.groupBy("id").agg(F.max(F.struct("matches", "a", "b")).alias("best")).select("best.a", "best.b").distinct()
    groups = _merge(signatures.select("id", F.col("id").alias("group")), similar(likeliest))

    # Buckets whose members still lie in different groups.
    placed = members.select("bucket", "id").join(groups, "id")
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    cells = _stored(_cells(placed.join(mixed.select("bucket"), "bucket"), signatures.select("id", "n_shingles")), "cells")
    held = signatures.select("id", "signature").join(texts_with(cells.select(F.col("id").alias("doc_id")).distinct()), "id")
    cells = cells.join(held, "id").groupBy("family", "inner_block", "outer_block")
    links = cells.applyInArrow(_linked_blocks(shingle_words, percent), f"a {kind}, b {kind}")
    groups = _merge(groups, _stored(links, "links"))

    found = classes.join(groups, "id").select(*same_set, "group")
    return signed.join(found, same_set, "left").select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Copies are told by their texts, so rows that share a ``doc_id`` but not the
    text are documents of their own, and a null ``doc_id`` is one like any other,
    after all others. Texts without words are copies of nothing: of these, only
    repeated rows with a ``doc_id`` go.
    """
    text = F.coalesce("text", F.lit(""))
    digest, filled = F.unhex(F.md5(text)).alias("digest"), text.rlike(r"[^\x20\x09-\x0D]")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", digest, filled.alias("filled"))  # so that no name can clash
    groups = duplicate_groups(documents.where(filled).select(digest.alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("digest"), F.col("component_id").alias("group")).distinct()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    texts = rows.where("filled").groupBy("digest").agg(F.min(place).alias("place"))
    first = texts.join(groups, "digest").groupBy("group").agg(F.min(F.struct("place", "digest")).alias("first"))
    first = _stored(first.select(F.col("first.place.doc_id").alias("id"), F.col("first.digest").alias("own")), "first-documents")
    kept = rows.where("filled").join(first, (F.col("digest") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    kept = kept.unionAll(rows.where("not filled and doc_id is not null")).dropDuplicates(["doc_id", "digest"])
    return kept.unionAll(rows.where("not filled and doc_id is null")).select("row.*")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document on shingles of two words, and whether the document stays."""
    groups = duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
