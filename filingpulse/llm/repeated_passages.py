"""Repeated passages: delete every stretch of 100 bytes that already occurred earlier.

A byte goes if it lies in a 100-byte string that also starts earlier: in a
document with a smaller ``doc_id``, or before in the same one. Matches never cross
documents, and strings are judged on the input, not on what is left of it.

A sorted suffix array of all texts finds all such strings, but a row for each
byte is too much to shuffle. Two steps keep it small without losing a match:

1. Each 100-byte window is represented by the 25 bytes in it with the smallest
   hash. Neighbouring windows mostly share these, so they form one piece. Pieces
   that are equal as a whole are found by their fingerprints.
2. Only pieces that share their 25 bytes with *different* pieces, as at the edges
   of copied passages, go through a suffix sort. Sampled splitters range-partition
   them by their leading bytes, and each partition sorts its windows by multikey
   quicksort: eight bytes at a time, and from one step to the next only among
   windows that are still equal. Equal leading bytes never part, so
   no match lies across a boundary.

A phrase that very many different texts hold would bring all of them to one task
in both steps. So such anchors are found on a sample first. Their pieces are dealt
by their own fingerprints, and their windows are compared by fingerprints that are
spread over all tasks.

A null text is empty. Rows with the same ``doc_id`` and text count as one
document: they lose the same bytes, and none because of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import Texts, hashes, mix, slices
from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

LENGTH = 100
ANCHOR = 25
#: Text whose pieces meet in one task.
BUCKET_BYTES = 8_000_000
#: Different pieces with one anchor from which they are spread over all tasks; a sort needs about 1 KB for each.
COMMON = 200_000
#: One in so many texts is read to find common anchors.
SAMPLED = 100

_PIECE = np.dtype([("anchor", "<u8"), ("piece", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4"), ("lead", "<i4")])

#: Marks in place of ``lead``: a stretch to delete, and a piece with a common anchor.
DELETED, SPREAD = -1, -2
STRETCHES = "doc_id long, start int, end int, lead int"


def find_pieces(texts: Texts, doc_ids: np.ndarray) -> np.ndarray:
    """The pieces of all texts: runs of windows with the same anchor. ``end`` is where the last window ends."""
    data, n = texts.data, len(texts.data)
    if n < LENGTH:
        return np.zeros(0, _PIECE)
    sums = texts.sums()
    at = np.arange(n - ANCHOR + 1)
    value = hashes(sums, at, at + ANCHOR)
    # The least hash of each window with its place in the low bits, by doubling spans.
    bits = np.uint64(n.bit_length())
    least, span, width = (value >> bits << bits) | at.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= texts.offsets[1:][text]
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    last = whole.copy()
    last[:-1] &= new[1:] | ~whole[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(last) + LENGTH
    out = np.zeros(len(start), _PIECE)
    anchor, text = anchor[start], text[start]
    out["anchor"], out["doc_id"], out["lead"] = value[anchor], doc_ids[text], anchor - start
    out["piece"] = mix(hashes(sums, start, end) + (anchor - start).astype(np.uint64))
    out["start"], out["end"] = start - texts.offsets[text], end - texts.offsets[text]
    return out


def _later(ordered: np.ndarray, *columns: str) -> np.ndarray:
    """Marks rows that equal the row before them in all given columns."""
    same = np.zeros(len(ordered), bool)
    same[1:] = np.logical_and.reduce([ordered[c][1:] == ordered[c][:-1] for c in columns])
    return same


def _by_place(pieces: np.ndarray, *first: str) -> np.ndarray:
    """Pieces in order, each place once: a repeated row has the same pieces at the same places, which are no copies."""
    ordered = pieces[np.lexsort((pieces["start"], pieces["doc_id"], *(pieces[c] for c in first)))]
    return ordered[~_later(ordered, "piece", "doc_id", "start")]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in slices(batches):
        pieces = find_pieces(texts, np.zeros(len(texts), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pieces[c]).view(np.int64)) for c in ("anchor", "piece")], ["anchor", "piece"])


def common_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors of about ``COMMON`` different pieces or more."""
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(_anchors, "anchor long, piece long").distinct().groupBy("anchor").agg(F.count("*").alias("n"))
    return np.array([r.anchor for r in counts.where(F.col("n") * SAMPLED >= COMMON).collect()], np.int64).view(np.uint64)


def _dealt(n_buckets: int, common: np.ndarray) -> Callable:
    """Pack the pieces by the bucket of their anchor, or by their own if the anchor is common. Repeats within a slice only pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            ordered = _by_place(find_pieces(texts, np.asarray(rows.column(0).cast(pa.int64()))), "piece")
            again = _later(ordered, "piece")
            moved = ordered["start"][again], ordered["doc_id"][again]
            repeats, ordered = ordered[again], ordered[~again]
            dealt_by = np.where(np.isin(ordered["anchor"], common), ordered["piece"], ordered["anchor"])
            bucket = (dealt_by % np.uint64(n_buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            filled = np.flatnonzero(np.diff(cuts))
            blobs = [ordered[order[cuts[b] : cuts[b + 1]]].tobytes() for b in filled]
            columns = [pa.array(filled, pa.int32()), pa.array([False] * len(filled)), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "repeats", "pieces"])
            if len(moved[0]):
                spread = int(moved[0].sum() + moved[1].sum()) % n_buckets
                columns = [pa.array([spread], pa.int32()), pa.array([True]), pa.array([repeats.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "repeats", "pieces"])

    return run


def _stretches(pieces: np.ndarray, lead: np.ndarray | int) -> pa.Table:
    """Rows of ``STRETCHES``: ``lead`` is the place of the anchor in the piece, or one of the marks."""
    leads = np.broadcast_to(np.asarray(lead, np.int32), len(pieces))
    return pa.table([np.ascontiguousarray(c) for c in (pieces["doc_id"], pieces["start"], pieces["end"], leads)], ["doc_id", "start", "end", "lead"])


def _compare(common: np.ndarray) -> Callable:
    """Later copies of equal pieces, to delete, and the first of each piece that shares its anchor with others."""

    def run(bucket: pa.Table) -> pa.Table:
        repeats = np.asarray(bucket.column("repeats"))
        blobs = bucket.column("pieces").to_pylist()
        known, open_ = (np.frombuffer(b"".join(b for b, r in zip(blobs, repeats, strict=True) if r == kind), _PIECE) for kind in (True, False))
        ordered = _by_place(open_, "piece", "anchor")
        again = _later(ordered, "piece")
        firsts = ordered[~again]
        shared = _later(firsts, "anchor")
        shared[:-1] |= shared[1:]
        spread = np.isin(firsts["anchor"], common)
        lead = np.where(spread, SPREAD, firsts["lead"])
        shared |= spread
        return pa.concat_tables([_stretches(known, DELETED), _stretches(ordered[again], DELETED), _stretches(firsts[shared], lead[shared])])

    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of each window in the given pieces."""
    for rows, texts in slices(batches):
        pieces = rows.column(2)
        text = np.repeat(np.arange(len(texts)), np.asarray(pieces.value_lengths()))
        start, end = (np.asarray(pc.struct_field(pieces.flatten(), c)).astype(np.int64) for c in ("start", "end"))
        count = end - start - LENGTH + 1
        text = np.repeat(text, count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
        at = within + texts.offsets[text]
        window = hashes(texts.sums(), at, at + LENGTH).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(window), rows.column(0).take(pa.array(text)), pa.array(within, pa.int32())], ["window", "doc_id", "start"])


def _later_windows(held: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of the windows that have an earlier place."""
    windows, place = held.mapInArrow(_windows, "window long, doc_id long, start int"), F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return windows.join(first, "window").where(place != F.col("first")).select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _texts_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each piece, with the bytes of its anchor to partition by."""
    for batch in batches:
        rows = {"doc_id": [], "start": [], "leading": [], "bytes": []}
        for doc_id, text, pieces in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            held = text.as_buffer().to_pybytes()
            for p in pieces:
                own = held[p["start"] : p["end"]]
                rows["doc_id"].append(doc_id)
                rows["start"].append(p["start"])
                rows["leading"].append(own[p["lead"] : p["lead"] + ANCHOR])
                rows["bytes"].append(own)
        kinds = pa.int64(), pa.int32(), pa.binary(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds, strict=True)], list(rows))


def equal_windows(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that equal another one, as places in ``start``, and the number of the group of equal ones."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.zeros(len(data), np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i : i + len(data)]
    active, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        key = eight[start[active] + depth]
        order = np.lexsort((key, group))
        active, group, key = active[order], group[order], key[order]
        new = np.ones(len(active), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new)
        several = ~new
        several[:-1] |= ~new[1:]
        active, group = active[several], group[several]
    return active, group


def _sorted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of pieces that share leading bytes; give those that an earlier piece holds."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        held = rows.column("bytes").to_pylist()
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        count = sizes - LENGTH + 1
        piece = np.repeat(np.arange(len(held)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at, group = equal_windows(np.frombuffer(b"".join(held), np.uint8), within + (np.cumsum(sizes) - sizes)[piece])
        doc_id = rows.column("doc_id").to_numpy()[piece[at]]
        start = rows.column("start").to_numpy()[piece[at]] + within[at]
        order = np.lexsort((start, doc_id, group))
        later = order[1:][group[order][1:] == group[order][:-1]]
        columns = [pa.array(doc_id[later]), pa.array(start[later], pa.int32()), pa.array(start[later] + LENGTH, pa.int32()), pa.array(np.full(len(later), DELETED), pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "lead"])

    held: list[pa.RecordBatch] = []
    for batch in batches:  # in order of the leading bytes, so a change of them ends what must be sorted together
        if not batch.num_rows:
            continue
        leading = batch.column("leading").to_pylist()
        cut = next((i for i in range(len(leading) - 1, 0, -1) if leading[i] != leading[i - 1]), 0)
        if cut or (held and held[-1].column("leading")[-1].as_py() != leading[0]):
            yield found(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield found(pa.Table.from_batches(held))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end`` in bytes of stretches to delete; they may overlap."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    n_buckets = 1 + total // BUCKET_BYTES
    path = run_folder(spark, "passage-pieces")
    common = common_anchors(texts)
    dealt = texts.mapInArrow(_dealt(n_buckets, common), "bucket int, repeats boolean, pieces binary")
    dealt.groupBy("bucket").applyInArrow(_compare(common), STRETCHES).write.parquet(path)
    compared = spark.read.parquet(path)

    def texts_with(pieces: DataFrame) -> DataFrame:
        pieces = pieces.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "lead")).alias("pieces"))
        return texts.dropDuplicates(["doc_id"]).join(pieces, "doc_id")

    held = texts_with(compared.where("lead >= 0")).mapInArrow(_texts_of_pieces, "doc_id long, start int, leading binary, bytes binary")
    ordered = held.repartitionByRange("leading").sortWithinPartitions("leading")
    found = ordered.mapInArrow(_sorted_windows, STRETCHES)
    found = compared.where(F.col("lead") == DELETED).unionAll(found).select("doc_id", "start", "end")
    return found.unionAll(_later_windows(texts_with(compared.where(F.col("lead") == SPREAD)))) if len(common) else found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, stretches in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            held = text.as_buffer()
            values = stretches.values
            gone = np.zeros(len(held) + 2, np.int32)
            if values is not None and len(values):
                np.add.at(gone, values.field("start").to_numpy() + 1, 1)
                np.add.at(gone, values.field("end").to_numpy() + 1, -1)
            inside = np.cumsum(gone)[:-1] > 0  # one byte later, so that a stretch from 0 has an edge
            kept = np.frombuffer(held, np.uint8)[~inside[1:]] if len(held) else np.zeros(0, np.uint8)
            rows.append((doc_id, len(held), int(inside.sum()), int((inside[1:] & ~inside[:-1]).sum()), kept.tobytes()))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row; ``kept`` has the remaining bytes."""
    stretches = repeated_stretches(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(stretches, "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deleting repeated passages takes from every document, with a digest of the remaining bytes."""
    cut = drop_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
