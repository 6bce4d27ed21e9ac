"""Token files: documents as token ids in a compact binary form, and back.

Documents are laid out in ascending ``doc_id`` order and cut into blocks of
about a million tokens. A block is self-contained:

=====================  ==================================================
part                   content
=====================  ==================================================
header                 three unsigned 64-bit counts: documents, tokens, ranks
documents              ``doc_id`` of each document, signed 64-bit
lengths                tokens of each document, unsigned 64-bit
ranks                  token ids by falling frequency in the block, unsigned 32-bit
control                two bits a token: bytes of its rank, less one
data                   the ranks, least significant byte first, 1 to 4 bytes each
=====================  ==================================================

Frequent tokens have small ranks, so most take one byte. Control bytes lie apart
from the data, so a table lookup gives four lengths at once and no loop over
tokens is needed. Blocks are stored as the rows of a Parquet table, which gives
atomic writes and works on any storage that Spark writes to.

A null text counts as empty and gives the end id alone. Repeated rows are each
written. Documents with a null ``doc_id`` come first, each on its own; a block's row
says how many of its first documents have none (their place in the block holds 0).
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filingpulse.llm.text_arrays import Texts, byte_table, hashes, slices
from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK_TOKENS = 1_000_000
#: Distinct pieces of text whose ids a worker remembers, at about 30 bytes each.
REMEMBERED = 2_000_000
#: Pieces tokenized as one text.
JOINED = 2_000
#: Bytes of text worked on at once, which bounds the tokenizer's own records of them too.
SLICE_BYTES = 1 << 18

BLOCKS = "shard int, block int, before long, n_tokens long, unnamed long, content binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"

_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D), (0x1C, 0x1F))
_ASCII_WORD = byte_table((0x21, 0x7E))
#: First bytes of two-byte letters; other characters beyond ASCII may be white space.
_LETTER_LEAD = byte_table((0xC3, 0xDF))


def encode_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block holding the given documents; ``ids`` has their token ids end to end.

    Takes memory for a count of every id up to the largest, as vocabularies are dense.
    """
    counts = np.bincount(ids)
    used = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[used] = np.arange(len(used), dtype=np.uint32)
    values = rank[ids]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(extra)] = extra
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    as_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = as_bytes[np.arange(4) <= extra[:, None]]
    header = np.array([len(doc_ids), len(ids), len(used)], "<u8")
    parts = (header, doc_ids.astype("<i8"), lengths.astype("<u8"), used.astype("<u4"), control, data)
    return b"".join(p.tobytes() for p in parts)


_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def decode_block(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document ids, lengths and token ids that ``encode_block`` was given."""
    n_docs, n_tokens, n_ranks = np.frombuffer(content, "<u8", 3).astype(np.int64).tolist()
    at = 24
    doc_ids = np.frombuffer(content, "<i8", n_docs, at)
    lengths = np.frombuffer(content, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
    at += 16 * n_docs
    ranks = np.frombuffer(content, "<u4", n_ranks, at)
    at += 4 * n_ranks
    n_control = -(-n_tokens // 4)
    sizes = _SIZES[np.frombuffer(content, np.uint8, n_control, at)].ravel()[:n_tokens]
    data = np.concatenate([np.frombuffer(content, np.uint8, offset=at + n_control), np.zeros(3, np.uint8)])
    start = np.cumsum(sizes, dtype=np.int64) - sizes
    values = data[start].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        values[longer] |= data[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return doc_ids, lengths, ranks[values]


def splits_at_spaces(vocabulary: str) -> bool:
    """Whether a tokenizer treats the parts before and after a single space apart, as byte-level BPE does."""
    made = json.loads(vocabulary)
    before = made.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    return bool(plain) and not made.get("normalizer") and made["model"]["type"] == "BPE"


class Encoder:
    """Token ids of many texts. Each distinct piece between single spaces is tokenized once and remembered."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_piece = splits_at_spaces(vocabulary)
        if self.by_piece:  # in byte-level BPE, a token has one character for each byte
            made = json.loads(vocabulary)
            widths = {i: len(t) for t, i in made["model"]["vocab"].items()}
            widths |= {t["id"]: len(t["content"].encode()) for t in made["added_tokens"]}
            self.width = np.array([widths.get(i, 0) for i in range(max(widths) + 1)])
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted fingerprints, with the place and number of their ids
        self.place, self.size = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _tokenize_joined(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_tokenize`` for pieces that start with a space and end with a word, many in one text.

        The bytes that the tokens stand for tell where each piece ends.
        """
        held = data.tobytes()
        pieces = [held[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        ids, _ = self._tokenize([b"".join(pieces[i : i + JOINED]).decode() for i in range(0, len(pieces), JOINED)])
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(end - start), "left") + 1
        return ids, np.diff(ends, prepend=0)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        data, offsets = texts.data, texts.offsets
        if not self.by_piece:
            held = data.tobytes()
            return self._tokenize([held[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        start = piece_starts(texts)
        end = np.append(start[1:], len(data))
        value = hashes(texts.sums(), start, end)
        order = np.argsort(value)
        ordered = value[order]
        leads = np.append(True, ordered[1:] != ordered[:-1])[: len(value)]
        distinct, first = ordered[leads], order[leads]
        self._learn(data, distinct, start[first], end[first])
        entry = np.empty(len(value), np.int64)
        entry[order] = np.searchsorted(self.known, distinct)[np.cumsum(leads) - 1]
        place, size = self.place[entry].astype(np.int64), self.size[entry]
        at = np.cumsum(size) - size
        ids = self.ids[np.arange(size.sum()) + np.repeat(place - at, size)]
        total = np.append(0, np.cumsum(size))
        return ids, np.diff(total[np.searchsorted(start, offsets)])

    def _learn(self, data: np.ndarray, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, value)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != value) if len(self.known) else np.arange(len(value))
        if not len(new):
            return
        first, last = start[new], end[new] - 1
        spaced = (data[first] == 0x20) & _ASCII_WORD[data[last]] & (last > first)
        spaced &= (_ASCII_WORD | _LETTER_LEAD)[data[np.minimum(first + 1, last)]]
        joined, alone = new[spaced], new[~spaced]
        held = data.tobytes()
        ids_joined, size_joined = self._tokenize_joined(data, start[joined], end[joined])
        ids_alone, size_alone = self._tokenize([held[a:b].decode() for a, b in zip(start[alone].tolist(), end[alone].tolist(), strict=True)])
        size = np.concatenate([size_joined, size_alone])
        place = len(self.ids) + np.cumsum(size) - size
        order = np.argsort(np.concatenate([joined, alone]))
        # Put in at their places: sorting all known pieces anew would take longer and more memory.
        self.known = np.insert(self.known, at[new], value[new])
        self.place = np.insert(self.place, at[new], place[order])
        self.size = np.insert(self.size, at[new], size[order])
        self.ids = np.concatenate([self.ids, ids_joined, ids_alone])


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> Encoder:
    """The encoder of this Python worker; later tasks go on with the pieces it has learnt.

    It keeps to one thread, as Spark gives a task one core, and each thread would hold memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)


def piece_starts(texts: Texts) -> np.ndarray:
    """Where each text starts, and each place that always parts two tokens.

    These are single spaces between two words, which belong to the word after
    them, and the place after a single line feed between two words.
    """
    data, n = texts.data, len(texts.data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        word = _ASCII_WORD[data]
        before = word.copy()
        before[1:] |= _LETTER_LEAD[data[:-1]] & (data[1:] >= 0x80)
        after = word | _LETTER_LEAD[data]
        alone = before[:-2] & after[2:]
        cut[1 : n - 1] = alone & (data[1:-1] == 0x20)
        cut[2:n] |= alone & (data[1:-1] == 0x0A)
    cut[texts.offsets[:-1]] = True
    return np.flatnonzero(cut[:n])


def blocks_of(batches: Iterable[pa.RecordBatch], encoder: Encoder, shard: int, end_id: int = END_ID) -> Iterator[pa.RecordBatch]:
    """The blocks of one partition's documents, each as a row of the stored table."""
    number, before, held, n_held, unnamed = 0, 0, [], 0, 0

    def close() -> pa.RecordBatch:
        doc_ids, lengths, ids = (np.concatenate(part) for part in zip(*held, strict=True))
        row = {"shard": shard, "block": number, "before": before, "n_tokens": len(ids), "unnamed": unnamed, "content": encode_block(doc_ids, lengths, ids)}
        return pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("unnamed", pa.int64()), ("content", pa.binary())]))

    for rows, texts in slices(batches, SLICE_BYTES):
        ids, lengths = encoder.encode(texts)
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        held.append((np.asarray(rows.column(0).cast(pa.int64()).fill_null(0)), lengths + 1, ids))
        unnamed += rows.column(0).null_count
        n_held += len(ids)
        if n_held >= BLOCK_TOKENS:
            yield close()
            number, before, held, n_held, unnamed = number + 1, before + n_held, [], 0, 0
    if held:
        yield close()


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the tokens of all documents in ascending ``doc_id`` order; ``vocabulary`` is a tokenizer's JSON."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return blocks_of(batches, encoder_of(shared.value), TaskContext.get().partitionId(), end_id)

    # The text's hash spreads documents that share an id, or have none, over several partitions.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    counts the end id, and ``ids_crc32`` is the checksum of the ids as
    little-endian unsigned 32-bit integers.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, unnamed, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                doc_ids, lengths, ids = decode_block(content.as_buffer())
                raw, ends = memoryview(ids.astype("<u4").view(np.uint8)), np.cumsum(lengths)
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends - lengths, ends, strict=True)]
                found = {"doc_id": pa.array(doc_ids, mask=np.arange(len(doc_ids)) < unnamed), "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": np.array(sums, np.int64)}
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.values()], list(found))

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each written partition, so this fits one task.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    placed = blocks.join(starts, "shard").select((F.col("shard_start") + F.col("before")).alias("start"), "unnamed", "content")
    return placed.mapInArrow(rows, DOCUMENTS)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer's JSON from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenize(documents: DataFrame) -> DataFrame:
    """Write the documents to new token files below the shared folder and read them back."""
    spark = documents.sparkSession
    path = run_folder(spark, "token-files")
    write_token_files(documents, path, read_vocabulary())
    return read_token_files(spark, path)


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, from the written files."""
    return tokenize(spark.read.parquet(table_path(tables_dir, "documents")))
