"""Quality rules: reject documents that repeat themselves or hold no natural text.

Prose compresses by a factor that depends little on its language but on its
length. Repeated or generated text compresses far better, encoded or random
data hardly at all. So each document is compressed with zstandard as a whole
and in fixed chunks, and is kept only if the ratios lie in the band for its
length. Two plain rules come first: too few words, and too many words in
repeated phrases.

Words are stretches without space or the control characters from tab to
carriage return. A null text counts as an empty one, which is rejected for
having too few words. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from filingpulse.llm.text_arrays import (
    LINE,
    SPACED_WORD,
    Texts,
    byte_table,
    find_words,
    hashes,
    mix,
    shingles,
    slices,
)
from filingpulse.sources.tables import table_path

MIN_WORDS = 10
#: Greatest share, in percent, of words in phrases of PHRASE words that the text repeats.
MAX_REPEATED_PERCENT = 20
PHRASE = 5

#: (bytes up to which the band holds, least ratio, greatest ratio) for whole documents.
#: Short texts carry the compressor's fixed cost and few repeats, so their band lies lower.
BANDS = [
    (256, 0.80, 2.6),
    (1024, 1.15, 3.2),
    (4096, 1.30, 3.8),
    (16384, 1.40, 4.4),
    (float("inf"), 1.45, 5.0),
]
CHUNK_BYTES = 4096
CHUNK_BAND = (1.25, 4.0)
#: Greatest share, in percent, of a document's chunks that may lie outside the chunk band.
MAX_ODD_CHUNKS_PERCENT = 20
LEVEL = 3

_SYMBOLS = byte_table(*((ord(c), ord(c)) for c in "#*$%&|<>"))
#: The first byte of each UTF-8 character.
_CHARACTER = ~byte_table((0x80, 0xBF))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_chunks long, base_failed boolean, kept boolean"
)


def _sums(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _within(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Values made distinct between texts, so that equal keys mean the same text."""
    return values ^ mix(text.astype(np.uint64) + np.uint64(1))


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and a flag for each place that equals the one before."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys), bool)
    same[1:] = ordered[1:] == ordered[:-1]
    return order, same


def _repeated_lines(texts: Texts, sums: np.ndarray) -> np.ndarray:
    lines = find_words(texts, LINE)
    filled = _sums(SPACED_WORD[texts.data])
    some = filled[lines.end] > filled[lines.start]
    text = lines.text[some]
    order, same = _again(_within(hashes(sums, lines.start[some], lines.end[some]), text))
    return np.bincount(text[order][same], minlength=len(texts))


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    phrases, at = shingles(words, first, PHRASE, short=False)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order, same = _again(_within(phrases, text))
    twice = np.zeros(len(phrases), bool)
    twice[order[same]] = True
    twice[order[np.flatnonzero(same) - 1]] = True
    place = (np.arange(len(phrases)) + (first[:-1] - at[:-1])[text])[twice]
    edges = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + PHRASE, minlength=len(words) + 1)
    return np.diff(_sums(np.cumsum(edges)[: len(words)] > 0)[first])


def _band(size: int) -> tuple[float, float]:
    return next((low, high) for most, low, high in BANDS if size <= most)


def _compression(data: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float, int, bool]:
    """Ratio of the whole text, its number of chunks outside the chunk band, and whether all lies in the bands."""
    size = len(data)
    if not size:
        return 0.0, 0, False
    ratio = size / len(compressor.compress(data))
    low, high = _band(size)
    whole = low <= ratio <= high
    if size <= CHUNK_BYTES:
        return ratio, int(not whole), whole
    starts = range(0, size - CHUNK_BYTES // 2, CHUNK_BYTES)  # a last piece under half a chunk says little
    odd = 0
    for at in starts:
        chunk = data[at : at + CHUNK_BYTES]
        odd += not CHUNK_BAND[0] <= len(chunk) / len(compressor.compress(chunk)) <= CHUNK_BAND[1]
    return ratio, odd, whole and 100 * odd <= MAX_ODD_CHUNKS_PERCENT * len(starts)


def measure(texts: Texts, compressor: zstandard.ZstdCompressor) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    words = find_words(texts)
    sums = texts.sums()
    characters = _sums(_CHARACTER[texts.data] & SPACED_WORD[texts.data])
    symbols = _sums(_SYMBOLS[texts.data])
    n_words = words.counts
    repeated = _repeated_words(hashes(sums, words.start, words.end), words.first)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    data = memoryview(np.ascontiguousarray(texts.data))
    pressed = [_compression(data[a:b], compressor) for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
    return {
        "n_words": n_words,
        "word_chars": np.diff(characters[texts.offsets]),
        "n_symbols": np.diff(symbols[texts.offsets]),
        "n_dup_lines": _repeated_lines(texts, sums),
        "n_repeat_words": repeated,
        "ratio": np.array([x[0] for x in pressed]),
        "odd_chunks": np.array([x[1] for x in pressed]),
        "base_failed": failed,
        "kept": ~failed & np.array([x[2] for x in pressed], bool),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for rows, texts in slices(batches):
        found = measure(texts, compressor)
        yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], ["doc_id", *found])


def _good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for rows, texts in slices(batches):
        yield rows.filter(pa.array(measure(texts, compressor)["kept"]))


def quality_measures(documents: DataFrame) -> DataFrame:
    """Measures and verdict for each row: ``doc_id`` and the columns of ``MEASURES``."""
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_measured, f"doc_id {doc_type}, {MEASURES}")


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows that pass all rules, with all their columns."""
    return documents.mapInArrow(_good, documents.schema)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_measures(spark.read.parquet(table_path(tables_dir, "documents")))
