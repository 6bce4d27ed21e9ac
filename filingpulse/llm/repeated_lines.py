"""Line dedup: delete runs of lines that an earlier document, or the same one, already had.

A run is one line of at least five words, or two consecutive lines of any length,
so that a short line goes only together with a neighbour. Its first
place in the corpus stays (smallest ``doc_id``, then first line); all later ones
go. Overlapping runs join into longer ones, so a repeated passage goes as a whole.

Comparing all runs of the corpus would send every line through a shuffle twice.
Winnowing avoids that: of each run only the smallest line hash is its fingerprint.
Equal runs have equal fingerprints, so a run whose fingerprint has a single place
in the corpus is not repeated and goes no further. Where a fingerprint has
several places, the match is extended both ways by comparing the runs around it.

Lines without words (stretches without space or the control characters from tab
to carriage return) do not count and are never deleted. Null texts stay null.
Rows with the same ``doc_id`` and text are one document: they lose the same lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import LINE, SPACED_WORD, find_words, hashes, shingles, slices
from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

RUN_LINES = 2
#: Words from which a line is a run of its own.
LONG_LINE_WORDS = 5

_WORD = re.compile(r"[^\x20\x09-\x0D]")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with their fingerprint: the smallest line hash in it, and that line's number.

    Two long lines are left out as a pair: each is a run of its own, and has an earlier place wherever the pair has one.
    """
    for rows, texts in slices(batches):
        lines, words = find_words(texts, LINE), find_words(texts, SPACED_WORD)
        n_words = np.searchsorted(words.start, lines.end) - np.searchsorted(words.start, lines.start)
        some = n_words > 0
        value = hashes(texts.sums(), lines.start[some], lines.end[some])
        first = np.append(0, np.cumsum(some))[lines.first]
        run, at = shingles(value, first, RUN_LINES, short=False)
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        start = np.arange(len(run)) + (first[:-1] - at[:-1])[text]
        is_long = n_words[some] >= LONG_LINE_WORDS
        mixed = ~is_long[start[:, None] + np.arange(RUN_LINES)].all(axis=1)
        run, text, start = run[mixed], text[mixed], start[mixed]
        within = value[start[:, None] + np.arange(RUN_LINES)]
        long = np.flatnonzero(is_long)
        long_text = np.searchsorted(first, long, "right") - 1
        text, start = np.concatenate([text, long_text]), np.concatenate([start, long])
        line = np.concatenate([start[: len(run)] + within.argmin(axis=1), long]) - first[:-1][text]
        columns = {
            "fingerprint": np.concatenate([within.min(axis=1), value[long]]).view(np.int64),
            "line": line,
            "run": np.concatenate([run, value[long]]).view(np.int64),
            "start": start - first[:-1][text],
            "size": np.repeat([RUN_LINES, 1], [len(run), len(long)]),
        }
        yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(text)), *map(pa.array, columns.values())], ["doc_id", *columns])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, start, size`` of every run that has an earlier place; lines with words count from 0."""
    spark, kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    path = run_folder(spark, "line-runs")
    layout = f"doc_id {kind}, fingerprint long, line long, run long, start long, size long"
    documents.select("doc_id", "text").mapInArrow(_runs, layout).write.parquet(path)
    runs = spark.read.parquet(path)
    place = F.struct("doc_id", "line")
    shared = runs.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    matched = runs.join(shared.select("fingerprint"), "fingerprint")
    begin = F.struct("doc_id", "start")
    first = matched.groupBy("run", "size").agg(F.min(begin).alias("first"), F.max(begin).alias("last")).where("first != last")
    return matched.join(first, ["run", "size"]).where(begin != F.col("first")).select("doc_id", "start", "size").distinct()


def without_lines(text: str, gone: set[int]) -> str:
    """A text without the given lines; lines with words count from 0."""
    kept, number = [], -1
    for line in text.split("\n"):
        filled = _WORD.search(line) is not None
        number += filled
        if not filled or number not in gone:
            kept.append(line)
    return "\n".join(kept)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            gone = {r["start"] + i for r in runs.as_py() or () for i in range(r["size"])}
            texts.append(without_lines(text.as_py(), gone) if gone else text.as_py())
            removed.append(len(gone))
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_removed"])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_removed`` for each row: the text without its repeated runs, and the lines deleted."""
    runs = repeated_runs(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    joined = documents.select("doc_id", "text").join(runs, "doc_id", "left")
    return joined.mapInArrow(_cut, f"doc_id {kind}, text string, n_removed long")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
