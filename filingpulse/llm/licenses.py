"""License scans: find license notices in documents, also reworded ones, and label them.

Two searches run over the same words:

* Phrases: places where the words of a short phrase stand one after another.
* Notices: an exact set-similarity join of text blocks with license templates.
  A block is a line, or for notices wrapped at any width a run of lines: a line
  and as many next ones of its paragraph as the longest template can reach. A block matches if it holds at least 80% of a template's distinct
  words, in any order. Words are ordered by how often the whole corpus uses
  them, rarest first. Three filters then leave few pairs to count: a matching
  block must hold one of the template's few rarest words (prefix), enough
  template words (length), and enough of them from the first shared word on
  (position). None of the filters loses a match.

Words are digits, ASCII letters in lower case and characters beyond ASCII. Null
texts count as empty and match nothing. Repeated rows are scanned each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import ALNUM_WORD, LINE, Texts, Words, find_words, hashes, slices, texts_of
from filingpulse.sources.tables import table_path

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening lines of common license notices, with the label each one gives.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("it under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
]
MIN_CONTAINED_PERCENT = 80

FOUND = (
    "n_words long, phrases array<struct<label string, word long>>, "
    "notices array<struct<label string, word long, containment double>>"
)


def _word_hashes(texts: Texts) -> tuple:
    words = find_words(texts, ALNUM_WORD)
    return words, hashes(texts.sums(lower=True), words.start, words.end)


def _paragraphs(texts: Texts, words: Words) -> np.ndarray:
    """The number of each word's paragraph. Paragraphs end with their text or before a line without words."""
    if not len(words.start):
        return words.start
    row = np.cumsum(texts.data == 0x0A)[words.start]
    return np.cumsum(np.append(0, (np.diff(row) > 1) | (np.diff(words.text) > 0)))


def _own_words(text: str) -> np.ndarray:
    return _word_hashes(texts_of(pa.array([text])))[1]


def word_frequencies(documents: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often all documents use each of the given (few) word fingerprints."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for _, texts in slices(batches):
            found = _word_hashes(texts)[1]
            at = np.minimum(np.searchsorted(words, found), len(words) - 1)
            total += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(words[r.word]): r.n for r in counts.collect()}


class Templates:
    """License templates as word sets in corpus frequency order."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[int, int], min_percent: int = MIN_CONTAINED_PERCENT):
        sets = [np.unique(_own_words(text)) for text, _ in notices]
        words = np.unique(np.concatenate(sets))
        order = np.lexsort((words, [frequency.get(int(w), 0) for w in words]))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        self.words, self.rank = words, rank
        self.labels = np.array([label for _, label in notices], object)
        self.size = np.array([len(s) for s in sets])
        self.longest = max(len(_own_words(text)) for text, _ in notices)
        self.needed = -(-min_percent * self.size // 100)
        self.member = np.zeros((len(sets), len(words)), bool)
        self.place = np.full((len(sets), len(words)), -1)  # of a word in its template's prefix
        for t, own in enumerate(sets):
            ranks = np.sort(rank[np.searchsorted(words, own)])
            self.member[t, ranks] = True
            prefix = self.size[t] - self.needed[t] + 1
            self.place[t, ranks[:prefix]] = np.arange(prefix)
        self.rare = (self.place >= 0).any(axis=0)

    def match(self, words: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (block, template, shared words) that meet the threshold; ``block`` numbers the block of each word."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        rank, block = self.rank[at[known]], block[known]
        near = np.isin(block, block[self.rare[rank]])
        n = len(self.words)
        held = np.unique(block[near] * n + rank[near])  # each block's distinct words, rarest first
        block, rank = held // n, held % n
        blocks, first, count = np.unique(block, return_index=True, return_counts=True)
        own = np.repeat(np.arange(len(blocks)), count)
        after = np.repeat(first + count, count) - np.arange(len(held)) - 1
        found = [np.zeros((3, 0), np.int64)]
        for t, needed in enumerate(self.needed):
            place = self.place[t, rank]
            possible = (place >= 0) & (count[own] >= needed)
            possible &= 1 + np.minimum(self.size[t] - place - 1, after) >= needed
            candidates = np.unique(own[possible])
            if len(candidates):
                shared = np.bincount(own[self.member[t, rank]], minlength=len(blocks))[candidates]
                good = shared >= needed
                found.append(np.stack([blocks[candidates[good]], np.full(good.sum(), t), shared[good]]))
        return tuple(np.concatenate(found, axis=1))


def wrapped_notices(templates: Templates, values: np.ndarray, line: np.ndarray, paragraph: np.ndarray, alone: tuple) -> tuple:
    """Matches of runs of lines, as ``Templates.match`` gives them, with the run's first line as its block.

    ``line`` and ``paragraph`` number those of each word, and ``alone`` has the
    matches of single lines. A run counts if none of its lines matches alone and
    the run from the next line on holds fewer of the template's words.
    """
    lines, first = np.unique(line, return_index=True)
    if not len(lines):
        return tuple(a[:0] for a in alone)
    after = np.append(first[1:], len(line))
    # Reach the line that holds the last word a template begun in the first line can have.
    last_word = np.minimum(after + templates.longest - 2, np.searchsorted(paragraph, paragraph[first], "right") - 1)
    own = np.searchsorted(lines, line)
    last = own[last_word]
    known = np.flatnonzero(np.isin(values, templates.words))
    own = own[known]
    n_runs = own - np.searchsorted(last, own) + 1  # runs that a word is in: from its own line and from lines before
    back = np.arange(n_runs.sum()) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    run = np.repeat(own, n_runs) - back
    order = np.argsort(run, kind="stable")
    run, template, shared = templates.match(np.repeat(values[known], n_runs)[order], run[order])

    n = len(templates.size)
    held = np.zeros((len(lines) + 1) * n, np.int64)
    held[run * n + template] = shared
    following = np.where(last[run] > run, held[(run + 1) * n + template], 0)
    single = np.sort(alone[1] * len(lines) + np.searchsorted(lines, alone[0]))
    low, high = (template * len(lines) + at for at in (run, last[run]))
    good = (shared > following) & (np.searchsorted(single, low) == np.searchsorted(single, high, "right"))
    return lines[run[good]], template[good], shared[good]


def _nested(text: np.ndarray, n_texts: int, columns: dict[str, pa.Array]) -> pa.Array:
    """Rows with their text's number, as one list of structs for each text."""
    order = np.lexsort((np.asarray(columns["word"]), text))
    offsets = np.searchsorted(text[order], np.arange(n_texts + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([c.take(pa.array(order)) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """``doc_id`` and the columns of ``FOUND`` for each row.

    ``phrases`` and ``notices`` list what was found, by the number of its first
    word in the text (from 0); for a notice, this is the first word of its (first) line.
    """
    frequency = word_frequencies(documents, np.concatenate([_own_words(text) for text, _ in notices]))
    templates = Templates(notices, frequency)
    wanted = [(_own_words(phrase), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            words, values = _word_hashes(texts)
            text = words.text
            number = np.arange(len(values)) - words.first[:-1][text]
            starts, labels = [np.zeros(0, np.int64)], []
            for phrase, label in wanted:
                at = np.flatnonzero(values[: len(values) - len(phrase) + 1] == phrase[0])
                for i, word in enumerate(phrase[1:], 1):
                    at = at[(values[at + i] == word) & (text[at + i] == text[at])]
                starts.append(at)
                labels += [label] * len(at)
            starts = np.concatenate(starts)
            line_of = np.searchsorted(find_words(texts, LINE).start, words.start, "right")
            alone = templates.match(values, line_of)
            wrapped = wrapped_notices(templates, values, line_of, _paragraphs(texts, words), alone)
            line, template, shared = (np.concatenate(both) for both in zip(alone, wrapped, strict=True))
            first = np.searchsorted(line_of, line)
            found_phrases = {"label": pa.array(labels, pa.string()), "word": pa.array(number[starts])}
            found_notices = {
                "label": pa.array(templates.labels[template], pa.string()),
                "word": pa.array(number[first]),
                "containment": pa.array(shared / templates.size[template]),
            }
            columns = [
                rows.column(0),
                pa.array(words.counts),
                _nested(text[starts], len(texts), found_phrases),
                _nested(text[first], len(texts), found_notices),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "notices"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_type}, {FOUND}")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def label_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with a score: 1 for a phrase, else the best notice's share of words."""
    found = scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        _joined(F.col("phrases.label")).alias("base_labels"),
        _joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
    )
