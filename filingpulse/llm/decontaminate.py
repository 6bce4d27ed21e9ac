"""Benchmark decontamination: find test items inside documents, however long the documents are.

A test item is contained in a document when the document holds at least 80% of
the item's distinct five-word shingles. Comparing whole-document signatures
fails here, because a short item is a vanishing part of a long document. So only
the items are sketched, and the sketch is looked up among all shingles of a document:

1. Items are partitioned by size, each partition up to twice the size of the one
   before. An item's MinHash sketch holds its shingles with the smallest hashes;
   the partition sets how many, twice as many as its largest item may miss, and two more.
   Shingles that many items share come last, so stock phrases are rarely sketched.
2. Documents are read once, and only shingles that an item may have go on.
3. A document is a candidate if it holds so much of a sketch that the item can
   reach the threshold. A match always does, so none is lost.
4. Candidates are verified by counting all shingles they share with the item.

The number of passes over the documents does not depend on the number of items,
and neither items nor documents go through Spark's driver.

Words are digits and letters in lower case, so punctuation does not matter.
Items of one to four words are searched as one phrase of their own length.
Items without words match nothing. Items of equal text are reported one by one,
repeated rows once. Null texts count as empty. Documents may share a ``doc_id``
or have none; their text tells them apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import ALNUM_WORD, Texts, find_words, hashes, shingles, slices
from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_CONTAINED_PERCENT = 80
#: The table that marks the items' shingles has 2**TABLE_BITS bits (8 MB), whatever the number of items.
#: With more than about ten million shingles it lets more others pass; results stay exact.
TABLE_BITS = 26


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _runs(texts: Texts, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length in words: the length, the hashes of all runs of so many words, and where each text's begin."""
    words = find_words(texts, ALNUM_WORD)
    hashed = hashes(texts.sums(), words.start, words.end)
    for length in lengths:
        yield length, *shingles(hashed, words.first, length, short=False)


def _of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each item; a short item is one shingle."""
    for rows, texts in slices(batches, fold_case=True):
        own = np.minimum(find_words(texts, ALNUM_WORD).counts, SHINGLE_WORDS)
        for length, value, at in _runs(texts, list(range(1, SHINGLE_WORDS + 1))):
            text = np.repeat(np.arange(len(texts)), np.diff(at))
            mine = own[text] == length
            item = rows.column(0).take(pa.array(text[mine]))
            lengths = pa.array(np.full(len(item), length, np.int32))
            yield pa.RecordBatch.from_arrays([item, lengths, pa.array(value[mine].view(np.int64))], ["item", "length", "value"])


def item_shingles(items: DataFrame) -> DataFrame:
    """``item, length, value, n_item`` for each distinct shingle of each distinct text."""
    texts = items.select(_digest().alias("item"), "text")
    found = texts.mapInArrow(_of_items, "item binary, length int, value long").distinct()
    found = _stored(found, "item-texts")
    return found.join(found.groupBy("item").agg(F.count("*").alias("n_item")), "item")


def sketches(shingled: DataFrame, percent: int = MIN_CONTAINED_PERCENT) -> DataFrame:
    """``item, value, needed``: each item's sketch, and how much of it a matching document holds at least."""
    held = shingled.groupBy("value").agg(F.length(F.bin(F.count("*"))).alias("shared_by"))
    largest = F.pow(F.lit(2), F.length(F.bin("n_item"))) - 1  # of the item's partition
    size = F.least(2 * F.floor(largest * (100 - percent) / 100) + 2, F.col("n_item"))
    may_miss = F.floor(F.col("n_item") * (100 - percent) / 100)
    place = F.row_number().over(Window.partitionBy("item").orderBy("shared_by", "value"))
    ranked = shingled.join(held, "value").select("item", "value", (size - may_miss).alias("needed"), size.alias("size"), place.alias("place"))
    return ranked.where("place <= size").select("item", "value", "needed")


def _marks(values: DataFrame) -> np.ndarray:
    """A bit table with a mark for the leading bits of each value."""
    slot = F.shiftrightunsigned("value", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(value, {64 - TABLE_BITS}) & 63 as int))")
    words = values.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()  # up to 2**20 rows
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _of_documents(marks, lengths: list[int]) -> Callable:
    """The marked shingles of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marks.value
        for rows, texts in slices(batches, fold_case=True):
            for _, value, at in _runs(texts, lengths):
                slot = value >> np.uint64(64 - TABLE_BITS)
                hit = np.flatnonzero(table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                text = pa.array(np.searchsorted(at, hit, "right") - 1)
                yield pa.RecordBatch.from_arrays([rows.column(0).take(text), pa.array(value[hit].view(np.int64))], ["doc", "value"])

    return run


def _matches(documents: DataFrame, items: DataFrame, percent: int = MIN_CONTAINED_PERCENT) -> DataFrame:
    """``doc, item, n_shared, n_item``; ``doc`` holds ``doc_id`` and the text's ``digest``."""
    shingled = _stored(item_shingles(items), "item-shingles")
    lengths = sorted(row.length for row in shingled.select("length").distinct().collect())  # five at most
    marks = documents.sparkSession.sparkContext.broadcast(_marks(shingled))
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.struct("doc_id", _digest().alias("digest")).alias("doc"), "text")
    layout = f"doc struct<doc_id: {kind}, digest: binary>, value long"
    held = _stored(texts.mapInArrow(_of_documents(marks, lengths), layout).distinct(), "shared-shingles")

    sketched = held.join(_stored(sketches(shingled, percent), "sketches"), "value")
    candidates = sketched.groupBy("doc", "item", "needed").count().where("count >= needed").select("doc", "item")
    shared = candidates.join(shingled, "item").join(held, ["doc", "value"])
    return shared.groupBy("doc", "item", "n_item").agg(F.count("*").alias("n_shared")).where(f"100 * n_shared >= {percent} * n_item")


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_shared, n_item, containment`` for each document and test item it contains.

    ``items`` has ``item_id`` and ``text``.
    """
    names = items.select(F.col("item_id").cast("long"), _digest().alias("item")).distinct()
    containment = (F.col("n_shared") / F.col("n_item")).alias("containment")
    return _matches(documents, items).join(names, "item").select("doc.doc_id", "item_id", "n_shared", "n_item", containment)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows that contain no test item, with all their columns."""
    found = _stored(_matches(documents, items).select("doc.digest").distinct(), "contaminated")
    rows = documents.select(F.struct("*").alias("row"), _digest().alias("digest"))  # so that no name can clash
    return rows.join(found, "digest", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark table, with the item."""
    documents, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return contained_items(documents, benchmark)
