"""Filter interaction audit: what each filter removes in every order that the filters can run in.

Five filters make 120 orders but only 32 subsets, and what is left after some
filters does not depend on their order. So each document becomes a 32-bit word
whose bit S tells whether it survives the filters of subset S. Adding up the
words bit by bit, for each part of the corpus and label, gives all that the
report needs: a filter removes the survivors of the filters before it, less
the survivors with it among them. Words are added with carry-save adders, which
turn three words of one weight into a sum and a carry for all 32 bits at once.

The filters, by the text that they fail:

* A: under 50 words
* B: under 65% distinct words
* C: over 5% capital letters A-Z
* D: holds one of ``#$%&*|``
* E: identical to the text of a smaller ``doc_id``, removed or not

Words are stretches without space or the control characters from tab to
carriage return. A null text is an empty one, a null source the part ``''``.
A null ``doc_id`` counts as the greatest and has no label. Of rows that share
both ``doc_id`` and text, all but one fail E. An empty table has no parts and
gives no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

# Python workers get the functions below by value and need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
DUPLICATE = FILTERS.index("E")
WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKS = "[#$%&*|]"

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bits 0 to 3 for the filters A to D that a text fails."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    failures = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(MARKS),
    )
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word of subsets that such a document survives."""
    return np.array([sum(1 << s for s in range(SUBSETS) if not s & f) for f in range(SUBSETS)], np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set."""
    counts = np.zeros(SUBSETS, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(SUBSETS)) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    survives = survival_words()
    for batch in batches:
        rows = batch.to_pandas()
        fails = rows["fails"].to_numpy()
        with_duplicate = survives[fails | 1 << DUPLICATE]
        # All copies of a text survive what leaves E out; its first copy survives what has E as well.
        rows["word"] = np.where(rows["first"], survives[fails] ^ with_duplicate, with_duplicate)
        groups = rows.groupby(["part", "good", "toxic"])["word"]
        found = [(*key, positional_counts(words.to_numpy(np.uint32)).tolist()) for key, words in groups]
        if found:
            part, good, toxic, counts = map(list, zip(*found, strict=True))
            yield pa.RecordBatch.from_pydict({"part": part, "good": good, "toxic": toxic, "counts": counts})


def subset_survivors(judged: DataFrame) -> DataFrame:
    """``(part, subset, kept, good, toxic)``: survivors of each subset of filters in each part.

    ``judged`` has ``doc_id, digest, part, fails, good, toxic`` and is read twice.
    Copies of one text may be a large share of all rows, so they are not brought
    together: only the smallest ``doc_id`` of each text is looked for, which every
    task does for its own rows first.
    """
    columns = ["part", "fails", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *columns)).alias("row")
    firsts = judged.groupBy("digest").agg(first).select(*[f"row.{c}" for c in columns], F.lit(True).alias("first"))
    everyone = judged.select(*columns, F.lit(False).alias("first"))
    counted = everyone.unionByName(firsts).mapInArrow(
        _partial_counts, "part string, good boolean, toxic boolean, counts array<long>"
    )
    one_by_one = counted.select("part", "good", "toxic", F.posexplode("counts").alias("subset", "n"))
    return one_by_one.groupBy("part", "subset").agg(
        F.sum("n").alias("kept"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def _orders_of_part(part: str, survivors: list[dict]) -> pd.DataFrame:
    """The 600 report rows of one part."""
    counts = {s["subset"]: (s["kept"], s["good"], s["toxic"]) for s in survivors}
    kept, good, toxic = (np.array([counts[s][i] for s in range(SUBSETS)]) for i in range(3))
    every = SUBSETS - 1
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, start=1):
            after = before | 1 << f
            removed = kept[before] - kept[after]
            rows.append(
                {
                    "part": part,
                    "filter_order": "".join(FILTERS[i] for i in order),
                    "step": step,
                    "kept": kept[after],
                    "removed": removed,
                    "redundant": kept[0] - kept[1 << f] - removed,
                    "unique_fails": kept[every ^ 1 << f] - kept[every],
                    "good_lost": good[before] - good[after],
                    "toxic_lost": toxic[before] - toxic[after],
                    "filter": f,
                }
            )
            before = after
    report = pd.DataFrame(rows)
    report["shapley"] = report.groupby("filter")["removed"].transform("sum")
    return report.drop(columns="filter")


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, survivors in zip(batch["part"], batch["survivors"], strict=True):
            yield _orders_of_part(part, survivors)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, with the columns of ``AUDIT``.

    ``labels`` has ``doc_id, quality, toxic``; several rows of one document count
    as good or toxic if any of them does.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures(text).alias("fails"),
    )
    marked = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    labelled = judged.join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    path = run_folder(spark, "filter-audit")
    labelled.write.parquet(path)  # so that texts are read once
    survivors = subset_survivors(spark.read.schema(labelled.schema).parquet(path))
    by_part = survivors.groupBy("part").agg(
        F.collect_list(F.struct("subset", "kept", "good", "toxic")).alias("survivors")  # 32 of them
    )
    return by_part.mapInPandas(_report, AUDIT)


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, with their sources as parts."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return audit_filters(documents, labels)
