"""Document fingerprints: 64-bit SimHash values, and a search for all values within a few bits.

Each term of a text, a word with the word after it, is hashed to 64 bits. Its
bits vote for or against the bits of the fingerprint, with the length of the
word as weight, as long words say more about a text than short ones. Texts that
share most of their terms differ in few bits; unrelated ones in about half.

To find all fingerprints within a radius of r bits, the 64 bits are cut into
blocks. Two values that differ in r bits agree in all but r blocks at least, so
there is one table for each choice of the other blocks, keyed by these bits
alone, and a search looks up one key in each table.

Words are stretches without space or the control characters from tab to
carriage return. A null text is an empty one. Texts without words have the
fingerprint 0. Rows are told apart by ``doc_id`` and text: a repeated row gives
one row in results. A null ``doc_id`` comes last in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

BITS = 64
HALF = BITS // 2
LANES = 1 << HALF | 1
WORD = r"[^\x20\x09-\x0D]+"
#: Fingerprints of near copies differ in up to this many bits.
RADIUS = 3
BLOCKS = 6
#: Documents whose ``doc_id`` this divides are looked up among all others.
SEARCH_EVERY = 50


def _signed(mask: int) -> int:
    """A 64-bit mask as the value of a signed long."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def text_fingerprints(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, fingerprint)`` of the column ``text``; rows with equal keys must have equal texts.

    Two vote counts share each sum, 32 bits apart. They cannot run over, as the
    weights of a text add up to less than its length.
    """
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    followers = F.slice(F.col("word"), 2, F.greatest(F.size("word"), F.lit(1)))
    terms = (
        texts.select(*keys, words.alias("word"))
        .select(*keys, F.explode_outer(F.arrays_zip(F.col("word"), followers.alias("after"))).alias("term"))
        .select(
            *keys,
            F.xxhash64("term.word", "term.after").alias("hash"),
            F.coalesce(F.length("term.word"), F.lit(0)).cast("long").alias("weight"),
        )
    )
    votes = [
        F.sum(F.col("weight") * F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(LANES))).alias(f"_{i}")
        for i in range(HALF)
    ]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("_all"), *votes)

    def bit(i: int) -> Column:
        pair = F.col(f"_{i % HALF}")
        count = pair.bitwiseAND(F.lit((1 << HALF) - 1)) if i < HALF else F.shiftrightunsigned(pair, HALF)
        return F.when(2 * count > F.col("_all"), F.lit(_signed(1 << i))).otherwise(F.lit(0).cast("long"))

    return counted.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def block_masks(radius: int = RADIUS, blocks: int = BLOCKS) -> list[int]:
    """For each table, the bits that its key holds: all blocks but ``radius`` of them."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(reduce(or_, chosen)) for chosen in combinations(block, blocks - radius)]


def within_radius(queries: DataFrame, index: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """``(query, match)``: all pairs of a query and an indexed fingerprint that differ in up to ``radius`` bits.

    Both tables have distinct values in ``fingerprint``. A pair that agrees in
    several tables is kept in the first of them only.
    """
    masks = block_masks(radius, blocks)

    def tables(fingerprints: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        keys = F.array(*[value.bitwiseAND(F.lit(mask)) for mask in masks])
        return fingerprints.select(value.alias(name), F.posexplode(keys).alias("table", "key"))

    difference = F.col("query").bitwiseXOR(F.col("match"))
    first_table = F.coalesce(*[F.when(difference.bitwiseAND(F.lit(mask)) == 0, i) for i, mask in enumerate(masks)])
    return (
        tables(queries, "query")
        .join(tables(index, "match"), ["table", "key"])
        .where((F.bit_count(difference) <= radius) & (first_table == F.col("table")))
        .select("query", "match")
    )


def _next_documents(keys: DataFrame) -> DataFrame:
    """``(key, n_chars, next_key)`` in descending order of ``doc_id``; after the last comes the first.

    Spark deals the keys out in ranges. Within a range the next key is at hand;
    between ranges, only their first keys are compared.
    """
    spark = keys.sparkSession
    path = run_folder(spark, "document-order")
    order = [F.desc_nulls_last("key.doc_id"), F.desc("key.digest")]
    keys.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    in_range = Window.partitionBy("range").orderBy(*order)
    linked = ranged.withColumns(
        {"place": F.row_number().over(in_range), "next_key": F.lead("key").over(in_range)}
    )
    firsts = linked.where("place = 1").select("range", "key")  # one row for each range
    by_range = Window.orderBy("range")
    following = firsts.select(
        "range",
        F.coalesce(
            F.lead("key").over(by_range), F.first("key").over(by_range.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("after_range"),
    )
    return linked.join(F.broadcast(following), "range").select(
        "key", "n_chars", F.coalesce("next_key", "after_range").alias("next_key")
    )


def edited_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(key, n_chars, text, edited)`` of each document, and the order that the edited texts come from.

    An edited text has its last third replaced by as many characters from the
    start of the next document, or by all of that if it is shorter.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.struct("doc_id", F.xxhash64(text).alias("digest")).alias("key"), text.alias("text"))
    order = _next_documents(texts.select("key", F.length("text").alias("n_chars")).dropDuplicates(["key"]))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    links = order.select("key", "n_chars", "next_key")
    starts = (
        texts.withColumnRenamed("key", "next_key")
        .join(links, "next_key")
        .select("key", "n_chars", F.left("text", third).alias("start"))
        .dropDuplicates(["key"])
    )
    edited = F.concat(F.left("text", F.col("n_chars") - third), "start")
    return texts.join(starts, "key").select("key", "n_chars", "text", edited.alias("edited")), links


def _compared(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored fingerprints ``key, n_chars, sha256, fingerprint`` of all texts and edited texts, and the order.

    ``sha256`` is null for the documents themselves.
    """
    spark = documents.sparkSession
    edited, order = edited_texts(documents)
    both = edited.select(
        "key",
        "n_chars",
        F.inline(
            F.array(
                F.struct(F.lit(None).cast("string").alias("sha256"), "text"),
                F.struct(F.sha2("edited", 256).alias("sha256"), F.col("edited").alias("text")),
            )
        ),
    )
    path = run_folder(spark, "document-fingerprints")
    text_fingerprints(both, ["key", "n_chars", "sha256"]).write.parquet(f"{path}/fingerprints")
    order.write.parquet(f"{path}/order")
    return spark.read.parquet(f"{path}/fingerprints"), spark.read.parquet(f"{path}/order")


def near_copies(fingerprints: DataFrame, search_every: int = SEARCH_EVERY, radius: int = RADIUS) -> DataFrame:
    """``(key, n_near)`` for documents whose ``doc_id`` is divisible by ``search_every``.

    ``n_near`` counts the other documents within ``radius`` bits. Equal
    fingerprints are looked up once, however many documents share them.
    """
    queries = fingerprints.where(F.col("key.doc_id") % search_every == 0).select("key", "fingerprint")
    held = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("documents"))
    pairs = within_radius(queries.select("fingerprint").distinct(), held.select("fingerprint"), radius)
    counts = (
        pairs.join(held, F.col("match") == F.col("fingerprint"))
        .groupBy("query")
        .agg((F.sum("documents") - 1).alias("n_near"))
    )
    return queries.join(counts, F.col("fingerprint") == F.col("query")).select("key", "n_near")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, beside those of their edited texts and of the next documents."""
    compared, order = _compared(spark.read.parquet(table_path(tables_dir, "documents")))
    own = compared.where("sha256 IS NULL").select("key", "n_chars", "fingerprint")
    edited = compared.where("sha256 IS NOT NULL").select(
        "key", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("edited_value")
    )
    following = own.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_value"))

    def shown(value: str) -> Column:
        return F.lower(F.lpad(F.hex(value), BITS // 4, "0"))

    def likeness(value: str) -> Column:
        return 1 - differing_bits(F.col("fingerprint"), F.col(value)) / BITS

    return (
        own.join(edited, "key")
        .join(order.select("key", "next_key"), "key")
        .join(following, "next_key")
        .join(near_copies(own), "key", "left")
        .select(
            "key.doc_id",
            F.col("n_chars").cast("long").alias("n_chars"),
            "edited_sha256",
            shown("fingerprint").alias("fingerprint"),
            shown("edited_value").alias("edited_fingerprint"),
            likeness("edited_value").alias("near_edited"),
            likeness("next_value").alias("near_next"),
            "n_near",
        )
    )
