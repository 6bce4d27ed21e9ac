"""Mix sources to target weights: decide how many copies of each document a training mix takes.

Sources share a total number of words by weight. No source gives more than
``max_repeats`` times its own words; what it cannot give is shared anew among
the others. Within a source every document first gets the same certain whole
copies. The rest of the target is filled by Pareto order sampling, which draws
a sample of fixed size with unequal chances:

1. A document's chance of one more copy grows with the logarithm of its length,
   so that extra repeats go to documents with context. The chances are scaled
   so that the expected words meet the target.
2. Each document is ranked by ``odds(random) / odds(chance)``.
3. Documents are taken in rank order until the source's target is met.

The random number is a hash of ``doc_id`` and a seed, so reruns and lost
executors give the same mix. No source is ever sorted as a whole: word sums in
4,096 rank bins find the bin in which the target is met, and only that bin is
put in order.

A null source is a source of its own. A null or blank text has no words and is
never drawn. Rows with the same ``doc_id`` share one draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingpulse.session import run_folder
from filingpulse.sources.tables import table_path

#: Words are stretches without space or the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in name order, from the start again after the last.
CYCLE = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_REPEATS = 2
RANK_BINS = 4096
SEED = 20_170


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _preference(size: Column) -> Column:
    """Binary digits of the length: 0 for no words, 1 for one, 10 for a thousand."""
    return F.when(size > 0, F.floor(F.log2(size)) + 1).otherwise(0)


def _rank(doc_id: Column, preference: Column, scale: Column, seed: int) -> Column:
    """The Pareto rank q as q / (1 + q): 0 for a certain document, 1 for an impossible one."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    chance = F.least(F.lit(1.0), scale * preference)
    against, for_it = draw * (1 - chance), (1 - draw) * chance
    return against / (against + for_it)


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """Weights for the distinct values of ``source`` in name order (null last), repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))


def _targets(sizes: DataFrame, weights: DataFrame, total_percent: int, max_repeats: int) -> DataFrame:
    """``target`` words for each source. Works on one row a source, in one task."""
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * (total_percent / 100)
    named = weights.withColumnRenamed("source", "weighted")
    joined = sizes.join(named, F.col("source").eqNullSafe(F.col("weighted"))).withColumn("most", F.col("source_size") * max_repeats)
    # The first source, by need, that stays below its limit sets the words for each unit of weight.
    level = joined.withColumn("level", (wanted - before) / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    unit = F.max(fits).over(everything)
    return level.withColumn("unit", unit).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("unit") * F.col("weight"), F.col("most"))).alias("target")
    )


def mixing_plan(
    sized: DataFrame, weights: DataFrame, total_percent: int = TOTAL_PERCENT, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """One row a source: ``source, source_size, target, whole, scale, last_rank``.

    ``sized`` has ``doc_id, source, size`` and is read several times; ``weights``
    has ``source, weight``. Every document of the source gets ``whole`` copies, and
    those ranked up to ``last_rank`` get one more.
    """
    classes = sized.groupBy("source", _preference(F.col("size")).alias("preference")).agg(F.sum("size").alias("words"))
    targets = _targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_percent, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(ratio)).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # Scale chances so that expected words equal the rest; the longest documents may reach a chance of 1.
    longest = Window.partitionBy("s.source").orderBy(F.desc("preference"))
    certain = F.coalesce(F.sum("words").over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_words = F.sum(F.col("words") * F.col("preference")).over(longest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    scales = (
        classes.where("preference > 0").alias("s").join(targets.alias("t"), same_source)
        .select("s.source", "preference", ((F.col("rest") - certain) / open_words).alias("scale"))
        .where(F.col("scale") * F.col("preference") <= 1 + 1e-12)
        .groupBy("source").agg(F.max_by("scale", "preference").alias("scale"))
    )
    plan = (
        targets.alias("t").join(scales.alias("s"), same_source, "left")
        .select("t.*", F.greatest(F.coalesce("scale", F.lit(0.0)), F.lit(0.0)).alias("scale"))
    )

    ranked = (
        sized.alias("s").join(plan.where("scale > 0").alias("t"), same_source)
        .select("s.source", "size", "rest", _rank(F.col("doc_id"), _preference(F.col("size")), F.col("scale"), seed).alias("rank"))
        .where("size > 0").withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    )
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0))).where(F.col("before") <= F.col("rest"))
    full = bins.groupBy("source").agg(F.max_by(F.struct("bin", "before"), "bin").alias("full"))
    in_order = Window.partitionBy("s.source").orderBy("rank")
    reached = F.col("full.before") + F.sum("size").over(in_order) - F.col("size") / 2
    last = (
        ranked.alias("s").join(full.alias("t"), same_source & (F.col("bin") == F.col("full.bin")))
        .select("s.source", "rank", (F.col("full.bin") / RANK_BINS).alias("edge"), (reached <= F.col("rest")).alias("taken"))
        .groupBy("source").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("rank"))), F.max("edge") - 1e-15).alias("last_rank"))
    )
    return (
        plan.alias("s").join(last.alias("t"), same_source, "left")
        .select("s.source", "source_size", "target", "whole", "scale", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank"))
    )


def copies(doc_id: Column, size: Column, seed: int = SEED) -> Column:
    """Copies of a document that the mix takes, beside the columns of its source's plan."""
    drawn = (F.col("scale") > 0) & (size > 0) & (_rank(doc_id, _preference(size), F.col("scale"), seed) <= F.col("last_rank"))
    return F.col("whole") + F.when(drawn, 1).otherwise(0)


def _sized(documents: DataFrame) -> DataFrame:
    """Lengths of all documents, stored so that texts are read once."""
    path = run_folder(documents.sparkSession, "document-lengths")
    documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _stored_plan(sized: DataFrame, weights: DataFrame | None) -> DataFrame:
    path = run_folder(sized.sparkSession, "mixing-plan")
    mixing_plan(sized, weights if weights is not None else cyclic_weights(sized)).write.parquet(path)
    return sized.sparkSession.read.parquet(path)


def mixed(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: each row as often as it is taken, with its own columns.

    Rows without a ``doc_id`` are drawn by their text, so that they do not all share one draw.
    """
    kind = documents.schema["doc_id"].dataType

    def drawn_by(doc_id: str, text: str) -> Column:
        return F.coalesce(F.col(doc_id), F.xxhash64(text).cast(kind))

    plan = _stored_plan(_sized(documents.select(drawn_by("doc_id", "text").alias("doc_id"), "source", "text")), weights)
    rows = documents.select(F.struct("*").alias("row")).alias("d")  # as one column, so that no name can clash
    joined = rows.join(plan, F.col("row.source").eqNullSafe(F.col("source")))
    counted = joined.select("row", copies(drawn_by("row.doc_id", "row.text"), word_count(F.col("row.text"))).cast("int").alias("times"))
    return counted.select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix at 150% of the corpus takes from each document."""
    sized = _sized(spark.read.parquet(table_path(tables_dir, "documents")))
    plan = _stored_plan(sized, None)
    rows = sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    taken = (F.col("size") * copies(F.col("doc_id"), F.col("size"))).cast("long")
    return rows.select("doc_id", "d.source", "size", "source_size", "target", taken.alias("taken"))
