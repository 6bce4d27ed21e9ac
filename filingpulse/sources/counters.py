"""Named visit counters: what a visit counts towards, and the totals of stored increments.

Three counters are kept: ``all`` and ``now`` by company key, ``time`` by
second of the day. The live job keeps their totals itself
(:mod:`filingpulse.streaming.counters`). Increments that an earlier run wrote
as rows ``(counter, batch_id, member, increment, written_at)`` add up here,
where rows sharing counter, batch and member are one write and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPANY_COUNTERS = ("all", "now")
TIME_COUNTER = "time"
# ``all`` and ``now`` always count the same, so companies are counted once and named twice when read.
COMPANY_KIND = "company"
COUNTER_KEYS = ("kind", "member")


def counted_members(valid_visits: DataFrame) -> DataFrame:
    """``(kind, member)``: the company and the second of the day of every visit of a table or stream."""
    return valid_visits.select(
        F.inline(
            F.array(
                F.struct(F.lit(COMPANY_KIND).alias("kind"), F.col("cik").alias("member")),
                F.struct(F.lit(TIME_COUNTER).alias("kind"), F.col("tod").alias("member")),
            )
        )
    )


def named_counters(totals: DataFrame) -> DataFrame:
    """``(counter, member, visits)`` from totals per ``(kind, member)``."""
    names = F.when(F.col("kind") == COMPANY_KIND, F.array(*map(F.lit, COMPANY_COUNTERS))).otherwise(F.array("kind"))
    return totals.select(F.explode(names).alias("counter"), "member", "visits")


def counter_totals(increments: DataFrame) -> DataFrame:
    """``(counter, member, visits)``: the total of every member of every counter.

    Rows sharing counter, batch and member are one write and count once. The
    first aggregation is keyed by batch as well, so a member that receives a
    large share of all writes is still spread over many tasks; the second adds
    partial sums per partition before its shuffle.
    """
    once = increments.groupBy("counter", "member", "batch_id").agg(F.max("increment").alias("increment"))
    return once.groupBy("counter", "member").agg(F.sum("increment").cast("long").alias("visits"))


def added_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(counter, member, visits)`` of two sets of totals together, such as an earlier run's and a new one's."""
    both = first.select("counter", "member", "visits").unionByName(second.select("counter", "member", "visits"))
    return both.groupBy("counter", "member").agg(F.sum("visits").alias("visits"))
