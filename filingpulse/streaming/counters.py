"""Live visit counting as a lasting job: counters and progress in one folder that the caller names.

Three counters are kept: ``all`` and ``now`` by company key, ``time`` by
second of the day. Their totals live in Spark's state store, which commits
every micro-batch under its batch id: a batch run again after a failure starts
from the totals before it. Records that cannot be counted are appended to a
table with their reason. Below the folder lie

* ``progress/counters``: consumed offsets and counter totals,
* ``progress/rejected`` and ``rejected``: the same for failing records.

Stop the queries at any time; started again on the same folder, they read no
consumed record again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingpulse.sources.counters import COUNTER_KEYS, counted_members, named_counters
from filingpulse.streaming.common import counted_visits
from filingpulse.streaming.tables import read_quarantine, start_quarantine_table
from filingpulse.streaming.totals import read_totals, start_totals


def start_live_counters(records: DataFrame, folder: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Count a stream of topic records into ``folder`` until stopped, by default in 2-second micro-batches."""
    members = counted_members(counted_visits(records))
    return [
        start_totals(members, COUNTER_KEYS, f"{folder}/progress/counters", trigger),
        start_quarantine_table(records, f"{folder}/rejected", f"{folder}/progress/rejected", trigger),
    ]


def read_live_counters(spark: SparkSession, folder: str) -> DataFrame:
    """``(counter, member, visits)``: every counter's totals as of the last finished micro-batch."""
    return named_counters(read_totals(spark, f"{folder}/progress/counters", COUNTER_KEYS))


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """``(partition, offset, reason)``: the records that could not be counted, each once."""
    return read_quarantine(spark, f"{folder}/rejected")
