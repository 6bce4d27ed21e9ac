"""Streaming jobs over the live topic, run until they have caught up.

Each job reads the topic's file form (``log_messages`` in the tables folder)
as a stream from its first record, runs with a checkpoint below the session's
shared folder, and returns what its sink holds once everything available has
been processed. The live counting jobs run at the live cadence
(:data:`filingpulse.streaming.common.LIVE_TRIGGER`, a micro-batch every 2
seconds) and are stopped once the source has nothing new; the others default
to Spark's catch-up trigger. ``files_per_trigger`` limits how many topic files
one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingpulse.plans.dashboard import COUNTER_TOTALS_SQL, counter_totals
from filingpulse.plans.live import (
    COUNTED_RECORDS_SQL,
    LIVE_VS_BASELINE_SQL,
    LOG_MESSAGES,
    PARSED_RECORDS_SQL,
    store_baseline,
)
from filingpulse.session import run_folder
from filingpulse.sources import counters
from filingpulse.sources.topic import read_topic_stream
from filingpulse.streaming import compare, leaderboards, tables, totals
from filingpulse.streaming.common import CATCH_UP_TRIGGER, LIVE_TRIGGER, run_all_to_end, run_to_end
from filingpulse.streaming.counters import read_live_counters, start_live_counters

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "live_counters",
    "live_counters_resume",
    "stream_company_totals",
    "stream_second_totals",
    "stream_second_company_totals",
    "stream_recent_counts",
    "stream_alltime_leaderboard",
    "stream_recent_leaderboard",
    "stream_live_vs_baseline",
    "stream_parse_to_table",
    "stream_quarantine_records",
)


def topic_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The live topic's file form in the tables folder, as a stream from its first record."""
    # Spark streams a plain path only if it is a folder, but a pattern may match a single file as well.
    pattern = f"{tables_dir.rstrip('/')}/{LOG_MESSAGES}{{.parquet}}"
    return read_topic_stream(spark, path=pattern, files_per_trigger=files_per_trigger)


def _running_totals(spark: SparkSession, tables_dir: str, keys, name: str, trigger: dict | None) -> DataFrame:
    return running_totals_over(spark, topic_stream(spark, tables_dir), keys, name, trigger)


def running_totals_over(
    spark: SparkSession, records: DataFrame, keys, name: str = "running-totals", trigger: dict | None = None
) -> DataFrame:
    """Run stateful counts per ``keys`` over a stream of topic records until caught up; the final totals."""
    checkpoint = f"{run_folder(spark, name)}/checkpoint"
    run_to_end(totals.start_running_counts(records, keys, checkpoint, trigger or CATCH_UP_TRIGGER), trigger)
    return totals.read_totals(spark, checkpoint, keys)


def stream_company_totals(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running visits per company over the topic, never expiring."""
    return _running_totals(spark, tables_dir, totals.COMPANY_KEYS, "company-totals", trigger)


def stream_second_totals(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running visits per second of the day over the topic."""
    return _running_totals(spark, tables_dir, totals.SECOND_KEYS, "second-totals", trigger)


def stream_second_company_totals(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running visits per second of the day and company over the topic."""
    return _running_totals(spark, tables_dir, totals.SECOND_COMPANY_KEYS, "second-company-totals", trigger)


def live_counters(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Count the topic in 2-second micro-batches and read the totals of every counter."""
    return live_counters_over(spark, topic_stream(spark, tables_dir), trigger or LIVE_TRIGGER)


def live_counters_over(
    spark: SparkSession, records: DataFrame, trigger: dict | None = None, folder: str | None = None
) -> DataFrame:
    """Count a stream of topic records until caught up; the totals of every counter.

    Counters and progress stay in ``folder`` (by default a new one), where a
    later run goes on.
    """
    folder = folder or run_folder(spark, "live-counters")
    trigger = trigger or CATCH_UP_TRIGGER
    run_all_to_end(start_live_counters(records, folder, trigger), trigger)
    return read_live_counters(spark, folder)


def live_counters_resume(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Count the topic on top of the counters an earlier run stored; combined totals."""
    return counters.added_totals(counter_totals(spark, tables_dir), live_counters(spark, tables_dir, trigger))


def stream_alltime_leaderboard(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """The all-time top ten companies, current after every micro-batch; the latest board."""
    checkpoint = f"{run_folder(spark, 'alltime-board')}/checkpoint"
    trigger = trigger or CATCH_UP_TRIGGER
    query = totals.start_running_counts(topic_stream(spark, tables_dir), totals.COMPANY_KEYS, checkpoint, trigger)
    run_to_end(query, trigger)
    return leaderboards.read_alltime_leaderboard(spark, checkpoint)


def stream_recent_counts(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Visits per company in 10-second windows sliding by 2 seconds, late records beyond 30 seconds dropped."""
    run = run_folder(spark, "recent-counts")
    query = leaderboards.start_recent_counts(
        topic_stream(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint", trigger=trigger or CATCH_UP_TRIGGER
    )
    run_to_end(query)
    return leaderboards.read_recent_counts(spark, f"{run}/counts")


def stream_recent_leaderboard(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Top ten companies of every recent sliding window, kept current as the stream advances."""
    run = run_folder(spark, "recent-board")
    query = leaderboards.start_recent_leaderboard(
        topic_stream(spark, tables_dir), f"{run}/boards", f"{run}/checkpoint", trigger=trigger or CATCH_UP_TRIGGER
    )
    run_to_end(query)
    return leaderboards.read_recent_leaderboard(spark, f"{run}/boards")


def stream_live_vs_baseline(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Live visits per second beside the stored bands, updated after every micro-batch."""
    run = run_folder(spark, "stream-live-vs-baseline")
    store_baseline(spark, tables_dir, f"{run}/baseline")
    trigger = trigger or CATCH_UP_TRIGGER
    query = compare.start_live_vs_baseline(
        topic_stream(spark, tables_dir), f"{run}/baseline", f"{run}/comparison", f"{run}/checkpoint", trigger
    )
    run_to_end(query, trigger)
    return compare.read_live_vs_baseline(spark, f"{run}/comparison")


def stream_parse_to_table(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """The visit table the topic was parsed into; failing records went to the quarantine table."""
    run = run_folder(spark, "parse-to-table")
    trigger = trigger or CATCH_UP_TRIGGER
    records = topic_stream(spark, tables_dir)
    run_all_to_end(
        tables.start_parse_to_table(records, f"{run}/visits", f"{run}/rejected", f"{run}/checkpoint", trigger), trigger
    )
    return tables.read_visit_table(spark, f"{run}/visits")


def stream_quarantine_records(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """The records of the topic that cannot be counted, with their first reason."""
    run = run_folder(spark, "quarantine-records")
    trigger = trigger or CATCH_UP_TRIGGER
    query = tables.start_quarantine_table(
        topic_stream(spark, tables_dir), f"{run}/rejected", f"{run}/checkpoint", trigger
    )
    run_to_end(query, trigger)
    return tables.read_quarantine(spark, f"{run}/rejected")


# Reference SQL (DuckDB, tables as views under their names): what each job holds once
# the whole topic has been processed, however the topic is cut into micro-batches.

STREAM_COMPANY_TOTALS_SQL = f"SELECT cik, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY cik"

STREAM_SECOND_TOTALS_SQL = f"SELECT tod, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY tod"

STREAM_SECOND_COMPANY_TOTALS_SQL = (
    f"SELECT tod, cik, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY tod, cik"
)

LIVE_COUNTERS_SQL = f"""
SELECT c.counter, v.member, v.visits
FROM (SELECT cik AS member, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY cik) v,
     (VALUES ('all'), ('now')) AS c(counter)
UNION ALL
SELECT 'time' AS counter, tod AS member, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY tod
"""

LIVE_COUNTERS_RESUME_SQL = f"""
SELECT counter, member, CAST(sum(visits) AS BIGINT) AS visits FROM (
  SELECT counter, member, visits FROM ({COUNTER_TOTALS_SQL})
  UNION ALL
  SELECT counter, member, visits FROM ({LIVE_COUNTERS_SQL})
) GROUP BY counter, member
"""

STREAM_ALLTIME_LEADERBOARD_SQL = f"""
SELECT CAST(rn AS INTEGER) AS rank, cik, visits FROM (
  SELECT cik, visits, row_number() OVER (ORDER BY visits DESC, cik DESC) AS rn FROM ({STREAM_COMPANY_TOTALS_SQL})
) WHERE rn <= 10
"""

STREAM_LIVE_VS_BASELINE_SQL = LIVE_VS_BASELINE_SQL

STREAM_PARSE_TO_TABLE_SQL = f"""
SELECT "partition", "offset", ip, log_date, tod, field3, cik, accession, extension, extra, "timestamp" AS ts
FROM ({COUNTED_RECORDS_SQL})
"""

STREAM_QUARANTINE_RECORDS_SQL = f"""
SELECT "partition", "offset", reason FROM ({PARSED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""
