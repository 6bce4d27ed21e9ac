"""The daily batch flow on long-lived stores.

Stores live at fixed paths and grow day by day:

* the visit store (visits partitioned by ``log_date``),
* the daily-count store (visits per date and second, partitioned by ``log_date``),
* the quarantine of rejected lines (one folder per load),
* the baseline table (replaced by every refresh).

:func:`start_stores` lands a history once. :func:`load_and_refresh` then takes
one load of new daily files (a lines table, text files or zip archives),
replaces the days whose own file it holds in both stores, keeps its rejected lines apart
and rebuilds the baseline from the daily-count store, so a daily refresh reads
the raw visits of the loaded days only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse import schema
from filingpulse.functions.lines import utc_time_of_day
from filingpulse.operators import percentiles
from filingpulse.plans.archives import staged_file_lines
from filingpulse.plans.files import text_file_lines
from filingpulse.plans.lines import access_log, log_lines, parse_lines, rejected_lines, visits_with_file_key, write_quarantine
from filingpulse.plans.live import COUNTED_RECORDS_SQL, topic_records
from filingpulse.session import run_folder
from filingpulse.sources import baseline_table, store, tables
from filingpulse.sources.topic import with_record_fields

# Jobs of this module that take (spark, tables_dir).
JOBS = ("daily_load_refresh", "land_live_visits")


@dataclass(frozen=True)
class Stores:
    """Paths of the long-lived stores."""

    visits: str
    daily: str
    quarantine: str
    baseline: str


def start_stores(visits: DataFrame, stores: Stores) -> None:
    """Land a visit history into the visit store and the daily-count store."""
    store.land_visits(visits, stores.visits)
    store.land_daily_counts(visits, stores.daily)


def load_lines(spark: SparkSession, source: str, kind: str, staging: str) -> DataFrame:
    """A load as ``(file_name, line_no, value)``: a lines table, text files, or zip archives (staged once)."""
    if kind == "table":
        return tables.read_log_lines(spark, source)
    if kind == "text":
        return text_file_lines(spark, source)
    if kind == "zip":
        return staged_file_lines(tables.read_archive_files(spark, source), f"{staging}/archives")
    raise ValueError(f"unknown kind of load: {kind}")


def load_and_refresh(
    spark: SparkSession, lines: DataFrame, stores: Stores, load_name: str, staging: str
) -> DataFrame:
    """Land one load, replacing days whose own file it holds, and rebuild the stored baseline; returns the baseline.

    The raw lines are parsed once into ``staging`` (split by validity); the
    quarantine, the landing and the daily counts then read that columnar copy.
    """
    staged = f"{staging}/parsed"
    parsed = parse_lines(lines)
    parsed.write.mode("overwrite").partitionBy("valid").parquet(staged)
    # partition values come back as text
    text_valid = parsed.withColumn("valid", F.col("valid").cast("string")).schema
    parsed = spark.read.schema(text_valid).parquet(staged).withColumn("valid", F.col("valid").cast("boolean"))
    write_quarantine(rejected_lines(parsed), f"{stores.quarantine}/load={load_name}")
    visits = visits_with_file_key(parsed)
    store.land_visits(visits, stores.visits)
    store.land_daily_counts(visits, stores.daily)
    baseline = percentiles.second_percentiles(store.read_daily_counts(spark, stores.daily))
    baseline_table.write_baseline(baseline, stores.baseline)
    return baseline_table.read_baseline(spark, stores.baseline)


def visits_sent(records: DataFrame) -> DataFrame:
    """Counted topic records as visits at the time they were sent; a record sent again counts once.

    A replayed line carries an old date, so the day and time of the visit are
    those of the record's timestamp, in whole seconds UTC.
    """
    seconds = F.unix_seconds("timestamp")
    sent = records.where("valid").dropDuplicates(["key", "value", "timestamp"])
    return sent.withColumns(
        {
            "log_date": F.date_from_unix_date(F.floor(seconds / 86400).cast("int")),
            "tod": utc_time_of_day(F.col("timestamp")),
            "ts": F.timestamp_seconds(seconds),
        }
    ).select(*schema.VISIT_FIELDS)


def close_live_day(records: DataFrame, stores: Stores, topic_name: str = "live") -> DataFrame:
    """Land a topic's visits in the history and refresh the baseline; returns the baseline.

    Visits lie apart from those of daily files, under the name of the topic, so
    landing the same topic again replaces them. Records that cannot be counted
    are kept with partition, offset and reason.
    """
    parsed = with_record_fields(records)
    rejected = parsed.where(~F.col("valid")).select("partition", "offset", "reason")
    rejected.write.mode("overwrite").parquet(f"{stores.quarantine}/topic={topic_name}")
    visits = visits_sent(parsed).withColumn(store.FILE_KEY, F.lit(f"topic-{topic_name}"))
    store.land_visits(visits, stores.visits)
    store.land_daily_counts(visits, stores.daily)
    baseline = percentiles.second_percentiles(store.read_daily_counts(records.sparkSession, stores.daily))
    baseline_table.write_baseline(baseline, stores.baseline)
    return baseline_table.read_baseline(records.sparkSession, stores.baseline)


def land_live_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit store after the live day was landed on top of the history."""
    run = run_folder(spark, "live-day")
    stores = Stores(f"{run}/visits", f"{run}/daily", f"{run}/rejected", f"{run}/baseline")
    start_stores(access_log(spark, tables_dir), stores)
    close_live_day(topic_records(spark, tables_dir), stores)
    return store.read_store(spark, stores.visits)


def daily_load_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the new daily lines on stores that hold the history; the refreshed baseline."""
    run = run_folder(spark, "daily-load")
    stores = Stores(f"{run}/visits", f"{run}/daily", f"{run}/rejected", f"{run}/baseline")
    start_stores(access_log(spark, tables_dir), stores)
    return load_and_refresh(spark, log_lines(spark, tables_dir), stores, "new-lines", f"{run}/staging")


# Reference SQL (DuckDB, tables as views under their names).
LAND_LIVE_VISITS_SQL = f"""
SELECT ip, log_date, tod, field3, cik, accession, extension, extra, ts FROM access_log
UNION ALL
SELECT ip, CAST(sent AS DATE), strftime(sent, '%H:%M:%S'), field3, cik, accession, extension, extra,
       to_timestamp(epoch(sent))
FROM (
  SELECT DISTINCT ON (key, raw, "timestamp") *, date_trunc('second', "timestamp" AT TIME ZONE 'UTC') AS sent
  FROM ({COUNTED_RECORDS_SQL})
)
"""
