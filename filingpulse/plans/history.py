"""Batch jobs over the landed visit history (``access_log``).

Each job takes the session and the folder holding the tables, and returns a
DataFrame; jobs that store something write below the session's shared folder
(:func:`filingpulse.session.run_folder`) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.labels import archive_path, quarter_of
from filingpulse.operators import counts, leaderboard, percentiles
from filingpulse.session import run_folder
from filingpulse.sources import baseline_table, store, tables, topic

ACCESS_LOG = "access_log"

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "visits_by_date_second",
    "visits_by_second",
    "visits_by_company",
    "visits_by_second_company",
    "daily_counts_by_second",
    "second_baseline",
    "hourly_percentiles",
    "approx_second_percentiles",
    "top_companies",
    "top_companies_recent",
    "archive_manifest",
    "history_to_records",
    "visits_in_day_range",
    "day_range_baseline",
    "history_baseline_from_landed",
)


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed visit history of a tables folder."""
    return tables.read_visits(spark, tables.table_path(tables_dir, ACCESS_LOG))


def visits_of_days(
    spark: SparkSession, tables_dir: str, first: str, last: str, visit_store: str | None = None
) -> DataFrame:
    """Visits of ``[first, last]`` from a day-partitioned store: an existing one, or one of just these days.

    Without ``visit_store``, only the requested days of the history are landed.
    """
    if visit_store is None:
        visit_store = f"{run_folder(spark, 'day-range')}/visits"
        store.land_visits(store.in_day_range(access_log(spark, tables_dir), first, last), visit_store)
    return store.scan_day_range(spark, visit_store, first, last)


def visits_by_date_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per date and second of the day."""
    return counts.visits_by_date_second(access_log(spark, tables_dir))


def visits_by_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per second of the day, all dates merged."""
    return counts.visits_by_second(access_log(spark, tables_dir))


def visits_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per company key as written."""
    return counts.visits_by_company(access_log(spark, tables_dir))


def visits_by_second_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per second of the day and company."""
    return counts.visits_by_second_company(access_log(spark, tables_dir))


def daily_counts_by_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each second's daily visit counts, ascending."""
    return counts.daily_counts_by_second(counts.visits_by_date_second(access_log(spark, tables_dir)))


def second_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second baseline from the history, without storing it."""
    return percentiles.baseline_from_visits(access_log(spark, tables_dir))


def hourly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour baseline: percentiles of daily visit counts in each hour of the day."""
    return percentiles.baseline_from_visits(access_log(spark, tables_dir), bucket_seconds=3600)


def approx_second_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second baseline from a quantile sketch, for cheaper runs over long histories."""
    daily = counts.visits_by_date_second(access_log(spark, tables_dir))
    return percentiles.approx_second_percentiles(daily)


def top_companies(spark: SparkSession, tables_dir: str, k: int = leaderboard.DEFAULT_K) -> DataFrame:
    """The ``k`` most visited companies of the whole history."""
    return leaderboard.top_companies(access_log(spark, tables_dir), k)


def top_companies_recent(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc),
    span_seconds: int = 86400,
    k: int = leaderboard.DEFAULT_K,
) -> DataFrame:
    """The ``k`` most visited companies in ``[as_of - span, as_of)``."""
    return leaderboard.top_companies_recent(access_log(spark, tables_dir), as_of, span_seconds, k)


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landed day, its daily archive ``YYYY/QtrQ/logYYYYMMDD.zip``."""
    days = store.days_in(access_log(spark, tables_dir))
    day = F.col("log_date")
    return days.select("log_date", quarter_of(day).alias("quarter"), archive_path(day).alias("archive_path"))


def history_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed visits as keyed log records, written to the topic's file form and read back."""
    out = f"{run_folder(spark, 'history-records')}/topic"
    topic.publish_records(topic.visits_to_records(access_log(spark, tables_dir)), path=out, topic="visits")
    return spark.read.parquet(out).select(*topic.RECORD_COLUMNS)


def visits_in_day_range(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2016-11-01",
    last: str = "2016-11-30",
    visit_store: str | None = None,
) -> DataFrame:
    """Landed visits of an inclusive range of days, read from the day-partitioned store."""
    return visits_of_days(spark, tables_dir, first, last, visit_store)


def day_range_baseline(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2016-10-01",
    last: str = "2016-11-30",
    visit_store: str | None = None,
) -> DataFrame:
    """Per-second baseline over a range of days, reading only those days from the store."""
    return percentiles.baseline_from_visits(visits_of_days(spark, tables_dir, first, last, visit_store))


def history_baseline_from_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job at full scale: baseline from the day-partitioned store, stored as the baseline table."""
    run = run_folder(spark, "baseline-landed")
    root = f"{run}/visits"
    store.land_visits(access_log(spark, tables_dir), root)
    out = f"{run}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(store.read_store(spark, root)), out)
    return baseline_table.read_baseline(spark, out)


# Reference SQL (DuckDB, tables as views under their names): what each job returns.

DAILY_COUNTS_SQL = "SELECT log_date, tod, count(*) AS visits FROM access_log GROUP BY log_date, tod"

VISITS_BY_DATE_SECOND_SQL = DAILY_COUNTS_SQL

VISITS_BY_SECOND_SQL = "SELECT tod, count(*) AS visits FROM access_log GROUP BY tod"

VISITS_BY_COMPANY_SQL = "SELECT cik, count(*) AS visits FROM access_log GROUP BY cik"

VISITS_BY_SECOND_COMPANY_SQL = "SELECT tod, cik, count(*) AS visits FROM access_log GROUP BY tod, cik"

DAILY_COUNTS_BY_SECOND_SQL = f"""
SELECT tod, list(visits ORDER BY visits) AS counts
FROM ({DAILY_COUNTS_SQL}) GROUP BY tod
"""


def baseline_sql(daily_sql: str) -> str:
    """Exact percentile bands per ``tod`` over a query giving ``(log_date, tod, visits)``."""
    return f"""
SELECT tod,
       quantile_cont(visits, 0.25) AS p25,
       quantile_cont(visits, 0.75) AS p75,
       quantile_cont(visits, 0.95) AS p95
FROM ({daily_sql}) GROUP BY tod
"""


SECOND_BASELINE_SQL = baseline_sql(DAILY_COUNTS_SQL)

HISTORY_BASELINE_FROM_LANDED_SQL = SECOND_BASELINE_SQL

HOURLY_PERCENTILES_SQL = baseline_sql(
    "SELECT log_date, substr(tod, 1, 2) || ':00:00' AS tod, count(*) AS visits FROM access_log GROUP BY ALL"
)

DAY_RANGE_BASELINE_SQL = baseline_sql(
    "SELECT log_date, tod, count(*) AS visits FROM access_log "
    "WHERE log_date BETWEEN DATE '2016-10-01' AND DATE '2016-11-30' GROUP BY ALL"
)


def top_sql(counts_sql: str, k: int = 10) -> str:
    """Top ``k`` of a query giving ``(cik, visits)``, ties by key text descending."""
    return f"""
SELECT CAST(rn AS INTEGER) AS rank, cik, visits FROM (
  SELECT cik, visits, row_number() OVER (ORDER BY visits DESC, cik DESC) AS rn FROM ({counts_sql})
) WHERE rn <= {k}
"""


TOP_COMPANIES_SQL = top_sql(VISITS_BY_COMPANY_SQL)

TOP_COMPANIES_RECENT_SQL = top_sql(
    "SELECT cik, count(*) AS visits FROM access_log "
    "WHERE ts >= TIMESTAMPTZ '2016-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2017-01-01 00:00:00+00' GROUP BY cik"
)

ARCHIVE_MANIFEST_SQL = """
SELECT DISTINCT log_date,
       CAST(quarter(log_date) AS INTEGER) AS quarter,
       strftime(log_date, '%Y') || '/Qtr' || quarter(log_date) || '/log' || strftime(log_date, '%Y%m%d') || '.zip'
         AS archive_path
FROM access_log
"""

VISITS_IN_DAY_RANGE_SQL = """
SELECT ip, log_date, tod, field3, cik, accession, extension, extra, ts FROM access_log
WHERE log_date BETWEEN DATE '2016-11-01' AND DATE '2016-11-30'
"""

HISTORY_TO_RECORDS_SQL = """
SELECT encode(ip) AS key,
       encode(CASE
         WHEN len(extra) > 0 THEN concat_ws(',', ip, strftime(log_date, '%Y-%m-%d'), tod, field3, cik,
                                            coalesce(accession, ''), coalesce(extension, ''),
                                            array_to_string(list_transform(extra, lambda x: coalesce(x, '')), ','))
         WHEN extension IS NOT NULL THEN concat_ws(',', ip, strftime(log_date, '%Y-%m-%d'), tod, field3, cik,
                                                   coalesce(accession, ''), extension)
         WHEN accession IS NOT NULL THEN concat_ws(',', ip, strftime(log_date, '%Y-%m-%d'), tod, field3, cik,
                                                   accession)
         ELSE concat_ws(',', ip, strftime(log_date, '%Y-%m-%d'), tod, field3, cik)
       END) AS value,
       ts AS timestamp
FROM access_log
"""
