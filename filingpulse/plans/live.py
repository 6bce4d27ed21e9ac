"""Batch jobs that compare the live topic's traffic (``log_messages`` at rest) with the history.

A topic record counts when its value is present, is valid UTF-8 and is a
valid log line. Live seconds are the line's time field (the send time for
replayed traffic); dates are ignored, so the comparison describes times of day.
Resent and late records count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.operators import compare, counts, percentiles, windows
from filingpulse.plans.history import SECOND_BASELINE_SQL, access_log
from filingpulse.session import run_folder
from filingpulse.sources import baseline_table, tables, topic

LOG_MESSAGES = "log_messages"

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "live_vs_baseline",
    "live_seconds_above_p95",
    "hourly_live_vs_baseline",
    "recent_window_leaders",
)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live topic's records at rest in a tables folder."""
    return tables.read_topic_table(spark, tables.table_path(tables_dir, LOG_MESSAGES))


def counted_records(records: DataFrame) -> DataFrame:
    """Parsed topic records that count as visits."""
    return topic.with_record_fields(records).where(F.col("valid"))


def store_baseline(spark: SparkSession, tables_dir: str, path: str, last: str | None = None) -> None:
    """Build the per-second baseline from the history, up to the day ``last`` if given, and store it at ``path``."""
    visits = access_log(spark, tables_dir)
    if last is not None:
        visits = visits.where(F.col("log_date") <= F.lit(last).cast("date"))
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits), path)


def stored_baseline(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build the per-second baseline from the history, store it, and read the stored table."""
    out = f"{run_folder(spark, name)}/baseline"
    store_baseline(spark, tables_dir, out)
    return baseline_table.read_baseline(spark, out)


def live_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live second's visits beside the stored bands of the same second (null without history)."""
    live = counts.visits_by_second(counted_records(topic_records(spark, tables_dir)))
    baseline = stored_baseline(spark, tables_dir, "live-vs-baseline")
    return compare.live_vs_baseline(live, baseline)


def live_seconds_above_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live seconds busier than their historical 95th percentile."""
    live = counts.visits_by_second(counted_records(topic_records(spark, tables_dir)))
    baseline = percentiles.baseline_from_visits(access_log(spark, tables_dir))
    return compare.seconds_above_p95(live, baseline)


def hourly_live_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live visits per hour of the day beside the hourly bands."""
    live = counts.visits_by_second(counted_records(topic_records(spark, tables_dir)), bucket_seconds=3600)
    baseline = percentiles.baseline_from_visits(access_log(spark, tables_dir), bucket_seconds=3600)
    return compare.live_vs_baseline(live, baseline)


def recent_window_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten companies of every 10-second window sliding by 2 seconds, by record time."""
    visits = counted_records(topic_records(spark, tables_dir))
    return windows.window_leaders(windows.window_company_counts(visits))


# Reference SQL (DuckDB, tables as views under their names): what each job returns.

PARSED_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp", key, raw, line, f,
       CASE WHEN raw IS NULL THEN 'null_value'
            WHEN line IS NULL THEN 'not_utf8'
            WHEN len(f) < 5 THEN 'too_few_fields'
            WHEN d IS NULL THEN 'bad_date'
            WHEN NOT t_ok THEN 'bad_time' END AS reason,
       f[1] AS ip, d AS log_date, f[3] AS tod, f[4] AS field3, f[5] AS cik, f[6] AS accession, f[7] AS extension,
       list_slice(f, 8, len(f)) AS extra
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS d,
         coalesce(regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) AS t_ok
  FROM (
    SELECT "partition", "offset", "timestamp", key, value AS raw, line, string_split(line, ',') AS f
    FROM (SELECT *, try(decode(value)) AS line FROM log_messages)
  )
)
"""

COUNTED_RECORDS_SQL = f"SELECT * FROM ({PARSED_RECORDS_SQL}) WHERE reason IS NULL"

LIVE_SECONDS_SQL = f"SELECT tod, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY tod"

BANDS_SQL = SECOND_BASELINE_SQL

LIVE_VS_BASELINE_SQL = f"""
SELECT l.tod, l.visits, b.p25, b.p75, b.p95
FROM ({LIVE_SECONDS_SQL}) l LEFT JOIN ({BANDS_SQL}) b ON l.tod = b.tod
"""

LIVE_SECONDS_ABOVE_P95_SQL = f"""
SELECT l.tod, l.visits, b.p95
FROM ({LIVE_SECONDS_SQL}) l JOIN ({BANDS_SQL}) b ON l.tod = b.tod
WHERE l.visits > b.p95
"""

HOURLY_LIVE_VS_BASELINE_SQL = f"""
SELECT l.tod, l.visits, b.p25, b.p75, b.p95
FROM (SELECT substr(tod, 1, 2) || ':00:00' AS tod, count(*) AS visits FROM ({COUNTED_RECORDS_SQL}) GROUP BY 1) l
LEFT JOIN (
  SELECT tod, quantile_cont(visits, 0.25) AS p25, quantile_cont(visits, 0.75) AS p75,
         quantile_cont(visits, 0.95) AS p95
  FROM (SELECT log_date, substr(tod, 1, 2) || ':00:00' AS tod, count(*) AS visits FROM access_log GROUP BY ALL)
  GROUP BY tod
) b ON l.tod = b.tod
"""

RECENT_WINDOW_LEADERS_SQL = f"""
SELECT window_start, window_end, CAST(rn AS INTEGER) AS rank, cik, visits FROM (
  SELECT window_start, window_end, cik, visits,
         row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, cik DESC) AS rn
  FROM (
    SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, cik, count(*) AS visits
    FROM (
      SELECT cik, epoch("timestamp") AS t, (floor(epoch("timestamp") / 2) * 2 - 2 * i) AS s
      FROM ({COUNTED_RECORDS_SQL}), range(5) AS r(i)
    ) WHERE t < s + 10
    GROUP BY ALL
  )
) WHERE rn <= 10
"""
