"""Batch jobs over newly arrived daily files, read as lines (``log_lines``).

Lines are parsed with built-in expressions only. Invalid lines (headers,
short, junk, impossible dates and times) never fail a job: they are written
to a quarantine table with the first reason they fail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.lines import visits_of, with_visit_fields
from filingpulse.operators import percentiles
from filingpulse.plans.history import access_log
from filingpulse.session import run_folder
from filingpulse.sources import baseline_table, relational, store, tables, topic

LOG_LINES = "log_lines"

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "parse_log_lines",
    "quarantine_invalid_lines",
    "history_baseline_from_lines",
    "land_csv_days",
    "refresh_baseline_after_landing",
    "replay_to_topic",
)
PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "valid",
    "ip",
    "log_date",
    "tod",
    "field3",
    "cik",
    "accession",
    "extension",
    "extra",
    "ts",
]


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newly arrived daily files of a tables folder, as lines."""
    return tables.read_log_lines(spark, tables.table_path(tables_dir, LOG_LINES))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its visit columns, ``valid`` and ``reason``."""
    return with_visit_fields(lines, "value")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``(file_name, line_no, value, reason)`` of the lines that fail validation."""
    return parsed.where(~F.col("valid")).select("file_name", "line_no", "value", "reason")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Store rejected lines, replacing an earlier copy of the same table."""
    rejected.write.mode("overwrite").parquet(path)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visit columns and a validity flag for every raw line."""
    return parse_lines(log_lines(spark, tables_dir)).select(*PARSED_COLUMNS)


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that fails validation with its first reason, stored as the quarantine table."""
    out = f"{run_folder(spark, 'quarantine')}/rejected"
    write_quarantine(rejected_lines(parse_lines(log_lines(spark, tables_dir))), out)
    return spark.read.parquet(out).select("file_name", "line_no", "value", "reason")


def history_baseline_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline straight from raw daily lines; rejected lines and the baseline are stored."""
    run = run_folder(spark, "baseline-lines")
    parsed = parse_lines(log_lines(spark, tables_dir))
    write_quarantine(rejected_lines(parsed), f"{run}/rejected")
    out = f"{run}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits_of(parsed)), out)
    return baseline_table.read_baseline(spark, out)


def visits_with_file_key(parsed: DataFrame) -> DataFrame:
    """Valid lines as visits, with the key of the file that they came in."""
    return parsed.where("valid").withColumn(store.FILE_KEY, store.file_key(F.col("file_name")))


def land_lines(spark: SparkSession, lines: DataFrame, store_root: str, quarantine_path: str) -> None:
    """Parse lines, store rejected ones, and land valid visits replacing each day whose own file is loaded."""
    parsed = parse_lines(lines)
    write_quarantine(rejected_lines(parsed), quarantine_path)
    store.land_visits(visits_with_file_key(parsed), store_root)


def land_csv_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after landing new daily lines on top of the history, day by day."""
    run = run_folder(spark, "land-csv")
    root = f"{run}/visits"
    store.land_visits(access_log(spark, tables_dir), root)
    land_lines(spark, log_lines(spark, tables_dir), root, f"{run}/rejected")
    return store.read_store(spark, root)


def refresh_baseline_after_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land new daily lines, then rebuild and store the baseline over the refreshed history.

    Late lines are added to days that stay, so the baseline counts the visit
    store as it is after the load; only dates and times are read from it.
    """
    run = run_folder(spark, "refresh-baseline")
    root = f"{run}/visits"
    store.land_visits(access_log(spark, tables_dir), root)
    land_lines(spark, log_lines(spark, tables_dir), root, f"{run}/rejected")
    out = f"{run}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(store.read_store(spark, root)), out)
    return baseline_table.read_baseline(spark, out)


def replay_to_topic(
    spark: SparkSession,
    tables_dir: str,
    clock: dt.datetime = dt.datetime(2024, 1, 1, 9, 8, 7, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Valid lines restamped with one clock instant, published keyed by address, and read back."""
    out = f"{run_folder(spark, 'replay')}/topic"
    topic.publish_records(topic.replay_records(log_lines(spark, tables_dir), clock), path=out, topic="visits")
    return spark.read.parquet(out).select(*topic.RECORD_COLUMNS)


def store_raw_visits(
    spark: SparkSession, tables_dir: str, url: str, table: str, properties: dict[str, str]
) -> DataFrame:
    """Append the valid visits of the new daily files to a relational table and read the table back."""
    visits = visits_of(parse_lines(log_lines(spark, tables_dir)))
    relational.write_raw_visits(visits, url, table, properties)
    return relational.read_raw_visits(spark, url, table, properties)


# Reference SQL (DuckDB, tables as views under their names): what each job returns.


def parsed_lines_sql(source_sql: str) -> str:
    """Lines of ``source_sql`` (which gives ``file_name, line_no, value``) with their visit columns and reason."""
    return f"""
SELECT file_name, line_no, value, f,
       CASE WHEN len(f) < 5 THEN 'too_few_fields' WHEN d IS NULL THEN 'bad_date' WHEN NOT t_ok THEN 'bad_time' END
         AS reason,
       f[1] AS ip, d AS log_date, f[3] AS tod, f[4] AS field3, f[5] AS cik, f[6] AS accession, f[7] AS extension,
       list_slice(f, 8, len(f)) AS extra
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS d,
         coalesce(regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) AS t_ok
  FROM (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM ({source_sql}))
)
"""


PARSED_LINES_SQL = parsed_lines_sql("SELECT file_name, line_no, value FROM log_lines")

# UTC instant of a valid parsed line's date and time
LINE_TS_SQL = (
    "to_timestamp(epoch(CAST(log_date AS TIMESTAMP)) + CAST(substr(tod, 1, 2) AS INTEGER) * 3600"
    " + CAST(substr(tod, 4, 2) AS INTEGER) * 60 + CAST(substr(tod, 7, 2) AS INTEGER))"
)

PARSE_LOG_LINES_SQL = f"""
SELECT file_name, line_no, reason IS NULL AS valid, ip, log_date, tod, field3, cik, accession, extension, extra,
       CASE WHEN reason IS NULL THEN {LINE_TS_SQL} END AS ts
FROM ({PARSED_LINES_SQL})
"""

QUARANTINE_INVALID_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

NEW_VISITS_SQL = f"""
SELECT ip, log_date, tod, field3, cik, accession, extension, extra, {LINE_TS_SQL} AS ts
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

HISTORY_BASELINE_FROM_LINES_SQL = f"""
SELECT tod, quantile_cont(visits, 0.25) AS p25, quantile_cont(visits, 0.75) AS p75,
       quantile_cont(visits, 0.95) AS p95
FROM (SELECT log_date, tod, count(*) AS visits FROM ({NEW_VISITS_SQL}) GROUP BY ALL) GROUP BY tod
"""

LAND_CSV_DAYS_SQL = f"""
SELECT ip, log_date, tod, field3, cik, accession, extension, extra, ts FROM access_log
WHERE log_date NOT IN (
  SELECT log_date FROM ({PARSED_LINES_SQL})
  WHERE reason IS NULL AND regexp_extract(file_name, 'log([0-9]{{8}})\\.csv$', 1) = strftime(log_date, '%Y%m%d')
)
UNION ALL
{NEW_VISITS_SQL}
"""

REFRESH_BASELINE_AFTER_LANDING_SQL = f"""
SELECT tod, quantile_cont(visits, 0.25) AS p25, quantile_cont(visits, 0.75) AS p75,
       quantile_cont(visits, 0.95) AS p95
FROM (SELECT log_date, tod, count(*) AS visits FROM ({LAND_CSV_DAYS_SQL}) GROUP BY ALL) GROUP BY tod
"""

REPLAY_TO_TOPIC_SQL = f"""
SELECT encode(ip) AS key,
       encode(regexp_replace(value, '^([^,]*,[^,]*,)[^,]*', '\\1' || '09:08:07')) AS value,
       TIMESTAMPTZ '2024-01-01 09:08:07+00' AS timestamp
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""
