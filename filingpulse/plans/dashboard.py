"""Dashboard queries over the stored counters and the stored baseline.

The counter store (``counter_increments``) holds what the live job wrote:
per micro-batch increments of the ``all``, ``now`` and ``time`` counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.lines import is_real_time
from filingpulse.operators import compare, leaderboard
from filingpulse.plans.history import SECOND_BASELINE_SQL
from filingpulse.plans.live import stored_baseline
from filingpulse.session import run_folder
from filingpulse.sources import counters, tables

COUNTER_INCREMENTS = "counter_increments"

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "counter_totals",
    "leaderboard_page",
    "seconds_chart",
    "seconds_chart_positional",
)


def stored_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter writes an earlier live run left in a tables folder."""
    return tables.read_counter_increments(spark, tables.table_path(tables_dir, COUNTER_INCREMENTS))


def counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every counter with its total, retried batch writes counted once."""
    return counters.counter_totals(stored_counters(spark, tables_dir))


def leaderboard_page(spark: SparkSession, tables_dir: str, k: int = leaderboard.DEFAULT_K) -> DataFrame:
    """The top ``k`` of the ``all`` and ``now`` counters with display labels."""
    totals = counters.counter_totals(
        stored_counters(spark, tables_dir).where(F.col("counter").isin(*counters.COMPANY_COUNTERS))
    )
    boards = leaderboard.rank_companies(
        totals.withColumnRenamed("counter", "board"), k, by=("board",), key="member", value="visits"
    )
    return leaderboard.labelled_board(boards, key="member", value="visits").select(
        "board", "rank", "company_id", "total_visits"
    )


def live_time_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(tod, visits)`` from the ``time`` counter, real times of day only."""
    totals = counters.counter_totals(
        stored_counters(spark, tables_dir).where(F.col("counter") == counters.TIME_COUNTER)
    )
    return totals.where(is_real_time(F.col("member"))).select(F.col("member").alias("tod"), "visits")


def seconds_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series: live visits per second and the stored bands of the same seconds."""
    live = live_time_totals(spark, tables_dir)
    baseline = stored_baseline(spark, tables_dir, "seconds-chart")
    return compare.chart_series(compare.live_vs_baseline(live, baseline), x="tod")


def staged_live_time_totals(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Live totals per second written once (at most 86,400 rows) and read back.

    Pairing by position reads the live seconds three times (numbering, hour
    offsets, their count); staging them keeps the counter store from being
    aggregated three times.
    """
    out = f"{run_folder(spark, name)}/live-seconds"
    live_time_totals(spark, tables_dir).repartition(1).write.mode("overwrite").parquet(out)
    return spark.read.schema("tod string, visits bigint").parquet(out)


def seconds_chart_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series as the dashboard draws them: scaled bands paired with live seconds by list position."""
    live = staged_live_time_totals(spark, tables_dir, "seconds-chart-positional")
    baseline = compare.scale_bands(stored_baseline(spark, tables_dir, "seconds-chart-positional"))
    return compare.chart_series(compare.live_vs_baseline_positional(live, baseline), x="pos")


# Reference SQL (DuckDB, tables as views under their names): what each job returns.

COUNTER_TOTALS_SQL = """
SELECT counter, member, CAST(sum(increment) AS BIGINT) AS visits
FROM (SELECT counter, batch_id, member, max(increment) AS increment FROM counter_increments GROUP BY ALL)
GROUP BY counter, member
"""

LEADERBOARD_PAGE_SQL = f"""
SELECT counter AS board, CAST(rn AS INTEGER) AS rank,
       CASE WHEN instr(member, '.0') > 0
            THEN substr(member, 1, instr(member, '.0') - 1) || substr(member, instr(member, '.0') + 2)
            ELSE member END AS company_id,
       CAST(visits AS VARCHAR) AS total_visits
FROM (
  SELECT counter, member, visits,
         row_number() OVER (PARTITION BY counter ORDER BY visits DESC, member DESC) AS rn
  FROM ({COUNTER_TOTALS_SQL}) WHERE counter IN ('all', 'now')
) WHERE rn <= 10
"""

LIVE_TIME_TOTALS_SQL = f"""
SELECT member AS tod, visits FROM ({COUNTER_TOTALS_SQL})
WHERE counter = 'time' AND regexp_full_match(member, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""

_BANDS_SQL = SECOND_BASELINE_SQL

SECONDS_CHART_SQL = f"""
WITH j AS (SELECT l.tod, l.visits, b.p25, b.p75, b.p95
           FROM ({LIVE_TIME_TOTALS_SQL}) l LEFT JOIN ({_BANDS_SQL}) b ON l.tod = b.tod)
SELECT 'Real-time' AS series, tod, CAST(visits AS DOUBLE) AS value FROM j
UNION ALL SELECT '25th percentile', tod, p25 FROM j WHERE p25 IS NOT NULL
UNION ALL SELECT '75th percentile', tod, p75 FROM j WHERE p75 IS NOT NULL
UNION ALL SELECT '95th percentile', tod, p95 FROM j WHERE p95 IS NOT NULL
"""

SECONDS_CHART_POSITIONAL_SQL = f"""
WITH l AS (SELECT CAST(row_number() OVER (ORDER BY tod) - 1 AS INTEGER) AS pos, visits
           FROM ({LIVE_TIME_TOTALS_SQL})),
     b AS (SELECT CAST(row_number() OVER (ORDER BY tod) - 1 AS INTEGER) AS pos, p25, p75 * 10 AS p75, p95 * 10 AS p95
           FROM ({_BANDS_SQL})),
     kept AS (SELECT * FROM b WHERE pos <= (SELECT count(*) FROM l))
SELECT 'Real-time' AS series, pos, CAST(visits AS DOUBLE) AS value FROM l
UNION ALL SELECT '25th percentile', pos, p25 FROM kept
UNION ALL SELECT '75th percentile', pos, p75 FROM kept
UNION ALL SELECT '95th percentile', pos, p95 FROM kept
"""
