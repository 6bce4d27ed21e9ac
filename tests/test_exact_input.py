"""Input in unusual but legal forms: topic folders, replayed visits, and odd line ends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filingpulse.functions import lines
from filingpulse.operators import leaderboard
from filingpulse.sources.text import scan_logs
from filingpulse.streaming import jobs
from filingpulse.streaming.batches import read_batches


def test_topic_as_a_folder_of_files_gives_the_same_totals(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/log_messages.parquet").repartition(5).write.parquet(f"{scratch}/log_messages.parquet")
    one, many = (sorted(map(tuple, jobs.stream_company_totals(spark, d).collect())) for d in (sf0001, scratch))
    assert one == many and one


def test_recent_board_counts_replayed_visits(spark):
    visits = spark.sql("SELECT '42.0' AS cik, DATE'2010-01-01' AS log_date, TIMESTAMP'2017-01-05 10:00:03' AS ts")
    board = leaderboard.top_companies_recent(visits, dt.datetime(2017, 1, 5, 10, 0, 10), 10)
    assert [(r.cik, r.visits) for r in board.collect()] == [("42.0", 1)]


def test_every_invalid_line_has_a_reason(spark):
    # Made-up log lines with line breaks inside fields, and a year that does not exist.
    values = ["a,2017-01-05,10:00:00\n,0,1", "a,2017-01-05,10:00:00\r,0,1", "a,2017-01-05\n,10:00:00,0,1", "a,0000-01-05,10:00:00,0,1", "a,2017-01-05,10:00:00,0,1"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(lines.is_valid_line(F.col("value")), lines.failure_reason(lines.split_fields(F.col("value")))).collect()
    assert [tuple(r) for r in rows] == [(False, "bad_time")] * 2 + [(False, "bad_date")] * 2 + [(True, None)]


def test_text_lines_end_at_lf_and_lose_one_cr(spark, scratch):
    with open(f"{scratch}/log20170105.csv", "wb") as file:
        file.write(b"a\rb\nc\r\nd\r\r\ne")
    assert sorted(r.value for r in scan_logs(spark, f"{scratch}/*.csv").collect()) == ["a\rb", "c", "d\r", "e"]


def test_only_a_missing_store_counts_as_empty(spark, scratch):
    assert read_batches(spark, f"{scratch}/none", "a long").count() == 0
    with open(f"{scratch}/file", "w") as fh:
        fh.write("not a table")
    with pytest.raises(Exception, match="Parquet|parquet"):
        read_batches(spark, f"{scratch}/file", "a long").count()
