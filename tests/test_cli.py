"""The command line lists every job and runs one."""

from __future__ import annotations

import pytest

from filingpulse.__main__ import available_jobs, main
from filingpulse.streaming import jobs
from filingpulse.streaming.counters import read_live_counters


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"history_baseline_from_landed", "top_companies", "live_counters", "stream_recent_leaderboard"} <= names
    assert len(names) >= 44


def test_run_writes_the_result(spark, sf0001, scratch, capsys):
    assert main(["run", "top_companies", sf0001, "--out", f"{scratch}/top", "--show", "2"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 10
    assert "rank" in capsys.readouterr().out


def test_start_stores_then_daily_load(spark, sf0001, scratch):
    stores = f"{scratch}/stores"
    assert main(["start-stores", f"{sf0001}/access_log.parquet", "--stores", stores]) == 0
    load = ["daily", f"{sf0001}/log_lines.parquet", "--kind", "table", "--stores", stores, "--load-name", "first"]
    assert main(load) == 0
    assert spark.read.parquet(f"{stores}/baseline").count() > 0
    assert spark.read.parquet(f"{stores}/rejected/load=first").count() >= 0


def test_live_jobs_go_on_from_their_folder(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/log_messages.parquet").write.parquet(f"{scratch}/topic")
    for _ in range(2):
        assert main(["live", "counters", f"{scratch}/topic", "--folder", f"{scratch}/live", "--catch-up"]) == 0
    once = sorted(map(tuple, jobs.live_counters(spark, sf0001).collect()))
    assert sorted(map(tuple, read_live_counters(spark, f"{scratch}/live").collect())) == once
    with pytest.raises(SystemExit):
        main(["live", "monitor", f"{scratch}/topic", "--folder", f"{scratch}/monitor"])
