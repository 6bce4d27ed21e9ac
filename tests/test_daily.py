"""The daily flow on long-lived stores gives the same baseline as a rebuild over the refreshed history."""

from __future__ import annotations

import os

import pytest
from compare import duck_rows, duckdb_with_tables, first_difference, spark_rows
from golden import PERCENTILE_BANDS, g1_archives

from filingpulse import schema
from filingpulse.operators import percentiles
from filingpulse.plans import daily, history, lines, live
from filingpulse.sources import store


def test_load_and_refresh_matches_a_full_rebuild(spark, sf001, scratch):
    stores = daily.Stores(f"{scratch}/visits", f"{scratch}/daily", f"{scratch}/rejected", f"{scratch}/baseline")
    daily.start_stores(history.access_log(spark, sf001), stores)
    load = daily.load_lines(spark, f"{sf001}/log_lines.parquet", "table", f"{scratch}/staging")
    baseline = daily.load_and_refresh(spark, load, stores, "2017-01-11", f"{scratch}/staging/1")
    expected = duck_rows(duckdb_with_tables(sf001), lines.REFRESH_BASELINE_AFTER_LANDING_SQL)
    assert not first_difference(spark_rows(baseline), expected)
    # loading the same files again changes nothing
    again = daily.load_and_refresh(spark, load, stores, "2017-01-11", f"{scratch}/staging/2")
    assert not first_difference(spark_rows(again), expected)
    assert spark.read.parquet(f"{scratch}/rejected/load=2017-01-11").count() > 0


def test_unknown_kind_of_load(spark, scratch):
    with pytest.raises(ValueError):
        daily.load_lines(spark, scratch, "csv", scratch)


def test_daily_loads_from_zip_and_text_files(spark, scratch):
    stores = daily.Stores(f"{scratch}/visits", f"{scratch}/daily", f"{scratch}/rejected", f"{scratch}/baseline")
    daily.start_stores(spark.createDataFrame([], schema.VISITS), stores)
    for path, content in g1_archives().items():
        os.makedirs(os.path.dirname(f"{scratch}/zips/{path}"), exist_ok=True)
        with open(f"{scratch}/zips/{path}", "wb") as fh:
            fh.write(content)
    load = daily.load_lines(spark, f"{scratch}/zips/*/*/*.zip", "zip", f"{scratch}/staging/zip")
    baseline = daily.load_and_refresh(spark, load, stores, "zips", f"{scratch}/staging/zip")
    got = {r["tod"]: (r["p25"], r["p75"], r["p95"]) for r in baseline.collect()}
    assert set(got) == set(PERCENTILE_BANDS)
    for tod, bands in PERCENTILE_BANDS.items():
        assert got[tod] == pytest.approx(bands)
    # the same days again as text files replace, not add
    os.makedirs(f"{scratch}/text")
    for line in load.collect():
        day = line["value"].split(",")[1].replace("-", "")
        with open(f"{scratch}/text/log{day}.csv", "a") as fh:
            fh.write(line["value"] + "\n")
    text_load = daily.load_lines(spark, f"{scratch}/text/*.csv", "text", f"{scratch}/staging/text")
    again = daily.load_and_refresh(spark, text_load, stores, "text", f"{scratch}/staging/text")
    assert {r["tod"]: (r["p25"], r["p75"], r["p95"]) for r in again.collect()} == got
    assert spark.read.parquet(stores.visits).count() == 35


def test_closing_a_live_day_again_changes_nothing(spark, sf0001, scratch):
    stores = daily.Stores(f"{scratch}/visits", f"{scratch}/daily", f"{scratch}/rejected", f"{scratch}/baseline")
    daily.start_stores(history.access_log(spark, sf0001), stores)
    states = []
    for _ in range(2):
        baseline = daily.close_live_day(live.topic_records(spark, sf0001), stores)
        tables = (store.read_store(spark, stores.visits), baseline, spark.read.parquet(stores.quarantine))
        states.append([spark_rows(t) for t in tables])
    assert states[0] == states[1] and all(states[0])
    rebuilt = percentiles.baseline_from_visits(store.read_store(spark, stores.visits))
    assert not first_difference(states[0][1], spark_rows(rebuilt))
