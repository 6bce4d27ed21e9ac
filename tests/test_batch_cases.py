"""Hand-made cases for parsing, percentiles, leaderboards, the live comparison and record encoding."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from golden import BOARD_CASES, PARSE_CASES, PERCENTILE_BANDS, percentile_lines
from pyspark.sql import functions as F

from filingpulse import schema
from filingpulse.functions.labels import archive_path, company_label
from filingpulse.functions.lines import bucket_tod, visits_of, with_visit_fields
from filingpulse.operators import compare, counts, leaderboard, percentiles
from filingpulse.sources.topic import replay_records, restamp_visits, visits_to_records


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.csv", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, value string"
    )


def g1_baseline(spark):
    visits = visits_of(with_visit_fields(lines_df(spark, percentile_lines())))
    return percentiles.baseline_from_visits(visits)


def test_parse_cases(spark):
    parsed = with_visit_fields(lines_df(spark, [c[0] for c in PARSE_CASES])).orderBy("line_no").collect()
    for row, (line, valid, cik) in zip(parsed, PARSE_CASES):
        assert row["valid"] is valid, line
        assert row["cik"] == cik, line
        if valid:
            assert row["ts"] is not None


def test_parse_empty_line_and_extra(spark):
    rows = {
        r["value"]: r
        for r in with_visit_fields(lines_df(spark, ["", "192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm,200,,z"]))
        .collect()
    }
    empty = rows[""]
    assert empty["ip"] == "" and empty["extra"] == [] and empty["valid"] is False and empty["tod"] is None
    assert empty["reason"] == "too_few_fields"
    full = rows["192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm,200,,z"]
    assert full["extra"] == ["200", "", "z"]
    assert full["ts"] == dt.datetime(2017, 6, 1, 0, 0, 0)


def test_reasons_in_order(spark):
    lines = ["a,b,c", "ip,date,time,zone,cik", "1,2017-01-05,25:00:00,0,1", "1,2017-13-01,25:00:00,0,1"]
    got = [r["reason"] for r in with_visit_fields(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == ["too_few_fields", "bad_date", "bad_time", "bad_date"]


def test_percentile_bands(spark):
    got = {r["tod"]: (r["p25"], r["p75"], r["p95"]) for r in g1_baseline(spark).collect()}
    assert set(got) == set(PERCENTILE_BANDS)
    for tod, bands in PERCENTILE_BANDS.items():
        assert got[tod] == pytest.approx(bands), tod


def test_daily_counts_keep_repeats(spark):
    visits = visits_of(with_visit_fields(lines_df(spark, percentile_lines())))
    got = {r["tod"]: r["counts"] for r in counts.daily_counts_by_second(counts.visits_by_date_second(visits)).collect()}
    assert got["23:59:59"] == [1, 1, 1, 5]
    assert got["00:00:01"] == [2, 4]


def test_empty_input_gives_no_bands(spark):
    empty = spark.createDataFrame([], schema.VISITS)
    assert percentiles.baseline_from_visits(empty).count() == 0


def test_approx_percentiles_within_rank_error(spark):
    visits = visits_of(with_visit_fields(lines_df(spark, percentile_lines())))
    daily = counts.visits_by_date_second(visits)
    samples = {r["tod"]: sorted(r["counts"]) for r in counts.daily_counts_by_second(daily).collect()}
    for r in percentiles.approx_second_percentiles(daily).collect():
        c = samples[r["tod"]]
        n = len(c)
        for p, v in ((0.25, r["p25"]), (0.75, r["p75"]), (0.95, r["p95"])):
            lo = max(0, math.floor((p - 0.01) * (n - 1)))
            hi = min(n - 1, math.ceil((p + 0.01) * (n - 1)))
            assert c[lo] <= v <= c[hi]


def test_hour_buckets(spark):
    df = spark.createDataFrame([("13:47:02",), ("00:00:00",), ("23:59:59",)], "tod string")
    got = [r[0] for r in df.select(bucket_tod(F.col("tod"), 3600)).collect()]
    assert got == ["13:00:00", "00:00:00", "23:00:00"]
    got15 = [r[0] for r in df.select(bucket_tod(F.col("tod"), 900)).collect()]
    assert got15 == ["13:45:00", "00:00:00", "23:45:00"]


def test_leaderboard_ties_and_labels(spark):
    board_counts = spark.createDataFrame([(c, v) for c, v, _, _ in BOARD_CASES], "cik string, visits bigint")
    board = leaderboard.labelled_board(leaderboard.rank_companies(board_counts, 10)).collect()
    got = {r["rank"]: (r["cik"], r["company_id"], r["total_visits"]) for r in board}
    expected = {rank: (c, label, str(v)) for c, v, rank, label in BOARD_CASES if rank}
    assert got == expected


def test_leaderboard_with_few_companies(spark):
    three = spark.createDataFrame([(c, v) for c, v, _, _ in BOARD_CASES[:3]], "cik string, visits bigint")
    assert leaderboard.rank_companies(three, 10).count() == 3


def test_grouped_leaderboard_matches_single_board(spark):
    rows = [(b, c, v) for b in ("all", "now") for c, v, _, _ in BOARD_CASES]
    df = spark.createDataFrame(rows, "board string, cik string, visits bigint")
    grouped = leaderboard.rank_companies(df, 10, by=("board",)).where("board = 'now'").select("rank", "cik").collect()
    single = leaderboard.rank_companies(df.where("board = 'now'").drop("board"), 10).select("rank", "cik").collect()
    assert sorted(map(tuple, grouped)) == sorted(map(tuple, single))


def test_company_label(spark):
    df = spark.createDataFrame([("1234.0",), ("1.0.0",), ("10.05",), ("",), ("42",)], "cik string")
    assert [r[0] for r in df.select(company_label(F.col("cik"))).collect()] == ["1234", "1.0", "105", "", "42"]


def test_recent_span_is_half_open(spark):
    rows = [
        ("a", dt.datetime(2016, 12, 30, 23, 59, 59)),
        ("b", dt.datetime(2016, 12, 31, 0, 0, 0)),
        ("c", dt.datetime(2016, 12, 31, 23, 59, 59)),
        ("d", dt.datetime(2017, 1, 1, 0, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "cik string, ts timestamp").withColumn("log_date", F.to_date("ts"))
    as_of = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    got = sorted(r["cik"] for r in leaderboard.top_companies_recent(df, as_of, 86400).collect())
    assert got == ["b", "c"]


def live_and_baseline(spark):
    live = spark.createDataFrame([("00:00:01", 6), ("00:00:05", 2)], "tod string, visits bigint")
    return live, g1_baseline(spark)


def test_live_vs_baseline_by_time(spark):
    live, baseline = live_and_baseline(spark)
    got = {r["tod"]: tuple(r)[1:] for r in compare.live_vs_baseline(live, baseline).collect()}
    assert got["00:00:01"][0] == 6 and got["00:00:01"][1:] == pytest.approx((2.5, 3.5, 3.9))
    assert got["00:00:05"] == (2, None, None, None)


def test_positional_pairing_and_series(spark):
    live, baseline = live_and_baseline(spark)
    paired = compare.live_vs_baseline_positional(live, compare.scale_bands(baseline))
    got = {r["pos"]: r for r in paired.collect()}
    assert sorted(got) == [0, 1, 2]
    assert (got[0]["live_tod"], got[0]["visits"], got[0]["baseline_tod"]) == ("00:00:01", 6, "00:00:00")
    assert (got[0]["p25"], got[0]["p75"], got[0]["p95"]) == pytest.approx((1.75, 47.5, 89.5))
    assert (got[1]["p25"], got[1]["p75"], got[1]["p95"]) == pytest.approx((2.5, 35.0, 39.0))
    assert got[2]["live_tod"] is None and got[2]["visits"] is None and got[2]["p95"] == pytest.approx(50.0)
    assert compare.chart_series(paired, x="pos").count() == 11


def test_positional_pairing_without_live_keeps_one_band_point(spark):
    _, baseline = live_and_baseline(spark)
    empty = spark.createDataFrame([], "tod string, visits bigint")
    paired = compare.live_vs_baseline_positional(empty, baseline).collect()
    assert [r["pos"] for r in paired] == [0]


def test_time_positions_cover_many_hours(spark):
    tods = [f"{h:02d}:{m:02d}:{s:02d}" for h in range(0, 24, 3) for m in (0, 30) for s in (0, 59)]
    df = spark.createDataFrame([(t,) for t in tods], "tod string")
    got = sorted((r["pos"], r["tod"]) for r in compare.time_positions(df).collect())
    assert got == list(enumerate(sorted(tods)))


def test_replay_restamps_time_only(spark):
    line = "192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm,200,,z"
    clock = dt.datetime(2024, 1, 1, 9, 8, 7, tzinfo=dt.timezone.utc)
    rec = replay_records(lines_df(spark, [line, "ip,date,time,zone,cik"]), clock).collect()
    assert len(rec) == 1
    assert bytes(rec[0]["key"]) == b"192.0.2.1"
    assert bytes(rec[0]["value"]) == b"192.0.2.1,2017-06-01,09:08:07,0.0,42.0,a-1,x.htm,200,,z"
    assert rec[0]["timestamp"] == dt.datetime(2024, 1, 1, 9, 8, 7)


def test_visit_records_round_trip(spark):
    lines = [
        "192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm,200,,z",
        "192.0.2.2,2017-06-01,00:00:01,0.0,42",
        "192.0.2.3,2017-06-01,00:00:02,,,a-2,",
        "192.0.2.4,2017-06-01,00:00:03,0.0,7.0,,y.htm",
    ]
    visits = visits_of(with_visit_fields(lines_df(spark, lines)))
    got = sorted(bytes(r["value"]).decode() for r in visits_to_records(visits).collect())
    assert got == sorted(lines)


def test_archive_paths(spark):
    days = ["2003-01-01", "2016-02-29", "2016-03-31", "2016-04-01", "2016-12-31"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "log_date date")
    got = [r[0] for r in df.select(archive_path(F.col("log_date"))).collect()]
    assert got == [
        "2003/Qtr1/log20030101.zip",
        "2016/Qtr1/log20160229.zip",
        "2016/Qtr1/log20160331.zip",
        "2016/Qtr2/log20160401.zip",
        "2016/Qtr4/log20161231.zip",
    ]


def test_restamped_visits_encode_like_replayed_lines(spark):
    line = "192.0.2.1,2017-06-01,00:00:00,0.0,42.0,a-1,x.htm,200,,z"
    clock = dt.datetime(2024, 1, 1, 9, 8, 7, tzinfo=dt.timezone.utc)
    visits = visits_of(with_visit_fields(lines_df(spark, [line])))
    from_visits = visits_to_records(restamp_visits(visits, clock)).collect()
    from_lines = replay_records(lines_df(spark, [line]), clock).collect()
    assert [bytes(r["value"]) for r in from_visits] == [bytes(r["value"]) for r in from_lines]
    assert from_visits[0]["timestamp"] == from_lines[0]["timestamp"]


def test_archive_path_below_a_base(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 1),)], "log_date date")
    got = df.select(archive_path(F.col("log_date"), "s3a://logs/edgar/")).first()[0]
    assert got == "s3a://logs/edgar/2016/Qtr2/log20160401.zip"
