"""Property tests: record encoding round trips, exact percentiles equal numpy's, counts add up."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingpulse import schema
from filingpulse.functions.lines import failure_reason, is_valid_line, split_fields, visits_of, with_visit_fields
from filingpulse.operators import counts, percentiles
from filingpulse.sources.topic import visits_to_records

FIELD = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            FIELD,
            st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)),
            st.integers(0, 86399),
            FIELD,
            FIELD,
            st.one_of(st.none(), FIELD),
            st.one_of(st.none(), FIELD),
            st.lists(FIELD, max_size=4),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_records_split_back_into_fields(spark, rows):
    data = []
    for ip, day, secs, f3, cik, acc, ext, extra in rows:
        tod = f"{secs // 3600:02d}:{secs % 3600 // 60:02d}:{secs % 60:02d}"
        ts = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=secs)
        data.append((ip, day, tod, f3, cik, acc, ext, extra, ts))
    visits = spark.createDataFrame(data, schema.VISITS)
    lines = [bytes(r["value"]).decode() for r in visits_to_records(visits).collect()]
    expected = []
    for ip, day, tod, f3, cik, acc, ext, extra, _ in data:
        fields = [ip, day.isoformat(), tod, f3, cik, acc, ext, *extra]
        while fields and fields[-1] is None:
            fields.pop()
        expected.append(",".join("" if f is None else f for f in fields))
    assert sorted(lines) == sorted(expected)
    parsed = with_visit_fields(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert parsed.where(~F.col("valid")).count() == 0


@SETTINGS
@given(samples=st.lists(st.lists(st.integers(1, 50), min_size=1, max_size=12), min_size=1, max_size=6))
def test_exact_percentiles_equal_numpy(spark, samples):
    rows = []
    for s, values in enumerate(samples):
        tod = f"00:00:{s:02d}"
        for d, v in enumerate(values):
            rows.append((dt.date(2017, 1, 1) + dt.timedelta(days=d), tod, v))
    daily = spark.createDataFrame(rows, "log_date date, tod string, visits bigint")
    got = {r["tod"]: (r["p25"], r["p75"], r["p95"]) for r in percentiles.second_percentiles(daily).collect()}
    for s, values in enumerate(samples):
        want = np.percentile(np.array(values, dtype=float), [25, 75, 95])
        band = got[f"00:00:{s:02d}"]
        assert np.allclose(band, want, rtol=1e-9, atol=1e-9)
        assert min(values) <= band[0] <= band[1] <= band[2] <= max(values)


@SETTINGS
@given(
    lines=st.lists(
        st.one_of(
            st.builds(
                lambda h, c: f"192.0.2.1,2017-06-0{1 + h % 3},{h:02d}:00:00,0.0,{c}",
                st.integers(0, 23),
                st.sampled_from(["1.0", "2.0", "2", ""]),
            ),
            st.text(max_size=30),
        ),
        max_size=40,
    )
)
def test_counts_add_up_whatever_the_partitioning(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    visits = visits_of(with_visit_fields(df))
    valid = visits.count()
    for parts in (1, 5):
        spread = visits.repartition(parts)
        assert (counts.visits_by_company(spread).agg(F.sum("visits")).first()[0] or 0) == valid
        assert (counts.visits_by_second(spread).agg(F.sum("visits")).first()[0] or 0) == valid
    split = df.select(F.size(split_fields(F.col("value"))).alias("n"))
    assert split.where(F.col("n") < 0).count() == 0


LINE_PARTS = st.sampled_from(
    ["192.0.2.1", "", " ", "2017-06-01", "2017-02-30", "2017-1-05", "20170105", "00:00:00", "23:59:59", "24:00:00",
     "12:60:00", "7:05:00", "0.0", "42.0", '"7', '8"', "x.htm", "ip", "date", "time"]
)


@SETTINGS
@given(lines=st.lists(st.lists(LINE_PARTS, min_size=0, max_size=9).map(",".join), min_size=1, max_size=60))
def test_fast_validity_agrees_with_reasons(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(
        is_valid_line(F.col("value")).alias("fast"), failure_reason(split_fields(F.col("value"))).alias("reason")
    ).collect()
    for line, r in zip(lines, rows):
        assert r["fast"] == (r["reason"] is None), line


@SETTINGS
@given(seconds=st.sets(st.integers(0, 86399), max_size=200))
def test_time_positions_equal_sorted_order(spark, seconds):
    from filingpulse.operators.compare import time_positions

    tods = sorted(f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}" for s in seconds)
    df = spark.createDataFrame([(t,) for t in tods], "tod string")
    got = sorted((r["pos"], r["tod"]) for r in time_positions(df).collect())
    assert got == list(enumerate(tods))


RANDOM_FIELD = st.one_of(LINE_PARTS, st.text(alphabet="ab:-0129 .\"", max_size=10))


@SETTINGS
@given(lines=st.lists(st.lists(RANDOM_FIELD, min_size=0, max_size=10).map(",".join), min_size=1, max_size=50))
def test_parsing_matches_a_plain_python_parser(spark, lines):
    def parse(line: str) -> dict:
        fields = line.split(",") if line else []

        def get(i: int) -> str | None:
            return fields[i - 1] if len(fields) >= i else None

        date = None
        if get(2) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", get(2)):
            try:
                date = dt.date.fromisoformat(get(2))
            except ValueError:
                date = None
        time_ok = bool(get(3)) and re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", get(3)) is not None
        valid = len(fields) >= 5 and date is not None and time_ok
        return {
            "ip": fields[0] if fields else "",
            "log_date": date,
            "tod": get(3),
            "cik": get(5),
            "extra": fields[7:],
            "valid": valid,
        }

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, value string")
    got = with_visit_fields(df).orderBy("line_no").collect()
    for line, row in zip(lines, got):
        want = parse(line)
        assert {k: row[k] for k in want} == want, line
