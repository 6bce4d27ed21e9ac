"""Zip archives, the day-partitioned store and the stored baseline. All archives are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from golden import PERCENTILE_BANDS, PERCENTILE_CELLS, g1_archives, make_zip, percentile_lines
from pyspark.sql import functions as F

from filingpulse import schema
from filingpulse.functions.lines import visits_of, with_visit_fields
from filingpulse.operators import percentiles
from filingpulse.plans.archives import stage_archives, staged_file_lines, unreadable_in
from filingpulse.plans import history
from filingpulse.plans.lines import land_lines
from filingpulse.sources import archives, baseline_table, store, tables


def archive_df(spark, items: dict[str, bytes]):
    rows = [(p, dt.datetime(2017, 1, 1), len(c), c) for p, c in items.items()]
    return spark.createDataFrame(rows, schema.ARCHIVES)


def brute_force_lines(content: bytes) -> list[tuple[str, int, str]]:
    """The expected lines of an archive, written out plainly."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            if not (info.filename.startswith("log") and info.filename.endswith(".csv")):
                continue
            data = z.read(info).decode("utf-8", errors="replace")
            pieces = data.split("\n")
            for i, piece in enumerate(pieces):
                last = i == len(pieces) - 1
                if last and piece == "":
                    continue
                if not last and piece.endswith("\r"):
                    piece = piece[:-1]
                out.append((info.filename, i + 1, piece))
    return out


def test_expand_matches_brute_force(spark):
    tricky = make_zip(
        {
            "log20170101.csv": b"ip,date\r\na,1\r\n\r\nlast line\r",
            "log20170102.csv": b"x\n\ny\n",
            "summary.txt": b"records,3\n",
            "logs.txt": b"not csv\n",
            "log_empty.csv": b"",
            "lognl.csv": b"\n",
        }
    )
    df = archive_df(spark, {"a.zip": tricky})
    got = sorted((r["member"], r["line_no"], r["value"]) for r in archives.expand_archives(df).collect())
    assert got == sorted(brute_force_lines(tricky))
    assert ("log20170101.csv", 4, "last line\r") in got
    assert ("lognl.csv", 1, "") in got


def test_large_member_crosses_chunks(spark):
    lines = [f"192.0.2.1,2017-01-01,00:00:{i % 60:02d},0.0,{i}.0" for i in range(60000)]
    data = ("\r\n".join(lines)).encode()
    content = make_zip({"log20170101.csv": data})
    df = archive_df(spark, {"big.zip": content})
    chunks = archives.archive_chunks(df, chunk_bytes=1 << 16)
    assert chunks.count() > 10
    got = archives.expand_archives(df, chunk_bytes=1 << 16)
    assert got.count() == len(lines)
    assert got.where(F.col("value").endswith("\r")).count() == 0
    by_no = {r["line_no"]: r["value"] for r in got.collect()}
    assert by_no == {i + 1: line for i, line in enumerate(lines)}


def test_unreadable_archives_give_no_lines_and_are_reported(spark):
    good = make_zip({"log20170101.csv": b"a\nb\n"})
    truncated = good[: len(good) // 2]
    corrupt = bytearray(make_zip({"log20170102.csv": b"x" * 5000 + b"\n"}))
    start = corrupt.find(b"log20170102.csv") + len("log20170102.csv")
    corrupt[start + 10] ^= 0xFF
    items = {"good.zip": good, "trunc.zip": truncated, "crc.zip": bytes(corrupt), "junk.zip": b"not a zip"}
    df = archive_df(spark, items)
    lines = archives.expand_archives(df).collect()
    assert {r["path"] for r in lines} == {"good.zip"}
    problems = {r["path"] for r in archives.archive_problems(df).collect()}
    assert problems == {"trunc.zip", "crc.zip", "junk.zip"}


def test_one_staged_pass_gives_lines_and_the_report(spark, scratch, monkeypatch):
    good = make_zip({"log20170101.csv": b"a\nb\n"})
    df = archive_df(spark, {"good.zip": good, "junk.zip": b"not a zip"})
    lines = stage_archives(df, f"{scratch}/staged")
    assert sorted(r["value"] for r in lines.collect()) == ["a", "b"]
    assert [(r["path"], r["length"]) for r in unreadable_in(spark, f"{scratch}/staged").collect()] == [("junk.zip", 9)]
    # neither result reads the archives again
    assert all("/chunks/" in f for f in lines.inputFiles())


# Log lines made up for the test.
DAY_LINE = "192.0.2.{},2017-01-05,10:00:00,0.0,42.0"


def test_lines_in_a_file_named_for_no_day_are_added_to_the_day(spark, scratch):
    def load(file_name, *hosts):
        rows = [(file_name, i, DAY_LINE.format(h)) for i, h in enumerate(hosts, start=1)]
        land_lines(spark, spark.createDataFrame(rows, schema.LOG_LINES), f"{scratch}/store", f"{scratch}/rejected")
        return sorted(r["ip"][8:] for r in store.read_store(spark, f"{scratch}/store").collect())

    assert load("in/log20170105.csv", 1, 2) == ["1", "2"]
    assert load("in/late-lines.csv", 3) == ["1", "2", "3"]
    assert load("in/late-lines.csv", 3) == ["1", "2", "3"]
    assert load("in/log20170106.csv", 4) == ["1", "2", "3", "4"]
    assert load("more/late-lines.csv", 5) == ["1", "2", "3", "4", "5"]
    assert load("in/log20170105.csv", 6) == ["3", "4", "5", "6"]


def test_day_range_lands_only_the_requested_days(spark, sf0001, scratch):
    visits = history.visits_in_day_range(spark, sf0001, "2016-11-01", "2016-11-02")
    days = {f.split("log_date=")[1][:10] for f in visits.inputFiles()}
    assert days == {"2016-11-01", "2016-11-02"}
    store.land_visits(history.access_log(spark, sf0001), f"{scratch}/all")
    stored = history.visits_in_day_range(spark, sf0001, "2016-11-01", "2016-11-02", visit_store=f"{scratch}/all")
    assert stored.count() == visits.count() > 0


def test_archives_land_and_day_range(spark, scratch):
    df = archive_df(spark, g1_archives())
    staged = staged_file_lines(df, f"{scratch}/staged")
    assert staged.count() == 35
    per_day = {r["file_name"].split("!")[1]: r["n"] for r in staged.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert sorted(per_day.values()) == [6, 6, 8, 15]
    root = f"{scratch}/store"
    store.land_visits(visits_of(with_visit_fields(staged)), root)
    assert store.scan_day_range(spark, root, "2017-06-02", "2017-06-03").count() == 14
    assert store.scan_day_range(spark, root, "2017-06-03", "2017-06-02").count() == 0
    again = visits_of(with_visit_fields(staged)).where(F.col("log_date") == F.lit(dt.date(2017, 6, 2)))
    store.land_visits(again, root)
    assert store.read_store(spark, root).count() == 35
    expected_days = {d for cells in PERCENTILE_CELLS.values() for d in cells}
    assert {str(r[0]) for r in store.read_store(spark, root).select("log_date").distinct().collect()} == expected_days


def test_day_range_reads_only_those_days(spark, scratch):
    df = archive_df(spark, g1_archives())
    root = f"{scratch}/store"
    store.land_visits(visits_of(with_visit_fields(staged_file_lines(df, f"{scratch}/staged"))), root)
    plan = store.scan_day_range(spark, root, "2017-06-02", "2017-06-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan


def test_baseline_table_rerun_keeps_one_row_per_second(spark, scratch):
    visits = visits_of(
        with_visit_fields(
            spark.createDataFrame([(v,) for v in percentile_lines()], "value string")
        )
    )
    out = f"{scratch}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits), out)
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits), out)
    assert baseline_table.read_baseline(spark, out).count() == 4


def test_read_archive_files_from_storage(spark, scratch):
    folder = f"{scratch}/zips/2017/Qtr2"
    os.makedirs(folder)
    for path, content in g1_archives().items():
        with open(f"{scratch}/zips/{path}", "wb") as fh:
            fh.write(content)
    df = tables.read_archive_files(spark, f"{scratch}/zips/*/*/*.zip")
    assert archives.expand_archives(df).count() == 35


def test_text_files_give_the_same_baseline_as_the_lines_table(spark, scratch):
    from filingpulse.plans.files import history_baseline_from_text_files, text_file_lines

    lines = percentile_lines()
    os.makedirs(f"{scratch}/daily")
    by_day: dict[str, list[str]] = {}
    for line in ["ip,date,time,zone,cik", *lines]:
        by_day.setdefault(line.split(",")[1], []).append(line)
    for day, day_lines in by_day.items():
        with open(f"{scratch}/daily/log{day}.csv", "w") as fh:
            fh.write("\n".join(day_lines) + "\n")
    scanned = text_file_lines(spark, f"{scratch}/daily/*.csv")
    assert scanned.count() == len(lines) + 1
    assert scanned.where(F.col("file_name").endswith(".csv")).count() == len(lines) + 1
    baseline = history_baseline_from_text_files(spark, f"{scratch}/daily/*.csv")
    got = {r["tod"]: (r["p25"], r["p75"], r["p95"]) for r in baseline.collect()}
    assert set(got) == set(PERCENTILE_BANDS)
    for tod, bands in PERCENTILE_BANDS.items():
        assert got[tod] == pytest.approx(bands), tod


def test_baseline_from_archive_files_in_storage(spark, scratch):
    from filingpulse.plans.files import history_baseline_from_archive_files

    for path, content in g1_archives().items():
        os.makedirs(os.path.dirname(f"{scratch}/zips/{path}"), exist_ok=True)
        with open(f"{scratch}/zips/{path}", "wb") as fh:
            fh.write(content)
    with open(f"{scratch}/zips/2017/Qtr2/log20170605.zip", "wb") as fh:
        fh.write(b"truncated archive, made up for the test")
    baseline = history_baseline_from_archive_files(spark, f"{scratch}/zips/*/*/*.zip")
    got = {r["tod"]: (r["p25"], r["p75"], r["p95"]) for r in baseline.collect()}
    assert set(got) == set(PERCENTILE_BANDS)
    for tod, bands in PERCENTILE_BANDS.items():
        assert got[tod] == pytest.approx(bands), tod
