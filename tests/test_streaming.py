"""Streams over a topic cut into several files: totals equal batch counts, survive a restart,
and a batch run again changes nothing. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from golden import STREAM_BATCHES, stream_record
from pyspark.sql import functions as F

from filingpulse import schema
from filingpulse.operators import windows
from filingpulse.sources import baseline_table, counters
from filingpulse.sources.text import stream_logs
from filingpulse.sources.topic import read_topic_stream
from filingpulse.streaming import compare, leaderboards, replay, tables, totals
from filingpulse.streaming.common import CATCH_UP_TRIGGER, run_all_to_end, run_to_end
from filingpulse.streaming.counters import read_live_counters, read_rejected, start_live_counters

ARROW_TOPIC = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestamp_type", pa.int32()),
    ]
)


def write_topic_files(folder: str, batches, first_file: int = 0) -> None:
    """One Parquet file per batch, with increasing modification times so they stream in order."""
    os.makedirs(folder, exist_ok=True)
    offset = sum(1 for name in os.listdir(folder) if name.endswith(".parquet")) * 100
    for i, batch in enumerate(batches):
        rows = [stream_record(d, t, c, 0, offset + i * 100 + j) for j, (d, t, c) in enumerate(batch)]
        path = os.path.join(folder, f"part-{first_file + i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_TOPIC), path)
        stamp = 1_700_000_000 + first_file + i
        os.utime(path, (stamp, stamp))


def stream(spark, folder):
    return read_topic_stream(spark, path=folder, files_per_trigger=1)


def run_totals(spark, folder, keys, checkpoint):
    run_to_end(totals.start_running_counts(stream(spark, folder), keys, checkpoint, CATCH_UP_TRIGGER))
    return {tuple(r)[:-1]: r["visits"] for r in totals.read_totals(spark, checkpoint, keys).collect()}


def count_live(spark, topic, folder):
    """Run the counting job on ``folder`` until it has caught up; its counters."""
    run_all_to_end(start_live_counters(stream(spark, topic), folder, CATCH_UP_TRIGGER))
    return {(r["counter"], r["member"]): r["visits"] for r in read_live_counters(spark, folder).collect()}


def test_company_and_second_totals(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES)
    by_cik = run_totals(spark, topic, ("cik",), f"{scratch}/cc")
    assert by_cik == {("10.0",): 3, ("20.0",): 3, ("30.0",): 2}
    by_tod = run_totals(spark, topic, ("tod",), f"{scratch}/tc")
    assert by_tod == {("00:00:01",): 3, ("00:00:02",): 3, ("00:00:11",): 1, ("00:00:12",): 1}


def test_totals_survive_restart(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES[:2])
    first = run_totals(spark, topic, ("cik",), f"{scratch}/cc")
    assert first == {("10.0",): 3, ("20.0",): 3}
    write_topic_files(topic, STREAM_BATCHES[2:], first_file=2)
    again = run_totals(spark, topic, ("cik",), f"{scratch}/cc")
    assert again == {("10.0",): 3, ("20.0",): 3, ("30.0",): 2}


def test_live_counters_go_on_where_they_stopped(spark, scratch):
    topic, folder = f"{scratch}/topic", f"{scratch}/counters"
    write_topic_files(topic, STREAM_BATCHES[:2])
    stopped = count_live(spark, topic, folder)
    assert stopped[("all", "10.0")] == 3 and ("all", "30.0") not in stopped
    assert count_live(spark, topic, folder) == stopped  # nothing new
    write_topic_files(topic, STREAM_BATCHES[2:], first_file=2)
    resumed = count_live(spark, topic, folder)
    assert resumed == count_live(spark, topic, f"{scratch}/uninterrupted")
    for board in ("all", "now"):
        assert {m: n for (counter, m), n in resumed.items() if counter == board} == {"10.0": 3, "20.0": 3, "30.0": 2}
    assert resumed[("time", "00:00:01")] == 3 and resumed[("time", "00:00:02")] == 3


def test_failing_records_are_kept_once_across_a_restart(spark, scratch):
    topic, folder = f"{scratch}/topic", f"{scratch}/counters"
    os.makedirs(topic)
    for offset in range(2):
        # a made-up record that is too short
        row = stream_record("2017-06-01", "00:00:01", "10.0", 0, offset) | {"value": b"192.0.2.1,2017-06-01"}
        pq.write_table(pa.Table.from_pylist([row], schema=ARROW_TOPIC), f"{topic}/part-{offset}.parquet")
        assert count_live(spark, topic, folder) == {}
    rejected = sorted((r["offset"], r["reason"]) for r in read_rejected(spark, folder).collect())
    assert rejected == [(0, "too_few_fields"), (1, "too_few_fields")]


def test_totals_are_readable_while_the_job_runs(spark, scratch):
    topic, folder = f"{scratch}/topic", f"{scratch}/counters"
    write_topic_files(topic, STREAM_BATCHES[:1])
    assert read_live_counters(spark, folder).count() == 0  # not started yet
    queries = start_live_counters(stream(spark, topic), folder, {"processingTime": "100 milliseconds"})
    try:
        queries[0].processAllAvailable()
        first = read_live_counters(spark, folder).agg(F.sum("visits")).first()[0]
        write_topic_files(topic, STREAM_BATCHES[1:], first_file=1)
        queries[0].processAllAvailable()
        assert read_live_counters(spark, folder).agg(F.sum("visits")).first()[0] == 24 > first
    finally:
        for query in queries:
            query.stop()


def test_counter_totals_count_repeated_writes_once(spark):
    rows = [
        ("all", 1, "42.0", 2.0, dt.datetime(2017, 7, 4, 6, 0, 0)),
        ("all", 1, "42.0", 2.0, dt.datetime(2017, 7, 4, 6, 0, 5)),
        ("all", 2, "42.0", 1.0, dt.datetime(2017, 7, 4, 6, 0, 2)),
        ("time", 2, "cik", 1.0, dt.datetime(2017, 7, 4, 6, 0, 2)),
        ("all", 3, "", 4.0, dt.datetime(2017, 7, 4, 6, 0, 4)),
    ]
    df = spark.createDataFrame(rows, schema.COUNTER_INCREMENTS)
    got = {(r["counter"], r["member"]): r["visits"] for r in counters.counter_totals(df).collect()}
    assert got == {("all", "42.0"): 3, ("time", "cik"): 1, ("all", ""): 4}


def test_recent_windows_and_watermark(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES)
    counts_root, boards_root = f"{scratch}/counts", f"{scratch}/boards"
    run_to_end(
        leaderboards.start_recent_counts(stream(spark, topic), counts_root, f"{scratch}/c1", trigger=CATCH_UP_TRIGGER)
    )
    run_to_end(
        leaderboards.start_recent_leaderboard(
            stream(spark, topic), boards_root, f"{scratch}/c2", trigger=CATCH_UP_TRIGGER
        )
    )
    current = leaderboards.read_recent_counts(spark, counts_root)

    def window(start):
        begin = dt.datetime.fromisoformat(start)
        rows = current.where(F.col("window_start") == F.lit(begin)).collect()
        return {r["cik"]: r["visits"] for r in rows}

    assert window("2017-06-01 00:00:02") == {"20.0": 2, "10.0": 1}
    assert window("2017-06-01 00:00:00") == {"10.0": 3, "20.0": 1, "30.0": 1}
    # the record a day late is dropped by the watermark: no window around 2017-05-31 00:00:02
    assert current.where(F.col("window_start") < F.lit(dt.datetime(2017, 5, 31, 12, 0, 0))).count() == 0
    boards = leaderboards.read_recent_leaderboard(spark, boards_root)
    top = boards.where(F.col("window_start") == F.lit(dt.datetime(2017, 6, 1, 0, 0, 0))).orderBy("rank").collect()
    assert [(r["rank"], r["cik"], r["visits"]) for r in top] == [(1, "10.0", 3), (2, "30.0", 1), (3, "20.0", 1)]


def test_recent_boards_equal_ranked_window_counts(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES)
    for start_job, name in ((leaderboards.start_recent_counts, "n"), (leaderboards.start_recent_leaderboard, "b")):
        run_to_end(start_job(stream(spark, topic), f"{scratch}/{name}", f"{scratch}/c{name}", trigger=CATCH_UP_TRIGGER))
    ranked = windows.window_leaders(leaderboards.read_recent_counts(spark, f"{scratch}/n"))
    boards = leaderboards.read_recent_leaderboard(spark, f"{scratch}/b")
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, boards.collect()))


def test_state_of_closed_windows_is_dropped(spark, scratch):
    topic, ckpt = f"{scratch}/topic", f"{scratch}/ck"
    late = [("2017-06-01", "00:00:01", "10.0")]
    write_topic_files(topic, [late, [("2017-06-01", "01:00:00", "20.0")], late, [("2017-06-01", "01:00:01", "20.0")]])
    run_to_end(leaderboards.start_recent_leaderboard(stream(spark, topic), f"{scratch}/b", ckpt, trigger=CATCH_UP_TRIGGER))
    # only the five windows around 01:00:00 are held; the record an hour late changed nothing
    held = spark.read.format("statestore").load(ckpt).where("value.groupState is not null")
    assert held.count() == 5
    boards = leaderboards.read_recent_leaderboard(spark, f"{scratch}/b")
    assert {r["visits"] for r in boards.where("cik = '10.0'").collect()} == {1}


def test_alltime_board_of_running_totals(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES)
    run_totals(spark, topic, ("cik",), f"{scratch}/ckpt")
    board = leaderboards.read_alltime_leaderboard(spark, f"{scratch}/ckpt").orderBy("rank").collect()
    assert [(r["rank"], r["cik"], r["visits"]) for r in board] == [(1, "20.0", 3), (2, "10.0", 3), (3, "30.0", 2)]


def test_monitor_takes_up_a_refreshed_baseline_without_a_restart(spark, scratch):
    topic, bands = f"{scratch}/topic", f"{scratch}/baseline"
    write_topic_files(topic, STREAM_BATCHES[:1])
    baseline_table.write_baseline(spark.createDataFrame([("00:00:01", 1.0, 2.0, 3.0)], schema.BASELINE), bands)
    queries = compare.start_live_monitor(stream(spark, topic), bands, scratch, {"processingTime": "100 milliseconds"})
    try:
        queries[0].processAllAvailable()
        last = compare.newest_batch(spark, f"{scratch}/comparison")
        baseline_table.write_baseline(spark.createDataFrame([("00:00:01", 7.0, 8.0, 9.0)], schema.BASELINE), bands)
        write_topic_files(topic, STREAM_BATCHES[:1], first_file=1)
        queries[0].processAllAvailable()
        assert queries[0].isActive and queries[0].exception() is None
    finally:
        for query in queries:
            query.stop()
    before = compare.read_live_vs_baseline(spark, f"{scratch}/comparison", up_to_batch=last)
    after = compare.read_live_vs_baseline(spark, f"{scratch}/comparison", after_batch=last)
    seen, again = ({r["tod"]: (r["visits"], r["p95"]) for r in part.collect()} for part in (before, after))
    assert seen["00:00:01"][1] == 3.0 and again["00:00:01"] == (2 * seen["00:00:01"][0], 9.0)


def test_arriving_lines_are_published_once(spark, scratch):
    # made-up log lines; the second one has no real time
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/log20170105.csv", "w") as fh:
        fh.write("192.0.2.1,2017-01-05,10:00:00,0.0,42.0, x ,\n192.0.2.2,2017-01-05,24:00:00,0.0,42.0\n")
    clocks = [dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in (9, 21)]

    def publish(clock):
        lines = stream_logs(spark, f"{scratch}/in")
        run_to_end(replay.start_replay(lines, f"{scratch}/out", clock, CATCH_UP_TRIGGER))
        return sorted((bytes(r["key"]), bytes(r["value"])) for r in replay.read_replayed(spark, f"{scratch}/out").collect())

    first = (b"192.0.2.1", b"192.0.2.1,2017-01-05,09:00:00,0.0,42.0, x ,")
    assert publish(clocks[0]) == [first]
    assert publish(clocks[1]) == [first]
    with open(f"{scratch}/in/log20170106.csv", "w") as fh:
        fh.write("192.0.2.3,2017-01-06,10:00:00,0.0,42.0\n")
    assert publish(clocks[1]) == [first, (b"192.0.2.3", b"192.0.2.3,2017-01-06,21:00:00,0.0,42.0")]


def test_stream_comparison_and_parsed_table(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES)
    baseline = f"{scratch}/baseline"
    baseline_table.write_baseline(spark.createDataFrame([("00:00:01", 1.0, 2.0, 3.0)], schema.BASELINE), baseline)
    run_to_end(
        compare.start_live_vs_baseline(stream(spark, topic), baseline, f"{scratch}/cmp", f"{scratch}/c1", CATCH_UP_TRIGGER)
    )
    got = {r["tod"]: (r["visits"], r["p95"]) for r in compare.read_live_vs_baseline(spark, f"{scratch}/cmp").collect()}
    assert got == {"00:00:01": (3, 3.0), "00:00:02": (3, None), "00:00:11": (1, None), "00:00:12": (1, None)}
    for query in tables.start_parse_to_table(
        stream(spark, topic), f"{scratch}/visits", f"{scratch}/rejected", f"{scratch}/c2", CATCH_UP_TRIGGER
    ):
        run_to_end(query)
    assert tables.read_visit_table(spark, f"{scratch}/visits").count() == 8
    assert sorted(n for n in os.listdir(f"{scratch}/visits") if n.startswith("log_date=")) == [
        "log_date=2017-05-31",
        "log_date=2017-06-01",
    ]
    assert tables.read_quarantine(spark, f"{scratch}/rejected").count() == 0


def test_quarantine_reasons(spark, scratch):
    bad = [
        {"key": None, "value": None},
        {"key": b"x", "value": b"\xff\xfe,2017-06-01,00:00:00,0.0,1"},
        {"key": b"ip", "value": b"ip,date,time,zone,cik"},
        {"key": b"x", "value": b"x,2017-06-01,00:00:00"},
        {"key": b"x", "value": b"x,2017-06-01,24:00:00,0.0,1"},
        {"key": None, "value": b"x,2017-06-01,23:00:00,0.0,1"},
    ]
    rows = [
        {**b, "topic": "visits", "partition": 0, "offset": i, "timestamp": dt.datetime(2017, 7, 5, tzinfo=dt.timezone.utc),
         "timestamp_type": 0}
        for i, b in enumerate(bad)
    ]
    os.makedirs(f"{scratch}/topic")
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_TOPIC), f"{scratch}/topic/part-000.parquet")
    for query in tables.start_parse_to_table(
        stream(spark, f"{scratch}/topic"), f"{scratch}/v", f"{scratch}/q", f"{scratch}/ck", CATCH_UP_TRIGGER
    ):
        run_to_end(query)
    got = {r["offset"]: r["reason"] for r in tables.read_quarantine(spark, f"{scratch}/q").collect()}
    assert got == {0: "null_value", 1: "not_utf8", 2: "bad_date", 3: "too_few_fields", 4: "bad_time"}
    assert tables.read_visit_table(spark, f"{scratch}/v").count() == 1


def test_visit_table_written_once_across_restarts(spark, scratch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES[:2])
    for query in tables.start_parse_to_table(
        stream(spark, topic), f"{scratch}/v", f"{scratch}/q", f"{scratch}/ck", CATCH_UP_TRIGGER
    ):
        run_to_end(query)
    write_topic_files(topic, STREAM_BATCHES[2:], first_file=2)
    for query in tables.start_parse_to_table(
        stream(spark, topic), f"{scratch}/v", f"{scratch}/q", f"{scratch}/ck", CATCH_UP_TRIGGER
    ):
        run_to_end(query)
    table = tables.read_visit_table(spark, f"{scratch}/v")
    assert table.count() == 8
    assert table.select("partition", "offset").distinct().count() == 8


def test_crash_after_writing_a_batch_then_restart(spark, scratch, monkeypatch):
    topic = f"{scratch}/topic"
    write_topic_files(topic, STREAM_BATCHES)
    real_write = leaderboards.write_batch
    crashed = []

    def write_then_crash(rows, root, batch_id):
        real_write(rows, root, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss of the job after the batch was stored")

    monkeypatch.setattr(leaderboards, "write_batch", write_then_crash)

    def run(folder):
        query = leaderboards.start_recent_leaderboard(
            stream(spark, topic), f"{folder}/b", f"{folder}/ck", trigger=CATCH_UP_TRIGGER
        )
        run_to_end(query)

    with pytest.raises(Exception, match="simulated loss"):
        run(scratch)
    run(scratch)
    run(f"{scratch}/uninterrupted")
    boards = [leaderboards.read_recent_leaderboard(spark, f"{f}/b") for f in (scratch, f"{scratch}/uninterrupted")]
    assert crashed == [1] and sorted(map(tuple, boards[0].collect())) == sorted(map(tuple, boards[1].collect()))
