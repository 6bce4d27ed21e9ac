"""The physical plans are the ones wanted at scale: no Python in the hot path, pruning and
pushdown reach the scan, bounded broadcasts, bounded top-k and map-side aggregation."""

from __future__ import annotations

from filingpulse.functions.lines import visits_of, with_visit_fields
from filingpulse.operators import compare, counts, leaderboard, percentiles
from filingpulse.plans import dashboard, history, lines, live
from filingpulse.sources.archives import expand_archives


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_stays_in_the_jvm(spark, sf001):
    for df in (
        lines.parse_log_lines(spark, sf001),
        live.counted_records(live.topic_records(spark, sf001)),
        percentiles.baseline_from_visits(visits_of(with_visit_fields(lines.log_lines(spark, sf001)))),
    ):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text, text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(history.visits_by_second(spark, sf001))
    assert "ReadSchema: struct<tod:string>" in text, text


def test_recent_span_filter_reaches_the_scan(spark, sf001):
    text = plan_text(history.top_companies_recent(spark, sf001))
    assert "PushedFilters" in text and "ts" in text
    assert "TakeOrderedAndProject" in text


def test_company_counts_aggregate_before_the_shuffle(spark, sf001):
    text = plan_text(counts.visits_by_company(history.access_log(spark, sf001)))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_baseline_side_is_broadcast(spark, sf001):
    live_counts = counts.visits_by_second(live.counted_records(live.topic_records(spark, sf001)))
    text = plan_text(compare.live_vs_baseline(live_counts, history.second_baseline(spark, sf001)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_grouped_leaderboard_limits_each_partition(spark, sf001):
    text = plan_text(dashboard.leaderboard_page(spark, sf001))
    assert "WindowGroupLimit" in text


def test_single_board_is_a_bounded_top_k(spark, sf001):
    text = plan_text(leaderboard.top_companies(history.access_log(spark, sf001)))
    assert "TakeOrderedAndProject" in text


def test_baseline_from_the_store_reads_one_column_and_prunes_days(spark, sf001, scratch):
    from filingpulse.sources import store

    root = f"{scratch}/store"
    store.land_visits(history.access_log(spark, sf001), root)
    text = plan_text(percentiles.baseline_from_visits(store.scan_day_range(spark, root, "2016-10-01", "2016-10-31")))
    assert "ReadSchema: struct<tod:string>" in text
    assert "PartitionFilters" in text
    assert "partial_percentile" in text


def test_archive_expansion_is_the_only_python_step(spark, sf001):
    from filingpulse.plans import archives

    text = plan_text(expand_archives(archives.log_archives(spark, sf001)))
    assert "MapInArrow" in text or "PythonMapInArrow" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_window_leaders_limit_before_the_shuffle(spark, sf001):
    text = plan_text(live.recent_window_leaders(spark, sf001))
    assert "Expand" in text and "partial_count" in text and "WindowGroupLimit" in text


def test_landing_rebalances_by_day(spark, sf001):
    from filingpulse.sources import store

    plan = store.clustered_by_day(history.access_log(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan and "log_date" in plan
