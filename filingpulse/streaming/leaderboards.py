"""Leaderboards kept current as the live topic streams in.

All-time board: the running total per company is in the state store
(:mod:`filingpulse.streaming.totals`), and the board is its top ten at the time
of the read.

Recent boards: visits per company in 10-second windows sliding by 2 seconds.
Each window's counts are keyed state of its own. A micro-batch updates the
windows that it has visits for and emits their new boards; nothing stored
earlier is read again. Once the watermark (``lateness`` behind the newest
visit) passes a window's end, a timer drops its state, and later records for
it are ignored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from filingpulse.operators import leaderboard, windows
from filingpulse.streaming.batches import latest_per_key, read_batches, write_batch
from filingpulse.streaming.common import counted_visits, start
from filingpulse.streaming.totals import COMPANY_KEYS, read_totals

DEFAULT_LATENESS = "30 seconds"
WINDOW_KEYS = ("window_start", "window_end", "cik")
COUNTS_DDL = "window_start timestamp, window_end timestamp, cik string, visits bigint"
BOARD_DDL = "window_start timestamp, window_end timestamp, rank int, cik string, visits bigint"
WINDOW_STATE_DDL = "ciks array<string>, visits array<bigint>"


def read_alltime_leaderboard(spark: SparkSession, checkpoint: str, k: int = leaderboard.DEFAULT_K) -> DataFrame:
    """``(rank, cik, visits)``: the all-time top ``k`` of a running company total, as of its last micro-batch."""
    return leaderboard.rank_companies(read_totals(spark, checkpoint, COMPANY_KEYS), k).select("rank", "cik", "visits")


def start_recent_counts(
    records: DataFrame,
    root: str,
    checkpoint: str,
    span: str = windows.DEFAULT_SPAN,
    slide: str = windows.DEFAULT_SLIDE,
    lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store the changed window counts of every micro-batch under ``root``."""
    visits = counted_visits(records).withWatermark("ts", lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    return start(windows.window_company_counts(visits, "ts", span, slide), write, checkpoint, "update", trigger)


def read_recent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current count of every window and company."""
    return latest_per_key(read_batches(spark, root, COUNTS_DDL), WINDOW_KEYS, ["visits"])


def _board_updates(k: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The state update of one window: add a micro-batch's visits and emit the window's top ``k``."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        start_seconds, end_seconds = map(int, key)
        if end_seconds * 1000 <= state.getCurrentWatermarkMs():
            return  # the window is closed
        held = Counter(dict(zip(*state.get)) if state.exists else {})
        for visits in batches:
            held.update(visits["cik"].value_counts().to_dict())
        state.update((list(held), [int(n) for n in held.values()]))
        state.setTimeoutTimestamp(end_seconds * 1000)
        leaders = heapq.nlargest(k, ((int(n), cik) for cik, n in held.items()))
        yield pd.DataFrame(
            {
                "start_seconds": start_seconds,
                "end_seconds": end_seconds,
                "rank": range(1, len(leaders) + 1),
                "cik": [cik for _, cik in leaders],
                "visits": [n for n, _ in leaders],
            }
        )

    return update


def recent_boards(
    records: DataFrame,
    k: int = leaderboard.DEFAULT_K,
    span: str = windows.DEFAULT_SPAN,
    slide: str = windows.DEFAULT_SLIDE,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Stream of ``(window_start, window_end, rank, cik, visits)``: the new board of every window that changed."""
    visits = counted_visits(records).withWatermark("ts", lateness)
    # ``window`` stays a column, as event-time timers need one that carries the watermark
    in_windows = visits.select(F.window("ts", span, slide).alias("window"), "cik").select(
        F.unix_seconds("window.start").alias("start_seconds"),
        F.unix_seconds("window.end").alias("end_seconds"),
        "window",
        "cik",
    )
    boards = in_windows.groupBy("start_seconds", "end_seconds").applyInPandasWithState(
        _board_updates(k),
        "start_seconds bigint, end_seconds bigint, rank int, cik string, visits bigint",
        WINDOW_STATE_DDL,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return boards.select(
        F.timestamp_seconds("start_seconds").alias("window_start"),
        F.timestamp_seconds("end_seconds").alias("window_end"),
        "rank",
        "cik",
        "visits",
    )


def start_recent_leaderboard(
    records: DataFrame,
    root: str,
    checkpoint: str,
    k: int = leaderboard.DEFAULT_K,
    span: str = windows.DEFAULT_SPAN,
    slide: str = windows.DEFAULT_SLIDE,
    lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store the boards that every micro-batch changed under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    return start(recent_boards(records, k, span, slide, lateness), write, checkpoint, "update", trigger)


def read_recent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """For every window, the board from the latest micro-batch that changed it.

    A board never gets shorter, so the latest row of each rank makes it up.
    """
    boards = read_batches(spark, root, BOARD_DDL)
    return latest_per_key(boards, ["window_start", "window_end", "rank"], ["cik", "visits"])
