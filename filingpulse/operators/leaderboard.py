"""Top-k company leaderboards.

Leaders are ordered by visits descending and then by the company key
descending as text in byte order, so ties sort as text, not as numbers, and a
tie across the cut is decided by the key. Fewer than ``k`` companies give fewer
rows.

Ranking uses ``row_number`` over a window with a ``rank <= k`` filter, which
Spark plans as a partial group limit before the shuffle and a final one after
it: every input partition sends at most ``k`` rows per group, however many
companies there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.functions.labels import company_label, count_text
from filingpulse.operators.counts import visits_by_company

DEFAULT_K = 10


def rank_companies(
    counts: DataFrame,
    k: int = DEFAULT_K,
    by: Sequence[str] = (),
    key: str = "cik",
    value: str = "visits",
) -> DataFrame:
    """Add ``rank`` (1 to k, int) within each group of ``by`` and keep ranks up to ``k``."""
    ordering = (F.col(value).desc(), F.col(key).desc())
    if not by:
        # a single board: take the top k first (a bounded top-k, no full
        # sort), then number those k rows
        top = counts.orderBy(*ordering).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
    window = Window.partitionBy(*by).orderBy(*ordering)
    return counts.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)


def top_companies(visits: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(rank, cik, visits)``: the ``k`` most visited companies of a visit table."""
    return rank_companies(visits_by_company(visits), k).select("rank", "cik", "visits")


def in_recent_span(ts: Column, as_of: dt.datetime, span_seconds: int) -> Column:
    """True for instants in the half-open span ``[as_of - span, as_of)``."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    end = int(as_of.timestamp())
    return (ts >= F.timestamp_seconds(F.lit(end - span_seconds))) & (ts < F.timestamp_seconds(F.lit(end)))


def recent_visits(visits: DataFrame, as_of: dt.datetime, span_seconds: int) -> DataFrame:
    """Visits whose ``ts`` lies in ``[as_of - span, as_of)``, whatever their ``log_date``.

    Replayed visits keep the date of their log and carry a new ``ts``, so only
    ``ts`` is filtered; the filter reaches the Parquet scan.
    """
    return visits.where(in_recent_span(F.col("ts"), as_of, span_seconds))


def top_companies_recent(
    visits: DataFrame, as_of: dt.datetime, span_seconds: int = 10, k: int = DEFAULT_K
) -> DataFrame:
    """``(rank, cik, visits)``: the ``k`` most visited companies in ``[as_of - span, as_of)``."""
    return top_companies(recent_visits(visits, as_of, span_seconds), k)


def labelled_board(board: DataFrame, key: str = "cik", value: str = "visits") -> DataFrame:
    """Display form of a ranked board: ``company_id`` without its first ``.0``, ``total_visits`` as integer text."""
    return board.withColumns(
        {"company_id": company_label(F.col(key)), "total_visits": count_text(F.col(value))}
    )
