"""Sliding-window company counts and per-window leaders.

Windows are half-open ``[s, s + span)`` with ``s`` a whole multiple of the
slide since 1970-01-01 00:00:00 UTC, so every record falls into
``span / slide`` windows. The same expressions serve batch tables and
streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.operators.leaderboard import DEFAULT_K, rank_companies

DEFAULT_SPAN = "10 seconds"
DEFAULT_SLIDE = "2 seconds"


def window_company_counts(
    visits: DataFrame, ts: str = "ts", span: str = DEFAULT_SPAN, slide: str = DEFAULT_SLIDE
) -> DataFrame:
    """``(window_start, window_end, cik, visits)``: visits per sliding window and company."""
    return (
        visits.groupBy(F.window(F.col(ts), span, slide).alias("w"), "cik")
        .agg(F.count(F.lit(1)).alias("visits"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cik", "visits"
        )
    )


def window_leaders(window_counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(window_start, window_end, rank, cik, visits)``: the top ``k`` companies of every window."""
    return rank_companies(window_counts, k, by=("window_start",)).select(
        "window_start", "window_end", "rank", "cik", "visits"
    )
