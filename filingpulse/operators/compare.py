"""Live traffic against the historical baseline, and the chart series built from it.

The baseline has one row per second of the day that ever had a visit, so it
never exceeds 86,400 rows (fewer with wider buckets) whatever the size of the
history; that bound is what makes it safe to broadcast. Live counts per second
are bounded the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series labels of the seconds chart, in drawing order.
LIVE_SERIES = "Real-time"
BAND_SERIES = {"p25": "25th percentile", "p75": "75th percentile", "p95": "95th percentile"}
BANDS = ("p25", "p75", "p95")
# Factors the dashboard applies to the bands when it draws them by position.
DASHBOARD_BAND_FACTORS = {"p25": 1.0, "p75": 10.0, "p95": 10.0}


def live_vs_baseline(live: DataFrame, baseline: DataFrame) -> DataFrame:
    """``(tod, visits, p25, p75, p95)``: each live second beside the bands of the same second.

    Bands are null for seconds the history never saw. The baseline side is
    broadcast: it is keyed by time of day and so holds at most 86,400 rows.
    """
    return live.select("tod", "visits").join(F.broadcast(baseline.select("tod", *BANDS)), "tod", "left")


def seconds_above_p95(live: DataFrame, baseline: DataFrame) -> DataFrame:
    """``(tod, visits, p95)``: live seconds with strictly more visits than their historical p95."""
    joined = live.select("tod", "visits").join(F.broadcast(baseline.select("tod", "p95")), "tod", "inner")
    return joined.where(F.col("visits") > F.col("p95"))


def scale_bands(baseline: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """Multiply band columns by their factors; by default p75 and p95 by 10 and p25 unchanged."""
    factors = DASHBOARD_BAND_FACTORS if factors is None else factors
    return baseline.withColumns({band: F.col(band) * F.lit(float(f)) for band, f in factors.items()})


def time_positions(df: DataFrame, tod: str = "tod") -> DataFrame:
    """Add ``pos`` (int, from 0): the place of each row's ``tod`` in ascending order.

    ``tod`` must be unique and ``HH:mm:ss``. Rows are numbered within their
    hour (at most 3,600 per group), and each hour is offset by the number of
    rows in earlier hours, taken from a 24-row table. No step gathers all rows
    into one task.
    """
    hour = F.substring(F.col(tod), 1, 2)
    keyed = df.withColumn("_hour", hour)
    per_hour = keyed.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n"))
    # at most 24 rows: one per hour of the day
    offsets = per_hour.select(
        "_hour",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = keyed.withColumn("_in_hour", F.row_number().over(Window.partitionBy("_hour").orderBy(tod)) - 1)
    return (
        numbered.join(F.broadcast(offsets), "_hour")
        .withColumn("pos", (F.col("_offset") + F.col("_in_hour")).cast("int"))
        .drop("_hour", "_offset", "_in_hour")
    )


def baseline_prefix(baseline_positions: DataFrame, live: DataFrame) -> DataFrame:
    """Keep baseline positions ``0 .. L``, where ``L`` is the number of live rows.

    ``L`` is a scalar subquery evaluated once; no join with the live side.
    """
    live_count = live.select(F.count(F.lit(1))).scalar()
    return baseline_positions.where(F.col("pos") <= live_count)


def live_vs_baseline_positional(live: DataFrame, baseline: DataFrame) -> DataFrame:
    """``(pos, live_tod, visits, baseline_tod, p25, p75, p95)``: the i-th live second beside the i-th baseline second.

    Times are never compared. Baseline positions run to ``L`` inclusive, so the
    bands are one point longer than the live series.
    """
    live_pos = time_positions(live.select("tod", "visits")).select(
        "pos", F.col("tod").alias("live_tod"), "visits"
    )
    base_pos = baseline_prefix(time_positions(baseline.select("tod", *BANDS)), live).select(
        "pos", F.col("tod").alias("baseline_tod"), *BANDS
    )
    return live_pos.join(base_pos, "pos", "full").select(
        "pos", "live_tod", "visits", "baseline_tod", *BANDS
    )


def chart_series(overlay: DataFrame, x: str = "tod", bands: Sequence[str] = BANDS) -> DataFrame:
    """``(series, x, value)``: the live counts and each band as labelled series; null points are dropped."""
    points = F.array(
        F.struct(F.lit(LIVE_SERIES).alias("series"), F.col("visits").cast("double").alias("value")),
        *[F.struct(F.lit(BAND_SERIES[b]).alias("series"), F.col(b).cast("double").alias("value")) for b in bands],
    )
    return (
        overlay.select(x, F.inline(points))
        .where(F.col("value").isNotNull())
        .select("series", x, "value")
    )
