"""Traffic baselines: percentiles of daily visit counts for each second of the day.

For a second with daily counts ``c[0] <= ... <= c[n-1]`` (one per date that
had a visit in that second, no zeros filled in), percentile ``p`` is
interpolated linearly at position ``p * (n - 1)``: with ``k`` its whole part
and ``f`` the fraction, ``c[k] + f * (c[k+1] - c[k])``. Counts 1, 2, 3, 10
give 1.75, 4.75 and 8.95 for p = 0.25, 0.75 and 0.95.

The exact form uses Spark's ``percentile`` aggregate, which keeps a map from
count value to frequency per group. A group holds at most one value per day of
history (about 5,300 days for the whole public log series), so memory per group
is bounded whatever the traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.operators.counts import visits_by_date_second

DEFAULT_PERCENTS = (0.25, 0.75, 0.95)


def band_name(p: float) -> str:
    """Column name of a percentile band: 0.25 gives ``p25``."""
    return f"p{round(p * 100):d}"


def second_percentiles(daily: DataFrame, percents: Sequence[float] = DEFAULT_PERCENTS) -> DataFrame:
    """``(tod, p25, p75, p95)`` exact, linearly interpolated percentiles of ``daily.visits`` per ``tod``."""
    arr = F.percentile(F.col("visits"), F.array(*[F.lit(float(p)) for p in percents]))
    return (
        daily.groupBy("tod")
        .agg(arr.alias("_bands"))
        .select("tod", *[F.col("_bands")[i].cast("double").alias(band_name(p)) for i, p in enumerate(percents)])
    )


def approx_second_percentiles(
    daily: DataFrame, percents: Sequence[float] = DEFAULT_PERCENTS, accuracy: int = 400
) -> DataFrame:
    """``(tod, p25, p75, p95)`` from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges the
    sketches of each partition, so its memory does not grow with the number of
    days. The rank error is at most ``1 / accuracy`` of the group size; a single
    sample and equal samples come back exactly.
    """
    arr = F.percentile_approx(F.col("visits"), [float(p) for p in percents], accuracy)
    return (
        daily.groupBy("tod")
        .agg(arr.alias("_bands"))
        .select("tod", *[F.col("_bands")[i].cast("double").alias(band_name(p)) for i, p in enumerate(percents)])
    )


def baseline_from_visits(
    visits: DataFrame, bucket_seconds: int = 1, percents: Sequence[float] = DEFAULT_PERCENTS
) -> DataFrame:
    """Count visits per date and second (or bucket), then take the exact percentiles per second."""
    return second_percentiles(visits_by_date_second(visits, bucket_seconds), percents)
