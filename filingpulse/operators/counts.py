"""Visit counts by date, second of the day and company.

Every row is one visit; repeated rows count again. All counts are one
aggregation with a partial (map-side) step, so a company or second that holds
a large share of the rows is reduced to one row per input partition before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.lines import bucket_tod


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))


def visits_by_date_second(visits: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """``(log_date, tod, visits)``: visits per date and second (or bucket) of the day."""
    return _count(visits.select("log_date", bucket_tod(F.col("tod"), bucket_seconds).alias("tod")), "log_date", "tod")


def visits_by_second(visits: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """``(tod, visits)``: visits per second of the day, all dates merged."""
    return _count(visits.select(bucket_tod(F.col("tod"), bucket_seconds).alias("tod")), "tod")


def visits_by_company(visits: DataFrame) -> DataFrame:
    """``(cik, visits)``: visits per company key, compared as exact strings."""
    return _count(visits.select("cik"), "cik")


def visits_by_second_company(visits: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """``(tod, cik, visits)``: visits per second of the day and company, all dates merged."""
    return _count(visits.select(bucket_tod(F.col("tod"), bucket_seconds).alias("tod"), "cik"), "tod", "cik")


def daily_counts_by_second(daily: DataFrame) -> DataFrame:
    """``(tod, counts)``: each second's daily counts, ascending, repeats kept.

    One entry per date with a visit in that second; days without a visit add
    nothing. A list holds at most one value per day of history.
    """
    return daily.groupBy("tod").agg(F.sort_array(F.collect_list("visits")).alias("counts"))
