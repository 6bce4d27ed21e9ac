"""How visitors (client addresses) use the site over time: sessions, and return in later weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800


def _starts_new(ts: Column, previous: Column, gap_seconds: int) -> Column:
    """True for the first visit, and for one at least ``gap_seconds`` after the previous."""
    gap_micros = gap_seconds * 1_000_000
    return F.coalesce(F.unix_micros(ts) - F.unix_micros(previous) >= gap_micros, F.lit(True))


def visitor_sessions(visits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``(ip, session_start, session_end, visits, companies)``: visits of an address less than a gap apart.

    An address may hold a large share of all visits, so its visits are first
    put in order one day at a time, each day in a task of its own, and cut into
    pieces at the gaps. Only the pieces (at most 48 a day with a gap of 30 minutes,
    and one for a day without a gap) are then put in order per address, to join a
    session that crosses midnight.
    """
    day = F.floor(F.unix_seconds("ts") / 86400)
    in_day = Window.partitionBy("ip", "_day").orderBy("ts")
    marked = visits.select("ip", "ts", "cik", day.alias("_day")).withColumn(
        "_start", F.when(_starts_new(F.col("ts"), F.lag("ts").over(in_day), gap_seconds), F.col("ts"))
    )
    pieces = marked.withColumn("_piece", F.last("_start", ignorenulls=True).over(in_day))
    by_company = pieces.groupBy("ip", "_piece", "cik").agg(F.count("*").alias("visits"), F.max("ts").alias("_end"))

    in_order = Window.partitionBy("ip").orderBy("_piece")
    sessions = (
        by_company.groupBy("ip", "_piece")
        .agg(F.max("_end").alias("_end"))
        .withColumn(
            "_start", F.when(_starts_new(F.col("_piece"), F.lag("_end").over(in_order), gap_seconds), F.col("_piece"))
        )
        .select("ip", "_piece", F.last("_start", ignorenulls=True).over(in_order).alias("session_start"))
    )
    return (
        by_company.join(sessions, ["ip", "_piece"])
        .groupBy("ip", "session_start", "cik")
        .agg(F.sum("visits").alias("visits"), F.max("_end").alias("_end"))
        .groupBy("ip", "session_start")
        .agg(
            F.max("_end").alias("session_end"),
            F.sum("visits").alias("visits"),
            F.count("*").alias("companies"),
        )
    )


def visitor_retention(visits: DataFrame) -> DataFrame:
    """``(first_week, weeks_later, visitors, share)``: how many visitors of a first week come back later.

    Weeks start on Monday. Visits shrink to one row per address and week before
    an address's first week is looked up, so a busy address is as small as any.
    """
    weeks = visits.select("ip", F.trunc("log_date", "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("ip")).alias("first_week")
    cohorts = weeks.select("week", first).groupBy("first_week", "week").agg(F.count("*").alias("visitors"))
    at_first = F.first("visitors").over(Window.partitionBy("first_week").orderBy("week"))
    return cohorts.select(
        "first_week",
        (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later"),
        "visitors",
        (F.col("visitors") / at_first).alias("share"),
    )
