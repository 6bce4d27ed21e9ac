"""The day-partitioned visit store.

Visits are kept as Parquet partitioned by ``log_date``. Loading a day again
replaces that day only (dynamic partition overwrite), so a rerun of the same
load leaves the store as it was, and a day range is read by partition pruning:
only the folders of the requested days are listed and opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse import schema

PARTITION_COLUMN = "log_date"
# What a visit came in: a day's own file, lines in another day's file, and files named for no day lie apart.
FILE_KEY = "file_key"


def day_key(day: Column) -> Column:
    """Key of the file that is a day's own."""
    return F.date_format(day, "yyyy-MM-dd")


def file_key(file_name: Column) -> Column:
    """Key of a log file: the day in a name ending in ``logYYYYMMDD.csv``, else a hash of the whole name."""
    named_for = F.try_to_date(F.regexp_extract(file_name, r"log([0-9]{8})\.csv$", 1), "yyyyMMdd")
    return F.coalesce(day_key(named_for), F.concat(F.lit("name-"), F.substring(F.sha2(file_name, 256), 1, 32)))


def _key_of(visits: DataFrame) -> Column:
    key = F.col(FILE_KEY) if FILE_KEY in visits.columns else day_key(F.col(PARTITION_COLUMN))
    return key.alias(FILE_KEY)


def land_visits(visits: DataFrame, root: str) -> None:
    """Write visits into the store at ``root``, replacing what the same files brought before.

    Visits may carry ``file_key`` (:func:`file_key`). A day's own file replaces
    the day; lines of that day in any other file, whether named for another day
    or for none, are added to it, and replace only themselves when that file is
    loaded again. Without the column, each visit counts as coming in its own
    day's file.

    Rows are clustered by day before writing (a rebalance hint), so each day
    is written by a few tasks instead of every task writing a small file into
    every day; adaptive execution splits an oversized day across several tasks
    and merges small days. Days not in the load are left untouched.
    """
    (
        clustered_by_day(visits)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN, FILE_KEY)
        .parquet(root)
    )


def clustered_by_day(visits: DataFrame) -> DataFrame:
    """Visits in store column order, rebalanced by day for writing."""
    return visits.select(*schema.VISIT_FIELDS, _key_of(visits)).hint("rebalance", PARTITION_COLUMN)


def in_day_range(visits: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Visits of the inclusive day range ``[first, last]``; a reversed range is empty."""
    first_d = dt.date.fromisoformat(first) if isinstance(first, str) else first
    last_d = dt.date.fromisoformat(last) if isinstance(last, str) else last
    return visits.where(F.col(PARTITION_COLUMN).between(F.lit(first_d), F.lit(last_d)))


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every visit in the store, with the columns in their usual order."""
    df = spark.read.schema(schema.VISITS).parquet(root)
    return df.select(*schema.VISIT_FIELDS)


def scan_day_range(spark: SparkSession, root: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Visits of the inclusive day range ``[first, last]``; a reversed range is empty.

    The range is a filter on the partition column, so only those days' files
    are read.
    """
    return in_day_range(read_store(spark, root), first, last)


def days_in(visits: DataFrame) -> DataFrame:
    """``(log_date)``: the distinct days of a visit table."""
    return visits.select(PARTITION_COLUMN).distinct()


# The daily-count store: visits per (log_date, tod), partitioned by log_date. It
# holds at most 86,400 rows per day, so the baseline can be rebuilt from it after a
# load without reading raw visits of days the load did not touch.
# Like the visit store, it keeps apart what came in which file.
DAILY_SCHEMA = "tod string, visits bigint, log_date date, file_key string"


def land_daily_counts(visits: DataFrame, root: str) -> None:
    """Count visits per date and second, replacing what the same files brought before (see :func:`land_visits`)."""
    daily = visits.select("tod", PARTITION_COLUMN, _key_of(visits)).groupBy("tod", PARTITION_COLUMN, FILE_KEY)
    (
        daily.agg(F.count("*").alias("visits"))
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN, FILE_KEY)
        .parquet(root)
    )


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(log_date, tod, visits)``: the stored counts of each date and second."""
    stored = spark.read.schema(DAILY_SCHEMA).parquet(root)
    return stored.groupBy(PARTITION_COLUMN, "tod").agg(F.sum("visits").alias("visits"))
