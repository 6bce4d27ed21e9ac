"""Column expressions that turn raw log lines into visit columns.

A log line is cut at every comma. There is no quoting and no trimming, so a
quoted key holding a comma is cut too, and spaces stay part of the fields.
Fields count from 1:

====  ==========  ===========================================
 1    ip          client address
 2    log_date    date, ``yyyy-MM-dd``
 3    tod         time of day, ``HH:mm:ss``
 4    field3      unnamed zone field, passed through
 5    cik         company key, exactly as written
 6    accession   filing number
 7    extension   document within the filing
 8+   extra       every further field, in order
====  ==========  ===========================================

A line is valid when it has at least five fields, field 2 is a real date and
field 3 a real time from 00:00:00 to 23:59:59. Everything here is a built-in
expression, so parsing stays inside whole-stage code generation and never
raises on bad input, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.schema import VISIT_FIELDS

# Shape of a date field before it is checked as a calendar date. There is no year 0.
DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A real time of day, 00:00:00 to 23:59:59.
REAL_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A whole valid line's prefix: any field 1, a date-shaped field 2, a real time in
# field 3, any field 4 and the comma that starts field 5.
VALID_LINE = r"^[^,]*,(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2},([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[^,]*,"

# Failure reasons, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_DATE = "bad_date"
BAD_TIME = "bad_time"
MIN_FIELDS = 5

SECONDS_PER_DAY = 86400


def split_fields(line: Column) -> Column:
    """Cut a line at every comma, keeping empty fields (also trailing ones)."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based), or null past the end of the line."""
    return F.get(fields, position - 1)


def real_date(text: Column) -> Column:
    """``text`` as a date when it is a real calendar date written ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_real_time(text: Column) -> Column:
    """True when ``text`` is a time of day ``HH:mm:ss`` from 00:00:00 to 23:59:59; never null."""
    return F.coalesce(text.rlike(REAL_TIME), F.lit(False))


def is_valid_line(line: Column) -> Column:
    """True when a line has at least five fields, a real date in field 2 and a real time in field 3.

    One anchored pattern and one date parse, without building the field
    array, so a filter on validity stays cheap even when pushed down to the
    scan. Agrees with :func:`failure_reason` being null.
    """
    date_field = F.split_part(line, F.lit(","), F.lit(2))
    return F.coalesce(line.rlike(VALID_LINE) & F.try_to_date(date_field, "yyyy-MM-dd").isNotNull(), F.lit(False))


def failure_reason(fields: Column) -> Column:
    """The first test a split line fails, or null when the line is valid."""
    return (
        F.when(F.size(fields) < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(real_date(field(fields, 2)).isNull(), F.lit(BAD_DATE))
        .when(~is_real_time(field(fields, 3)), F.lit(BAD_TIME))
    )


def tod_seconds(tod: Column) -> Column:
    """Seconds since midnight of a real ``HH:mm:ss`` time."""
    return (
        F.substring(tod, 1, 2).cast("int") * 3600
        + F.substring(tod, 4, 2).cast("int") * 60
        + F.substring(tod, 7, 2).cast("int")
    )


def seconds_to_tod(seconds: Column) -> Column:
    """``HH:mm:ss`` text for a number of seconds since midnight."""
    return F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        ((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )


def bucket_tod(tod: Column, bucket_seconds: int = 1) -> Column:
    """Floor a real time of day to a bucket of ``bucket_seconds``; 1 keeps it unchanged.

    An hourly bucket (3600) turns ``13:47:02`` into ``13:00:00``.
    """
    if bucket_seconds < 1 or SECONDS_PER_DAY % bucket_seconds:
        raise ValueError("bucket_seconds must divide a day into whole buckets")
    if bucket_seconds == 1:
        return tod
    if bucket_seconds == 3600:
        return F.concat(F.substring(tod, 1, 2), F.lit(":00:00"))
    secs = tod_seconds(tod)
    return seconds_to_tod(secs - secs % bucket_seconds)


def visit_ts(log_date: Column, tod: Column) -> Column:
    """``log_date`` plus ``tod`` as a UTC instant, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(log_date).cast("long") * SECONDS_PER_DAY + tod_seconds(tod))


def utc_time_of_day(instant: Column) -> Column:
    """``HH:mm:ss`` of an instant in UTC, independent of the session time zone."""
    return seconds_to_tod(F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)))


def with_visit_fields(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Add the visit columns of :mod:`filingpulse.schema` parsed from ``line_col``, plus ``valid`` and ``reason``.

    ``ip``, ``field3``, ``cik``, ``accession``, ``extension`` and ``tod`` are
    the fields as written, or null past the end of the line (an empty line has
    ip ``''``). ``log_date`` is null unless field 2 is a real date. ``ts`` is
    set for valid lines only. ``reason`` names the first failed test.
    """
    fields = "_fields"
    parsed = df.withColumn(fields, split_fields(F.col(line_col)))
    f = F.col(fields)
    valid = is_valid_line(F.col(line_col))
    reason = F.when(~valid, failure_reason(f))
    log_date = real_date(field(f, 2))
    tod = field(f, 3)
    return parsed.withColumns(
        {
            # splitting an empty line gives no fields; its address is the empty text
            "ip": F.coalesce(field(f, 1), F.lit("")),
            "log_date": log_date,
            "tod": tod,
            "field3": field(f, 4),
            "cik": field(f, 5),
            "accession": field(f, 6),
            "extension": field(f, 7),
            "extra": F.slice(f, 8, F.greatest(F.size(f) - 7, F.lit(0))),
            "reason": reason,
            "valid": valid,
            "ts": F.when(valid, visit_ts(log_date, tod)),
        }
    ).drop(fields)


def visits_of(parsed: DataFrame) -> DataFrame:
    """The visit columns of the valid rows of a :func:`with_visit_fields` result."""
    return parsed.where(F.col("valid")).select(*VISIT_FIELDS)
