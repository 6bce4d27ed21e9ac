"""Column expressions that rebuild log lines and keyed topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingpulse.functions.lines import utc_time_of_day

# A valid line starts with two fields and then the time field; the pattern
# keeps the first two fields with their commas and matches the time field.
_TIME_FIELD = r"^([^,]*,[^,]*,)[^,]*"


def visit_line(
    ip: Column,
    log_date: Column,
    tod: Column,
    field3: Column,
    cik: Column,
    accession: Column,
    extension: Column,
    extra: Column,
) -> Column:
    """The comma-joined log line of a visit.

    Fields are ip, date (``yyyy-MM-dd``), tod, field3, cik, accession,
    extension and then the elements of ``extra``. Trailing null fields are
    left out; a null before a present field becomes an empty field, so cutting
    the line at commas gives the fields back. Elements of ``extra`` are kept
    as they are, a null element as an empty field.

    Built from ``CASE`` and array functions only, so it stays inside
    whole-stage code generation.
    """
    # a date cast to text is ISO ``yyyy-MM-dd``, whatever the session time zone
    fixed = [ip, log_date.cast("string"), tod, field3, cik, accession, extension]
    extras = F.coalesce(extra, F.array().cast("array<string>"))
    n_extra = F.size(extras)
    # number of fixed fields up to the last present one
    kept_fixed = F.lit(0)
    for position, value in enumerate(fixed, start=1):
        kept_fixed = F.when(value.isNotNull(), F.lit(position)).otherwise(kept_fixed)
    kept = F.when(n_extra > 0, F.lit(len(fixed)) + n_extra).otherwise(kept_fixed)
    fields = F.concat(F.array(*fixed), extras)
    return F.array_join(F.slice(fields, 1, kept), ",", "")


def restamp_line(line: Column, clock: Column) -> Column:
    """Replace the time field (field 3) of a valid line with the clock's UTC time of day.

    Everything else is kept as written, including the date field.
    """
    return F.regexp_replace(line, F.lit(_TIME_FIELD), F.concat(F.lit("$1"), utc_time_of_day(clock)))


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text column (Spark keeps text as UTF-8, so this is a plain cast)."""
    return text.cast("binary")
