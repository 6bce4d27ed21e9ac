"""Display labels: company ids for leaderboards and the daily archive of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def company_label(cik: Column) -> Column:
    """The company key with its first ``.0`` removed.

    ``1234.0`` gives ``1234``, ``1.0.0`` gives ``1.0`` and ``10.05`` gives
    ``105``; a key without ``.0`` (also ``''``) stays as it is. The key itself
    is never changed for grouping, so ``42`` and ``42.0`` stay two companies
    that share a label.
    """
    at = F.instr(cik, ".0")
    return F.when(at > 0, F.concat(F.left(cik, at - 1), F.substr(cik, at + 2))).otherwise(cik)


def count_text(total: Column) -> Column:
    """A whole-number total as integer text without a decimal part."""
    return total.cast("long").cast("string")


def quarter_of(log_date: Column) -> Column:
    """Quarter of the year, the month divided by 3 rounded up."""
    return F.quarter(log_date).cast("int")


def archive_path(log_date: Column, base: str = "") -> Column:
    """``YYYY/QtrQ/logYYYYMMDD.zip`` below ``base``: where the daily archive of ``log_date`` is filed."""
    prefix = f"{base.rstrip('/')}/" if base else ""
    return F.format_string(
        prefix.replace("%", "%%") + "%04d/Qtr%d/log%04d%02d%02d.zip",
        F.year(log_date),
        quarter_of(log_date),
        F.year(log_date),
        F.month(log_date),
        F.dayofmonth(log_date),
    )
