"""Batch jobs that read daily logs straight from storage: text files or zip archives.

These are the forms the logs arrive in before they become tables: one text
file per day (read with Spark's text source, split across tasks), or one zip
archive per day (read with the binary file source and inflated on the
executors). Rejected lines and unreadable archives are stored apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.lines import visits_of
from filingpulse.operators import percentiles
from filingpulse.plans.archives import staged_file_lines
from filingpulse.plans.lines import parse_lines, rejected_lines, write_quarantine
from filingpulse.session import run_folder
from filingpulse.sources import baseline_table, tables, text


def text_file_lines(spark: SparkSession, glob: str) -> DataFrame:
    """``(file_name, line_no, value)`` of daily text files; the text source does not number lines."""
    return text.scan_logs(spark, glob).select("file_name", F.lit(None).cast("long").alias("line_no"), "value")


def history_baseline_from_text_files(spark: SparkSession, glob: str) -> DataFrame:
    """Per-second baseline from daily log files read as text; rejected lines and the baseline are stored."""
    run = run_folder(spark, "baseline-text-files")
    parsed = parse_lines(text_file_lines(spark, glob))
    write_quarantine(rejected_lines(parsed), f"{run}/rejected")
    out = f"{run}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits_of(parsed)), out)
    return baseline_table.read_baseline(spark, out)


def history_baseline_from_archive_files(spark: SparkSession, glob: str) -> DataFrame:
    """Per-second baseline from daily zip archives read from storage with the binary file source."""
    run = run_folder(spark, "baseline-archive-files")
    archive_df = tables.read_archive_files(spark, glob)
    parsed = parse_lines(staged_file_lines(archive_df, f"{run}/archives"))
    write_quarantine(rejected_lines(parsed), f"{run}/rejected")
    out = f"{run}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits_of(parsed)), out)
    return baseline_table.read_baseline(spark, out)
