"""Batch jobs over daily zip archives (``log_archives``, or zip files read with the binary file source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingpulse.functions.lines import visits_of
from filingpulse.operators import percentiles
from filingpulse.plans.history import access_log
from filingpulse.plans.lines import parse_lines, rejected_lines, write_quarantine
from filingpulse.session import run_folder
from filingpulse.sources import archives, baseline_table, store, tables

LOG_ARCHIVES = "log_archives"

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "expand_zip_lines",
    "unreadable_archives",
    "history_baseline_from_archives",
    "land_zip_archives",
)


def log_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily zip archives of a tables folder."""
    return tables.read_archive_table(spark, tables.table_path(tables_dir, LOG_ARCHIVES))


def stage_archives(archive_df: DataFrame, folder: str) -> DataFrame:
    """Inflate archives once into ``folder``; returns their lines as ``(path, member, line_no, value)``.

    The same pass finds the archives that cannot be expanded; they are stored
    below ``folder/unreadable``. Later reads, also after a lost executor, go to
    the staged text and not back to the archives.
    """
    chunks = f"{folder}/chunks"
    archives.archive_chunks(archive_df).write.mode("overwrite").parquet(chunks)
    staged = archive_df.sparkSession.read.schema(archives.CHUNK_DDL).parquet(chunks)
    archives.chunk_problems(staged).write.mode("overwrite").parquet(f"{folder}/unreadable")
    return archives.chunk_lines(staged)


def unreadable_in(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length, problem)``: the archives that :func:`stage_archives` could not expand."""
    return spark.read.parquet(f"{folder}/unreadable")


def staged_file_lines(archive_df: DataFrame, folder: str) -> DataFrame:
    """Staged archives as ``(file_name, line_no, value)``; the file name is archive path and member joined by ``!``."""
    return stage_archives(archive_df, folder).selectExpr(
        "concat(path, '!', member) AS file_name", "line_no", "value"
    )


def expand_zip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the log members of every readable archive; unreadable ones are reported apart."""
    return stage_archives(log_archives(spark, tables_dir), run_folder(spark, "expand-zip"))


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be expanded, reported so they can be fetched again."""
    return archives.archive_problems(log_archives(spark, tables_dir)).select("path", "length")


def history_baseline_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch flow after download: archives to lines to the stored baseline."""
    run = run_folder(spark, "baseline-archives")
    archive_df = log_archives(spark, tables_dir)
    parsed = parse_lines(staged_file_lines(archive_df, f"{run}/archives"))
    write_quarantine(rejected_lines(parsed), f"{run}/rejected")
    out = f"{run}/baseline"
    baseline_table.write_baseline(percentiles.baseline_from_visits(visits_of(parsed)), out)
    return baseline_table.read_baseline(spark, out)


def land_zip_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after landing the visits of daily archives on top of the history, day by day."""
    run = run_folder(spark, "land-zip")
    root = f"{run}/visits"
    store.land_visits(access_log(spark, tables_dir), root)
    archive_df = log_archives(spark, tables_dir)
    parsed = parse_lines(staged_file_lines(archive_df, f"{run}/archives"))
    write_quarantine(rejected_lines(parsed), f"{run}/rejected")
    store.land_visits(visits_of(parsed), root)
    return store.read_store(spark, root)
