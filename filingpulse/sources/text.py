"""Daily log files read as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_logs(spark: SparkSession, glob: str) -> DataFrame:
    """``(file_name, value)``: every line of every file matching ``glob`` (any Hadoop path).

    Records end at LF; one CR just before it is dropped, and everything else
    inside a record is kept, as when archives are expanded. Files
    are split across tasks by Spark's text source, so a large day is read in
    parallel. The text source does not number lines; tables that need line
    numbers carry them (see :func:`filingpulse.sources.tables.read_log_lines`).
    """
    return _named_lines(spark.read.text(glob, lineSep="\n"))


def stream_logs(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The lines of :func:`scan_logs` as a stream: files are read once each, as they arrive in ``folder``.

    ``folder`` may hold wildcards. Move a file in when it is complete, as Spark
    does not come back to a file that has grown.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _named_lines(reader.text(folder))


def _named_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.regexp_replace("value", "\r\\z", "").alias("value")
    )
