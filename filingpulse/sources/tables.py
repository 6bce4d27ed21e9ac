"""Readers for the stored tables, each returned with a fixed schema.

Every reader takes the table's path. Columns are selected and cast by name,
so a reader never depends on the column order in the file, and downstream
plans see stable types (for example ``ts`` as a UTC ``timestamp``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingpulse import schema


def _conform(df: DataFrame, target: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Landed visits (``ip, log_date, tod, field3, cik, accession, extension, extra, ts``)."""
    return _conform(spark.read.parquet(path), schema.VISITS)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw daily files as lines: ``file_name, line_no, value``."""
    return _conform(spark.read.parquet(path), schema.LOG_LINES)


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Daily zip archives stored as a table: ``path, modification_time, length, content``."""
    return _conform(spark.read.parquet(path), schema.ARCHIVES)


def read_archive_files(spark: SparkSession, glob: str) -> DataFrame:
    """Daily zip archives read straight from storage with the binary file source.

    Gives the same columns as :func:`read_archive_table`.
    """
    df = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(glob)
    return df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Records of the live topic at rest, with the Kafka source's columns."""
    return _conform(spark.read.parquet(path), schema.TOPIC_RECORDS)


def read_counter_increments(spark: SparkSession, path: str) -> DataFrame:
    """Stored counter writes: ``counter, batch_id, member, increment, written_at``."""
    return _conform(spark.read.parquet(path), schema.COUNTER_INCREMENTS)


def is_missing(error: AnalysisException) -> bool:
    """True when a read failed because nothing is stored at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
