"""Relational sinks and sources reached through JDBC connection parameters.

Nothing here names a host or a login: the URL, table and properties
(``user``, ``password``, ``driver`` ...) are always passed in by the caller.
Spark's JDBC writer inserts in batches with one connection and one commit per
task; ``numPartitions`` caps the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingpulse import schema

RAW_VISIT_COLUMNS = [c for c in schema.VISIT_FIELDS if c != "extra"]


def write_baseline_jdbc(
    baseline: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "overwrite",
    batch_size: int = 10000,
    connections: int = 8,
) -> None:
    """Store the baseline in a relational table; ``overwrite`` by default so a rerun leaves one row per second."""
    (
        baseline.select(*schema.BASELINE.names)
        .write.option("batchsize", str(batch_size))
        .option("numPartitions", str(connections))
        .option("truncate", "true")
        .jdbc(url, table, mode=mode, properties=properties)
    )


def read_baseline_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read the whole baseline table (at most 86,400 rows)."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.BASELINE.fields])


def write_raw_visits(
    visits: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10000,
    connections: int = 16,
) -> None:
    """Append raw visits (every column but ``extra``) to a relational table.

    Appending the same load twice stores it twice; callers that rerun loads
    should clear the table or the load's days first.
    """
    (
        visits.select(*RAW_VISIT_COLUMNS)
        .write.option("batchsize", str(batch_size))
        .option("numPartitions", str(connections))
        .jdbc(url, table, mode="append", properties=properties)
    )


def read_raw_visits(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read stored raw visits back."""
    return spark.read.jdbc(url, table, properties=properties).select(*RAW_VISIT_COLUMNS)
