"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One request for one document. Fields 1 to 7 of a log line, the rest in
# ``extra``, and ``ts`` = log_date plus tod in UTC.
VISIT_FIELDS = ["ip", "log_date", "tod", "field3", "cik", "accession", "extension", "extra", "ts"]

VISITS = StructType(
    [
        StructField("ip", StringType()),
        StructField("log_date", DateType()),
        StructField("tod", StringType()),
        StructField("field3", StringType()),
        StructField("cik", StringType()),
        StructField("accession", StringType()),
        StructField("extension", StringType()),
        StructField("extra", ArrayType(StringType())),
        StructField("ts", TimestampType()),
    ]
)

# Raw daily files as a table of lines.
LOG_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

# Daily zip archives, the same columns as Spark's binaryFile source.
ARCHIVES = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

# Records of the live topic, the same columns as Spark's Kafka source.
TOPIC_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# Counter writes: one row per counter, micro-batch and member.
COUNTER_INCREMENTS = StructType(
    [
        StructField("counter", StringType()),
        StructField("batch_id", LongType()),
        StructField("member", StringType()),
        StructField("increment", DoubleType()),
        StructField("written_at", TimestampType()),
    ]
)

BASELINE = StructType(
    [
        StructField("tod", StringType()),
        StructField("p25", DoubleType()),
        StructField("p75", DoubleType()),
        StructField("p95", DoubleType()),
    ]
)
