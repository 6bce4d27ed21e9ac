"""The live topic: keyed log records read as a stream, and records published to it.

The topic is reached through Spark's Kafka connector (``format="kafka"``) or
through its file form: Parquet files with the Kafka source's columns
(``key, value, topic, partition, offset, timestamp, timestamp_type``), which
is also how records are kept at rest. Both give the same streaming DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse import schema
from filingpulse.functions.lines import is_valid_line, utc_time_of_day, with_visit_fields
from filingpulse.functions.records import restamp_line, utf8_bytes, visit_line

NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"

RECORD_COLUMNS = ["key", "value", "timestamp"]


def read_topic_stream(
    spark: SparkSession,
    fmt: str = "parquet",
    path: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
    file_filter: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic from its earliest record.

    ``fmt="kafka"`` reads topic ``topic`` with the given connector options
    (``kafka.bootstrap.servers`` and so on); rate limits such as
    ``maxOffsetsPerTrigger`` pass through ``options``. Records are keyed by
    client address, so one busy crawler can fill one topic partition; the
    connector's ``minPartitions`` option splits the offset range of such a
    partition over several tasks. Any other ``fmt`` reads the file form below
    ``path``; ``file_filter`` limits the files by name and
    ``files_per_trigger`` how many files one micro-batch takes.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        if topic is None:
            raise ValueError("a Kafka stream needs a topic")
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").option("subscribe", topic).options(**opts).load()
    if path is None:
        raise ValueError("the file form of the topic needs a path")
    reader = spark.readStream.schema(schema.TOPIC_RECORDS).options(**opts)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.format(fmt).load(path)


def record_reason(value: Column, line: Column, line_reason: Column) -> Column:
    """First reason a topic record cannot be counted: null value, bad UTF-8, then the line tests."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(line), F.lit(NOT_UTF8))
        .otherwise(line_reason)
    )


def with_record_fields(records: DataFrame) -> DataFrame:
    """Parse the value of each topic record as a log line.

    Adds the visit columns, ``reason`` (null for a record that counts) and
    ``valid``. ``ts`` is the record's timestamp for counting records: a
    replayed line carries the send time, while its date field is old.
    """
    with_line = records.withColumn("_line", F.col("value").cast("string"))
    parsed = with_visit_fields(with_line, "_line")
    line = F.col("_line")
    valid = F.coalesce(F.col("value").isNotNull() & F.is_valid_utf8(line) & is_valid_line(line), F.lit(False))
    reason = F.when(~valid, record_reason(F.col("value"), line, F.col("reason")))
    return (
        parsed.withColumn("valid", valid)
        .withColumn("reason", reason)
        .withColumn("ts", F.when(F.col("valid"), F.col("timestamp")))
        .drop("_line")
    )


def visits_to_records(visits: DataFrame) -> DataFrame:
    """``(key, value, timestamp)``: each visit as a keyed log record (key = address, value = the line)."""
    fields = ("ip", "log_date", "tod", "field3", "cik", "accession", "extension", "extra")
    line = visit_line(*[F.col(c) for c in fields])
    return visits.select(
        utf8_bytes(F.col("ip")).alias("key"), utf8_bytes(line).alias("value"), F.col("ts").alias("timestamp")
    )


def clock_column(clock: Column | dt.datetime | None) -> Column:
    """The replay clock as a column: ``current_timestamp()`` by default, one instant per query or micro-batch."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, dt.datetime):
        aware = clock if clock.tzinfo else clock.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_seconds(F.lit(aware.timestamp()))
    return clock


def restamp_visits(visits: DataFrame, clock: Column | dt.datetime | None = None) -> DataFrame:
    """Visits replayed as live traffic: ``tod`` becomes the clock's UTC time of day and ``ts`` the clock.

    The date stays as it was, as in a replayed log line.
    """
    instant = clock_column(clock)
    return visits.withColumns({"tod": utc_time_of_day(instant), "ts": instant})


def replay_records(lines: DataFrame, clock: Column | dt.datetime | None = None) -> DataFrame:
    """``(key, value, timestamp)``: valid log lines restamped with the clock, keyed by address.

    Field 3 of each line becomes the clock's UTC time of day; the date and all
    other fields stay as written. ``clock`` defaults to ``current_timestamp()``,
    which is one instant for a whole batch query or micro-batch.
    """
    clock_col = clock_column(clock)
    parsed = with_visit_fields(lines, "value").where(F.col("valid"))
    return parsed.select(
        utf8_bytes(F.col("ip")).alias("key"),
        utf8_bytes(restamp_line(F.col("value"), clock_col)).alias("value"),
        clock_col.alias("timestamp"),
    )


def _at_rest(records: DataFrame, topic: str | None) -> DataFrame:
    """Records with the columns of the topic's file form; without a broker, partition and offset stay null."""
    return records.select(
        "key",
        "value",
        F.lit(topic).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "timestamp",
        F.lit(0).alias("timestamp_type"),
    )


def publish_records(
    records: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish a batch of ``(key, value, timestamp)`` records.

    ``fmt="kafka"`` sends them to ``topic`` through the Kafka connector, in
    parallel from every task; otherwise they are appended to the topic's file
    form at ``path`` with the source's columns.
    """
    if fmt == "kafka":
        if topic is None:
            raise ValueError("publishing to Kafka needs a topic")
        records.select(*RECORD_COLUMNS).write.format("kafka").option("topic", topic).options(**(options or {})).save()
        return
    if path is None:
        raise ValueError("the file form of the topic needs a path")
    _at_rest(records, topic).write.mode("append").format(fmt).options(**(options or {})).save(path)


def publish_stream(
    records: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    path: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of ``(key, value, timestamp)`` records as they arrive; returns the running query.

    In the file form each record is published once, also across failures and
    restarts from the same ``checkpoint``: the file sink logs the files of every
    finished micro-batch, and readers see only those. Kafka's sink may send the
    records of an interrupted micro-batch again.
    """
    if fmt == "kafka":
        if topic is None:
            raise ValueError("publishing to Kafka needs a topic")
        writer = records.select(*RECORD_COLUMNS).writeStream.format("kafka").option("topic", topic)
    else:
        if path is None:
            raise ValueError("the file form of the topic needs a path")
        writer = _at_rest(records, topic).writeStream.format(fmt).option("path", path)
    writer = writer.outputMode("append").options(**(options or {})).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
