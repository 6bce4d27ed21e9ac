"""Daily log files published as live traffic while they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingpulse import schema
from filingpulse.sources.tables import is_missing
from filingpulse.sources.topic import RECORD_COLUMNS, publish_stream, replay_records
from filingpulse.streaming.common import LIVE_TRIGGER


def start_replay(
    lines: DataFrame, folder: str, clock: Column | dt.datetime | None = None, trigger: dict | None = None, **target
) -> StreamingQuery:
    """Restamp every valid line of a stream with the clock and publish it once, keyed by address.

    ``lines`` has a ``value`` column (:func:`filingpulse.sources.text.stream_logs`).
    ``clock`` defaults to the time of each micro-batch. Records go to the file
    form of the topic below ``folder/topic``, or where ``target`` says
    (``fmt``, ``path``, ``topic``, ``options`` of
    :func:`filingpulse.sources.topic.publish_stream`). Progress is kept in
    ``folder/progress``: started again on the same folder, the job sends only
    lines that arrived since.
    """
    target = {"path": f"{folder}/topic", "topic": "visits"} | target
    return publish_stream(replay_records(lines, clock), f"{folder}/progress", trigger=trigger or LIVE_TRIGGER, **target)


def read_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """``(key, value, timestamp)``: what :func:`start_replay` has published below ``folder`` so far."""
    try:
        return spark.read.schema(schema.TOPIC_RECORDS).parquet(f"{folder}/topic").select(*RECORD_COLUMNS)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema.TOPIC_RECORDS).select(*RECORD_COLUMNS)
