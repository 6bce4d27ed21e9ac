"""Building blocks shared by the streaming jobs.

A job keeps its result in Spark's state store (:mod:`filingpulse.streaming.totals`),
appends rows with Spark's file sink (:mod:`filingpulse.streaming.tables`), or
writes each micro-batch into its own partition (:mod:`filingpulse.streaming.batches`).
In each case a batch that is run again after a failure counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.sources.topic import with_record_fields

# The live job's cadence: one micro-batch every 2 seconds.
LIVE_TRIGGER = {"processingTime": "2 seconds"}
# Process everything available now in rate-limited micro-batches, then stop.
CATCH_UP_TRIGGER = {"availableNow": True}

BatchWriter = Callable[[DataFrame, int], None]


def counted_visits(records: DataFrame) -> DataFrame:
    """Topic records (batch or stream) parsed, keeping those that count as visits."""
    return with_record_fields(records).where(F.col("valid"))


def start(
    stream: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer and a checkpoint; returns the running query."""
    w = stream.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or LIVE_TRIGGER)).start()


def run_to_end(query: StreamingQuery, trigger: dict | None = None) -> None:
    """Let a query process everything available, then stop it; raise its error, if any.

    A catch-up trigger stops by itself. Any other trigger (such as the live
    2-second cadence) keeps running batches until the source has nothing
    new, and the query is stopped then.
    """
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    else:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error


def run_all_to_end(queries: Iterable[StreamingQuery], trigger: dict | None = None) -> None:
    """:func:`run_to_end` for queries that run side by side; all are stopped, also when one fails."""
    queries = list(queries)
    try:
        for query in queries:
            run_to_end(query, trigger)
    finally:
        for query in queries:
            query.stop()
