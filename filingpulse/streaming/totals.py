"""Running visit totals over the live topic, kept in Spark's state store.

Totals never expire: late records always add to their key, and times of day
from different dates add up. State holds one row per key (companies, at most
86,400 seconds of the day, or their pairs) and is committed to the query's
checkpoint with every micro-batch. Readers take the totals from there, so a
read depends on the number of keys and not on how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.streaming.common import LIVE_TRIGGER, counted_visits

# Keys of each running total.
COMPANY_KEYS = ("cik",)
SECOND_KEYS = ("tod",)
SECOND_COMPANY_KEYS = ("tod", "cik")

NOTHING_COMMITTED = ("STDS_COMMITTED_BATCH_UNAVAILABLE", "STDS_OFFSET_LOG_UNAVAILABLE")


def running_counts(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stateful count of a stream's rows per ``keys``."""
    return visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))


def start_totals(
    visits: DataFrame, keys: Sequence[str], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep counts per ``keys`` in the state below ``checkpoint``; the state is the output, so no rows are written."""
    return (
        running_counts(visits, keys)
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_running_counts(
    records: DataFrame, keys: Sequence[str], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the counted visits of topic records per ``keys`` current after every micro-batch."""
    return start_totals(counted_visits(records), keys, checkpoint, trigger)


def read_totals(spark: SparkSession, checkpoint: str, keys: Sequence[str]) -> DataFrame:
    """``(*keys, visits)`` as of the last finished micro-batch; empty before the first.

    Also works while the query runs. The result stands for that batch, which
    the state store keeps for a while only: store it to compare it later.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() not in NOTHING_COMMITTED:
            raise
        return spark.createDataFrame([], ", ".join([f"{k} string" for k in keys] + ["visits bigint"]))
    return state.select(*[F.col(f"key.{k}").alias(k) for k in keys], F.col("value.count").alias("visits"))
